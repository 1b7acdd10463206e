"""tidecast: multi-horizon forecasting of many daily price series on Spark.

The package turns raw bar, context and earnings feeds into clean daily
series, derives 25 features per symbol and day with window functions,
validates and trains boosted-tree point and quantile models per symbol as
grouped Spark jobs, scores saved models, and keeps an idempotent forecast
log.  Every operator is a ``DataFrame -> DataFrame`` function keyed by
``symbol``, which is what Spark distributes over.
"""

from tidecast.config import FEATURES, ForecastConfig

__all__ = ["FEATURES", "ForecastConfig"]
