"""Declared schemas of the raw feeds and of the tables the pipeline writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

from tidecast.config import FEATURES, HORIZONS, QUANTILE_SUFFIX, QUANTILES


def _fields(*pairs):
    return StructType([StructField(n, t, True) for n, t in pairs])


PRICES = (("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
          ("close", DoubleType()))

BAR_FEED = _fields(("symbol", StringType()), ("date", DateType()), *PRICES,
                   ("volume", LongType()), ("fetched_at", TimestampType()))

CONTEXT_FEED = _fields(("series", StringType()), ("date", DateType()), *PRICES,
                       ("volume", LongType()), ("fetched_at", TimestampType()))

EARNINGS_CALENDAR = _fields(
    ("symbol", StringType()), ("earnings_at", TimestampNTZType()),
    ("eps_estimate", DoubleType()), ("reported_eps", DoubleType()),
    ("surprise_pct", DoubleType()), ("fetched_at", TimestampType()))

TREE_NODE = StructType([
    StructField("tree", IntegerType()), StructField("node", IntegerType()),
    StructField("feature", IntegerType()), StructField("threshold", DoubleType()),
    StructField("default_left", BooleanType()), StructField("left", IntegerType()),
    StructField("right", IntegerType()), StructField("value", DoubleType()),
])

MODEL = _fields(
    ("symbol", StringType()), ("horizon", StringType()), ("objective", StringType()),
    ("alpha", DoubleType()), ("trained_through", DateType()),
    ("feature_names", ArrayType(StringType())), ("init", DoubleType()),
    ("trees", ArrayType(TREE_NODE)))

MODEL_STORE = _fields(
    ("symbol", StringType()), ("horizon", StringType()), ("objective", StringType()),
    ("alpha", DoubleType()), ("trained_through", DateType()),
    ("saved_at", TimestampType()), ("feature_names", ArrayType(StringType())),
    ("init", DoubleType()), ("trees", ArrayType(TREE_NODE)))


def _log_columns():
    cols = [("symbol", StringType()), ("date_generated", TimestampNTZType()),
            ("as_of_close_date", DateType()), ("last_close", DoubleType())]
    for h, _ in HORIZONS:
        cols += [(f"pred_for_{h}", DateType()), (f"pred_ret_{h}", DoubleType()),
                 (f"pred_price_{h}", DoubleType())]
        for q in QUANTILES:
            s = QUANTILE_SUFFIX[q]
            cols += [(f"q_ret_{h}_{s}", DoubleType()), (f"q_price_{h}_{s}", DoubleType())]
        cols += [(f"actual_close_{h}", DoubleType()), (f"actual_ret_{h}", DoubleType())]
    return cols


FORECAST_LOG = _fields(*_log_columns())
LOG_COLUMNS = tuple(f.name for f in FORECAST_LOG.fields)

CLEAN_BARS = _fields(("symbol", StringType()), ("date", DateType()), *PRICES,
                     ("volume", LongType()), ("fetched_at", TimestampType()))

FEATURE_TYPES = {name: (IntegerType() if name in ("m_end", "er_flag") else DoubleType())
                 for name in FEATURES}

FEATURE_MATRIX = _fields(
    ("symbol", StringType()), ("date", DateType()), ("close", DoubleType()),
    *[(n, FEATURE_TYPES[n]) for n in FEATURES],
    *[(h, DoubleType()) for h, _ in HORIZONS])
