"""Scoring feature rows with saved boosted-tree models.

A model travels as one row, its trees as arrays.  Each symbol's feature rows
meet its models in one co-grouped pandas function, which walks all trees of a
model for all rows at once with NumPy.  A group is one
symbol: its feature rows (bounded by the length of its daily series) and
its eight models.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, StringType, StructField, StructType)

from tidecast.config import FEATURES, QUANTILES
from tidecast.operators.boosting import predict_arrays
from tidecast.session import ship_package

QUANTILE_COLUMNS = {q: f"q{int(round(q * 100))}" for q in QUANTILES}

SCORES = StructType([
    StructField("symbol", StringType()), StructField("date", DateType()),
    StructField("horizon", StringType()), StructField("pred", DoubleType()),
    *[StructField(c, DoubleType()) for c in QUANTILE_COLUMNS.values()],
])


#: The arrays that hold a model's trees, one entry for each node, with the value of a missing entry.
NODE_ARRAYS = {"tree": 0, "node": 0, "threshold": 0.0, "default_left": False, "left": 0, "right": 0, "value": 0.0}


def model_arrays(models: DataFrame) -> DataFrame:
    """One row for each model, with its trees as one array for each attribute of their nodes.

    The arrays are as the store holds them: entries that a node lacks are NULL, and ``feature`` is a place in
    ``feature_names``.  A model has tens of thousands of nodes, so :func:`node_arrays` completes them with NumPy.
    """
    nodes = F.col("trees")
    return models.select("symbol", "horizon", "objective", "alpha", "init", "feature_names", nodes["feature"].alias("feature"), *[
        (nodes[name].cast("array<int>") if none is False else nodes[name]).alias(name) for name, none in NODE_ARRAYS.items()])


def node_arrays(model) -> dict[str, np.ndarray]:
    """The node attributes of one row of :func:`model_arrays`, and which nodes are a ``leaf``.

    ``feature`` is an index into the feature list.
    """
    names = [] if model.feature_names is None else list(model.feature_names)
    feature = np.asarray(model.feature, dtype=float)
    leaf = np.isnan(feature)
    # After the places of the names, that of any other feature, and 0 for leaves.
    places = np.array([FEATURES.index(name) if name in FEATURES else -1 for name in names] + [-1, 0])
    feature = places[np.where(leaf, -1, np.minimum(feature, len(names))).astype(np.int64)]
    if (feature < 0).any():
        raise ValueError("a model splits on a feature outside the feature list")
    arrays = {"leaf": leaf, "feature": feature}
    for name, none in NODE_ARRAYS.items():
        column = np.asarray(getattr(model, name), dtype=float)
        arrays[name] = np.where(np.isnan(column), none, column).astype({bool: bool, int: np.int64, float: float}[type(none)])
    return arrays


def scores_schema(carried=()) -> StructType:
    """The columns of scores, with those of the feature rows that are ``carried`` along as doubles."""
    return StructType([*SCORES.fields, *[StructField(c, DoubleType()) for c in carried]])


def score_group(rows: pd.DataFrame, models: pd.DataFrame, carried=()) -> pd.DataFrame:
    """The values of ``models``, rows of :func:`model_arrays`, for every feature row and horizon."""
    if rows.empty or models.empty:
        return pd.DataFrame({c: pd.Series(dtype=object) for c in (*SCORES.fieldNames(), *carried)})
    X = rows[list(FEATURES)].astype(float).to_numpy()
    out = []
    for horizon, per_h in models.groupby("horizon", sort=True):
        frame = rows[["symbol", "date", *carried]].assign(
            horizon=horizon, pred=np.nan, **dict.fromkeys(QUANTILE_COLUMNS.values(), np.nan))
        for model in per_h.itertuples():
            column = "pred" if model.objective == "regression" else QUANTILE_COLUMNS[round(float(model.alpha), 6)]
            frame[column] = predict_arrays(**node_arrays(model), init=float(model.init), X=X)
        out.append(frame)
    return pd.concat(out, ignore_index=True)[[*SCORES.fieldNames(), *carried]]


def score_rows(features: DataFrame, models: DataFrame, carried=()) -> DataFrame:
    """Model values for every feature row of every symbol that has models.

    ``features`` needs ``symbol``, ``date`` and the 25 features; ``models``
    the model-store columns.  Returns ``symbol, date, horizon, pred, q10,
    q50, q90``: the point model's value and the quantile models' values, and
    the ``carried`` columns of ``features``, which hold doubles.
    """
    ship_package(features.sparkSession)
    rows = features.select("symbol", "date", *FEATURES, *carried)

    def score(features: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        return score_group(features, models, carried)

    return (rows.groupBy("symbol").cogroup(model_arrays(models).groupBy("symbol"))
            .applyInPandas(score, scores_schema(carried)))


def forecast(latest: DataFrame, models: DataFrame) -> DataFrame:
    """Point and band forecasts of the latest row per symbol and horizon, with prices.

    Each price is ``last_close * exp(return)``; quantiles are not reordered.
    """
    return with_prices(score_rows(latest.withColumnRenamed("as_of_date", "date"), models, ("last_close",)))


def with_prices(scores: DataFrame, *others) -> DataFrame:
    """Scores that carry ``last_close`` as forecasts; columns ``others`` follow it."""
    def price(c):
        return F.col("last_close") * F.exp(F.col(c))

    cols = ["symbol", "horizon", F.col("date").alias("as_of_date"), "last_close", *others,
            F.col("pred").alias("pred_ret"), price("pred").alias("pred_price")]
    for q, c in QUANTILE_COLUMNS.items():
        tag = str(q).replace(".", "_")
        cols += [F.col(c).alias(f"q_ret_{tag}"), price(c).alias(f"q_price_{tag}")]
    return scores.select(*cols)
