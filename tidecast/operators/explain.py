"""Shapley values: how much each feature moves a forecast away from the average one.

For a set S of features, the value is the mean forecast of rows that take S from the
explained row and all else from one background row each.  A leaf of a tree is reached
by such a row exactly if S holds every feature on which only the explained row follows
the leaf's path, and none on which only the background row does.  That gives each
leaf's exact share for every feature from the sizes of those two sets, so trees are
walked once instead of once for every set.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.config import FEATURES
from tidecast.operators.scoring import model_arrays, node_arrays
from tidecast.session import ship_package

EXPLANATION = ("symbol string, horizon string, feature string, feature_value double, base_ret double, "
               "contribution double")


def _shares(most: int) -> np.ndarray:
    """``[a, b]``: the share of orders in which one of ``a`` features comes last of them and before all ``b`` others."""
    return np.array([[factorial(a - 1) * factorial(b) / factorial(a + b) if a else 0.0 for b in range(most + 1)]
                     for a in range(most + 1)])


def _paths(model: dict[str, np.ndarray]):
    """For each leaf: its value and the ``(node, goes left)`` steps that lead to it."""
    place = {key: k for k, key in enumerate(zip(model["tree"].tolist(), model["node"].tolist()))}
    stack = [(place[tree, 0], []) for tree in np.unique(model["tree"]).tolist()]
    while stack:
        k, steps = stack.pop()
        if model["leaf"][k]:
            yield float(model["value"][k]), steps
            continue
        tree = int(model["tree"][k])
        for side, is_left in (("left", True), ("right", False)):
            stack.append((place[tree, int(model[side][k])], [*steps, (k, is_left)]))


def shapley_values(model: dict[str, np.ndarray], row: np.ndarray, background: np.ndarray) -> tuple[float, np.ndarray]:
    """The mean value of the trees over ``background``, and every feature's contribution to that of ``row``."""
    def lefts(X):
        x = X[:, model["feature"]]
        return (x <= model["threshold"]) | (np.isnan(x) & model["default_left"])

    own, others = lefts(row[None, :])[0], lefts(background)
    total, base, shares = np.zeros(len(row)), 0.0, _shares(len(row))
    for value, steps in _paths(model):
        features = sorted({int(model["feature"][k]) for k, _ in steps})
        fits, others_fit = np.ones(len(features), dtype=bool), np.ones((len(background), len(features)), dtype=bool)
        for k, is_left in steps:
            j = features.index(int(model["feature"][k]))
            fits[j] &= own[k] == is_left
            others_fit[:, j] &= others[:, k] == is_left
        base += value * others_fit.all(axis=1).mean()
        reached = (fits | others_fit).all(axis=1)
        only_own, only_other = fits & ~others_fit[reached], ~fits & others_fit[reached]
        a, b = only_own.sum(axis=1), only_other.sum(axis=1)
        total[features] += value / len(background) * (shares[a, b] @ only_own - shares[b, a] @ only_other)
    return base, total


def explain(latest: DataFrame, background: DataFrame, models: DataFrame) -> DataFrame:
    """Each feature's contribution to the point forecasts of each symbol's latest row.

    ``background`` holds the symbols' rows to average over.  Symbols without a latest
    row, background or model have no rows.
    """
    ship_package(latest.sparkSession)
    rows = latest.select("symbol", F.lit(True).alias("is_latest"), *FEATURES).unionByName(
        background.select("symbol", F.lit(False).alias("is_latest"), *FEATURES))

    def explained(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        X, is_latest = rows[list(FEATURES)].astype(float).to_numpy(), rows["is_latest"].to_numpy(dtype=bool)
        out = [pd.DataFrame({c.split()[0]: pd.Series(dtype=object) for c in EXPLANATION.split(", ")})]
        if is_latest.any() and not is_latest.all():
            for model in models.itertuples():
                base, parts = shapley_values(node_arrays(model), X[is_latest][0], X[~is_latest])
                out.append(pd.DataFrame({
                    "symbol": model.symbol, "horizon": model.horizon, "feature": FEATURES, "feature_value": X[is_latest][0],
                    "base_ret": float(model.init) + base, "contribution": parts}))
        return pd.concat(out[1:] or out)

    points = model_arrays(models.where(F.col("objective") == "regression"))
    return rows.groupBy("symbol").cogroup(points.groupBy("symbol")).applyInPandas(explained, EXPLANATION).withColumn(
        "feature_value", F.nanvl("feature_value", F.lit(None).cast("double")))
