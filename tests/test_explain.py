"""Contributions against averaging over every order of the features."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tidecast.config import FEATURES
from tidecast.operators import boosting, explain, scoring
from tidecast.plans import models as mjobs
from tidecast.schemas import MODEL


def arrays(nodes):
    table = pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "default_left", "left", "right", "value"])
    leaf = table["feature"].isna().to_numpy()
    fill = {"feature": 0, "threshold": 0.0, "default_left": False, "left": 0, "right": 0, "value": 0.0}
    return {"leaf": leaf, **{c: table[c].map(lambda v: fill.get(c) if pd.isna(v) else v).to_numpy().astype(
        type(fill.get(c, 0))) for c in table}}


def test_equal_to_all_orders():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(90, 4))
    X[rng.random(X.shape) < 0.1] = np.nan
    y = np.nan_to_num(X[:, 0]) * np.nan_to_num(X[:, 1]) + np.nan_to_num(X[:, 2])
    init, nodes = boosting.fit(X, y, n_estimators=12, num_leaves=6, min_child_samples=5, learning_rate=0.3)
    model, row, background = arrays(nodes), X[0], X[1:25]
    base, found = explain.shapley_values(model, row, background)

    def value(chosen):
        mixed = background.copy()
        mixed[:, list(chosen)] = row[list(chosen)]
        return boosting.predict(nodes, init, mixed).mean()

    want = np.zeros(4)
    orders = list(permutations(range(4)))
    for order in orders:
        for k, j in enumerate(order):
            want[j] += (value(order[:k + 1]) - value(order[:k])) / len(orders)
    assert found == pytest.approx(want, abs=1e-12)
    assert init + base == pytest.approx(value(()), abs=1e-12)


def test_contributions_add_up_to_the_forecast(spark, odd_dir):
    found = mjobs.forecast_explanation(spark, odd_dir).toPandas()
    forecasts = mjobs.score_saved_models(spark, odd_dir).toPandas().set_index(["symbol", "horizon"])["pred_ret"]
    groups = found.groupby(["symbol", "horizon"])
    assert len(found) and (groups.size() == 25).all()
    total = groups["contribution"].sum() + groups["base_ret"].first()
    assert np.allclose(total, forecasts.loc[total.index], atol=1e-12)


def test_models_travel_as_one_row(spark, odd_dir):
    plan = mjobs.score_saved_models(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode(trees" not in plan and scoring.NODE_ARRAYS.keys() <= set(
        scoring.model_arrays(mjobs.store(spark, odd_dir)).columns)


def test_nodes_are_not_taken_apart_one_by_one(spark, odd_dir):
    plan = mjobs.score_saved_models(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and "trees" in plan


def test_features_are_found_by_name(spark):
    # A made-up model: its one split is on the second of its own features, which is the first of the feature list.
    model = {"symbol": "A", "horizon": "t1", "objective": "regression", "alpha": None, "trained_through": None, "init": 1.0,
             "trees": [(0, 0, 1, 0.5, True, 1, 2, None), (0, 1, None, None, None, None, None, -1.0),
                       (0, 2, None, None, None, None, None, 2.0)]}
    known, unknown = (next(scoring.model_arrays(spark.createDataFrame([{**model, "feature_names": names}], MODEL))
                           .toPandas().itertuples()) for names in (["other", FEATURES[0]], ["other", "another"]))
    X = np.full((3, len(FEATURES)), 9.0)
    X[:, 0] = [0.5, 0.6, np.nan]
    assert boosting.predict_arrays(**scoring.node_arrays(known), init=1.0, X=X).tolist() == [0.0, 3.0, 0.0]
    with pytest.raises(ValueError, match="outside the feature list"):
        scoring.node_arrays(unknown)
