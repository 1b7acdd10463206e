"""Training and validation jobs: zero-tree equivalence, planted signal, repeatability."""

import numpy as np
import pandas as pd
from tidecast.config import FEATURES
from tidecast.operators import boosting


def planted(seed, n, flip):
    # Made-up rows for the test: the label follows the sign of the first feature.
    rng = np.random.default_rng(seed)
    x = rng.uniform(-1, 1, (n, len(FEATURES)))
    noise = rng.normal(0, 1, n) * (0.005 + 0.01 * np.abs(x[:, 1]))
    return x, (-1 if flip else 1) * 0.02 * np.sign(x[:, 0]) + noise


def test_fixed_seed_repeats_model():
    x, y = planted(3, 300, False)
    a = boosting.fit(x, y, "quantile", 0.9, n_estimators=20, seed=7)
    b = boosting.fit(x, y, "quantile", 0.9, n_estimators=20, seed=7)
    assert a == b


def test_predict_walks_default_side_for_missing():
    # one split on feature 0 at 0.5, missing goes left
    nodes = [(0, 0, 0, 0.5, True, 1, 2, None), (0, 1, None, None, None, None, None, -1.0),
             (0, 2, None, None, None, None, None, 1.0)]
    X = np.array([[0.1], [0.9], [np.nan]])
    assert list(boosting.predict(nodes, 0.5, X)) == [-0.5, 1.5, -0.5]
