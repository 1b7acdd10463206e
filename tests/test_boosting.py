"""The learner against plain best-first growth, and series that are fitted together."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tidecast.operators import boosting


def plain_tree(X, y, num_leaves, least, penalty):
    """The predictions of one squared-error tree grown best leaf first, by trying every split of every leaf."""
    residual = y - y.mean()
    score = lambda rows: residual[rows].sum() ** 2 / (len(rows) + penalty)

    def best(rows):
        splits = [(rows[X[rows, j] <= x], rows[X[rows, j] > x]) for j in range(X.shape[1]) for x in np.unique(X[rows, j])]
        return max(((score(a) + score(b) - score(rows), k, a, b) for k, (a, b) in enumerate(splits)
                    if min(len(a), len(b)) >= least), default=(0,), key=lambda s: s[0])

    leaves = [(np.arange(len(y)), best(np.arange(len(y))))]
    while len(leaves) < num_leaves:
        k = max(range(len(leaves)), key=lambda k: leaves[k][1][0])
        if leaves[k][1][0] <= 1e-15:
            break
        _, (_, _, left, right) = leaves.pop(k)
        leaves += [(left, best(left)), (right, best(right))]
    pred = np.full(len(y), y.mean())
    for rows, _ in leaves:
        pred[rows] += residual[rows].sum() / (len(rows) + penalty)
    return pred


@pytest.mark.parametrize("num_leaves", [1, 2, 5, 9, 100])
def test_trees_equal_best_first_growth(num_leaves):
    # Made-up rows: each set is a series of its own, and all are fitted in one call.
    rng = np.random.default_rng(5)
    sets = [(rng.integers(0, 40, (n, 4)).astype(float), rng.normal(size=n)) for n in (90, 150, 15, 260)]
    fitted = boosting.fit_all([boosting.Task(boosting.Binned(X), y) for X, y in sets], n_estimators=1, learning_rate=1.0,
                              num_leaves=num_leaves, min_child_samples=8, reg_lambda=0.5, colsample_bytree=1.0)
    for (X, y), (init, trees) in zip(sets, fitted):
        expected = plain_tree(X, y, num_leaves, 8, 0.5)
        assert np.allclose(boosting.predict(trees, init, X), expected, atol=1e-12)
        assert np.allclose(boosting.predict(trees.records(), init, X), expected, atol=1e-12)
        assert (trees.feature < 0).sum() <= num_leaves


def test_a_model_is_the_same_in_any_company():
    # Made-up rows: two series of very different length.
    rng = np.random.default_rng(8)
    short, long = [boosting.Task(boosting.Binned(rng.normal(size=(n, 5))), rng.normal(size=n), "quantile", 0.9) for n in (120, 4000)]
    (init, alone), (also, together) = (boosting.fit_all(tasks, n_estimators=30)[0] for tasks in ([short], [short, long]))
    assert init == also and alone.records() == together.records()


def test_few_splits_are_grown_in_vain(monkeypatch):
    # Made-up rows: only two features together tell the label, so the root gains less than the leaves below it.
    rng = np.random.default_rng(6)
    X = rng.normal(size=(6000, 3))
    y = np.sign(X[:, 0] * X[:, 1]) * np.abs(X[:, 2]) + rng.normal(size=6000)
    grown, cut = [], boosting._Level.cut
    monkeypatch.setattr(boosting._Level, "cut", lambda self, leaf_of: grown.append(self.n_nodes) or cut(self, leaf_of))
    _, nodes = boosting.fit(X, y, n_estimators=5, num_leaves=8)
    assert len(nodes) == 5 * 15 and max(grown) <= 60


def test_finished_trees_are_not_searched_again(monkeypatch):
    searched, first_splits = [], boosting._Level.first_splits
    monkeypatch.setattr(boosting._Level, "first_splits",
                        lambda self, roots: searched.append(roots.tolist()) or first_splits(self, roots))
    # Two trees of two leaves each; the first one has found all its splits a level earlier.
    level = boosting._Level(np.array([90, 90]), 2, 10)
    level.offer(np.array([0, 1]), np.array([3.0, 2.0]))
    level.split(np.array([0, 1]), np.array([5, 5]), np.array([True, True]))
    level.offer(np.array([2, 3]), np.array([1.0, 1.0]))
    level.offer(np.array([4, 5]), np.array([1.0, 0.0]))
    assert searched == [[0], [1]]


def test_features_summed_together_give_the_same_trees(monkeypatch):
    # Made-up rows: features of 2, 5 and more bins than are kept, one with gaps.
    rng = np.random.default_rng(9)
    X = np.column_stack([rng.integers(0, 2, 3000), rng.integers(0, 5, 3000), rng.normal(size=(3000, 4))])
    X[::7, 4] = np.nan
    y = X[:, 2] * X[:, 1] + rng.normal(size=3000)
    data, widths = boosting.Binned(X), np.array([2, 5, 63, 63, 63, 63])
    rows, weight = rng.permutation(3000)[:2000], rng.integers(1, 9, 2000).astype(float)
    joint = boosting._JointBins(data.bins, widths)
    assert len(joint.groups) < len(widths)
    plain = np.concatenate([np.bincount(data.bins[rows, j], weight, n) for j, n in enumerate(widths)])
    assert (joint.sums(rows, weight) == plain).all()
    for objective, alpha in (("regression", None), ("quantile", 0.9)):
        apart = boosting.fit(data, y, objective, alpha, n_estimators=10)
        with monkeypatch.context() as patch:
            patch.setattr(boosting, "LARGE_LEAF", 200)
            patch.setattr(boosting, "LARGE_BLOCK_ROWS", 300)
            assert repr(boosting.fit(data, y, objective, alpha, n_estimators=10)) == repr(apart)
