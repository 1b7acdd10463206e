"""Gradient-boosted regression trees for many small training sets.

This is the per-group helper that the grouped Spark training jobs run on
executors: one call fits all models of one series, each on a few hundred to a
few thousand rows.  Their trees grow in step, a whole level at a time, so that each
NumPy operation serves all of them.  It follows Friedman (2001) with the
histogram and best-leaf-first growth of Ke et al. (2017):

* each feature is cut into at most ``max_bins`` quantile bins of the
  training rows; a split sends ``x <= threshold`` left; a leaf is known by
  its counts per bin, and of two new leaves only the smaller one is counted;
* the model starts from the label mean (squared error) or the label's
  ``alpha`` quantile (pinball loss);
* each tree grows best leaf first up to ``num_leaves`` leaves of at least
  ``min_child_samples`` rows, with split gain ``G^2 / (n + lambda)``.  How a leaf
  splits does not depend on the others, so levels are grown first, and the splits that
  best-first growth would not have come to are then taken back;
* a squared-error leaf is ``sum(residual) / (n + lambda)``; a pinball leaf
  is the ``alpha`` quantile of its residuals; both are scaled by the
  learning rate;
* each tree samples ``colsample_bytree`` of the features from a generator
  seeded by the configured seed and the model's key.
"""

from __future__ import annotations

import hashlib
import heapq
from dataclasses import dataclass, fields

import numpy as np


def model_seed(seed: int, *key) -> int:
    """A stable seed from the configured seed and a model key, independent of partitioning."""
    digest = hashlib.sha256(repr((seed, *key)).encode()).digest()
    return int.from_bytes(digest[:8], "little")


def _bin_edges(x: np.ndarray, max_bins: int) -> np.ndarray:
    values = np.unique(x[~np.isnan(x)])
    if len(values) <= max_bins:
        return values[:-1]
    qs = np.quantile(values, np.linspace(0, 1, max_bins + 1)[1:-1])
    return np.unique(qs)


def quantile(values: np.ndarray, q: float) -> float:
    """The ``q`` quantile, interpolating linearly between sorted values at ``q * (m - 1)``."""
    v = np.sort(values)
    pos = q * (len(v) - 1)
    lo = int(np.floor(pos))
    hi = min(lo + 1, len(v) - 1)
    return float(v[lo] + (v[hi] - v[lo]) * (pos - lo))


class Binned:
    """A training set's features in bins.  Models fitted on the same rows share it, whatever their label or objective."""

    def __init__(self, X: np.ndarray, max_bins: int = 63):
        X = np.asarray(X, dtype=float)
        self.edges = [_bin_edges(col, max_bins) for col in X.T]
        self.bins = np.empty(X.shape, dtype=np.int64)
        for j, edges in enumerate(self.edges):
            self.bins[:, j] = np.searchsorted(edges, X[:, j], side="left")
            self.bins[np.isnan(X[:, j]), j] = len(edges)


@dataclass
class Task:
    """One model to fit: its features, labels, objective and seed."""

    data: Binned
    y: np.ndarray
    objective: str = "regression"
    alpha: float | None = None
    seed: int = 42


@dataclass
class Trees:
    """The nodes of a model's trees as parallel arrays; a leaf's feature is -1."""

    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    default_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def records(self) -> list[tuple]:
        """``(tree, node, feature, threshold, default_left, left, right, value)`` of each node.

        Internal nodes carry the split and a NULL value, leaves a value and NULL split fields.
        """
        return [(*r[:2], None, None, None, None, None, r[7]) if r[2] < 0 else (*r[:7], None)
                for r in zip(*(getattr(self, f.name).tolist() for f in fields(self)))]


NO_TREES = Trees(*(np.zeros(0, dtype=kind) for kind in (int, int, int, float, bool, int, int, float)))

#: Models grown together; more would no longer fit a core's cache.
TOGETHER = 24
#: Rows that are summed, and leaves whose splits are weighed, at once, for the same reason.
BLOCK_ROWS, BLOCK_LEAVES = 1000, 16
#: In a leaf with more rows, several features are summed together; its rows are taken in blocks.
LARGE_LEAF, LARGE_BLOCK_ROWS = 10_000, 10_000
#: The joint bins of features that are summed together.
MOST_JOINT_BINS = 4096
#: A split must gain more than this.
LEAST_GAIN = 1e-15


def fit(X: np.ndarray | Binned, y: np.ndarray, objective: str = "regression", alpha: float | None = None,
        max_bins: int = 63, seed: int = 42, **settings) -> tuple[float, list[tuple]]:
    """Fit one model; returns its starting value and the records of its nodes."""
    data = X if isinstance(X, Binned) else Binned(X, max_bins)
    init, trees = fit_all([Task(data, y, objective, alpha, seed)], **settings)[0]
    return init, trees.records()


def fit_all(tasks: list[Task], **settings) -> list[tuple[float, Trees]]:
    """Fit many models; returns the starting value and the trees of each.

    The prediction of a row is the starting value plus the value of the leaf it
    reaches in every tree.
    """
    return [model for k in range(0, len(tasks), TOGETHER) for model in _grow(tasks[k:k + TOGETHER], **settings)]


def _start(task: Task) -> float:
    if not len(task.y):
        return 0.0
    return quantile(task.y, task.alpha) if task.objective == "quantile" else float(np.mean(task.y))


class _JointBins:
    """The bins of several features at a time, so that a row of a large leaf is added up a few times only."""

    def __init__(self, bins: np.ndarray, widths: np.ndarray):
        self.widths, self.groups = widths, []
        for feature in np.argsort(-widths, kind="stable").tolist():
            group = next((g for g in self.groups if widths[g].prod() * widths[feature] <= MOST_JOINT_BINS), None)
            if group is None:
                self.groups.append(group := [])
            group.append(feature)
        sizes = [int(widths[g].prod()) for g in self.groups]
        self.ends = np.cumsum(sizes)
        self.codes = np.empty((len(bins), len(sizes)), dtype=np.min_scalar_type(self.ends[-1]))
        for k, (group, size) in enumerate(zip(self.groups, sizes)):
            self.codes[:, k] = np.ravel_multi_index(bins[:, group].T, widths[group]) + self.ends[k] - size

    def sums(self, rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The weight of ``rows`` in each bin of each feature."""
        joint = np.zeros(self.ends[-1])
        for k in range(0, len(rows), LARGE_BLOCK_ROWS):
            part = slice(k, k + LARGE_BLOCK_ROWS)
            at = self.codes.take(rows[part], axis=0)
            joint += np.bincount(at.ravel(), np.repeat(weight[part], at.shape[1]), len(joint))
        own = [None] * len(self.widths)
        for group, sums in zip(self.groups, np.split(joint, self.ends[:-1])):
            sums = sums.reshape(self.widths[group])
            for axis, feature in enumerate(group):
                own[feature] = sums.sum(axis=tuple(k for k in range(len(group)) if k != axis))
        return np.concatenate(own)


class _Level:
    """One tree of every model while they grow: their nodes, numbered together, the models' roots first."""

    def __init__(self, sizes: np.ndarray, num_leaves: int, least: int):
        self.n_models, self.num_leaves = len(sizes), num_leaves
        self.n_nodes = self.n_models
        most = self.n_models + 2 * (int(sizes.sum()) // least + 1)
        self.model, self.parent = np.arange(most), np.arange(most)
        self.cell, self.child = np.full(most, -1), np.zeros(most, dtype=np.int64)
        self.default_left = np.zeros(most, dtype=bool)
        self.gain = np.zeros(most)
        self.n_found = np.zeros(self.n_models, dtype=np.int64)

    def offer(self, ids: np.ndarray, gained: np.ndarray) -> np.ndarray:
        """Which of the leaves ``ids`` best-first growth may split, as places in ``ids``.

        Leaves that are found later can only put a split off, so one that comes too late now is never made.
        """
        self.gain[ids] = gained
        model, go = self.model[ids], gained > LEAST_GAIN
        found = np.bincount(model[go], minlength=self.n_models)
        self.n_found += found
        full = (self.n_found >= self.num_leaves) & (found > 0)
        if full.any():
            in_time = np.zeros(self.n_nodes, dtype=bool)
            in_time[self.first_splits(np.flatnonzero(full))] = True
            go &= in_time[ids] | ~full[model]
        return np.flatnonzero(go)

    def first_splits(self, roots: np.ndarray) -> list[int]:
        """The nodes that best-first growth splits in the trees of ``roots``, among those found so far."""
        gain, child, first = self.gain[:self.n_nodes].tolist(), self.child[:self.n_nodes].tolist(), []
        for root in roots.tolist():
            queue = [(-gain[root], root)]
            for _ in range(self.num_leaves - 1):
                if not queue:
                    break
                node = heapq.heappop(queue)[1]
                first.append(node)
                if child[node]:
                    for k in (child[node], child[node] + 1):
                        if gain[k] > LEAST_GAIN:
                            heapq.heappush(queue, (-gain[k], k))
        return first

    def split(self, ids: np.ndarray, cell: np.ndarray, default_left: np.ndarray) -> np.ndarray:
        """Split the leaves ``ids``; returns each one's left child, which the right one follows."""
        new = slice(self.n_nodes, self.n_nodes + 2 * len(ids))
        self.n_nodes = new.stop
        self.parent[new] = np.repeat(ids, 2)
        self.model[new] = self.model[self.parent[new]]
        self.cell[ids], self.default_left[ids] = cell, default_left
        self.child[ids] = np.arange(new.start, new.stop, 2)
        return self.child[ids]

    def cut(self, leaf_of: np.ndarray) -> np.ndarray:
        """Take back the splits beyond ``num_leaves`` leaves; returns the leaf of each row then."""
        is_split = self.cell[:self.n_nodes] >= 0
        n_splits = np.bincount(self.model[:self.n_nodes][is_split], minlength=self.n_models)
        over = np.flatnonzero(n_splits >= self.num_leaves)
        self.up = np.arange(self.n_nodes)
        if not len(over):
            return leaf_of
        stays = ~np.isin(self.model[:self.n_nodes], over) & is_split
        stays[self.first_splits(over)] = True
        self.cell[:self.n_nodes][~stays] = -1
        parent = self.parent[:self.n_nodes]
        self.up = np.where(stays[parent], self.up, parent)
        while (self.up != self.up[self.up]).any():
            self.up = self.up[self.up]
        return self.up[leaf_of]


def _grow(tasks: list[Task], n_estimators: int = 600, learning_rate: float = 0.03, num_leaves: int = 31,
          min_child_samples: int = 20, reg_lambda: float = 0.5, colsample_bytree: float = 0.9) -> list[tuple[float, Trees]]:
    """Grow the models tree by tree; each step splits a whole level of every model's tree at once."""
    inits, sizes = [_start(t) for t in tasks], np.array([len(t.y) for t in tasks])
    if n_estimators <= 0 or not sizes.sum():
        return [(init, NO_TREES) for init in inits]
    n_models, n_features = len(tasks), len(tasks[0].data.edges)
    least, penalty = max(min_child_samples, 1), max(reg_lambda, 1e-12)
    # The bins of all features are numbered through; models on the same rows share them.
    sets = list({id(t.data): t.data for t in tasks}.values())
    widths = np.max([[len(e) + 1 for e in d.edges] for d in sets], axis=0)
    starts, cells = np.cumsum(widths) - widths, int(widths.sum())
    feature_of = np.repeat(np.arange(n_features), widths)
    bins = np.concatenate([d.bins for d in sets])
    joint = _JointBins(bins, widths) if sizes.max() > LARGE_LEAF else None
    codes = (bins + starts).astype(np.min_scalar_type(cells))
    del bins
    # One feature after the other, so that the rows of a leaf find theirs in the cache.
    by_feature = codes.T.ravel()
    first_row = dict(zip(map(id, sets), np.cumsum([0] + [len(d.bins) for d in sets]).tolist()))
    code_row = np.concatenate([first_row[id(t.data)] + np.arange(len(t.y)) for t in tasks])
    model_of = np.repeat(np.arange(n_models), sizes)
    y, pred = np.concatenate([np.asarray(t.y, dtype=float) for t in tasks]), np.repeat(inits, sizes)
    pinball = np.array([t.objective == "quantile" for t in tasks])[model_of]
    alpha = np.array([t.alpha if t.objective == "quantile" else 0.5 for t in tasks])[model_of]
    rngs = [np.random.default_rng(t.seed) for t in tasks]
    n_sampled = max(1, int(n_features * colsample_bytree + 0.5))
    # A row weighs ONE plus its gradient in whole units, so that one exact sum holds both a leaf's rows and its gradients.
    # Each model has its own units, so that it is the same whichever models grow beside it.
    bits = np.array([int(n).bit_length() for n in sizes])
    unit, one = 2.0 ** (52 - 2 * bits), 2.0 ** (53 - bits)

    def added(rows, counts):
        """Per group of ``rows``, the weight of the rows in each bin of each feature."""
        if len(rows) > LARGE_LEAF and len(counts) == 1:
            return joint.sums(code_row[rows], weight[rows])[None]
        at = codes.take(code_row[rows], axis=0).astype(np.int64)
        if len(counts) > 1:
            at += np.repeat(np.arange(len(counts)) * cells, counts)[:, None]
        return np.bincount(at.ravel(), np.repeat(weight[rows], n_features), len(counts) * cells).reshape(-1, cells)

    def sums(rows, counts):
        """Per group of ``rows``, the weight of the rows up to each bin of each feature."""
        out, ends = np.empty((len(counts), cells)), np.cumsum(counts)
        first = 0
        while first < len(counts):
            begin = ends[first] - counts[first]
            last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_ROWS, side="right")))
            own = added(rows[begin:ends[last - 1]], counts[first:last])
            own[:, starts[1:]] -= own[:, :widths[0]].sum(axis=1)[:, None]
            np.cumsum(own, axis=1, out=out[first:last])
            first = last
        return out

    def best_splits(models, sums):
        """Each leaf's best gain, 0 if it can't be split, and the bin after which to split it."""
        found, best = np.empty(len(models)), np.empty(len(models), dtype=np.int64)
        ones = one[models]
        n = np.rint(sums[:, -1] / ones)
        total, both = sums[:, -1] - n * ones, n + 2 * penalty
        # With a and b for the sides' rows plus penalty, the gain is (G_left - a G / (a + b))^2 (a + b) / (a b) and a constant.
        # a b is smallest where one side has the fewest rows.
        terms = np.stack([1 / ones, -ones - total / both, penalty * total / both, both,
                          (least + penalty - 0.5) * (n - least + penalty + 0.5)])[:, :, None]
        for k in range(0, len(models), BLOCK_LEAVES):
            part, own = slice(k, k + BLOCK_LEAVES), sums[k:k + BLOCK_LEAVES]
            per_one, per_row, constant, rows, fewest = terms[:, part]
            left, gain, product = (s[:len(own)] for s in scratch)
            np.multiply(own, per_one, out=left)
            np.rint(left, out=left)
            np.multiply(left, per_row, out=gain)
            gain += own
            gain -= constant
            gain *= gain
            left += penalty
            np.subtract(rows, left, out=product)
            product *= left
            gain /= product
            allowed = product >= fewest
            allowed &= sampled.take(models[part], axis=0)
            gain *= allowed
            gain.argmax(axis=1, out=best[part])
            found[part] = gain[np.arange(len(own)), best[part]]
        gained = np.where((found > 0) & (n >= 2 * least), found * both + total * total * (1 / both - 1 / (n + penalty)), 0)
        return gained / (scale * scale)[models], best

    scratch = np.empty((3, BLOCK_LEAVES, cells))
    filled, begins = sizes > 0, np.cumsum(sizes) - sizes
    levels, leaf_values = [], []
    for _ in range(n_estimators):
        residual = y - pred
        grad = np.where(pinball, np.where(residual > 0, -alpha, 1 - alpha), -residual)
        largest = np.zeros(n_models)
        largest[filled] = np.maximum.reduceat(np.abs(grad), begins[filled])
        scale = unit / np.where(largest > 0, largest, 1)
        weight = np.rint(grad * scale[model_of]) + one[model_of]
        sampled = np.zeros((n_models, n_features), dtype=bool)
        for m, rng in enumerate(rngs):
            sampled[m, rng.choice(n_features, size=n_sampled, replace=False)] = True
        sampled = sampled[:, feature_of]
        tree = _Level(sizes, num_leaves, least)
        rows, counts, ids, models = np.arange(len(y)), sizes, np.arange(n_models), np.arange(n_models)
        leaf_of, weights = model_of.copy(), sums(rows, counts)
        while len(ids) and num_leaves > 1:
            gained, best = best_splits(models, weights)
            go = tree.offer(ids, gained)
            if not len(go):
                break
            if len(go) < len(ids):
                chosen = np.zeros(len(ids), dtype=bool)
                chosen[go] = True
                rows = rows[np.repeat(chosen, counts)]
            n, split = counts[go], best[go]
            own_codes = by_feature.take(np.repeat(feature_of[split] * len(codes), n) + code_row[rows])
            is_right = own_codes > np.repeat(split.astype(own_codes.dtype), n)
            n_right = np.add.reduceat(is_right, np.cumsum(n) - n, dtype=np.int64)
            n_left = n - n_right
            first = tree.split(ids[go], split, n_left >= n_right)
            leaf_of[rows] = np.repeat(first, n) + is_right
            # The smaller child is counted; the larger is the rest of its parent.
            fewer, more = np.minimum(n_left, n_right), np.maximum(n_left, n_right)
            small = (n_right < n_left).astype(np.int64)
            is_small = is_right == np.repeat(small.astype(bool), n)
            large_on, small_on = more >= 2 * least, fewer >= 2 * least
            on, row_on = np.flatnonzero(large_on), np.repeat(large_on, n)
            small_rows = rows[is_small & row_on]
            counted = sums(small_rows, fewer[on])
            both = np.flatnonzero(small_on[on])
            before, weights = weights, np.empty((len(on) + len(both), cells))
            before.take(go[on], axis=0, out=weights[:len(on)], mode="clip")
            weights[:len(on)] -= counted
            counted.take(both, axis=0, out=weights[len(on):], mode="clip")
            rows = np.concatenate([rows[~is_small & row_on], small_rows[np.repeat(small_on[on], fewer[on])]])
            counts = np.concatenate([more[on], fewer[on][both]])
            ids = np.concatenate([(first + 1 - small)[on], (first + small)[on][both]])
            models = np.concatenate([models[go[on]], models[go[on]][both]])
        leaf_of = tree.cut(leaf_of)
        values = learning_rate * _leaf_values(leaf_of, residual, pinball, alpha, penalty, tree.n_nodes)
        pred += values[leaf_of]
        levels.append(tree)
        leaf_values.append(values)
    thresholds = np.zeros((n_models, cells))
    for own, task in zip(thresholds, tasks):
        for edges, start in zip(task.data.edges, starts):
            own[start:start + len(edges)] = edges
    return list(zip(inits, _by_model(levels, leaf_values, thresholds, feature_of)))


def _by_model(levels: list[_Level], values: list[np.ndarray], thresholds: np.ndarray, feature_of: np.ndarray) -> list[Trees]:
    """Each model's trees, from the levels that hold one tree of every model."""
    n_nodes = np.array([t.n_nodes for t in levels])
    begins = np.cumsum(n_nodes) - n_nodes
    tree = np.repeat(np.arange(len(levels)), n_nodes)
    joined = {c: np.concatenate([getattr(t, c)[:t.n_nodes] for t in levels])
              for c in ("model", "cell", "child", "default_left", "up")}
    here = np.flatnonzero(joined["up"] + begins[tree] == np.arange(len(tree)))
    here = here[np.argsort(joined["model"][here], kind="stable")]
    model, tree, cell = joined["model"][here], tree[here], joined["cell"][here]
    is_first = np.diff(model * len(levels) + tree, prepend=-1) != 0
    number = np.arange(len(here)) - np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    numbers = np.zeros(len(joined["model"]), dtype=np.int64)
    numbers[here] = number
    leaf = cell < 0
    left = np.where(leaf, 0, numbers[joined["child"][here] + begins[tree]])
    columns = (tree, number, np.where(leaf, -1, feature_of[cell]), np.where(leaf, np.nan, thresholds[model, cell]),
               ~leaf & joined["default_left"][here], left, np.where(leaf, 0, left + 1),
               np.where(leaf, np.concatenate(values)[here], np.nan))
    ends = np.searchsorted(model, np.arange(len(thresholds) + 1))
    return [Trees(*(c[a:b] for c in columns)) for a, b in zip(ends, ends[1:])]


def _leaf_values(leaf, residual, pinball, alpha, penalty, n_leaves):
    """Each leaf's penalised mean residual or, for pinball loss, the quantile of its residuals."""
    n = np.bincount(leaf, minlength=n_leaves)
    values = np.bincount(leaf, residual, n_leaves) / (n + penalty)
    own, sorted_residual = leaf[pinball], residual[pinball]
    if len(own):
        order = np.argsort(sorted_residual)
        order = order[np.argsort(own[order].astype(np.min_scalar_type(n_leaves)), kind="stable")]
        own, sorted_residual = own[order], sorted_residual[order]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        place = alpha[pinball][order][first] * (n[own[first]] - 1)
        low = np.floor(place).astype(np.int64)
        at, above = first + low, first + np.minimum(low + 1, n[own[first]] - 1)
        values[own[first]] = sorted_residual[at] + (sorted_residual[above] - sorted_residual[at]) * (place - low)
    return values


def predict(nodes, init: float, X: np.ndarray) -> np.ndarray:
    """Value of a model for every row of ``X`` (NaN marks a missing feature).

    All trees are walked at once, one level per step, with array indexing.
    ``nodes`` holds :class:`Trees`, or ``(tree, node, feature, threshold, default_left,
    left, right, value)`` records in any order, of which one with a NULL feature is a
    leaf.
    """
    X = np.asarray(X, dtype=float)
    if isinstance(nodes, Trees):
        leaf = nodes.feature < 0
        return predict_arrays(nodes.tree, nodes.node, leaf, nodes.feature, nodes.threshold, nodes.default_left,
                              nodes.left, nodes.right, np.where(leaf, nodes.value, 0.0), float(init), X)
    n = X.shape[0]
    if len(nodes) == 0:
        return np.full(n, float(init))
    arr = np.array(nodes, dtype=object)
    tree = arr[:, 0].astype(np.int64)
    node = arr[:, 1].astype(np.int64)
    leaf = np.array([f is None or (isinstance(f, float) and np.isnan(f)) for f in arr[:, 2]])
    feature = np.where(leaf, 0, np.array([0 if lf else int(f) for f, lf in zip(arr[:, 2], leaf)]))
    threshold = np.array([np.nan if lf else float(v) for v, lf in zip(arr[:, 3], leaf)])
    default_left = np.array([False if lf else bool(v) for v, lf in zip(arr[:, 4], leaf)])
    left = np.array([0 if lf else int(v) for v, lf in zip(arr[:, 5], leaf)])
    right = np.array([0 if lf else int(v) for v, lf in zip(arr[:, 6], leaf)])
    value = np.array([float(v) if lf else 0.0 for v, lf in zip(arr[:, 7], leaf)])
    return predict_arrays(tree, node, leaf, feature, threshold, default_left, left, right,
                          value, float(init), X)


def predict_arrays(tree, node, leaf, feature, threshold, default_left, left, right, value,
                   init: float, X: np.ndarray) -> np.ndarray:
    """:func:`predict` over node attributes given as parallel arrays."""
    n = X.shape[0]
    if len(tree) == 0:
        return np.full(n, init)
    width = int(node.max()) + 1
    key = tree * width + node
    order = np.argsort(key, kind="stable")
    key, leaf, feature, threshold, default_left, value = (
        c[order] for c in (key, leaf, feature, threshold, default_left, value))
    # Children by their place; a leaf is its own child.
    here = np.arange(len(key))
    left, right = (np.where(leaf, here, np.minimum(np.searchsorted(key, tree[order] * width + c[order]), len(key) - 1))
                   for c in (left, right))
    feature = np.where(leaf, 0, feature)
    roots = np.searchsorted(key, np.unique(tree) * width)
    cur = np.broadcast_to(roots, (n, len(roots))).copy()
    rows = np.arange(n)[:, None]
    for _ in range(len(key)):
        if leaf[cur].all():
            break
        x = X[rows, feature[cur]]
        go_left = (x <= threshold[cur]) | (np.isnan(x) & default_left[cur])
        cur = np.where(go_left, left[cur], right[cur])
    return init + value[cur].sum(axis=1)
