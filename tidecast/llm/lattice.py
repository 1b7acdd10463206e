"""Near-duplicate vectors by lattice hashing.

Random projections turn a unit vector into a point of eight dimensions, once
for each table, and the point is decoded to the nearest point of the E8
lattice, whose cells are the roundest that tile this space.  A vector is filed
under its own cell and under the nearest neighbouring ones, so that vectors on
both sides of a border meet.  Vectors that meet are compared by cosine in
double precision, and links join them into components.  Since every link lies
inside a component, each component is then counted through once, which gives
the exact number of links of each vector.

Groups of any size are split into blocks: a task compares two blocks with
matrix products and returns counts, never pairs.

Defined results: vectors that are null, zero, or hold null or non-finite
components, and vectors without a label, link with nothing; equal vectors are
compared once and count each; repeated ids keep a row each; vectors of unlike
length never link; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.frames import durable, with_workers

#: Rows of a block; two blocks are compared at once.
BLOCK = 1000
#: The 240 shortest steps from one lattice point to another.
STEPS = np.array(
    [[(s if k == i else t if k == j else 0) for k in range(8)] for i, j in combinations(range(8), 2)
     for s, t in product((1, -1), repeat=2)]
    + [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of an even sum."""
    whole = np.rint(x)
    off = x - whole
    worst = np.abs(off).argmax(axis=1)
    rows = np.flatnonzero(whole.sum(axis=1) % 2)
    whole[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return whole


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice points of the rows of ``x``."""
    a, b = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def cells(unit: np.ndarray, tables: int, probes: int, width: float, seed: int = 8) -> np.ndarray:
    """Cell numbers of unit vectors: a row each, ``probes + 1`` for each table."""
    rng = np.random.default_rng(seed)
    out = []
    for table in range(tables):
        axes = rng.standard_normal((unit.shape[1], 8)) / width
        factors = rng.integers(1, 2**62, size=8, dtype=np.int64) | 1
        x = unit @ axes + rng.uniform(0, 2, size=8)
        home = nearest_point(x)
        towards = (x - home) @ STEPS.T
        near = np.argpartition(-towards, probes - 1, axis=1)[:, :probes] if probes else np.zeros((len(x), 0), int)
        points = np.concatenate([home[:, None], home[:, None] + STEPS[near]], axis=1)
        with np.errstate(over="ignore"):
            out.append(((2 * points).astype(np.int64) * factors).sum(axis=2) * 64 + table)
    return np.concatenate(out, axis=1)


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    x = np.array(vectors.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(rows: DataFrame, group: str, compare, schema: str) -> DataFrame:
    """``compare(left, right)`` for every two blocks of each group, and for each block alone with ``right`` None.

    Which block a row is in depends on its hash and on the size of its group.
    """
    blocks = rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("own", other).alias("lo"), F.greatest("own", other).alias("hi"))))

    def of_group(part: pd.DataFrame) -> pd.DataFrame:
        lo, hi = part["lo"].iloc[0], part["hi"].iloc[0]
        return compare(part[part["own"] == lo], None if lo == hi else part[part["own"] == hi])

    return (rows.join(blocks, group).withColumn("own", own).withColumn("met", met)
            .select(group, "own", "met.lo", "met.hi", "row", "copies", "vector")
            .groupBy(group, "lo", "hi").applyInPandas(of_group, schema))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                    threshold: float = 0.98, tables: int = 4, probes: int = 3, width: float = 0.7) -> DataFrame:
    """``(id, n_links, component_id)`` of every row.

    Only vectors with the same label are compared.  ``n_links`` counts the
    other vectors with a cosine of at least ``threshold``; ``component_id`` is
    the smallest id that links reach.  The cells' ``width`` suits thresholds
    near 0.98: a lower one needs wider cells.
    """
    rows = durable(with_workers(vectors).select(
        F.monotonically_increasing_id().alias("at"), F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector")))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = durable(usable.groupBy("label", "vector").agg(
        F.min("at").alias("row"), F.count("*").alias("copies"), F.min("id").alias("first_id")))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                found = cells(_units(part["vector"]), tables, probes, width)
                yield pd.DataFrame({"row": np.repeat(part["row"].to_numpy(), found.shape[1]), "cell": found.ravel()})

    def join_up(left: pd.DataFrame, right: pd.DataFrame | None) -> pd.DataFrame:
        both = left if right is None else pd.concat([left, right])
        unit, ids = _units(both["vector"]), both["row"].to_numpy()
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, True)
        root = np.arange(len(ids))
        while True:
            lower = np.where(near, root, len(ids)).min(axis=1)
            if (lower == root).all():
                break
            root = lower
        moved = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[root[moved]], "b": ids[moved]})

    def count(left: pd.DataFrame, right: pd.DataFrame | None) -> pd.DataFrame:
        unit, other = _units(left["vector"]), left if right is None else right
        near = unit @ (unit if right is None else _units(other["vector"])).T >= threshold
        if right is None:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"row": left["row"], "n": near @ left["copies"].to_numpy()})
        return pd.DataFrame({"row": np.concatenate([left["row"], right["row"]]),
                             "n": np.concatenate([near @ right["copies"].to_numpy(), left["copies"].to_numpy() @ near])})

    filed = durable(distinct.select("row", "vector").mapInPandas(file, "row long, cell long")
                    .join(distinct.select("row", "label", F.size("vector").alias("dims")), "row")
                    .select("row", F.xxhash64("cell", "label", "dims").alias("cell")).distinct())
    shared = filed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    met = durable(filed.join(shared, "cell").join(distinct.select("row", "copies", "vector"), "row"))
    roots = durable(connected_components(_compare(met, "cell", join_up, "a long, b long").distinct())
                    .withColumnRenamed("node", "row"))
    grouped = durable(distinct.join(roots, "row"))
    direct = _compare(grouped, "root", count, "row long, n long").groupBy("row").agg(F.sum("n").alias("n"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = grouped.select("row", "root").join(smallest, "root").join(direct, "row").select("row", "n", "component_id")
    classes = durable(distinct.join(linked, "row", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id")))
    return rows.join(classes, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
