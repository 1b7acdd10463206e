"""Connected components of a link table, by randomised contraction.

In each round every node moves to the neighbour (or itself) that comes first
in a random order of that round, and the links are rewritten between the
places moved to.  Links inside one place vanish; the expected number of nodes
falls by a constant factor, so the number of rounds grows with the logarithm
of the longest chain.  Each round uses only joins and aggregates with partial
sums, which a node with very many links doesn't slow down, and leaves its
result in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.frames import durable


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, root)`` for each node of ``links``; nodes are long numbers.

    Two nodes have the same ``root`` exactly if links join them.  Which node of
    a component is its root is arbitrary.  Null ends and links of a node to
    itself are ignored; repeated links count once.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links = durable(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    moves = []
    while True:
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(moves))).alias("h"), F.col(c).alias("node"))
        moved = durable(links.groupBy("a").agg(F.min(order("b")).alias("first"))
                        .select(F.col("a").alias("node"), F.least(F.col("first"), order("a"))["node"].alias("root")))
        moves.append(moved)
        links = durable(
            links.join(moved.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
            .join(moved.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
            .where("root_a <> root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
        if links.isEmpty():
            break
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = (moves.pop().join(later, "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    return roots
