"""Mixing sources to target weights by Poisson replication.

A source that shall make up a larger share than it has is repeated, another is
thinned.  How often a document appears is drawn from a Poisson distribution
whose mean is its source's repetition rate: the distribution is inverted at
numbers between 0 and 1 that are hashes of the document and the seed.  A rerun,
or a task that is repeated on another executor, so draws the same counts.  The
copies are then dealt and sorted by a hash of their own, a global shuffle.

Defined results: a null source is a source of its own; a null or empty text
counts one character; repeated rows draw the same count; a source without a
target weight gets none of the mixture; an empty table gives an empty result;
all columns are kept as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.frames import durable, unused


#: The highest rate of a single draw; a higher rate is the sum of several.
MOST_DRAWN = 16
#: Sources whose rates every task may hold; more are joined by a shuffle.
MOST_BROADCAST = 10_000


def poisson_count(u: Column, mean: Column, most: int = 4 * MOST_DRAWN) -> Column:
    """The inverse of the Poisson distribution function at ``u``, for means up to ``MOST_DRAWN``.

    Counts above ``most`` have a probability under 1e-15 there.
    """
    # P(count <= k) = exp(-mean) * sum of mean^i / i!; the count is the number of k whose sum lies below u.
    scaled = u * F.exp(mean)
    steps = F.aggregate(
        F.sequence(F.lit(0), F.lit(most)),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"), F.lit(0).alias("count")),
        lambda s, k: F.struct((s["term"] * mean / (k + 1)).alias("term"), (s["total"] + s["term"]).alias("total"),
                              (s["count"] + F.when(scaled > s["total"] + s["term"], 1).otherwise(0)).alias("count")))
    return steps["count"]


def repetitions(document: Column, rate: Column, seed: int = 0) -> Column:
    """A Poisson count with mean ``rate``, the same for equal hashes ``document``.

    It is the sum of as many independent counts as keep each mean up to ``MOST_DRAWN``.
    """
    draws = F.greatest(F.ceil(rate / MOST_DRAWN), F.lit(1)).cast("int")

    def drawn(k: Column) -> Column:
        # 53 bits of the hash: as many as a double between 0 and 1 holds.
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), document, k), 11) + 0.5) / math.pow(2, 53)
        return poisson_count(u, rate / draws)

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, k: total + drawn(k))


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source",
                     text: str = "text", size: float = 1.0) -> DataFrame:
    """``(source, rate)``: how often each source's documents appear on average.

    ``weights`` are the sources' target shares of all characters, in any unit;
    without them every source gets an equal share.  ``size`` is the size of
    the mixture in characters, as a multiple of the input's.
    """
    chars = F.greatest(F.coalesce(F.length(F.col(f"`{text}`")), F.lit(0)), F.lit(1))
    sizes = durable(docs.groupBy(F.col(f"`{source}`").alias("source")).agg(F.sum(chars).alias("chars")))
    weight = F.lit(1.0)
    if weights is not None:
        weight = F.lit(0.0)
        for name, share in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(share))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    per_weight = size * total["chars"] / total["weight"]
    return sizes.select("source", (F.col("weight") * per_weight / F.col("chars")).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", source: str = "source", seed: int = 0,
        text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as drawn for its source's rate, in random order."""
    rate, key, document, copy, unit = unused(docs, "rate", "key", "document", "copy", "unit")
    rates = durable(rates.select(F.col("source").alias(key), F.col("rate").alias(rate)))
    if rates.count() <= MOST_BROADCAST:
        rates = F.broadcast(rates)
    n = repetitions(F.col(document), F.col(rate), seed)
    # Documents without an id, or with the same one, are told apart by their texts.
    return (docs.join(rates, F.col(f"`{source}`").eqNullSafe(F.col(key)))
            .withColumn(document, F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text}`")))
            .select(*[F.col(f"`{c}`") for c in docs.columns], document, F.posexplode(F.array_repeat(F.lit(0), n)).alias(copy, unit))
            .withColumn(key, F.xxhash64(F.lit(seed), F.lit("order"), document, F.col(copy)))
            .repartition(key).sortWithinPartitions(key).drop(key, document, copy, unit))
