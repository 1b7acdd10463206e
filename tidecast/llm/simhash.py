"""Near-duplicate texts by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 r`` bits have a value between them
that is at most ``r`` bits from both.  So every distinct fingerprint emits all
values within ``r`` bits, rows meet on equal values, and no pair is missed.  A
value can only be met by the fingerprints within ``r`` bits of it (65 for r = 1),
whatever the size of a group of copies: each group is linked to its smallest
member, which needs no pairs among the rest.

Defined results: a null or blank text has fingerprint zero and is linked like
any other; repeated ids keep a row each; an empty table gives an empty result;
columns other than the id and the text are not looked at.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.frames import durable, with_workers

BITS = 64
#: Shingles whose bits are counted at once, which bounds the memory for a very long text.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z count as lower case; words are split at ASCII white space; a text of
    fewer words than ``shingle`` is one shingle, one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, CHUNK):
        part = words[start:min(start + CHUNK, n) + shingle - 1]
        rows = zip(*(part[k:] for k in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), seed) for r in rows], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > n, bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return with_workers(docs).select(F.col(f"`{id_col}`").alias("id"), simhash(F.col(f"`{text}`")).alias("fingerprint"))


def ball(radius: int) -> list[int]:
    """Masks that flip up to ``radius`` bits, as signed numbers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def links(values: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints of ``values`` within ``max_distance`` bits.

    ``values`` holds distinct fingerprints.  Not every close pair gets a row,
    but each close pair is joined by a chain of rows, and every row is a close pair.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: two balls of half that radius meet")
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in ball(max_distance // 2)]))
    met = (values.select("fingerprint", masks.alias("mask"))
           .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value")))
    smallest = F.min("fingerprint").over(Window.partitionBy("value"))
    return (met.select(smallest.alias("a"), F.col("fingerprint").alias("b")).where("a <> b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row.

    ``component_id`` is the smallest id that links of at most ``max_distance``
    differing bits reach, the row's own included.
    """
    prints = durable(fingerprints(docs, id_col, text, shingle))
    distinct = durable(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = durable(distinct.join(roots, "fingerprint", "left")
                     .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = durable(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component_id")
