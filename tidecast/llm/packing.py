"""Packing tokenised documents into sequences of a fixed length.

The lengths of all pieces form a histogram with at most ``capacity`` entries,
however many documents there are.  Which lengths share a sequence is a
configuration linear program over that histogram, solved by column generation:
the program's dual values price each length, a knapsack over the prices finds
the most valuable sequence, and that sequence enters the plan until none is
worth more than it costs.  The fractional plan is then rounded down, and what
is left over is packed largest first.

The plan says how many sequences of each make-up there are.  Spark numbers the
pieces of each length, without sorting a length in one place, and a piece's
number decides its sequence and its place there.

Defined results: a null or empty text is the end token alone; repeated rows are
packed each on its own; an empty table gives an empty result; other columns are
ignored by :func:`tokenize` and carried through by :func:`place`.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.frames import durable, unused, with_workers

END_ID = 2
PIECES = "doc_id string, piece int, start long, length long, tokens binary"
#: Tokens handed to Spark at once by a task.
BATCH_TOKENS = 1 << 19


#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all full but for the first."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n_tokens, capacity))]


def tokenize(docs: DataFrame, ranks_file: str, capacity: int = 1024, id_col: str = "doc_id",
             text: str = "text") -> DataFrame:
    """The documents' pieces: ``doc_id, piece, start, length`` and ``tokens``.

    ``tokens`` holds little-endian unsigned 32-bit ids, the last of a document
    being the end token.  ``ranks_file`` is a byte-level vocabulary in
    tiktoken's format; it must exist on every executor.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoding(ranks_file).encode
        rows, held = [], 0
        for batch in batches:
            for doc_id, doc in zip(batch["id"], batch["text"]):
                ids = encode(doc or "", allowed_special="all")
                ids.append(END_ID)
                data = np.array(ids, dtype="<u4").tobytes()
                rows += [(doc_id, k, start, length, data[4 * start:4 * (start + length)])
                         for k, (start, length) in enumerate(cut(len(ids), capacity))]
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "tokens"])
                    rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "tokens"])

    # Ids travel as text: pandas would round large numbers that stand beside a null.
    return (with_workers(docs).select(F.col(f"`{id_col}`").cast("string").alias("id"), F.col(f"`{text}`").alias("text"))
            .mapInPandas(pieces, PIECES).withColumn("doc_id", F.col("doc_id").cast("long")))


def most_valuable(price: np.ndarray) -> np.ndarray:
    """Counts per length of the sequence with the highest total price; ``price[s]`` is that of length s."""
    capacity = len(price) - 1
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        values = best[room - 1::-1] + price[1:room + 1]
        taken[room] = s = int(values.argmax()) + 1
        best[room] = values[s - 1]
    counts, room = np.zeros(capacity + 1, dtype=np.int64), capacity
    while room > 0:
        counts[taken[room]] += price[taken[room]] > 0
        room -= taken[room]
    return counts


def first_plan(need: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Sequences ``(counts, how many)`` that together hold ``need`` pieces of each length, one for each length.

    A length is worth its share of a sequence, and a little more the longer it
    is and the less of its count is covered: long pieces are the hardest to
    place late.  Each round uses the best sequence until one of its lengths is
    covered; that length is in no later sequence.
    """
    share = np.arange(len(need)) / (len(need) - 1)
    weight, left, plan = np.ones(len(need)), need.astype(float), []
    while (left > 0).any():
        counts = most_valuable(np.where(left > 0, share * (1 + 0.3 * share * weight), 0.0))
        used = np.flatnonzero(counts)
        lasts = left[used] / counts[used]
        times = lasts.min()
        plan.append((counts, times))
        left = np.maximum(left - counts * times, 0)
        left[used[lasts.argmin()]] = 0
        weight[used] *= np.exp(-counts[used] * times / need[used])
    return plan


def fractional_plan(need: np.ndarray, gap: float = 1e-4, most_steps: int = 300) -> list[tuple[np.ndarray, float]]:
    """Sequences ``(counts, how many)`` that together hold ``need`` pieces of each length.

    Their number is at most ``1 + gap`` times the least possible, unless that takes
    more than ``most_steps``: further steps gain ever less.  This is the simplex method, begun with :func:`first_plan`; the most valuable sequence at
    the current prices enters, and also bounds the least possible number.
    """
    sizes = np.flatnonzero(need)
    if not sizes.size:
        return []
    # Slightly uneven counts keep two lengths from running out at once, where the method could go in circles.
    uneven = need.astype(float)
    uneven[sizes] += np.random.default_rng(0).uniform(0.001, 0.01, len(sizes))
    plan = first_plan(uneven)
    columns, times = np.array([counts[sizes] for counts, _ in plan], dtype=float).T, np.array([t for _, t in plan])
    inverse, least, steps = np.linalg.inv(columns), need @ np.arange(len(need)) / (len(need) - 1), 0
    while times.sum() > (1 + gap) * least and steps < most_steps:
        price = np.zeros(len(need))
        price[sizes] = np.maximum(inverse.sum(axis=0), 0)
        counts = most_valuable(price)
        value = counts @ price
        least = max(least, uneven[sizes] @ inverse.sum(axis=0) / value)
        if value <= 1 + 1e-9:
            break
        change = inverse @ counts[sizes]
        lasts = np.divide(times, change, out=np.full(len(times), np.inf), where=change > 1e-9)
        out = int(lasts.argmin())
        columns[:, out] = counts[sizes]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        steps += 1
        if steps % 100 == 0:
            inverse = np.linalg.inv(columns)
        times = inverse @ uneven[sizes]
    plan = []
    for column, n in zip(columns.T, inverse @ need[sizes]):
        counts = np.zeros(len(need), dtype=np.int64)
        counts[sizes] = column
        plan.append((counts, max(n, 0.0)))
    return plan


def largest_first(need: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Whole sequences for exactly ``need``: the largest piece that fits goes in next."""
    left, plan = need.copy(), []
    while left.any():
        counts, room = np.zeros(len(left), dtype=np.int64), len(left) - 1
        while (fits := np.flatnonzero(left[:room + 1] > counts[:room + 1])).size:
            s = int(fits[-1])
            counts[s] += (n := min(left[s] - counts[s], room // s))
            room -= n * s
        used = counts > 0
        times = int((left[used] // counts[used]).min())
        left -= counts * times
        plan.append((counts, times))
    return plan


def plan_sequences(need: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Whole sequences ``(counts, how many)`` for exactly ``need[s]`` pieces of each length s.

    The fractional plan rounded down, its rest packed largest first; for few
    pieces, where little is left after rounding, largest first alone may do better.
    """
    left, plan = need.copy(), []
    for counts, times in fractional_plan(need):
        used = counts > 0
        if times := min(int(times + 1e-6), int((left[used] // counts[used]).min())):
            left -= counts * times
            plan.append((counts, times))
    plan += largest_first(left)
    return min(plan, largest_first(need), key=lambda p: sum(times for _, times in p))


def _places(need: np.ndarray):
    """A function from lengths and running numbers of pieces to sequences and offsets."""
    runs, sequence = [], 0
    for counts, times in plan_sequences(need):
        offset = 0
        for s in np.flatnonzero(counts):
            runs.append((s, counts[s] * times, counts[s], sequence, offset))
            offset += counts[s] * s
        sequence += times
    runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    first = np.cumsum(runs[:, 1]) - runs[:, 1]
    begin = np.cumsum(need) - need

    def place(length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = begin[length] + number
        run = np.searchsorted(first, at, side="right") - 1
        a_sequence, k = runs[run, 2], at - first[run]
        return runs[run, 3] + k // a_sequence, runs[run, 4] + k % a_sequence * length

    return place


def place(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their column ``length`` is at most ``capacity``.

    A sequence has no gaps, and no piece is cut.  The driver sees one count for
    each length.  Existing columns of these two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row, shard, within, before = unused(pieces, "row", "shard", "within", "before")
    # The upper bits of such an id number the task that wrote the row.
    pieces = durable(pieces.withColumn(row, F.monotonically_increasing_id())
                     .withColumn(shard, F.shiftright(row, 33)))
    counts = durable(pieces.groupBy(shard, "length").agg(F.count("*").alias("n")))
    need = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        need[length] = n
    find = _places(need)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    own = Window.partitionBy(shard, "length").orderBy(row)
    at = placed("length", F.col(before) + F.col(within) - 1)
    return (with_workers(pieces).withColumn(within, F.row_number().over(own)).join(starts, [shard, "length"])
            .withColumn(row, at).select(*pieces.drop(row, shard).columns, f"{row}.*"))
