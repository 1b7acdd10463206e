"""Language-model scores by classes of words that stand in like company.

Exchange clustering puts words into classes: each word in turn moves to the class
that makes the corpus likeliest under a model which sees a word's class only.  A
text's probability is that of its classes, each given the two before it, times that
of each word within its class.

Frequent words are clustered one by one.  Rarer ones, unseen ones included, share a
class with the words of the same ending, so every word has a class whatever the size
of the vocabulary.  Word counts of all words are exact: a task holds those of the
most frequent words, and the rest meet their counts in a join.  Every count covers
all training texts.

Tokens are runs without ASCII white space, A-Z lower-cased, and one end after each
text.  Defined results: a null or empty text is the end alone; repeated rows are
learnt from and scored each on its own; with no training texts every token is
unseen; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.frames import stored, with_workers

#: The end of a text; no token holds a blank.
END = b" "
#: Different words that a task counts before it hands them on.
HELD = 300_000
#: Tokens whose neighbours a task counts at once.
TOKENS = 1 << 22
NONE = -1


@dataclass(frozen=True)
class Settings:
    """``words`` are held by every task with their counts, the first ``units`` of them clustered one by one.

    Rarer words share one of ``endings``; there are ``classes`` classes, and each word may move ``sweeps`` times.
    ``units`` and ``endings`` together are at most 65,536.
    """

    words: int = 300_000
    units: int = 8_000
    endings: int = 1_000
    classes: int = 64
    sweeps: int = 6


def tokens(text: str | None) -> list[bytes]:
    """The tokens of a text without its end."""
    return (text or "").encode().lower().split()


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each token occurs in the column ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            return pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values())})

        seen = Counter()
        for batch in batches:
            seen[END] += len(batch)
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > HELD:
                    yield rows()
                    seen.clear()
        if seen:
            yield rows()

    return (with_workers(texts).select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def frequent(counts: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
    """About the ``most`` most frequent words and their counts, in falling order; equal counts are all in or all out."""
    total = counts.count()
    if total > most:
        least = counts.agg(F.percentile_approx("n", 1 - most / total, 100_000)).first()[0]
        counts = counts.where(F.col("n") > least)
    rows = counts.toArrow()
    words, n = np.array([w.encode() for w in rows["word"].to_pylist()], dtype=object), rows["n"].to_numpy()
    order = np.lexsort((words, -n)) if len(n) else np.zeros(0, dtype=np.int64)
    return words[order].tolist(), n[order]


def ending(word: bytes, endings: int) -> int:
    """The number of a rare word's ending."""
    return crc32(word[-3:]) % endings


ENCODED = "row long, id string, held_out boolean, units binary, n_known long, log_counts double, rare array<string>"


def encode(docs: DataFrame, words: list[bytes], n: np.ndarray, s: Settings) -> DataFrame:
    """Each text's clustering units, the sum of its known words' log counts, and its other words."""
    unit_of = [k if k < s.units else s.units + ending(word, s.endings) for k, word in enumerate(words)]
    shared = docs.sparkSession.sparkContext.broadcast(
        (words, np.append(np.log10(n + 1.0), 0.0), np.array([*unit_of, 0], dtype="<u2")))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, logs, unit_of = shared.value
        number = {word: k for k, word in enumerate(words)}
        for batch in batches:
            units, known, sums, rare = [], [], [], []
            for text in batch["text"]:
                found = tokens(text)
                found.append(END)
                at = np.array([number.get(w, NONE) for w in found])
                missing = np.flatnonzero(at == NONE)
                rest = [found[k] for k in missing]
                known.append(len(at) - len(rest))
                sums.append(float(logs[at].sum()))
                rare.append([w.decode() for w in rest])
                unit = unit_of[at]
                unit[missing] = [s.units + ending(w, s.endings) for w in rest]
                units.append(unit.tobytes())
            yield batch[["row", "id", "held_out"]].assign(units=units, n_known=known, log_counts=sums, rare=rare)

    return with_workers(docs).select("row", "id", "held_out", "text").mapInPandas(rows, ENCODED)


def _joined(units: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All texts' units in one array, and where each text starts."""
    starts = np.cumsum([0, *(len(u) // 2 for u in units)])
    return np.frombuffer(b"".join(units), dtype="<u2").astype(np.int64), starts[:-1]


def neighbours(training: DataFrame, n_units: int) -> DataFrame:
    """``unit, after, n``: how often a unit is followed by another; texts stand in no order and share no pair."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            code, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"unit": code // n_units, "after": code % n_units, "n": n})

        held, size = [], 0
        for batch in batches:
            unit, starts = _joined(batch["units"])
            if not len(unit):
                continue
            pair = unit[:-1] * n_units + unit[1:]
            held.append(np.delete(pair, starts[1:] - 1))
            size += len(pair)
            if size >= TOKENS:
                yield rows()
                held, size = [], 0
        if size:
            yield rows()

    return (training.select("units").mapInPandas(count, "unit int, after int, n long")
            .groupBy("unit", "after").agg(F.sum("n").alias("n")))


def company(pairs: DataFrame) -> DataFrame:
    """One row for each unit: the units before and after it with their counts, at most as many as there are units."""
    sides = pairs.select("unit", F.lit(True).alias("is_after"), F.col("after").alias("other"), "n").unionByName(
        pairs.select(F.col("after").alias("unit"), F.lit(False).alias("is_after"), F.col("unit").alias("other"), "n"))
    beside = lambda is_side: F.collect_list(F.when(is_side, F.struct("other", "n")))
    return sides.groupBy("unit").agg(beside(F.col("is_after")).alias("a"), beside(~F.col("is_after")).alias("b")).select(
        "unit", F.col("a.other").alias("other_after"), F.col("a.n").alias("n_after"),
        F.col("b.other").alias("other_before"), F.col("b.n").alias("n_before"))


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def best_class(table: np.ndarray, own: int, after: np.ndarray, before: np.ndarray) -> int:
    """The class in which a word makes the corpus likeliest.

    ``table[a, b]`` counts how often class b follows class a, the word's own class
    ``own`` (or ``NONE``) included; ``after`` and ``before`` count the classes beside it.
    """
    if own != NONE:
        table = table.copy()
        table[own] -= after
        table[:, own] -= before
        np.maximum(table, 0, out=table)
    firsts, lasts = table.sum(axis=1), table.sum(axis=0)
    gain = (_x_log_x(table + after) - _x_log_x(table)).sum(axis=1)
    gain += (_x_log_x(table + before[:, None]) - _x_log_x(table)).sum(axis=0)
    gain -= _x_log_x(firsts + after.sum()) - _x_log_x(firsts) + _x_log_x(lasts + before.sum()) - _x_log_x(lasts)
    return int(gain.argmax())


def cluster(rows: DataFrame, n_units: int, n_classes: int, sweeps: int) -> np.ndarray:
    """The class of each unit by exchange clustering; ``rows`` come from :func:`company`.

    The most frequent units begin as one class each, and the others join them.  Then,
    in each step, every third unit moves to the class that suits it best, given all
    others; so what a unit does depends on no partitioning.
    """
    classes = np.full(n_units, NONE)
    classes[:n_classes] = np.arange(min(n_classes, n_units))
    context = rows.sparkSession.sparkContext

    def by_class(ids, n, classes):
        own = classes[np.asarray(ids, dtype=np.int64)]
        return np.bincount(own[own != NONE], np.asarray(n, dtype=float)[own != NONE], minlength=n_classes)

    def transitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, classes = np.zeros((n_classes, n_classes)), shared.value
        for batch in batches:
            for unit, ids, n in zip(batch["unit"], batch["other_after"], batch["n_after"]):
                if classes[unit] != NONE:
                    table[classes[unit]] += by_class(ids, n, classes)
        a, b = np.nonzero(table)
        yield pd.DataFrame({"a": a, "b": b, "n": table[a, b].astype(np.int64)})

    def moves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, classes = shared_table.value, shared.value
        for batch in batches:
            chosen = [best_class(table, classes[r.unit], by_class(r.other_after, r.n_after, classes),
                                 by_class(r.other_before, r.n_before, classes)) for r in batch.itertuples()]
            yield pd.DataFrame({"unit": batch["unit"], "to": np.array(chosen, dtype=np.int64)})

    for step in range(1 + 3 * sweeps):
        shared = context.broadcast(classes)
        table = np.zeros((n_classes, n_classes))
        for a, b, n in (rows.select("unit", "other_after", "n_after").mapInPandas(transitions, "a int, b int, n long")
                        .groupBy("a", "b").agg(F.sum("n")).collect()):
            table[a, b] = n
        shared_table = context.broadcast(table)
        turn = F.col("unit") >= n_classes if step == 0 else F.col("unit") % 3 == step % 3
        classes = classes.copy()
        for unit, to in rows.where(turn).mapInPandas(moves, "unit int, to int").collect():
            classes[unit] = to
    return np.maximum(classes, 0)


def class_triples(training: DataFrame, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class follows two others; class ``n_classes`` stands before a text."""
    side = n_classes + 1
    shared = training.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(side ** 3, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_codes(batch["units"], shared.value, side)[0], minlength=side ** 3)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"code": held, "n": total[held]})

    rows = training.select("units").mapInPandas(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(side ** 3)
    out[rows["code"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(side, side, side)


def _codes(units: pd.Series, classes: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class with the two before it, as one number, and where each text starts."""
    unit, starts = _joined(units)
    own = classes[unit]
    before = np.concatenate([[side - 1], own[:-1]])
    before[starts] = side - 1
    earlier = np.concatenate([[side - 1], before[:-1]])
    earlier[starts] = side - 1
    return (earlier * side + before) * side + own, starts


def transition_logs(triples: np.ndarray, strength: float = 4.0) -> np.ndarray:
    """log10 of a class's probability after two others, each estimate leaning on the one with less history."""
    side = len(triples)
    pairs = triples.sum(axis=0)
    single = pairs.sum(axis=0)[:-1]
    single = (single + 1) / (single.sum() + side - 1)
    pairs = pairs[:, :-1]
    after_one = (pairs + strength * single) / (pairs.sum(axis=1, keepdims=True) + strength)
    counts = triples[:, :, :-1]
    after_two = (counts + strength * after_one) / (counts.sum(axis=2, keepdims=True) + strength)
    return np.concatenate([np.log10(after_two), np.zeros((side, side, 1))], axis=2)


def class_sizes(counts: DataFrame, words: list[bytes], classes: np.ndarray, s: Settings) -> np.ndarray:
    """Tokens plus different words of each class, and one more for what is unseen."""
    shared = counts.sparkSession.sparkContext.broadcast(({w: k for k, w in enumerate(words[:s.units])}, classes))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (number, classes), total = shared.value, np.zeros(s.classes, dtype=np.int64)
        for batch in batches:
            unit = [number.get(w, NONE) for w in map(str.encode, batch["word"])]
            unit = [u if u != NONE else s.units + ending(w.encode(), s.endings) for u, w in zip(unit, batch["word"])]
            total += np.bincount(classes[np.array(unit)], batch["n"] + 1, minlength=s.classes).astype(np.int64)
        yield pd.DataFrame({"class": np.arange(s.classes), "n": total})

    out = np.ones(s.classes)
    for k, n in counts.mapInPandas(add, "class int, n long").groupBy("class").agg(F.sum("n")).collect():
        out[k] += n
    return out


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text: str = "text",
          settings: Settings = Settings()) -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every text.

    Learns from the rows where ``training`` is true and holds out the others.
    ``score`` is the log10 probability of the text under the class model,
    ``base_score`` that under the frequencies of single words; a word is known if
    a training text holds it.
    """
    s = settings
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").cast("string").alias("id"),
                        (~F.coalesce(training, F.lit(False))).alias("held_out"), F.col(f"`{text}`").alias("text"))
    counts = stored(count_tokens(texts.where(~F.col("held_out"))), "word-counts")
    n_all, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, n = frequent(counts, s.words)
    encoded = stored(encode(texts, words, n, s), "encoded")
    learnt = encoded.where(~F.col("held_out"))
    n_units = s.units + s.endings
    classes = cluster(stored(company(neighbours(learnt, n_units)), "company"), n_units, s.classes, s.sweeps)
    logs = transition_logs(class_triples(learnt, classes, s.classes))
    logs[:, :, :-1] -= np.log10(class_sizes(counts, words, classes, s))
    shared = docs.sparkSession.sparkContext.broadcast((classes, logs.ravel()))

    @F.pandas_udf("double")
    def class_score(units: pd.Series) -> pd.Series:
        classes, logs = shared.value
        code, starts = _codes(units, classes, s.classes + 1)
        return pd.Series(np.add.reduceat(logs[code], starts))

    scored = encoded.select("row", "id", "held_out", "n_known", "log_counts", class_score("units").alias("class_score"),
                            (F.octet_length("units") / 2).cast("long").alias("n_tokens"))
    rare = (encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_logs")))
    log_counts = F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias("id"), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(n_all + n_words + 1))).alias("base_score"),
        (log_counts + F.col("class_score")).alias("score"))
