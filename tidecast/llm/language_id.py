"""Language identification by words first, then by ever shorter character n-grams.

A word that the model knows is scored by how often each language uses it.  An
unseen word falls back to its longest n-grams that the model knows; n-grams
hold the word's ends, so prefixes and endings count as such.

The model is fitted on a bounded sample of labelled texts and is of bounded
size, so every task can hold it: the more languages, the fewer of the less frequent
terms of each.  Texts are scored whole.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
equal languages go to the first in alphabetical order; with no labelled text
every prediction is ``und``; repeated rows are scored each on its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.frames import durable, with_workers

UNKNOWN = "und"
LONGEST = 5
WORDS = re.compile(r"[^\W\d_]+")
#: Words whose scores a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Log frequencies that a model keeps in full rows, one number for each language; a larger one leaves out the zero counts.
FULL = 20_000_000
#: Counts that a model is made of, over all languages.
COUNTS = 6_000_000


@dataclass
class LanguageModel:
    """Log frequencies by language of words, and of n-grams by their length."""

    languages: list[str]
    words: "dict[str, np.ndarray] | Sparse"
    grams: "list[dict[str, np.ndarray] | Sparse]"


class _Scores(dict):
    """Row numbers, by word, in a growing table of log frequencies."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows = np.zeros((1024, len(model.languages)), dtype=np.float32)

    def __reduce__(self):
        return _Scores, (self.model,)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[row] = self.score(word)
        self[word] = row
        return row

    def score(self, word: str):
        known = self.model.words.get(word)
        if known is not None:
            return known
        edged = f"<{word}>"
        for n in range(min(LONGEST, len(edged)), 0, -1):
            grams = self.model.grams[n - 1]
            found = [g for i in range(len(edged) - n + 1) if (g := grams.get(edged[i:i + n])) is not None]
            if found:
                return sum(found) / len(found)
        return 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        text = text or ""
        if not self.model.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(self) > REMEMBERED:
            self.clear()
        rows = [self[word] for word in WORDS.findall(text.lower())]
        logs = self.rows[rows].sum(axis=0, dtype=np.float64)
        share = np.exp(logs - logs.max())
        best = int(logs.argmax())
        return self.model.languages[best], float(share[best] / share.sum())


class Sparse:
    """Log frequencies of terms in many languages, of which each term occurs in few."""

    def __init__(self, terms: list[str], starts: np.ndarray, codes: np.ndarray, logs: np.ndarray, none: np.ndarray):
        self.place = {term: k for k, term in enumerate(terms)}
        self.starts, self.codes, self.logs, self.none = starts, codes, logs, none

    def get(self, term: str) -> np.ndarray | None:
        k = self.place.get(term)
        if k is None:
            return None
        row, part = self.none.copy(), slice(self.starts[k], self.starts[k + 1])
        row[self.codes[part]] += self.logs[part]
        return row


def _log_table(counts: pd.DataFrame, languages: list[str], full: int = FULL) -> dict[str, np.ndarray] | Sparse:
    """Log frequencies, one more than counted, of each term in each language."""
    codes = {language: k for k, language in enumerate(languages)}
    terms, inverse = np.unique(counts["term"].to_numpy(dtype=object).astype(str), return_inverse=True)
    code, n = counts["language"].map(codes).to_numpy(dtype=int), counts["n"].to_numpy(dtype=float)
    none = -np.log(len(terms) + np.bincount(code, n, minlength=len(languages)))
    order = np.argsort(inverse, kind="stable")
    table = Sparse(terms.tolist(), np.searchsorted(inverse[order], np.arange(len(terms) + 1)), code[order],
                   np.log1p(n[order]).astype(np.float32), none.astype(np.float32))
    return {term: table.get(term) for term in table.place} if len(terms) * len(languages) <= full else table


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", max_documents: int = 5000,
        max_terms: int = 20_000) -> LanguageModel:
    """A model of the languages in ``labelled``; rows without a text or language are left out.

    Learns from about ``max_documents`` texts of each language, chosen by hash, and
    keeps each language's most frequent words and n-grams of each length:
    ``max_terms``, or fewer where that would be more than ``COUNTS`` in all.
    """
    rows = labelled.select(F.col(f"`{language}`").alias("language"), F.col(f"`{text}`").alias("text")).dropna()
    sizes = rows.groupBy("language").count().collect()
    languages = sorted(r["language"] for r in sizes)
    if not languages:
        return LanguageModel([], {}, [{} for _ in range(LONGEST)])
    max_terms = min(max_terms, max(1, COUNTS // (len(languages) * (LONGEST + 1))))
    shares = rows.sparkSession.createDataFrame(
        [(r["language"], min(1.0, max_documents / r["count"])) for r in sizes], "language string, share double")
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    words = durable(
        rows.join(F.broadcast(shares), "language").where(chosen)
        .select("language", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
        .groupBy("language", "word").agg(F.count("*").alias("n")))
    edged = F.concat(F.lit("<"), "word", F.lit(">"))
    gram = lambda n: F.transform(F.sequence(F.lit(1), F.length("word") + 3 - n), lambda i: F.struct(
        F.lit(n).alias("size"), F.substring(edged, i, F.lit(n)).alias("term")))
    sizes_of = F.flatten(F.array(*[F.when(F.length("word") + 2 >= n, gram(n)).otherwise(F.array().cast(
        "array<struct<size:int,term:string>>")) for n in range(1, LONGEST + 1)]))
    grams = (words.select("language", "n", F.explode(sizes_of).alias("g"))
             .groupBy("language", F.col("g.size").alias("size"), F.col("g.term").alias("term"))
             .agg(F.sum("n").alias("n")))
    terms = words.select("language", F.lit(0).alias("size"), F.col("word").alias("term"), "n").unionByName(grams)
    rank = F.row_number().over(Window.partitionBy("language", "size").orderBy(F.desc("n"), "term"))
    kept = terms.withColumn("rank", rank).where(F.col("rank") <= max_terms).drop("rank").toPandas()
    tables = [_log_table(kept[kept["size"] == n], languages) for n in range(LONGEST + 1)]
    return LanguageModel(languages, tables[0], tables[1:])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with the struct column ``name``: the predicted ``lang`` and its ``score`` from 0 to 1.

    An existing column of that name is replaced.
    """
    # A worker forgets these scores together with the model, once no running job uses it.
    shared = docs.sparkSession.sparkContext.broadcast(_Scores(model))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        scores = shared.value
        return pd.DataFrame([scores.predict(t) for t in texts], columns=["lang", "score"])

    return with_workers(docs).withColumn(name, predict(F.col(f"`{text}`")))
