"""Toxicity scores from a learned lexicon, its misspellings and their surroundings.

Labelled texts show which words stand in toxic texts and hardly elsewhere.
These terms form a trie.  A word that is no term itself is run through the trie
together with a Levenshtein automaton, which finds terms one edit away, unless
it is an ordinary word of clean texts.

A term in quotation marks, or after a word of reporting, counts as quoted
rather than said.  Terms said close together weigh more than scattered ones.  A
small logistic regression turns these sums into a score.

The lexicon and the regression are fitted on a bounded sample; every text is
scored whole.

Defined results: a null or empty text has no terms and scores low; without
toxic examples every score is 0; repeated rows are scored each on its own.
"""

from __future__ import annotations

import math
import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.frames import durable, with_workers

WORDS = re.compile(r"[^\W_]+")
QUOTES = "\"'“”„«»‘’‹›"
#: Words of reporting, in four languages, after which a term is somebody else's.
REPORTING = frozenset("said says called calls wrote quoted quote word term dit appelle mot sagte nannte wort dijo "
                      "llama palabra".split())
#: Words on either side of a term that count as its surroundings.
WINDOW = 10
#: The shortest word that may be a misspelling: short words are one edit from too many others.
SHORTEST = 5
REMEMBERED = 1_000_000


@dataclass
class ToxicityModel:
    terms: frozenset[str]
    ordinary: frozenset[str]
    #: Of the four features, then the constant.
    weights: np.ndarray
    trie: dict = field(default_factory=dict)
    starts: frozenset[str] = frozenset()
    ends: frozenset[str] = frozenset()

    def __post_init__(self):
        for term in self.terms:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        self.starts = frozenset(t[:k] for t in self.terms for k in range(1, len(t) + 1))
        self.ends = frozenset(t[k:] for t in self.terms for k in range(len(t)))


def one_edit_away(trie: dict, word: str) -> bool:
    """Whether a term of ``trie`` is at most one inserted, lost or changed letter from ``word``.

    A state is a trie node, the letters of ``word`` read, and the edits so far.
    """
    states = [(trie, 0, 0)]
    while states:
        node, read, edits = states.pop()
        if read == len(word):
            if "" in node or not edits and any("" in child for letter, child in node.items() if letter):
                return True
            continue
        if word[read] in node:
            states.append((node[word[read]], read + 1, edits))
        if not edits:
            states.append((node, read + 1, 1))
            for letter, child in node.items():
                if letter:
                    states += [(child, read, 1), (child, read + 1, 1)]
    return False


class _Terms(dict):
    """Whether a word is a term or its misspelling, remembered."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> bool:
        m, half = self.model, len(word) // 2
        # With one edit at most, the first or the second half of the word is as in the term.
        found = word in m.terms or (
            len(word) >= SHORTEST and word not in m.ordinary and (word[:half] in m.starts or word[half:] in m.ends)
            and one_edit_away(m.trie, word))
        self[word] = found
        return found

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """Logs of the terms said, of those quoted, of the most said in one window, and of said per 100 words."""
        text = (text or "").lower()
        if len(self) > REMEMBERED:
            self.clear()
        hits = [k for k, word in enumerate(WORDS.findall(text)) if self[word]]
        if not hits:
            return 0.0, 0.0, 0.0, 0.0
        found = list(WORDS.finditer(text))
        said = []
        for k in hits:
            start, end = found[k].span()
            marked = text[start - 1:start] in QUOTES and start > 0 and text[end:end + 1] in QUOTES and end < len(text)
            if not marked and not any(m[0] in REPORTING for m in found[max(0, k - 2):k]):
                said.append(k)
        at = np.array(said)
        densest = int((np.searchsorted(at, at + WINDOW, side="right") - np.arange(len(at))).max()) if said else 0
        return (math.log1p(len(said)), math.log1p(len(hits) - len(said)), math.log1p(densest),
                math.log1p(100 * len(said) / len(found)))


_remembered: dict[str, _Terms] = {}


def _terms(key: str, shared) -> _Terms:
    if key not in _remembered:
        _remembered.clear()
        _remembered[key] = _Terms(shared.value)
    return _remembered[key]


def _features(docs: DataFrame, model: ToxicityModel, text: str):
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        terms = _terms(key, shared)
        return pd.Series([terms.features(t) for t in texts], dtype=object)

    return features(F.col(f"`{text}`"))


def _regression(x: np.ndarray, y: np.ndarray, rounds: int = 3000, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression in which both labels weigh the same; the constant comes last."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        w -= x.T @ (share * (1 / (1 + np.exp(-x @ w)) - y)) + penalty * np.append(w[:-1], 0)
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
        max_documents: int = 20_000, max_terms: int = 5_000, max_ordinary: int = 200_000) -> ToxicityModel:
    """A model of the documents whose label is 1, against those whose label is 0.

    Learns from about ``max_documents`` documents of each label, chosen by a
    hash of their ids, so that only those texts are gathered.
    """
    rows = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label}`").cast("int").alias("toxic"))
            .where("id IS NOT NULL AND toxic IN (0, 1)"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, max_documents / sizes.get(1, 1)).otherwise(max_documents / sizes.get(0, 1))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = durable(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").alias("text")).dropna()
                     .join(F.broadcast(chosen), "id").select("text", "toxic").distinct())

    # A word counts once for each pair of neighbours: copies of one text don't make its words terms.
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    uses = durable(
        sample.select("toxic", words.alias("w"))
        .select("toxic", F.explode(F.transform("w", lambda x, i: F.struct(
            x.alias("word"), F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("near")))).alias("use"))
        .select("toxic", "use.word", "use.near").distinct()
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    total = uses.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not total[0] or not total[1]:
        return ToxicityModel(frozenset(), frozenset(), np.zeros(5))
    # So many uses in toxic texts alone that not one of all words would have them by chance.
    least = (math.log(total[2]) + 3) / -math.log(total[0] / (total[0] + total[1]))
    terms = uses.where((F.col("toxic") >= max(3.0, least)) & (F.col("toxic") >= 20 * F.col("clean")) & (F.length("word") > 2))
    ordinary = uses.where("clean >= 2 AND clean >= toxic").orderBy(F.desc("clean"), "word").limit(max_ordinary)
    model = ToxicityModel(
        frozenset(r["word"] for r in terms.orderBy(F.desc("toxic"), "word").limit(max_terms).collect()),
        frozenset(ordinary.toPandas()["word"]), np.zeros(5))
    learned = with_workers(sample).select("toxic", _features(sample, model, "text").alias("x")).toPandas()
    model.weights = _regression(np.array(learned["x"].tolist()), learned["toxic"].to_numpy(dtype=float))
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``name``: from 0 to 1, the higher the likelier toxic."""
    if not model.terms:
        return docs.withColumn(name, F.lit(0.0))
    *weights, constant = model.weights.tolist()
    products = F.zip_with(_features(docs, model, text), F.array(*map(F.lit, weights)), lambda x, w: x * w)
    total = F.aggregate(products, F.lit(constant), lambda a, b: a + b)
    return with_workers(docs).withColumn(name, 1 / (1 + F.exp(-total)))
