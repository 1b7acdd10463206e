"""Base scores against their definition, classes against planted ones, and probabilities that add up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm import class_model
from tidecast.llm.class_model import Settings

SMALL = Settings(words=25, units=20, endings=8, classes=4, sweeps=4)


def tokens(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    return [*filter(None, low.split(" ")), "<end>"]


def grammar(rng, n):
    """Texts in which nouns and verbs of one of two languages take turns."""
    out = []
    for _ in range(n):
        language = rng.choice("xy")
        out.append(" ".join(f"{language}{'nv'[k % 2]}{int(rng.expovariate(0.3))}" for k in range(rng.randint(3, 30))))
    return out


def test_scores(docs):
    rng = random.Random(8)
    texts = {k: t for k, t in enumerate(grammar(rng, 300))}
    texts |= {1000: None, 1001: "", 1002: "XN1\x0bxv1 É é", 1003: "unseen words " * 3, 1004: "xn1 " * 20_000}
    learnt = lambda i: i % 7 != 2
    counts = Counter(t for i, text in texts.items() if learnt(i) for t in tokens(text))
    n, v = counts.total(), len(counts)
    found = class_model.score(docs(texts.items()).repartition(3), F.col("doc_id") % 7 != 2, settings=SMALL).collect()
    assert len(found) == len(texts)
    for r in found:
        own = tokens(texts[r["id"]])
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (not learnt(r["id"]), len(own), n)
        assert r["n_known"] == sum(counts[t] > 0 for t in own)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel=1e-9)
        assert r["score"] < 0
    new = [r for r in found if r["held_out"] and r["id"] < 1000]
    assert sum(r["score"] for r in new) > 0.9 * sum(r["base_score"] for r in new)


def test_clustering_finds_planted_classes(spark):
    rng = random.Random(1)
    kind = {u: u % 4 for u in range(40)}
    pairs = Counter()
    for _ in range(30_000):
        u = rng.randrange(40)
        pairs[u, rng.choice([w for w in kind if kind[w] == (kind[u] + 1) % 4])] += 1
    table = spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "unit int, after int, n long")
    found = class_model.cluster(class_model.company(table), 40, 4, 3)
    assert len({(kind[u], int(found[u])) for u in kind}) == 4


def test_transitions_are_probabilities():
    triples = np.random.default_rng(0).integers(0, 5, (5, 5, 5)).astype(float)
    triples[:, :, -1] = 0
    logs = class_model.transition_logs(triples)
    assert np.allclose((10 ** logs[:, :, :-1]).sum(axis=2), 1)


def test_empty_tables(docs):
    rows = docs([(2**53 + 1, "a b"), (None, "a")])
    assert class_model.score(rows.limit(0), F.lit(True), settings=SMALL).count() == 0
    found = class_model.score(rows, F.lit(False), settings=SMALL).collect()
    assert {(r["id"], r["n_tokens"], r["n_known"]) for r in found} == {(2**53 + 1, 3, 0), (None, 2, 0)}
