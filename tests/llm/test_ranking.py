"""Shared sums against plain ones, and rankings against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from tidecast.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_all = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 100 - 50 + (50 * c.total() * n_docs) // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, i))
        out |= {(item, r + 1): (i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])}
    return out


def test_shared_sums_equal_plain_sums():
    rng = random.Random(5)
    common = [set(rng.sample(range(60), 8)) for _ in range(4)]
    queries = [{rng.randrange(60)} | rng.choice(common) | set(rng.sample(range(60), 3)) for _ in range(40)] + [{7}]
    sums = ranking.share_sums(queries, 60)
    values = np.random.default_rng(1).integers(0, 10**12, (60, 9))
    assert (sums.scores(values) == [values[sorted(q)].sum(axis=0) for q in queries]).all()
    assert sum(map(len, sums.levels)) + len(sums.nodes) < sum(map(len, queries))


def test_rankings(docs, spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 16)
    rng = random.Random(2)
    word = lambda: f"{rng.choice('ABab')}{rng.randint(0, 12)}"
    texts = [(i, rng.choice([" ", "-", "\n"]).join(word() for _ in range(rng.randint(0, 60)))) for i in range(200)]
    texts += [(500 + i, "same a1 text") for i in range(20)] + [(900, None), (901, "Ünï_x é"), (902, "a1 " * 30_000)]
    items = [(f"q{k}", " ".join(word() for _ in range(6))) for k in range(15)]
    items += [("none", None), ("marks", "?!"), ("other", "ünï Ünï X"), ("absent", "nowhere")]
    table = spark.createDataFrame(items, "item_id string, text string")
    want = plain_ranking(texts, items, 10)
    for together in (2000, 5):
        found = ranking.rank(docs(texts).repartition(3), table, k=10, together=together).collect()
        assert {(r["item"], r["rank"]): (r["id"], r["score"]) for r in found} == want
        assert len(found) == len(want)


def test_odd_rows(docs, spark):
    items = spark.createDataFrame([(1, "cat"), (1, "dog"), (None, "cat")], "item_id long, text string")
    rows = docs([(None, "cat"), (2**53 + 1, "cat"), (2**53 + 1, "cat"), (3, "dog dog"), (4, "x"), (5, "y")])
    found = {(r["item"], r["rank"]): r["id"] for r in ranking.rank(rows, items).collect()}
    assert found == {(1, 1): 3, (1, 2): 2**53 + 1, (1, 3): 2**53 + 1, (1, 4): None,
                     (None, 1): 2**53 + 1, (None, 2): 2**53 + 1, (None, 3): None}
    assert ranking.rank(rows.limit(0), items).count() == 0
    assert ranking.rank(rows, items.limit(0)).count() == 0
