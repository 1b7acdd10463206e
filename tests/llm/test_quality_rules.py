"""The ledger against a plain count in Python, and policies and ablations on it."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidecast.llm import quality_rules as q


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {k for i, w in enumerate(windows) if w in often for k in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in q.SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(covered))


def made_up_texts():
    rng = random.Random(5)
    yield from [None, "", " \t\n\x0b\f\r ", "one", "a a a a", "a b a b a b", "#*$%&|<>", "x\n\nx\n x\nx", "é\u00a0è 漢字 👍🏽\x1f"]
    for n in (3, 40, 300, 20_000):
        yield " ".join(rng.choice("abcdef") + rng.choice([" ", "\n", "\t"]) for _ in range(n))
    yield "same line of text\n" * 200


def test_measures_equal_a_plain_count(docs):
    texts = list(made_up_texts())
    found = q.ledger(docs(enumerate(texts))).select("doc_id", "ledger.*").collect()
    assert len(found) == len(texts)
    for r in found:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == measured(texts[r.doc_id]), texts[r.doc_id]


def test_policies_and_ablation(docs):
    prose = " ".join(f"Word{k} goes" for k in range(60))
    found = q.ledger(docs([(1, prose), (2, prose.upper()), (3, "too short"), (4, prose.replace("goes", "#")), (4, None)]))
    kept = {r[0] for r in found.where(q.passes("prose-2")).select("doc_id").collect()}
    assert kept == {1}
    assert {r[0] for r in found.where(q.passes("base")).select("doc_id").collect()} == {1, 2, 4}
    table = {r["rule"]: (r["n_failed"], r["n_only_this_rule"]) for r in q.ablation(found, "prose-2").collect()}
    assert table["shouting"] == (1, 1) and table["symbols"] == (1, 1) and table["few_words"][0] == 2


def test_empty_table(docs):
    assert q.ledger(docs([(1, "a")]).limit(0)).where(F.col("ledger.failed") > 0).count() == 0
