"""Many languages, elements left open, and ids beside nulls."""

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest

from tidecast.llm import chat, html_text, language_id, packing

LARGE = 2**60 + 1


def test_every_language_is_learnt(spark):
    word = lambda k, j: "".join(random.Random(6 * k + j).choices("abcdefghijklmnopqrstuvwxyz", k=6))
    rows = [(k * 10 + j, " ".join(word(k, (j + i) % 6) for i in range(8)), f"language{k}") for k in range(300) for j in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(table, language_id.fit(table)).select("lang", "language.lang").toPandas()
    assert found.iloc[:, 0].nunique() == 300 and (found.iloc[:, 0] == found.iloc[:, 1]).mean() > 0.97


def test_sparse_and_full_tables_agree():
    counts = pd.DataFrame({"term": ["a", "b", "a", "c"], "language": ["x", "x", "y", "z"], "n": [3, 1, 2, 9]})
    full, sparse = (language_id._log_table(counts, ["x", "y", "z"], size) for size in (100, 0))
    assert isinstance(sparse, language_id.Sparse) and sparse.get("d") is None
    assert all(np.allclose(full[t], sparse.get(t)) for t in "abc")
    assert np.isclose(np.exp([full[t] for t in "abc"]).sum(axis=0), 1).all()


@pytest.mark.parametrize("tag", ["svg", "object", "select", "audio", "noscript", "canvas"])
def test_text_after_an_element_left_open(tag):
    nodes = html_text.parse(f"<header>Menu<{tag}><g>icon</header><article><p>The long story.</p></article>")
    text = " ".join(p for n in nodes for p in n.parts if isinstance(p, str))
    assert "The long story." in text and "icon" not in text


def test_silent_elements_hold_others():
    nodes = html_text.parse("<div><svg><g><svg></svg><title>x</title></g>y</svg>seen</div>")
    assert [p for n in nodes for p in n.parts if isinstance(p, str)] == ["seen"]


def test_large_ids_beside_null(docs, spark):
    rows = docs([(LARGE, "a"), (None, "b")]).coalesce(1)
    pieces = packing.tokenize(rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert {r["doc_id"] for r in pieces.collect()} == {LARGE, None}
    turns = spark.createDataFrame(  # made-up turns
        [(c, t, role, f"{role} {t}") for c in (LARGE, None) for t, role in enumerate(["user", "assistant"])],
        "conv_id long, turn int, role string, text string").coalesce(1)
    want = hashlib.sha256(b"user\nuser 0\nassistant\nassistant 1\n").hexdigest()
    assert {(r["conv_id"], r["n_turns"], r["turns_sha256"]) for r in chat.digests(turns).collect()} == {
        (LARGE, 2, want), (None, 2, want)}
    assert chat.digests(turns.limit(0)).count() == 0
