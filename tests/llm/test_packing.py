"""Packed pieces put together again, and the number of sequences against its bound."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidecast.llm import packing


@pytest.fixture
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_round_trip(docs, folder):
    texts = {1: None, 2: "", 3: "it's 12³ <|endoftext|> 漢字\n\n  x", 4: "long words " * 3000, 5: "a" * 5000,
             **{k: "some text " * (k % 90) for k in range(10, 200)}}
    rows = docs([*texts.items(), (3, texts[3])])
    packed = packing.place(packing.tokenize(rows, f"{folder}/byte_bpe_50k.tiktoken", 256), 256).collect()
    slow = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = {i: [*slow.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in texts.items()}
    for i, ids in expected.items():
        pieces = sorted((r["start"], r["piece"], r["tokens"], r["length"]) for r in packed if r["doc_id"] == i)
        if i == 3:
            assert len(pieces) == 2 and pieces[0] == pieces[1]
            pieces = pieces[:1]
        assert np.concatenate([np.frombuffer(p[2], "<u4") for p in pieces]).tolist() == ids
        assert [p[1] for p in pieces] == list(range(len(pieces))) and all(p[3] == 256 for p in pieces[1:])
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_plan_is_close_to_the_bound():
    lengths = np.random.default_rng(1).lognormal(5.5, 1, 200_000).astype(int) % 1024
    need = np.bincount(lengths[lengths > 0], minlength=1025)
    plan = packing.plan_sequences(need)
    assert (sum(c * n for c, n in plan) == need).all()
    assert all((c * np.arange(1025)).sum() <= 1024 for c, _ in plan)
    bound = (need * np.arange(1025)).sum() / 1024
    assert sum(n for _, n in plan) <= 1.001 * bound + 1


@pytest.mark.parametrize("spikes, least", [
    ({510: 600, 257: 1200}, 600),  # 510 + 257 + 257 = 1024
    ({500: 900, 300: 900, 224: 900}, 900),  # 500 + 300 + 224 = 1024
    ({600: 500, 513: 300}, 800),  # no two of these fit together
])
def test_lengths_that_many_pieces_share(spikes, least):
    need = np.zeros(1025, dtype=np.int64)
    need[list(spikes)] = list(spikes.values())
    plan = packing.plan_sequences(need)
    assert (sum(c * n for c, n in plan) == need).all()
    assert all((c * np.arange(1025)).sum() <= 1024 for c, _ in plan)
    assert sum(n for _, n in plan) <= least + 1


def test_empty_table(docs, folder):
    assert packing.place(packing.tokenize(docs([(1, "a")]).limit(0), f"{folder}/byte_bpe_50k.tiktoken")).count() == 0
