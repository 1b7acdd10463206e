"""Fingerprints against their definition, and groups against all pairs."""

import random

import pytest
import xxhash

from tidecast.llm import simhash
from tidecast.llm.components import connected_components


def defined(text, k=3):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in low.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(prints, most=2):
    ids = sorted(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= most and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicates(docs):
    rng = random.Random(3)
    base = [f"word{rng.randint(0, 500)}" for _ in range(400)]
    texts = {1: None, 2: "", 3: "One", 4: "ONE", 5: "two words", 6: "É é\ta b", 7: "a " * 5000}
    for k in range(10, 60):
        near = list(base)
        for _ in range(k % 4):
            near[rng.randrange(400)] = "changed"
        texts[k] = " ".join(near)
    found = {r["id"]: r for r in simhash.near_duplicates(docs(texts.items())).collect()}
    prints = {i: defined(t) for i, t in texts.items()}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == groups_by_all_pairs(prints)
    assert found[2]["component_id"] == 1 and found[4]["component_id"] == 3


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(f"w{k % 97}" for k in range(1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "CHUNK", 64)
    assert simhash.fingerprint(text) == whole


def test_empty_table_and_odd_distance(docs):
    assert simhash.near_duplicates(docs([(1, "a")]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.links(docs([(1, "a")]), 3)


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(1, k) for k in range(2, 40)]
    found = connected_components(spark.createDataFrame([*chain, *star, (7, 7), (1, 2)], "a long, b long")).collect()
    roots = {}
    for r in found:
        roots.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(sorted, roots.values())) == [list(range(1, 40)), list(range(100, 161))]
