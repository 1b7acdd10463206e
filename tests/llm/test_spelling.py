"""Near words and forms against comparing every pair of words."""

import random
import re
from collections import Counter

import pytest

from tidecast.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_all_pairs(texts, letters, times):
    runs = (r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = Counter("".join(c.lower() if c.isascii() else c for c in r) for r in runs)
    n = {w: c for w, c in n.items() if len(w) >= letters and c >= 2}
    out = {}
    for w in n:
        others = [v for v in n if near(w, v)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form = best if best and n[best] >= times * n[w] else None
        out[w] = (form, n[w], len(others), n.get(form))
    root = lambda w: root(out[w][0]) if out[w][0] else w
    return {w: (form, root(w), *rest) for w, (form, *rest) in out.items()}


@pytest.mark.parametrize("per_cell", [30_000, 40])
def test_forms_of_words(docs, monkeypatch, per_cell):
    monkeypatch.setattr(spelling, "HELD", 50)
    monkeypatch.setattr(spelling.near_words, "__defaults__", (per_cell,))
    rng = random.Random(4)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(3, 7))) for _ in range(300)}
    text = [w for w in sorted(words) for _ in range(rng.choice([1, 2, 3, 40, 900]))]
    rng.shuffle(text)
    texts = [" ".join(text[k::50]).upper().replace("É", rng.choice("éÉ")) for k in range(50)]
    texts += [None, "", "x", "ab×cd÷ Aa_bb Straße ŁódźŁódź " * 3, "日本 abcabc日abcabc"]
    found = spelling.group_variants(docs(enumerate(texts)).repartition(3), least_letters=4, times=3).collect()
    want = by_all_pairs(texts, 4, 3)
    assert {r["word"]: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert any(form and root != form for form, root, *_ in want.values())


def test_empty_tables(docs):
    assert spelling.group_variants(docs([(1, "a")]).limit(0)).count() == 0
    assert spelling.group_variants(docs([(1, None), (2, "short words")])).count() == 0
