"""Spelling variants: words that differ by one letter, grouped under their common form.

Each word is a point whose coordinates count its letters.  One inserted, deleted
or replaced letter moves a word by at most one letter lost and one gained, so its
near words lie in a small box around it.  K-d trees, one for each word length,
find the parts of the space that such a box touches; words there are compared
letter by letter.

Spark splits the work by a coarse tree: every word lives in one cell and visits the
cells that its box touches.  Within a cell a finer tree goes on where the coarse one
stopped.  Only counts and the best near word leave a cell, never all pairs.  The
coarse tree is built on a sample, of one word in some hundred, which decides how
evenly cells are filled and never what is found.

Defined results: null texts have no words; repeated rows count once each; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.frames import durable, stored, with_workers

#: What each Latin-1 byte becomes before a text is split: letters stay, A-Z lower-cased; all else is a blank.
LETTERS = bytes(b if b >= 0xC0 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: The coordinate of each letter, by its Latin-1 code: a-z, then U+00C0 to U+00FF.
AXIS = np.array([b - 97 if b < 128 else b - 0xC0 + 26 for b in range(256)], dtype=np.int16)
AXES = 26 + 64
#: Different words that a task counts before it hands them on.
HELD = 300_000
#: Words compared at once.
PAIRS = 1 << 18
#: Words that are looked up at once.
GUESTS = 5_000
NONE = -1


def runs(text: str | None) -> list[bytes]:
    """The runs of letters in a text, A-Z lower-cased, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n``: the words of all texts with at least that many letters and occurrences."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            return pd.DataFrame({"word": [w.decode("latin-1") for w in seen], "n": list(seen.values())})

        seen = Counter()
        for batch in batches:
            for doc in batch["text"]:
                seen.update([w for w in runs(doc) if len(w) >= least_letters])
                if len(seen) > HELD:
                    yield rows()
                    seen.clear()
        if seen:
            yield rows()

    return (with_workers(docs).select(F.col(f"`{text}`").alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


@dataclass
class Tree:
    """A k-d tree: a node with an ``axis`` sends points of at most ``cut`` to child ``low``, others to ``low + 1``.

    Nodes without an axis are leaves.
    """

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Points of the words of one length, given as rows of Latin-1 codes."""
    points = np.zeros((len(letters), AXES), dtype=np.uint8)
    for column in letters.T:
        points[np.arange(len(letters)), AXIS[column]] += 1
    return points


def letters_of(words) -> np.ndarray:
    """Words of one length as rows of Latin-1 codes."""
    joined = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    return joined.reshape(len(words), -1)


def build(points: np.ndarray, leaf: int) -> tuple[Tree, np.ndarray]:
    """A tree whose leaves hold at most ``leaf`` points, or equal ones, and each point's leaf."""
    axis, cut, low, home = [NONE], [0], [0], np.zeros(len(points), dtype=np.int64)
    open_nodes = [(0, np.arange(len(points)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        home[rows] = node
        if len(rows) <= leaf:
            continue
        own = points[rows]
        below = np.array([(own <= c).sum(axis=0) for c in range(3)])
        even = np.minimum(below, len(rows) - below)
        c, a = divmod(int(even.argmax()), AXES)
        if not even[c, a]:
            continue
        axis[node], cut[node], low[node] = a, c, len(axis)
        axis += [NONE, NONE]
        cut += [0, 0]
        low += [0, 0]
        is_low = own[:, a] <= c
        open_nodes += [(low[node], rows[is_low]), (low[node] + 1, rows[~is_low])]
    return Tree(np.array(axis), np.array(cut), np.array(low)), home


def reach(tree: Tree, points: np.ndarray, lost: np.ndarray, gained: np.ndarray, may_lose: np.ndarray):
    """The leaves where a point may lie after it has gained one letter and, if it ``may_lose``, lost one.

    ``lost`` and ``gained`` are axes already known to have changed, else ``NONE``.
    Returns ``(row, leaf, lost, gained)``.
    """
    row, node = np.arange(len(points)), np.zeros(len(points), dtype=np.int64)
    found = []
    while len(row):
        a = tree.axis[node]
        ends = a == NONE
        if ends.any():
            found.append((row[ends], node[ends], lost[ends], gained[ends]))
            row, node, lost, gained, a = (x[~ends] for x in (row, node, lost, gained, a))
        has, cut = points[row, a].astype(np.int64), tree.cut[node]
        now = has + (gained == a) - (lost == a)
        free = (gained != a) & (lost != a)
        less = free & (lost == NONE) & may_lose[row] & (now == cut + 1)
        more = free & (gained == NONE) & (now == cut)
        is_low, is_high = now <= cut, now > cut
        steps = [(is_low, 0, lost, gained), (is_high, 1, lost, gained), (less, 0, a, gained), (more, 1, lost, a)]
        row, node, lost, gained = (np.concatenate(x) for x in zip(*(
            (row[s], tree.low[node[s]] + side, new_lost[s], new_gained[s]) for s, side, new_lost, new_gained in steps)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 4


def differ_by_one(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced letter or, where ``long`` is longer, one more letter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= short.shape[1]


def near_pairs(homes: np.ndarray, guests: np.ndarray, lost: np.ndarray, gained: np.ndarray, leaf: int = 12):
    """``(guest, home)`` rows that differ by one letter; guests are as long as the homes or one letter shorter."""
    tree, home = build(letter_counts(homes), leaf)
    order = np.argsort(home, kind="stable")
    first = np.searchsorted(home[order], np.arange(len(tree.axis) + 1))
    may_lose = np.full(len(guests), homes.shape[1] == guests.shape[1])
    guest_points = letter_counts(guests)
    out = []
    for begin in range(0, len(guests), GUESTS):
        part = slice(begin, begin + GUESTS)
        row, node, _, _ = reach(tree, guest_points[part], lost[part], gained[part], may_lose[part])
        sizes = first[node + 1] - first[node]
        ends = np.cumsum(sizes)
        for at in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
            k = np.arange(at, min(at + PAIRS, ends[-1]))
            visit = np.searchsorted(ends, k, side="right")
            guest = begin + row[visit]
            member = order[first[node[visit]] + k - ends[visit] + sizes[visit]]
            near = differ_by_one(guests[guest], homes[member])
            out.append((guest[near], member[near]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, dtype=np.int64),) * 2


def best_near(words: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """For each word in pairs ``(a, b)``: how many near words it has there, and the most frequent of them."""
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    place = np.empty(len(words), dtype=np.int64)
    place[np.argsort(words)] = np.arange(len(words))
    order = np.lexsort((place[other], -n[other], one))
    one, other = one[order], other[order]
    word, first, count = np.unique(one, return_index=True, return_counts=True)
    return pd.DataFrame({"word": words[word], "n_near": count, "best_n": n[other[first]], "best": words[other[first]]})


def _cells(words: DataFrame, per_cell: int) -> dict[int, Tree]:
    """A coarse tree for each word length."""
    total = words.count()
    share = max(20 / per_cell, min(1.0, 100_000 / max(total, 1)))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < share * 1_000_000).select("word").toPandas()["word"]
    return {int(length): build(letter_counts(letters_of(group.tolist())), max(1, int(per_cell * share)))[0]
            for length, group in sample.groupby(sample.str.len())}


VISITS = "length int, cell int, word string, n long, guest boolean, lost int, gained int"


def near_words(words: DataFrame, per_cell: int = 30_000) -> DataFrame:
    """``word, n_near, best_n, best`` of every word that has near ones; ``words`` holds different words and their ``n``.

    A cell holds about ``per_cell`` words, and more only where more have the very same letters.
    """
    trees = words.sparkSession.sparkContext.broadcast(_cells(words, per_cell))
    alone = Tree(np.array([NONE]), np.array([0]), np.array([0]))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                points = letter_counts(letters_of(group["word"].tolist()))
                none = np.full(len(group), NONE)
                for longer in (0, 1):
                    tree = trees.value.get(length + longer, alone)
                    row, cell, lost, gained = reach(tree, points, none, none, np.full(len(group), not longer))
                    home = (lost == NONE) & (gained == NONE) & (not longer)
                    if not longer:
                        own = np.empty(len(group), dtype=np.int64)
                        own[row[home]] = cell[home]
                        # Of two words as long, the one in the earlier cell visits the other.
                        row, cell, lost, gained, home = (x[cell >= own[row]] for x in (row, cell, lost, gained, home))
                    yield group.iloc[row].assign(length=length + longer, cell=cell, guest=~home, lost=lost, gained=gained)[
                        ["length", "cell", "word", "n", "guest", "lost", "gained"]]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        size, names, n = rows["word"].str.len().to_numpy(), rows["word"].to_numpy(), rows["n"].to_numpy()
        lost, gained = rows["lost"].to_numpy(dtype=np.int64), rows["gained"].to_numpy(dtype=np.int64)
        homes = np.flatnonzero(~rows["guest"].to_numpy(dtype=bool))
        pairs = [(np.zeros(0, dtype=np.int64),) * 2]
        for length in np.unique(size) if len(homes) else ():
            guests = np.flatnonzero(size == length)
            a, b = near_pairs(letters_of(names[homes]), letters_of(names[guests]), lost[guests], gained[guests])
            a, b = guests[a], homes[b]
            once = rows["guest"].to_numpy(dtype=bool)[a] | (a < b)
            pairs.append((a[once], b[once]))
        return best_near(names, n, *map(np.concatenate, zip(*pairs)))

    found = (with_workers(words).select("word", "n").mapInPandas(visit, VISITS).groupBy("length", "cell")
             .applyInPandas(compare, "word string, n_near long, best_n long, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.word").alias("best")))


def follow(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links ``word, form`` lead in the end; they must not go in circles.

    Every round doubles the steps that a link spans.
    """
    roots = durable(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = durable(roots.join(further, "root", "left"))
        if longer.where(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2,
                   times: int = 10) -> DataFrame:
    """The words of all texts with the form that each is a variant of.

    Returns ``word, form, root, n, n_near, form_n``.  A word's form is its most
    frequent near word (of equals, the first in code-point order) if that is at least
    ``times`` as frequent, else null; ``root`` is where forms lead in the end, or the
    word itself.
    """
    words = stored(count_words(docs, text, least_letters, least_count), "words")
    named = F.col("best_n") >= times * F.col("n")
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(named, F.col("best")).alias("form"),
        F.when(named, F.col("best_n")).alias("form_n")), "forms")
    roots = follow(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
