"""The main text of web pages, by boosted trees over the nodes of the DOM.

Each element is described by how its text is built (length, share of links,
density of tags, punctuation), by the words in its tag and attributes, by its
depth and by its siblings.  Boosted trees turn this into the odds that the
element is main text.  An element kept or dropped as a whole settles
everything below it: from the leaves upwards, each element takes the best of
keeping all, dropping all, and leaving the choice to its children, so no
paragraph is kept inside a dropped menu.

The trees are trained on pages that this module builds from a list of layouts,
where the right answer is known.

Defined results: a null or empty page has the text ""; unclosed and stray tags
are read as browsers do in the common cases; repeated rows are read each on its
own; an existing column with the result's name is replaced.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from functools import lru_cache
from html.parser import HTMLParser
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.frames import with_workers
from tidecast.operators import boosting

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text to read.
SILENT = frozenset("script style template noscript svg math iframe object canvas audio video select textarea title".split())
#: Elements that stand inside a line and don't part words.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 blockquote pre td".split())
LISTS = frozenset("li ul ol a".split())
#: Elements that an equal or similar start tag ends, and where the search for them stops.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "button": {"button"}}
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"},
          "button": {"td", "th", "table"}}
#: Words in tags, classes, ids and roles, by what they tell of an element.
HINTS = {
    "main": "article main content post entry story body text page primary blog news single hentry prose".split(),
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs pagination pager toc tabs links skip".split(),
    "frame": "header masthead footer foot copyright legal colophon topbar bottom branding logo banner".split(),
    "side": "aside sidebar side related recommended recommendations more widget popular trending tags share social "
            "sharing follow rail secondary teaser complementary".split(),
    "advert": "ad ads advert adverts advertisement adsense sponsor sponsored promo promotion promoted outbrain taboola "
              "dfp commercial".split(),
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay dialog newsletter subscribe subscription "
              "signup paywall privacy hidden toast".split(),
    "reader": "comment comments commentlist reply replies respond discussion disqus reviews feedback".split(),
    "form": "form search login signin register input contact".split(),
}
_HINT_OF = {word: kind for kind, words in HINTS.items() for word in words}
KINDS = tuple(HINTS)
#: Pages whose elements are scored together.
TOGETHER = 100


class Node:
    __slots__ = ("tag", "hints", "depth", "parts", "chars", "links", "tags", "stops", "words", "index", "siblings", "parent")

    def __init__(self, tag: str, hints: tuple[int, ...], parent: "Node | None"):
        self.tag, self.hints, self.parent = tag, hints, parent
        self.depth = parent.depth + 1 if parent else 0
        self.parts: list[Node | str] = []
        self.chars = self.links = self.tags = self.stops = self.words = self.index = 0
        self.siblings = 1


@lru_cache(maxsize=10_000)
def _hints(names: str) -> tuple[int, ...]:
    """How many words of each kind ``names`` holds; CamelCase, hyphens and underscores part words."""
    spaced = "".join(f" {c}" if c.isupper() else c if c.isalnum() else " " for c in names)
    found = [_HINT_OF.get(word) for word in spaced.lower().split()]
    return tuple(found.count(kind) for kind in KINDS)


class _Tree(HTMLParser):
    """Builds the tree of a page's elements, without those that hold nothing to read.

    A button is left out with all it holds.  One without an end tag may hold the
    rest of the page, so only its label is left out: the text outside of blocks.
    Any other such element without an end tag ends where one around it does.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", (0,) * len(KINDS), None)
        #: The open elements from the one that is left out inwards.
        self.silent: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.silent or tag in SILENT:
            if tag not in VOID:
                self.silent.append(tag)
            return
        if tag in VOID:
            if tag not in ("wbr", "img"):
                self.at.parts.append(" ")
            return
        if tag in ("html", "head", "body"):
            return
        if tag not in INLINE:
            ends = ENDS.get(tag, {"p"})
            node, stop = self.at, SCOPES.get(tag, set())
            while node.parent and node.tag not in stop:
                if node.tag in ends:
                    self.at = node.parent
                    break
                if node.tag not in INLINE and tag not in SCOPES:
                    break
                node = node.parent
        # What an open button is called says nothing about the blocks after it.
        names = "" if tag == "button" else " ".join(
            [tag, *(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))])
        node = Node(tag, _hints(names), self.at)
        if tag != "button" and any(k == "hidden" for k, _ in attrs):
            node.hints = tuple(n + (kind == "notice") for n, kind in zip(node.hints, KINDS))
        self.at.parts.append(node)
        self.at = node

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag in SILENT or tag == "button":
            if not self.silent and tag in VOID:
                self.at.parts.append(" ")
            return
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        node = self.at
        if self.silent:
            if tag in self.silent:
                while self.silent.pop() != tag:
                    pass
                return
            while node.parent and node.tag != tag:
                node = node.parent
            if not node.parent:
                return
            self.silent.clear()
            node = self.at
        while node.parent and node.tag != tag:
            if tag == "button" and node.tag in SCOPES[tag]:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent
            if tag == "button":
                self.at.parts.pop()

    def handle_data(self, data):
        if self.silent:
            return
        block = self.at
        while block.tag in INLINE:
            block = block.parent
        if block.tag != "button":
            self.at.parts.append(data)


def parse(html: str) -> list[Node]:
    """The elements of a page, parents before children, with the sums over their texts."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    nodes, stack = [], [tree.root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        children = [p for p in node.parts if isinstance(p, Node)]
        for k, child in enumerate(children):
            child.index, child.siblings = k, len(children)
        stack += reversed(children)
    for node in reversed(nodes):
        own = " ".join(p for p in node.parts if isinstance(p, str))
        words = own.split()
        node.words += len(words)
        node.chars += sum(map(len, words))
        node.stops += sum(own.count(c) for c in ".,;:!?")
        node.tags += 1
        if node.tag == "a":
            node.links = node.chars
        if node.parent:
            up = node.parent
            up.words += node.words
            up.chars += node.chars
            up.stops += node.stops
            up.tags += node.tags
            up.links += node.links
    return nodes


def describe(nodes: list[Node]) -> np.ndarray:
    """A row of features for each element."""
    total, rows, hints = max(nodes[0].chars, 1), [], {None: (0,) * len(KINDS)}
    for node in nodes:
        above = hints[node.parent]
        hints[node] = tuple(map(add, above, node.hints)) if any(node.hints) else above
        chars, words = max(node.chars, 1), max(node.words, 1)
        rows.append((
            math.log1p(chars), chars / total, node.links / chars, chars / max(node.tags, 1), 100 * node.stops / chars,
            chars / words, node.depth, node.siblings, node.index / node.siblings,
            chars / max(node.parent.chars, 1) if node.parent else 1.0,
            node.tag in PROSE, node.tag in LISTS, *node.hints, *above))
    return np.array(rows, dtype=float)


def _page(rng: random.Random) -> tuple[str, str]:
    """A made-up page, whose main text consists of words that start with ``m``."""
    def words(n, letter="x"):
        out = [letter + "".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(n)]
        return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in out) + rng.choice([".", ""])

    def named(kind, tags):
        tag, word = rng.choice(tags), rng.choice(HINTS[kind])
        extra = rng.choice(["", "-wrap", "_box", " clearfix", "-1"])
        return (f'<{tag} {rng.choice(["class", "id"])}="{word}{extra}">' if tag in ("div", "section", "ul") or rng.random() < 0.4
                else f"<{tag}>"), f"</{tag}>"

    def links(n):
        return "<ul>" + "".join(f'<li><a href="/{k}">{words(rng.randint(1, 4))}</a></li>' for k in range(n)) + "</ul>"

    def other(kind):
        tags = {"menu": ["nav", "div"], "frame": ["header", "footer", "div"], "side": ["aside", "div"], "form": ["form"]}
        start, end = named(kind, tags.get(kind, ["div", "section"]))
        long = f"<p>{words(rng.randint(5, 60))}</p>" * rng.randint(1, 4)
        short = words(rng.randint(2, 25))
        body = {"menu": links(rng.randint(2, 12)), "side": rng.choice([links(5), long]), "reader": rng.choice([
            long, "".join(f"<li><b>{words(1)}</b><p>{words(rng.randint(4, 50))}</p></li>" for _ in range(4))])}
        return start + body.get(kind, rng.choice([short, f"<p>{short}</p>", f"<h2>{words(3)}</h2><p>{short}</p>"])) + end

    def paragraph():
        text = words(int(math.exp(rng.uniform(0.5, 5.5))), "m")
        return rng.choice([f"<p>{text}</p>"] * 6 + [f"<p><b>{text}<br>", f"<h2>{text[:40]}</h2>", f"<ul><li>{text}</li></ul>",
                                                   f"<blockquote>{text}</blockquote>", f"<div>{text}</div>",
                                                   f"<table><tr><td>{text}</td></tr></table>",
                                                   f'<p>{text} <a href="/m">{words(2, "m")}</a></p>'])

    kinds = [k for k in KINDS if k != "main"]
    inner = [f"<h1>{words(rng.randint(2, 10), 'm')}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.randint(1, 10)):
        inner.append(paragraph())
        if rng.random() < 0.08:
            inner.append(other(rng.choice(["advert", "side", "notice", "form"])))
    start, end = rng.choice([("<article>", "</article>"), ("<main>", "</main>"), named("main", ["div", "section"]), ("<div>", "</div>")])
    before = "".join(other(rng.choice(kinds)) for _ in range(rng.randint(0, 4)))
    after = "".join(other(rng.choice(kinds)) for _ in range(rng.randint(0, 4)))
    page = before + start + "".join(inner) + end + after
    return f"<div>{page}</div>" if rng.random() < 0.4 else page


class Trees:
    """Fitted trees as arrays: every node knows the places of its children, and a leaf is its own child."""

    def __init__(self, init: float, nodes: list):
        place = {(tree, node): k for k, (tree, node, *_) in enumerate(nodes)}
        self.init, self.roots = init, np.array([k for k, n in enumerate(nodes) if n[1] == 0])
        leaf = [n[2] is None for n in nodes]
        self.feature = np.array([0 if end else n[2] for end, n in zip(leaf, nodes)])
        self.threshold = np.array([np.inf if end else n[3] for end, n in zip(leaf, nodes)])
        self.left = np.array([k if end else place[n[0], n[5]] for k, (end, n) in enumerate(zip(leaf, nodes))])
        self.right = np.array([k if end else place[n[0], n[6]] for k, (end, n) in enumerate(zip(leaf, nodes))])
        self.value = np.array([n[7] if end else 0.0 for end, n in zip(leaf, nodes)])

    def predict(self, x: np.ndarray) -> np.ndarray:
        at, rows = np.broadcast_to(self.roots, (len(x), len(self.roots))), np.arange(len(x))[:, None]
        while True:
            below = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            if (below == at).all():
                return self.init + self.value[at].sum(axis=1)
            at = below


@lru_cache(maxsize=1)
def train(pages: int = 500, trees: int = 40, seed: int = 1) -> Trees:
    """Boosted trees that tell main text (1) from other elements (0) and from those that hold both (0.5)."""
    rng, x, y = random.Random(seed), [], []
    for _ in range(pages):
        nodes = [n for n in parse(_page(rng)) if n.chars]
        own = {}
        for node in reversed(nodes):
            words = " ".join(p for p in node.parts if isinstance(p, str)).split()
            counts = own.setdefault(id(node), [0, 0])
            counts[0] += sum(w[0] == "m" for w in words)
            counts[1] += len(words)
            if node.parent:
                above = own.setdefault(id(node.parent), [0, 0])
                above[0] += counts[0]
                above[1] += counts[1]
        x.append(describe(nodes))
        y += [1.0 if main == words else 0.0 if not main else 0.5 for main, words in (own[id(n)] for n in nodes)]
    return Trees(*boosting.fit(np.concatenate(x), np.array(y), n_estimators=trees, learning_rate=0.25, num_leaves=20,
                               max_bins=64, seed=seed))


def decode(nodes: list[Node], share: np.ndarray) -> str:
    """The text of the elements kept; ``share`` is 1 for main text, 0 for other elements, 0.5 for both in one."""
    odds, keep, best, choice = {}, {}, {}, {}
    for node, s in zip(reversed(nodes), reversed(share)):
        p = min(max(s, 0.02), 0.98)
        odds[node] = math.log(p / (1 - p))
        children = [c for c in node.parts if isinstance(c, Node) and c.chars]
        # Keeping all gains what dropping all loses; an element's own words follow its own odds.
        keep[node] = odds[node] * node.chars + sum(map(keep.get, children))
        apart = abs(odds[node]) * (node.chars - sum(c.chars for c in children)) + sum(map(best.get, children))
        whole = abs(keep[node]) if not children or abs(s - 0.5) > 0.25 else 0.0
        choice[node] = None if apart > whole else keep[node] > 0
        best[node] = max(whole, apart)
    out: list[str] = []
    stack: list[tuple[Node | str, bool | None]] = [(nodes[0], None)]
    while stack:
        item, kept = stack.pop()
        if isinstance(item, str):
            out.append(item)
        elif item.chars:
            kept = choice[item] if kept is None else kept
            edge = "" if item.tag in INLINE else " "
            own = odds[item] > 0 if kept is None else kept
            stack.append((edge, None))
            if kept is not False:
                stack += [(p, kept) for p in reversed(item.parts) if own or isinstance(p, Node)]
            stack.append((edge, None))
    return " ".join("".join(out).split())


def main_texts(pages: Sequence[str | None], model: Trees) -> list[str]:
    """The main text of each page."""
    out = []
    for first in range(0, len(pages), TOGETHER):
        trees = [[n for n in parse(page or "") if n.chars] for page in pages[first:first + TOGETHER]]
        full = [nodes for nodes in trees if nodes]
        share = model.predict(np.concatenate([describe(nodes) for nodes in full])) if full else []
        at = 0
        for nodes in trees:
            out.append(decode(nodes, share[at:at + len(nodes)]) if nodes else "")
            at += len(nodes)
    return out


def extract(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the column ``name``: the main text, its blocks joined by one space."""
    model = train()

    @F.pandas_udf("string")
    def text_of(documents: pd.Series) -> pd.Series:
        return pd.Series(main_texts(documents.tolist(), model), dtype=object)

    return with_workers(pages).withColumn(name, text_of(F.col(f"`{html}`")))
