"""Ranked search of many queries at once, sharing the sums that queries have in common.

Queries that share terms share work.  The sets of terms are mined for pairs that
stand together in the most queries; such a pair becomes a new node whose value is
the sum of the two, and takes their place in those queries.  Repeated, this gives
a graph of partial sums: each is computed once for a document, and every query
adds up the few nodes that it still consists of.

A document is read once.  What it has of the queries' terms is written in compact
form, counted to weigh the terms, and then scored for all queries together.  Each
task keeps only the best documents of each query that it has seen.

Terms are runs of letters and digits; only A-Z are lower-cased, and every
character outside ASCII counts as a letter.  A term's weight falls with the number
of documents that hold it, and its value in a document rises with its count there,
ever more slowly, and falls with the document's length.

Defined results: null and empty texts match nothing; rows with equal scores are
ordered by id, a null id last; repeated rows are ranked each on its own; query
rows of one id, also a null one, are one query; no documents or no queries give
an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.frames import stored, with_workers

#: What each byte of a text becomes before it is split: separators are blanks, A-Z are lower-cased.
LETTERS = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                for b in range(256))
#: Documents scored together by a task.
BLOCK = 512

POSTINGS = "id long, unnamed boolean, n long, terms binary, counts binary"
RANKED = "query int, id long, unnamed boolean, score long"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order and with repeats, in UTF-8."""
    return (text or "").encode().translate(LETTERS).split()


@dataclass
class SharedSums:
    """Nodes ``0..n_terms-1`` are terms; later ones add two earlier ones; a query adds up its ``nodes``."""

    n_terms: int
    levels: list[np.ndarray]
    nodes: np.ndarray
    starts: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Scores ``(query, document)`` from the terms' values ``(term, document)``."""
        size = self.n_terms + sum(map(len, self.levels))
        sums = np.empty((size, values.shape[1]), dtype=np.int64)
        sums[:self.n_terms] = values
        at = self.n_terms
        for pairs in self.levels:
            np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[at:at + len(pairs)])
            at += len(pairs)
        return np.add.reduceat(sums[self.nodes], self.starts, axis=0)


def share_sums(queries: list[set[int]], n_terms: int) -> SharedSums:
    """The graph of partial sums of ``queries``, which are sets of term numbers and not empty."""
    queries = [set(q) for q in queries]
    holders = defaultdict(set)
    for k, query in enumerate(queries):
        for pair in combinations(sorted(query), 2):
            holders[pair].add(k)
    by_count = defaultdict(set)
    for pair, ks in list(holders.items()):
        if len(ks) > 1:
            by_count[len(ks)].add(pair)

    def change(pair: tuple[int, int], k: int, there: bool) -> None:
        ks = holders[pair]
        by_count[len(ks)].discard(pair)
        (ks.add if there else ks.discard)(k)
        if len(ks) > 1:
            by_count[len(ks)].add(pair)

    made, depth = [], defaultdict(int)
    for count in range(len(queries), 1, -1):
        while by_count[count]:
            pair = min(by_count[count])
            new = n_terms + len(made)
            made.append(pair)
            depth[new] = 1 + max(depth[pair[0]], depth[pair[1]])
            for k in sorted(holders[pair]):
                rest = queries[k].difference(pair)
                for other in rest:
                    for old in pair:
                        change((min(old, other), max(old, other)), k, False)
                    change((other, new), k, True)
                change(pair, k, False)
                queries[k] = rest | {new}
    # Nodes of one depth are computed together, so they get neighbouring numbers.
    order = sorted(range(n_terms, n_terms + len(made)), key=lambda node: (depth[node], node))
    number = {node: n_terms + k for k, node in enumerate(order)}
    levels = defaultdict(list)
    for node in order:
        levels[depth[node]].append([number.get(x, x) for x in made[node - n_terms]])
    nodes = [sorted(number.get(x, x) for x in query) for query in queries]
    return SharedSums(n_terms, [np.array(levels[d]) for d in sorted(levels)], np.array(sum(nodes, []), dtype=np.int64),
                      np.cumsum([0, *map(len, nodes[:-1])]))


def postings(docs: DataFrame, vocabulary: list[bytes], id_col: str, text: str) -> DataFrame:
    """Each document's length in terms, and its counts of those in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = {term: k for k, term in enumerate(shared.value)}
        for batch in batches:
            lengths, terms, counts = [], [], []
            for doc in batch["text"]:
                found = terms_of(doc)
                lengths.append(len(found))
                known, n = np.unique([k for t in found if (k := number.get(t)) is not None], return_counts=True)
                terms.append(known.astype("<i4").tobytes())
                counts.append(n.astype("<i4").tobytes())
            yield batch[["id", "unnamed"]].assign(n=lengths, terms=terms, counts=counts)

    named = F.col(f"`{id_col}`").cast("long")
    return (with_workers(docs).select(F.coalesce(named, F.lit(2**63 - 1)).alias("id"), named.isNull().alias("unnamed"),
                                      F.col(f"`{text}`").alias("text")).mapInPandas(count, POSTINGS))


def _parts(column: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed arrays, and the row of each."""
    rows = np.repeat(np.arange(len(column)), [len(x) // 4 for x in column])
    return rows, np.frombuffer(b"".join(column), dtype="<i4").astype(np.int64)


def documents_by_term(found: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_parts(batch["terms"])[1], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": held, "n": total[held]})

    out = np.zeros(n_terms, dtype=np.int64)
    for term, n in found.select("terms").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def best_first(query: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best rows: highest score first, then the smallest ``doc``."""
    order = np.lexsort((doc, -score, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query, side="left")
    return order[np.arange(len(order)) - first < k]


def _best_of_tasks(found: DataFrame, sums: SharedSums, weights: np.ndarray, n_docs: int, n_all: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents of each query."""
    shared = found.sparkSession.sparkContext.broadcast((sums, weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, weights = shared.value
        none = np.zeros(0, dtype=np.int64)
        query, doc, unnamed, total = none, none, none.astype(bool), none
        least = np.ones(len(sums.starts), dtype=np.int64)
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                block = batch.iloc[begin:begin + BLOCK]
                (at, term), (_, n) = _parts(block["terms"]), _parts(block["counts"])
                damping = 50 + 50 * block["n"].to_numpy() * n_docs // n_all
                values = np.zeros((sums.n_terms, len(block)), dtype=np.int64)
                values[term, at] = weights[term] * (1_000_000_000 * n // (1000 * n + 20 * damping[at]))
                scores = sums.scores(values)
                q, d = np.nonzero(scores >= least[:, None])
                query, total = np.concatenate([query, q]), np.concatenate([total, scores[q, d]])
                doc = np.concatenate([doc, block["id"].to_numpy()[d]])
                unnamed = np.concatenate([unnamed, block["unnamed"].to_numpy()[d]])
                kept = best_first(query, total, doc, k)
                query, doc, unnamed, total = query[kept], doc[kept], unnamed[kept], total[kept]
                full, n_kept = np.unique(query, return_counts=True)
                last = np.cumsum(n_kept) - 1
                least[full[n_kept == k]] = total[last[n_kept == k]]
        yield pd.DataFrame({"query": query, "id": doc, "unnamed": unnamed, "score": total})

    return found.mapInPandas(score, RANKED)


def _block(docs: DataFrame, texts: dict, k: int, id_col: str, text: str) -> DataFrame | None:
    """``query, id, unnamed, score``: each task's best documents for the queries in ``texts``."""
    sets = {key: set(terms_of(t)) for key, t in texts.items()}
    vocabulary = sorted(set().union(*sets.values()))
    if not vocabulary:
        return None
    number = {term: j for j, term in enumerate(vocabulary)}
    asked = [key for key, terms in sets.items() if terms]
    found = stored(postings(docs, vocabulary, id_col, text), "postings")
    n_docs, n_all = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return None
    held = documents_by_term(found, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held])
    sums = share_sums([{number[t] for t in sets[key]} for key in asked], len(vocabulary))
    best = _best_of_tasks(found, sums, weights, n_docs, n_all, k)
    keys = docs.sparkSession.createDataFrame(list(enumerate(asked)), "query int, item string")
    return best.join(F.broadcast(keys), "query").drop("query")


def rank(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text: str = "text",
         item_col: str = "item_id", item_text: str = "text", together: int = 2000) -> DataFrame:
    """Each item's ``k`` best documents: ``item, rank, id, score``, ranks from 1; ids are long numbers.

    Scores are above 0.  At most about ``together`` items are asked in one pass over
    the documents, which bounds what a task must hold.
    """
    item, texts = F.col(f"`{item_col}`"), F.col(f"`{item_text}`")
    asked = items.select(item.cast("string").alias("item"), texts.alias("text"))
    n_blocks = -(-items.count() // together)
    found = []
    for b in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == b).collect()
        joined = defaultdict(str)
        for name, query in rows:
            joined[name] += f" {query or ''}"
        if (best := _block(docs, joined, k, id_col, text)) is not None:
            found.append(best)
    if not found:
        found = [docs.sparkSession.createDataFrame([], "id long, unnamed boolean, score long, item string")]
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id", "unnamed")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").cast(items.schema[item_col].dataType).alias("item"), "rank",
                    F.when(~F.col("unnamed"), F.col("id")).alias("id"), "score"))
