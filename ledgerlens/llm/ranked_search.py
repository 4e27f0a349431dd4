"""Ranked search with hashed max-sketches.

A document's impacts (what one occurrence pattern of a term adds to a score, before the
term's weight) are folded into a short row of cells: each term has a cell, and a cell
keeps the largest impact of its terms.  A row of cells times the weights of a query is
never below the document's score, so one matrix product bounds the scores of a block of
documents for all queries.  Documents are then scored exactly, from the largest bound
down, until no bound reaches the k-th best score found so far.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 2048
# Documents whose sketches are held at the same time.
BLOCK = 512
# Queries searched in one pass hold so many terms at most, unless a single one has more.
PASS_TERMS = 1_000_000
SCALE = 1_000_000_000

# Bytes of terms stay, A to Z in lower case: digits, letters and all beyond ASCII.  Others become spaces.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in UTF-8: runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(_TERMS).split()


def weight(documents: int, holding: int) -> int:
    """A term's weight, by how many of the documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _count(docs: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms with repeats, and how many documents hold each wanted term."""
    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                if words := terms(text):
                    found["documents"] += 1
                    found["terms"] += len(words)
                    found.update(wanted.intersection(words))
        yield pa.record_batch([pa.array([k if isinstance(k, bytes) else None for k in found], pa.binary()),
                               pa.array([k == "terms" for k in found], pa.bool_()),
                               pa.array(found.values(), pa.int64())], ["term", "repeats", "n"])

    rows = docs.select("text").mapInArrow(count, "term binary, repeats boolean, n long") \
        .groupBy("term", "repeats").agg(F.sum("n").alias("n")).collect()
    held = {bytes(r["term"]): r["n"] for r in rows if r["term"] is not None}
    documents, repeats = (next((r["n"] for r in rows if r["term"] is None and r["repeats"] is kind), 0)
                          for kind in (False, True))
    return documents, repeats, held


class Searcher:
    """The best documents of a task for each query, kept while its documents go by."""

    def __init__(self, queries: list[Counter], weights: dict[bytes, int], k: int):
        self.k = k
        self.queries = [[(t, n * weights[t]) for t, n in q.items()] for q in queries]
        self.weights = np.zeros((CELLS, len(queries)))
        for i, query in enumerate(self.queries):
            for term, w in query:
                self.weights[zlib.crc32(term) % CELLS, i] += w
        self.best: list[list[tuple[int, float, int]]] = [[] for _ in queries]
        self.rescored = 0

    def add(self, ids: list, counts: list[Counter], norms: list[int]) -> None:
        """Search a block of documents: their ids, terms with counts, and length norms."""
        cells = np.zeros((len(ids), CELLS))
        sizes = [len(c) for c in counts]
        cell = np.array([zlib.crc32(t) for c in counts for t in c], np.int64) % CELLS
        tf = np.array([n for c in counts for n in c.values()], np.int64)
        impact = SCALE * tf // (1000 * tf + 12 * np.repeat(np.array(norms, np.int64), sizes))
        np.maximum.at(cells, (np.repeat(np.arange(len(ids)), sizes), cell), impact)
        # A hair more, so that rounding never puts a bound below its score.
        bounds = (cells @ self.weights * (1 + 1e-9)).T
        for i, query in enumerate(self.queries):
            best, bound = self.best[i], bounds[i]
            least = max(best[-1][0], 1) if len(best) >= self.k else 1
            hopeful = np.flatnonzero(bound >= least)
            for d in hopeful[np.argsort(-bound[hopeful], kind="stable")]:
                if len(best) >= self.k and bound[d] < best[-1][0]:
                    break
                self.rescored += 1
                held, m = counts[d], 12 * norms[d]
                score = sum([w * (SCALE * tf // (1000 * tf + m)) for t, w in query if (tf := held.get(t))])
                if score > 0:
                    best.append((score, math.inf if ids[d] is None else ids[d], d))
                    best.sort(key=lambda r: (-r[0], r[1]))
                    del best[self.k:]


def search(docs: DataFrame, queries: DataFrame, k: int = 20, doc_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    The score adds up, over the query's terms with repeats, the term's weight (rare terms
    weigh more) times an impact that grows with its count in the document and shrinks with
    the document's length against the mean.  Only scores above 0 count; equal ones are
    ranked by ascending id, null last.  Sketches and statistics cover every whole text.

    Null and empty texts, on both sides, find nothing.  Rows that repeat an id are documents
    (or queries) of their own; other columns are ignored; empty tables give no rows.

    The queries pass through the driver in groups of at most ``PASS_TERMS`` terms (a longer
    query is a group), and each group reads the documents twice.  A task sends on ``k``
    documents a query.
    """
    rows = docs.select(F.col(doc_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).cast("long").alias("item_id"), F.col(query_text_col).alias("text"))
    found, group, held = [], [], 0
    for row in asked.toLocalIterator():
        counts = Counter(terms(row["text"]))
        if group and held + len(counts) > PASS_TERMS:
            found.append(_search(rows, group, k))
            group, held = [], 0
        group.append((row["item_id"], counts))
        held += len(counts)
    found.append(_search(rows, group, k))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _search(docs: DataFrame, queries: list[tuple[int, Counter]], k: int) -> DataFrame:
    documents, repeats, held = _count(docs, {t for _, q in queries for t in q})
    weights = {t: weight(documents, held.get(t, 0)) for _, q in queries for t in q}
    items = [i for i, _ in queries]

    def find(batches):
        searcher = Searcher([q for _, q in queries], weights, k)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                block = [(i, c) for i, t in zip(part["doc_id"].to_pylist(), part["text"].to_pylist())
                         if (c := Counter(terms(t)))]
                norms = [75 + 25 * c.total() * documents // repeats for _, c in block]
                searcher.add([i for i, _ in block], [c for _, c in block], norms)
        rows = [(q, items[q], None if d == math.inf else d, s) for q, best in enumerate(searcher.best) for s, d, _ in best]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4,
                                                              (pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                              ["query", "item_id", "doc_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return docs.mapInArrow(find, "query int, item_id long, doc_id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")
