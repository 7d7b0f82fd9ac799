"""Exact ranked search over texts: every query's best documents by an integer BM25 score.

A first step keeps, for every document, how often it holds each term that the
queries use.  The second builds ball trees over blocks of those sparse vectors:
a node knows the mean of its documents and the distance of the farthest one, so
no document below it can score more than the mean does plus that distance times
the length of the query.  Each query descends best-first and stops where that
bound is below its last place; leaves are scored in whole numbers.  Blocks of a
task share their best scores, and a window over all tasks ranks the survivors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.components import stored
from sitepulse.llm.texts import LETTERS, LOWER, groups, span_hashes, utf8, word_spans

# Terms are runs of ASCII letters and digits and of characters beyond ASCII.
IN_TERM = LETTERS.copy()
IN_TERM[ord("0"):ord("9") + 1] = True

# Queries are answered in passes of at most so many items and bytes of text, so
# that their terms can be broadcast.
PASS_ITEMS, PASS_BYTES = 1000, 8 << 20
LEAF_ROWS, BLOCK_ROWS = 64, 8192
# Means of a tree's nodes hold at most about this many numbers.
TREE_CELLS = 4 << 20


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term, and for n texts n + 1 positions among them."""
    data = LOWER[data]
    start, end, place = word_spans(data, offsets, IN_TERM)
    return span_hashes(data, start, end), place


@dataclass
class Scoring:
    """What turns term counts into scores: collection sizes and a weight per query term."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, documents: int, terms: int, holding: np.ndarray) -> Scoring:
        """``holding``: the number of documents that hold each query term."""
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding]
        return cls(documents, terms, np.array(weights, np.int64))

    def parts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What each term of a document of ``length`` terms adds to its score."""
        stretch = 50 + 50 * length * self.documents // max(self.terms, 1)
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 20 * stretch))


class BallTree:
    """Sparse document vectors under nodes of a mean and a radius."""

    def __init__(self, first: np.ndarray, term: np.ndarray, part: np.ndarray, terms: int):
        """Document i holds ``term`` and ``part`` from ``first[i]`` to ``first[i + 1]``, one at least."""
        self.first, self.term, self.part = first, term, part
        self.value = part.astype(np.float64)
        self.terms = terms
        self.means: list[np.ndarray] = []
        self.radii: list[float] = []
        self.below: list[tuple] = []
        self._grow(np.arange(len(first) - 1))
        self.means, self.radii = np.array(self.means), np.array(self.radii)

    def _cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the rows' terms, and where each row begins among them."""
        count = self.first[rows + 1] - self.first[rows]
        begin = np.cumsum(count) - count
        return np.repeat(self.first[rows] - begin, count) + np.arange(count.sum()), begin

    def _grow(self, rows: np.ndarray) -> int:
        cells, begin = self._cells(rows)
        term, value = self.term[cells], self.value[cells]
        squares = np.add.reduceat(value * value, begin)
        along = lambda vector: np.add.reduceat(value * vector[term], begin)
        mean = np.bincount(term, value, self.terms) / len(rows)
        far = squares - 2 * along(mean) + mean @ mean
        node = len(self.below)
        self.means.append(mean)
        self.radii.append(math.sqrt(max(far.max(), 0)))
        self.below.append(())
        if len(rows) <= LEAF_ROWS:
            self.below[node] = (rows, cells, begin)
            return node
        # Split half and half along the line between two documents far apart.
        one = self._dense(rows[far.argmax()])
        other = self._dense(rows[(squares - 2 * along(one)).argmax()])
        order = np.argsort(along(one - other), kind="stable")
        half = len(rows) // 2
        self.below[node] = (self._grow(rows[order[:half]]), self._grow(rows[order[half:]]))
        return node

    def _dense(self, row: int) -> np.ndarray:
        vector = np.zeros(self.terms)
        span = slice(self.first[row], self.first[row + 1])
        vector[self.term[span]] = self.value[span]
        return vector

    def search(self, query: np.ndarray, ids: list, best: list[tuple], k: int) -> list[tuple]:
        """Merge this tree's documents into ``best``: (-score, id) of the k highest, in order."""
        bounds = self.means[:, query].sum(1) + math.sqrt(len(query)) * self.radii
        # Rounding may lower a bound a little; the margin is far above that.
        bounds += 1e-6 * np.abs(bounds) + 1
        asked = np.zeros(self.terms, bool)
        asked[query] = True
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            least = -best[-1][0] if len(best) == k else 1
            if -bound < least:
                break
            below = self.below[node]
            if len(below) == 2:
                for child in below:
                    heapq.heappush(heap, (-min(bounds[child], -bound), child))
                continue
            rows, cells, begin = below
            score = np.add.reduceat(np.where(asked[self.term[cells]], self.part[cells], 0), begin)
            found = np.flatnonzero(score >= least)
            if len(found):
                merged = best + [(-s, ids[r]) for s, r in zip(score[found].tolist(), rows[found].tolist())]
                best = sorted(merged)[:k]
        return best


def _passes(items: DataFrame) -> Iterator[list]:
    """The items in groups that are small enough to broadcast."""
    part, size = [], 0
    for row in items.toLocalIterator():
        data, offsets = utf8(pa.array([row["text"]], pa.string()))
        hashes = np.unique(term_hashes(data, offsets)[0])
        if not len(hashes):
            continue
        if part and (len(part) == PASS_ITEMS or size + len(data) > PASS_BYTES):
            yield part
            part, size = [], 0
        part.append((row["item"], hashes))
        size += len(data)
    if part:
        yield part


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item id, rank, document id, score): the ``k`` documents that score highest for each item.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z is
    lower-cased.  A term in few documents weighs more, and further occurrences
    add less, the more so in short texts.  Equal scores rank by smaller id, and
    documents that share no term with an item are not listed.  A null text has
    no terms.  Rows that share an item id form one item with all their terms;
    items without terms get no rows.  A document without an id counts in the
    statistics and is never listed; each row of a repeated id is a document.
    """
    spark = docs.sparkSession
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = (items.groupBy(F.col(item_col).alias("item"))
             .agg(F.array_join(F.collect_set(F.col(item_text_col).cast("string")), "\n").alias("text")))
    result = spark.createDataFrame([], f"{item_col} {item_kind.simpleString()}, rank int, {id_col} {kind}, score long")
    for part in _passes(asked):
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(part)],
                                      f"number int, {item_col} {item_kind.simpleString()}")
        found = _search_pass(texts, kind, [hashes for _, hashes in part], k)
        result = result.union(found.join(F.broadcast(names), "number")
                              .select(item_col, "rank", F.col("id").alias(id_col), "score"))
    return result


def _search_pass(texts: DataFrame, kind: str, items: list[np.ndarray], k: int) -> DataFrame:
    """(number, rank, id, score) for items given as hashes of their terms."""
    spark = texts.sparkSession
    terms = np.unique(np.concatenate(items))
    known = spark.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in groups(batch):
                hashes, place = term_hashes(data, offsets)
                near = np.minimum(np.searchsorted(known.value, hashes), len(known.value) - 1)
                held = np.flatnonzero(known.value[near] == hashes)
                row = np.searchsorted(place, held, side="right") - 1
                cell, times = np.unique(row * len(known.value) + near[held], return_counts=True)
                first = np.searchsorted(cell, np.arange(len(place)) * len(known.value)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(first), pa.array(values.astype(np.int32)))
                         for values in (cell % len(known.value), times)]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(np.diff(place)), *lists],
                                                 ["id", "length", "terms", "times"])

    index = stored(texts.mapInArrow(count, f"id {kind}, length long, terms array<int>, times array<int>"),
                   "term-counts")
    total = index.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    holding = np.zeros(len(terms), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    scoring = spark.sparkContext.broadcast(Scoring.of(total[0], total[1] or 0, holding))
    queries = spark.sparkContext.broadcast([np.searchsorted(terms, item) for item in items])
    block_rows = max(LEAF_ROWS, min(BLOCK_ROWS, TREE_CELLS * LEAF_ROWS // (4 * len(terms))))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries.value]
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for low in range(0, batch.num_rows, block_rows):
                part = batch.slice(low, block_rows)
                sizes = part.column("terms").value_lengths().to_numpy()
                length = np.repeat(part.column("length").to_numpy(), sizes)
                term = part.column("terms").flatten().to_numpy()
                score = scoring.value.parts(term, part.column("times").flatten().to_numpy().astype(np.int64), length)
                tree = BallTree(np.concatenate([[0], np.cumsum(sizes)]), term, score, len(terms))
                ids = part.column("id").to_pylist()
                best = [tree.search(query, ids, kept, k) for query, kept in zip(queries.value, best)]
        if id_type is not None:
            rows = [(number, doc, -score) for number, kept in enumerate(best) for score, doc in kept]
            number, doc, score = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(doc, id_type),
                                              pa.array(score, pa.int64())], ["number", "id", "score"])

    listed = index.where(F.col("id").isNotNull() & (F.size("terms") > 0)).select("id", "length", "terms", "times")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return (listed.mapInArrow(rank, f"number int, id {kind}, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
