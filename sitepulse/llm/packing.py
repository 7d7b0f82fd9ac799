"""Packing of documents into token windows next to lexically related ones.

An index over the whole corpus, sharded by term, leads every document to a
related seed (see :mod:`sitepulse.llm.related_texts`), and documents are dealt to
tasks by their seeds, in ranges of equal size.  Each task works through blocks of
documents.  A block ranks its documents once more by BM25 over all their words:
the one that opens a window asks for unused neighbours, which fill the window in
turn.  What does not fit opens the next window, so windows are full and every
token is placed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.components import stored
from sitepulse.llm.related_texts import B, K1, postings, related_seeds, text_key
from sitepulse.llm.texts import GROUP_BYTES, IN_WORD, LOWER, groups, runs, word_spans
from sitepulse.llm.tokens import PieceTable, worker_table

WINDOW = 4096
# Terms that a seed asks for, and neighbours that are ranked at a time.
QUERY_TERMS, NEIGHBOURS = 12, 16

# ASCII letters (1) and marks (2) always belong to different pre-tokens.  The
# apostrophe, digits and wider characters (3) stay with what is around them.
_KIND = np.full(256, 3, np.uint8)
_KIND[~IN_WORD] = 0
_KIND[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
_KIND[list(b".,;:!?()-\"")] = 2


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of words cut between letters and marks: start, end and, per text, bounds."""
    start, end, _ = word_spans(data, offsets)
    kind = _KIND[data]
    cut = np.flatnonzero(kind[:-1] + kind[1:] == 3) + 1
    cut = cut[(kind[cut] != 0) & (kind[cut - 1] != 0)]
    cut = np.setdiff1d(cut, start, assume_unique=True)  # a text may begin here
    start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    return start, end, np.searchsorted(start, offsets)


class Block:
    """A block's documents as token ids, with an inverted index over their words."""

    def __init__(self, table: PieceTable, data: np.ndarray, offsets: np.ndarray, end_id: int):
        if b"<" not in data.tobytes():  # special strings are told apart by case
            data = LOWER[data]
        start, end, bounds = piece_spans(data, offsets)
        slots = table.slots(data, start, end)
        self.size = len(offsets) - 1
        owner = np.repeat(np.arange(self.size), np.diff(bounds))
        lengths = table.lengths[slots]
        tokens = np.bincount(owner, weights=lengths, minlength=self.size).astype(np.int64)
        self.edges = np.concatenate([[0], np.cumsum(tokens + 1)])
        self.ids = np.full(self.edges[-1], end_id, "<u4")
        source = np.repeat(table.starts[slots], lengths) + runs(lengths)
        self.ids[np.arange(len(source)) + np.repeat(np.arange(self.size), tokens)] = table.ids[source]
        self._index(slots, owner)

    def _index(self, terms: np.ndarray, owner: np.ndarray) -> None:
        met = np.zeros(int(terms.max()) + 1 if len(terms) else 1, bool)
        met[terms] = True
        terms, many = (np.cumsum(met) - 1)[terms], max(int(met.sum()), 1)
        pairs, often = np.unique(owner * many + terms, return_counts=True)
        document, term = pairs // many, pairs % many
        spread = np.bincount(term, minlength=many)
        # A word of one document finds nothing; one of every eighth says nothing.
        telling = (spread[term] > 1) & (spread[term] <= max(self.size // 8, 2))
        document, term, often = document[telling], term[telling], often[telling]
        size = np.bincount(owner, minlength=self.size)
        weight = np.log1p((self.size - spread[term] + 0.5) / (spread[term] + 0.5))
        norm = K1 * (1 - B + B * size[document] / max(size.mean(), 1))
        weight = (weight * often * (K1 + 1) / (often + norm)).astype(np.float32)
        self.terms, self.weights = term, weight
        self.of_document = np.searchsorted(document, np.arange(self.size + 1))
        order = np.argsort(term, kind="stable")
        self.posted, self.posted_weights = document[order], weight[order]
        self.of_term = np.searchsorted(term[order], np.arange(many + 1))

    def neighbours(self, document: int, used: np.ndarray) -> Iterator[int]:
        """All unused documents with any of the document's weightiest terms, by falling BM25 score."""
        a, b = self.of_document[document], self.of_document[document + 1]
        chosen = self.terms[a:b]
        if b - a > QUERY_TERMS:
            chosen = chosen[np.argpartition(-self.weights[a:b], QUERY_TERMS)[:QUERY_TERMS]]
        scores = np.zeros(self.size, np.float32)
        for term in chosen.tolist():
            low, high = self.of_term[term], self.of_term[term + 1]
            scores[self.posted[low:high]] += self.posted_weights[low:high]
        scores[used] = 0
        while scores.any():
            best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if self.size > NEIGHBOURS else np.arange(self.size)
            best = best[np.lexsort((best, -scores[best]))]
            best = best[scores[best] > 0]
            scores[best] = 0
            yield from best.tolist()


class Packer:
    """Fills windows one after another and keeps the open one between blocks."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.filled = window, first_sequence, 0
        self.rows: list[tuple] = []
        self.open: list[tuple] = []  # pieces of the window that is being filled

    def place(self, document: object, ids: np.ndarray) -> bool:
        """Lay a document's ids into windows; says whether it opened the current one."""
        start, opened = 0, self.filled == 0
        while start < len(ids):
            length = min(self.window - self.filled, len(ids) - start)
            self.open.append((document, start, ids[start:start + length], len(ids)))
            self.filled += length
            start += length
            if self.filled == self.window:
                self._close(self.open)
                self.open, self.filled, opened = [], 0, True
        return opened

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for document, start, ids, total in pieces:
            self.rows.append((document, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Close the last window as sequences of powers of two, which need no padding."""
        left = self.open
        while left:
            room, pieces = 1 << (sum(len(x[2]) for x in left).bit_length() - 1), []
            while room:
                document, start, ids, total = left.pop(0)
                pieces.append((document, start, ids[:room], total))
                if len(ids) > room:
                    left.insert(0, (document, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            self._close(pieces)
        self.open, self.filled = [], 0

    def fill(self, block: Block, names: list) -> None:
        used, after = np.zeros(block.size, bool), 0
        wanted: Iterator[int] = iter(())
        while True:
            at = next(wanted, None)
            if at is None:
                while after < block.size and used[after]:
                    after += 1
                if after == block.size:
                    return
                at = after
            used[at] = True
            if self.place(names[at], block.ids[block.edges[at]:block.edges[at + 1]]):
                wanted = block.neighbours(at, used) if self.filled else iter(())


def pack(docs: DataFrame, definition: str, end_id: int, id_col: str = "doc_id",
         text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    ``definition`` is the JSON text of a tokenizer that drops white space; a
    document is its ids followed by ``end_id``.  Columns: the document's id,
    ``start`` and ``length`` of the piece in the document's ids, ``ids`` as
    little-endian unsigned 32-bit numbers, ``doc_tokens``, ``sequence_id`` and
    the piece's ``offset`` there.  All sequences are full but the last of a
    task, which is cut at powers of two.  A null or empty text is its end id
    alone; repeated rows are packed one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = worker_table(shared.value, keep_ids=True)
        packer = Packer(window, TaskContext.get().partitionId() << 33)

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * 7
            packer.rows = []
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        id_type = None
        for batch in batches:
            id_type = batch.column("id").type
            for part, data, offsets in groups(batch, size=2 * GROUP_BYTES):
                packer.fill(Block(table, data, offsets, end_id), part.column("id").to_pylist())
                yield packed()
        if id_type is not None:
            packer.finish()
            yield packed()

    texts = rows.withColumn("text_key", text_key("text"))
    seeds = related_seeds(stored(postings(texts), "postings"))
    # Texts without a seed, and seeds themselves, stand under their own key.
    dealt = (texts.join(seeds, "text_key", "left").withColumn("seed", F.coalesce("seed", "text_key"))
             .repartitionByRange("seed", F.xxhash64("id")).sortWithinPartitions("seed", "id", "text"))
    return dealt.select("id", "text").mapInArrow(fill, schema).withColumnRenamed("id", id_col)
