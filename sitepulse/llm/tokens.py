"""Token counts of whole texts without producing token ids per text.

A byte-level BPE vocabulary never merges across a white-space boundary, so a
text's count is the sum over its pre-tokens.  Each task keeps a table of the
pre-tokens that it has met: the tokenizer runs once per distinct pre-token,
the counts are joined to each document's pre-tokens by hash, and summed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.texts import groups, span_hashes, span_texts, word_spans

# Entries of a worker's table before it is started anew (about 30 bytes each).
TABLE_ENTRIES = 3_000_000

# White space beyond ASCII, which the splitter treats like a blank.
WIDE_SPACES = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


class PieceTable:
    """Token ids, or only their number, of every distinct piece of text met so far.

    ``encode`` turns texts into sequences of ids, or into anything whose length
    is their number if only that is kept.
    """

    def __init__(self, encode: Callable[[list[str]], list], keep_ids: bool,
                 entries: int = TABLE_ENTRIES):
        self.encode, self.keep_ids, self.entries = encode, keep_ids, entries
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.lengths = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16)

    def slots(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The table slot of each span; spans not yet known are tokenized once."""
        keys, first, slot = np.unique(span_hashes(data, start, end), return_index=True,
                                      return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        if not known.all():
            if len(self.keys) + len(keys) > self.entries and len(self.keys):
                self.clear()
                known[:] = False
                place[:] = 0
            fresh = ~known
            self._add(keys[fresh], place[fresh],
                      span_texts(data, start[first[fresh]], end[first[fresh]]))
            place = np.searchsorted(self.keys, keys)
        return place[slot]

    def _add(self, keys: np.ndarray, place: np.ndarray, texts: list[str]) -> None:
        lengths, ids = [], [self.ids]
        for low in range(0, len(texts), 20_000):
            found = self.encode(texts[low:low + 20_000])
            lengths += map(len, found)
            if self.keep_ids:
                ids.append(np.fromiter(chain.from_iterable(found), np.uint16))
        lengths = np.array(lengths, np.int32)
        if self.keep_ids:
            starts = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
            self.starts = np.insert(self.starts, place, starts)
            self.ids = np.concatenate(ids)
        self.keys = np.insert(self.keys, place, keys)
        self.lengths = np.insert(self.lengths, place, lengths)


# One table per tokenizer and form, kept by a Python worker from task to task.
_TABLES: dict[tuple[int, bool], tuple[object, PieceTable]] = {}


def worker_table(definition: str, keep_ids: bool) -> tuple[object, PieceTable]:
    """This worker's tokenizer for a definition (JSON text), with its piece table."""
    key = (hash(definition), keep_ids)
    if key not in _TABLES:
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)

        def encode(texts: list[str]) -> list:
            found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [x.ids for x in found] if keep_ids else found

        _TABLES[key] = tokenizer, PieceTable(encode, keep_ids)
    return _TABLES[key]


def tokenizer_definition(file_name: str, folder: str | None = None) -> str:
    """The tokenizer's JSON text; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as file:
        return file.read()


def pre_token_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that the splitter never joins, as (start, end, text number).

    A word takes one blank before it.  Of the white space left over before a
    word, the last character stands alone; white space that ends a text is one
    span.
    """
    start, end, bounds = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    before = offsets[:-1][owner]
    follows = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    before[follows] = end[follows - 1]
    blank = (start > before) & (data[np.maximum(start - 1, 0)] == 0x20)
    word_start = start - blank
    gap = word_start - before
    # Left-over white space before a word: all but its last character, unless
    # a blank was taken by the word; then that last character.
    cut = np.where(blank, word_start, word_start - 1)
    long, single = (gap > 0) & (cut > before), (gap > 0) & ~blank
    # White space at the end of a text.
    tail = offsets[:-1].copy()
    filled = np.diff(bounds) > 0
    tail[filled] = end[bounds[1:][filled] - 1]
    ends = tail < offsets[1:]
    texts = np.arange(len(offsets) - 1)
    spans = np.concatenate([word_start, before[long], cut[single], tail[ends]])
    order = np.argsort(spans, kind="stable")
    stops = np.concatenate([end, cut[long], word_start[single], offsets[1:][ends]])
    owners = np.concatenate([owner, owner[long], owner[single], texts[ends]])
    return spans[order], stops[order], owners[order]


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether they exceed ``limit``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer.  Counts are
    those of the tokenizer on the whole text without added tokens; special
    strings inside a text count as the tokenizer's default has it.  A null
    text counts as empty (0 tokens); repeated rows are counted row by row, and
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, table = worker_table(shared.value, keep_ids=False)
        special = [re.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values()]
        odd = "|".join([WIDE_SPACES, *special])
        for batch in batches:
            for rows, data, offsets in groups(batch):
                start, end, owner = pre_token_spans(data, offsets)
                slots = table.slots(data, start, end)
                totals = np.bincount(owner, weights=table.lengths[slots], minlength=rows.num_rows).astype(np.int64)
                # Special strings and wide spaces split differently beside white
                # space, so those texts go to the tokenizer whole.
                whole = pc.match_substring_regex(rows.column("text").fill_null(""), odd)
                for at in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
                    text = rows.column("text")[int(at)].as_py()
                    totals[at] = len(tokenizer.encode(text, add_special_tokens=False))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(offsets)), pa.array(totals)],
                    ["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
