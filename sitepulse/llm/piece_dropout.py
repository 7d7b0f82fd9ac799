"""Varied, lossless segmentations: byte-pair merges with seeded dropout.

Encoding starts from characters and works through an agenda of candidate
merges, best first.  Each candidate is skipped with the same chance, by a hash
of the seed, the text and the word's place in it, so every occurrence of a word
is split anew, one seed always gives the same pieces and another seed others.

Merges never cross from a word into the blanks before the next one.  A word's
pieces depend only on which candidates are skipped, so each task keeps them per
word and skipped candidates, and most occurrences are looked up.  The others are
merged together as arrays, one merge per word and step.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.texts import groups, mix, runs, span_hashes

# Words of more bytes hardly ever skip the same candidates twice and are split directly.
LONG_WORD = 40
# Splits that a worker keeps before it starts anew (about 50 bytes each).
TABLE_ENTRIES = 500_000
# Words up to each width are merged together, so many at a time.
WIDTHS, TOGETHER = (6, 9, 14, 22, LONG_WORD), 20_000
_ODD = np.random.default_rng(13).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)

BLANK = "▁"  # stands for a space in the vocabulary
_NO_MERGE = 2**31 - 1  # above the rank of every merge
_RAW = -2  # a character without a piece, or a blank sign that the text itself holds


class Vocabulary:
    """Pieces of a merge-type model: their merges by rank, and their bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=model)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        plain = {p: i for i, p in enumerate(pieces)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.single = {p: i for p, i in plain.items() if len(p) == 1}
        best = sorted((i for p, i in plain.items() if len(p) > 1), key=lambda i: (-model.get_score(i), i))
        self.merges, self.piece_of_rank = {}, np.array(best, np.int32)
        for rank, piece in enumerate(best):
            text = pieces[piece]
            for cut in range(1, len(text)):
                left, right = plain.get(text[:cut]), plain.get(text[cut:])
                if left is not None and right is not None:
                    self.merges[left, right] = rank, piece
        pairs = sorted((left * size + right, rank) for (left, right), (rank, _) in self.merges.items())
        self.size, (self.pair_keys, self.pair_ranks) = size, np.array([*pairs, (size * size, _NO_MERGE)]).T.copy()
        self.symbol_of = np.full(0x110000, _RAW, np.int32)
        for character, piece in self.single.items():
            self.symbol_of[ord(character)] = piece
        self.symbol_of[ord(" ")], self.symbol_of[ord(BLANK)] = self.symbol_of[ord(BLANK)], _RAW
        raw = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(BLANK, " ").encode() if p in plain else b""
               for i, p in enumerate(pieces)]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_lengths = np.array([len(x) for x in raw])
        self.raw_starts = np.cumsum(self.raw_lengths) - self.raw_lengths

    def segment(self, word: str, skips: Iterator[int]) -> tuple[list[int], int]:
        """Piece ids of a word, blanks before it included, and how many merges were candidates.

        ``skips`` are the numbers of the candidates to skip, ascending.
        """
        symbols = [_RAW if c == BLANK else self.single.get(BLANK if c == " " else c, _RAW) for c in word]
        size, find = len(symbols), self.merges.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        offers = enumerate(map(find, zip(symbols, symbols[1:])))
        agenda = [(found[0], at, found[1], symbols[at], symbols[at + 1]) for at, found in offers if found]
        heapq.heapify(agenda)
        count, skip = 0, next(skips, -1)
        while agenda:
            _, at, merged, left, right = heapq.heappop(agenda)
            other = after[at]
            if symbols[at] != left or other >= size or symbols[other] != right:
                continue
            count += 1
            if count - 1 == skip:
                skip = next(skips, -1)
                continue
            symbols[at], symbols[other] = merged, -1
            after[at] = after[other]
            if after[at] < size:
                before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                if a >= 0 and b < size:
                    found = find((symbols[a], symbols[b]))
                    if found:
                        heapq.heappush(agenda, (found[0], a, found[1], symbols[a], symbols[b]))
        ids = []
        for symbol, character in zip(symbols, word):
            if symbol >= 0:
                ids.append(symbol)
            elif symbol == _RAW:
                ids += [self.bytes[x] for x in character.encode()]
        return ids, count


    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; symbols below zero are no pieces."""
        pair = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pair_keys, pair)
        at[(left < 0) | (right < 0)] = len(self.pair_keys) - 1
        return np.where(self.pair_keys[at] == pair, self.pair_ranks[at], _NO_MERGE)

    def segment_together(self, symbols: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words at once, each by its best candidate per step.

        ``symbols`` has a row per word, filled up with -1, and ``skips`` the
        numbers of the candidates that the word skips.  Returns the symbols
        left, again filled up with -1, and the number of candidates per word.
        """
        done, counts = np.full_like(symbols, -1), np.zeros(len(symbols), np.int64)
        ranks = np.full(symbols.shape, _NO_MERGE, np.int64)
        ranks[:, :-1] = self._ranks(symbols[:, :-1], symbols[:, 1:])
        word, column = np.arange(len(symbols)), np.arange(symbols.shape[1])
        while len(word):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(word)), at]
            going = best < _NO_MERGE
            if not going.all():
                done[word[~going]] = symbols[~going]
                word, symbols, ranks, at, best = (x[going] for x in (word, symbols, ranks, at, best))
            skipped = (skips[word] == counts[word][:, None]).any(1)
            counts[word] += 1
            ranks[np.flatnonzero(skipped), at[skipped]] = _NO_MERGE
            row = np.flatnonzero(~skipped)
            at = at[row]
            # The merged pair becomes one symbol; what follows moves up.
            moved = np.minimum(column + (column > at[:, None]), len(column) - 1)
            new = np.take_along_axis(symbols[row], moved, 1)
            new[:, -1] = -1
            new[np.arange(len(row)), at] = self.piece_of_rank[best[row]]
            rest = np.take_along_axis(ranks[row], np.minimum(column + (column >= at[:, None]), len(column) - 1), 1)
            rest[:, -1] = _NO_MERGE
            each = np.arange(len(row))
            inner = np.flatnonzero(at > 0)
            rest[inner, at[inner] - 1] = self._ranks(new[inner, at[inner] - 1], new[inner, at[inner]])
            rest[each, at] = self._ranks(new[each, at], new[each, np.minimum(at + 1, len(column) - 1)])
            symbols[row], ranks[row] = new, rest
        return done, counts


class Splits:
    """Piece ids, and the number of candidate merges, of every key met so far."""

    def __init__(self, entries: int = TABLE_ENTRIES):
        self.entries = entries
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths, self.counts, self.ids = (np.zeros(0, np.int32) for _ in range(3))

    def slots(self, keys: np.ndarray,
              split: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """The slot of each key; ``split`` gives ids, their numbers and the counts for positions in ``keys``."""
        keys, first, slot = np.unique(keys, return_index=True, return_inverse=True)
        fresh = ~np.isin(keys, self.keys, assume_unique=True)
        if fresh.any() and len(self.keys) and len(self.keys) + fresh.sum() > self.entries:
            self.clear()
            fresh[:] = True
        if fresh.any():
            ids, lengths, counts = split(first[fresh])
            place = np.searchsorted(self.keys, keys[fresh])
            self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths)
            self.ids = np.concatenate([self.ids, ids])
            self.lengths = np.insert(self.lengths, place, lengths)
            self.counts = np.insert(self.counts, place, counts)
            self.keys = np.insert(self.keys, place, keys[fresh])
        return np.searchsorted(self.keys, keys)[slot]


# Vocabularies per model, and their splits, kept by a Python worker.
_VOCABULARIES: dict[int, tuple[Vocabulary, Splits]] = {}


def _vocabulary(model: bytes) -> tuple[Vocabulary, Splits]:
    if hash(model) not in _VOCABULARIES:
        _VOCABULARIES[hash(model)] = Vocabulary(model), Splits()
    return _VOCABULARIES[hash(model)]


def _gaps(draw: np.ndarray, number: int | np.ndarray, dropout: float) -> np.ndarray:
    """Candidates that are kept before the next one is skipped, at a chance of ``dropout`` each."""
    even = ((mix(draw + np.asarray(number, np.uint64) * _ODD[0]) >> np.uint64(11)) + 0.5) / 2**53
    with np.errstate(divide="ignore"):
        return np.minimum(np.log(even) / np.log1p(-dropout), 2**32).astype(np.int64)


def _split_all(words: Vocabulary, data: np.ndarray, start: np.ndarray, end: np.ndarray,
               skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of all spans, their number and the number of candidates per span."""
    size = end - start
    letters = data[np.repeat(start, size) + runs(size)]
    points = np.frombuffer(letters.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = (letters & 0xC0) != 0x80
    length = np.add.reduceat(begins, np.cumsum(size) - size, dtype=np.int64)
    place = np.cumsum(length) - length
    symbols = words.symbol_of[points]
    raw = np.logical_or.reduceat(symbols == _RAW, place)
    counts, kept, found = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64), []
    # Characters without a piece stand as bytes; their words are split one by one, as are very long ones.
    alone, single = raw | (length > WIDTHS[-1]), []
    for at in np.flatnonzero(alone).tolist():
        text = data[start[at]:end[at]].tobytes().decode("utf-8", "replace")
        ids, counts[at] = words.segment(text, iter(skips[at].tolist()))
        kept[at] = len(ids)
        single += ids
    found.append((np.flatnonzero(alone), np.array(single, np.int32)))
    low = 0
    for width in WIDTHS:
        some = np.flatnonzero(~alone & (length > low) & (length <= width))
        low = width
        for part in np.array_split(some, len(some) // TOGETHER + 1):
            table = np.full((len(part), width), -1, np.int32)
            table[np.repeat(np.arange(len(part)), length[part]), runs(length[part])] = (
                symbols[np.repeat(place[part], length[part]) + runs(length[part])])
            table, counts[part] = words.segment_together(table, skips[part])
            kept[part] = (table >= 0).sum(1)
            found.append((part, table[table >= 0]))
    ids, begin = np.zeros(kept.sum(), np.int32), np.cumsum(kept) - kept
    for of, own in found:
        ids[np.repeat(begin[of], kept[of]) + runs(kept[of])] = own
    return ids, kept, counts


def _pieces(words: Vocabulary, splits: Splits, data: np.ndarray, start: np.ndarray, end: np.ndarray,
            draw: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all spans, one after another, and their number per span."""
    raw, lengths, found = data.tobytes(), np.zeros(len(start), np.int64), []
    text = lambda at: raw[start[at]:end[at]].decode("utf-8", "replace")
    long = (end - start > LONG_WORD) & (dropout > 0)
    for at in np.flatnonzero(long).tolist():
        # A word of n characters has fewer than 3 n candidates.
        skips = np.cumsum(_gaps(draw[at:at + 1], np.arange(3 * (end[at] - start[at])), dropout) + 1) - 1
        ids, _ = words.segment(text(at), iter(skips.tolist()))
        lengths[at] = len(ids)
        found.append(([at], ids))
    # Look up the words as if no further candidate were skipped, and go on with
    # those that have a candidate at the place of the next skip.
    of = np.flatnonzero(~long)
    key, skip, skipped = span_hashes(data, start, end)[of], _gaps(draw[of], 0, dropout), []
    while len(of):
        slots = splits.slots(key, lambda rows: _split_all(
            words, data, start[of[rows]], end[of[rows]],
            np.array([x[rows] for x in skipped], np.int64).reshape(len(skipped), len(rows)).T))
        more = skip < splits.counts[slots]
        done, slots = of[~more], slots[~more]
        lengths[done] = splits.lengths[slots]
        found.append((done, splits.ids[np.repeat(splits.starts[slots], lengths[done]) + runs(lengths[done])]))
        of, skipped = of[more], [x[more] for x in (*skipped, skip)]
        key = mix(key[more] + (skipped[-1].astype(np.uint64) + np.uint64(1)) * _ODD[1])
        skip = skipped[-1] + 1 + _gaps(draw[of], len(skipped), dropout)
    ids, begin = np.zeros(lengths.sum(), np.int32), np.cumsum(lengths) - lengths
    for of, own in found:
        ids[np.repeat(begin[of], lengths[of]) + runs(lengths[of])] = own
    return ids, lengths


def encode(docs: DataFrame, model: bytes, seed: int, dropout: float = 0.1,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the document's id and the piece ids of its whole text.

    ``model`` is a serialized merge-type SentencePiece model with byte pieces
    that puts a blank before the text and changes nothing else.  Without
    dropout the ids are those of the library.  Equal texts get equal pieces.
    Null and empty texts have no pieces; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, splits = _vocabulary(shared.value)
        seeded = np.uint64(seed * int(_ODD[2]) % 2**64)
        for batch in batches:
            for rows, data, offsets in groups(batch):
                filled = offsets[:-1][np.diff(offsets) > 0]
                data = np.insert(data, filled, 0x20)
                offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
                blank = data == 0x20
                first = blank.copy()
                first[1:] &= ~blank[:-1]
                first[offsets[:-1][np.diff(offsets) > 0]] = True
                start = np.flatnonzero(first)
                bounds = np.searchsorted(start, offsets)
                owner = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
                place = (start - offsets[:-1][owner]).astype(np.uint64)
                draw = mix(span_hashes(data, offsets[:-1], offsets[1:])[owner] + place * _ODD[3] + seeded)
                ids, lengths = _pieces(words, splits, data, start, np.append(start[1:], len(data))[:len(start)],
                                       draw, dropout)
                edges = np.concatenate([[0], np.cumsum(lengths)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(ids))],
                    ["id", "pieces"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(segment, f"id {kind}, pieces array<int>").withColumnRenamed("id", id_col)


def decode(pieces: DataFrame, model: bytes, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """Per row: the id, the piece ids and the text they stand for; null pieces count as none."""
    shared = pieces.sparkSession.sparkContext.broadcast(model)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, _ = _vocabulary(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                column = part.column("pieces")
                ids = column.flatten().to_numpy(zero_copy_only=False)
                counts = np.array([x or 0 for x in column.value_lengths().to_pylist()], np.int64)
                lengths = words.raw_lengths[ids]
                data = words.raw[np.repeat(words.raw_starts[ids], lengths) + runs(lengths)]
                sums = np.concatenate([[0], np.cumsum(lengths)])
                edges = sums[np.concatenate([[0], np.cumsum(counts)])]
                # The blank before each text is no part of it.
                filled = np.diff(edges) > 0
                data = np.delete(data, edges[:-1][filled])
                edges = (edges - np.concatenate([[0], np.cumsum(filled)])).astype(np.int64)
                texts = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(edges), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays([part.column("id"), column, texts.cast(pa.string())], ["id", "pieces", "text"])

    rows = pieces.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("pieces"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(join, f"id {kind}, pieces array<int>, text string").withColumnRenamed("id", id_col)
