"""Whole texts as byte arrays: word spans and word hashes of an Arrow column.

A batch of texts is one UTF-8 buffer with offsets, so words are found and
hashed with array operations over the buffer instead of a Python loop.  Words
are runs of bytes other than ASCII white space, which never cuts a UTF-8
character.  All functions treat a null text as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are taken in groups of about this many bytes, so that the arrays built
# beside them stay small; a longer text forms a group of its own.
GROUP_BYTES = 4 << 20
HASH_BLOCK = 1 << 20

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Letters only: ASCII letters and every byte of a character beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_240).integers(1, 2**63, 256, dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and, for n texts, n + 1 offsets into them."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def groups(batch: pa.RecordBatch, text: str = "text",
           size: int = GROUP_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole texts; yields (rows, bytes, offsets)."""
    data, offsets = utf8(batch.column(text))
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1
        high = min(max(high, low + 1), batch.num_rows)
        yield (batch.slice(low, high - low), data[offsets[low]:offsets[high]],
               offsets[low:high + 1] - offsets[low])
        low = high


def word_spans(data: np.ndarray, offsets: np.ndarray,
               letters: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for n texts n + 1 positions in those arrays.

    ``letters`` says for each byte whether it belongs to a word.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begin, end = offsets[:-1], offsets[1:]
    filled = end > begin
    first[begin[filled]] = inside[begin[filled]]
    last[end[filled] - 1] = inside[end[filled] - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_TABLES = (_powers(_MULTIPLIER, HASH_BLOCK + 1),
           _powers(pow(_MULTIPLIER, -1, 1 << 64), HASH_BLOCK + 1))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                lengths: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of each span's bytes; ``start`` must ascend.

    With ``lengths``, one row per length instead: the hashes of the spans'
    first so many bytes, 0 for spans that are not longer than that.

    The running sum of byte values times rising powers of an odd number gives
    each span's polynomial by one subtraction, and the inverse power moves it
    to the origin, so equal bytes hash equally wherever they stand.
    """
    result = np.zeros((max(len(lengths), 1), len(start)), np.uint64)
    low = 0
    while low < len(start):
        high = int(np.searchsorted(end, start[low] + HASH_BLOCK, side="right"))
        high = max(high, low + 1)
        origin = int(start[low])
        size = int(end[low:high].max()) - origin
        powers, inverses = _TABLES if size <= HASH_BLOCK else (
            _powers(_MULTIPLIER, size + 1), _powers(pow(_MULTIPLIER, -1, 1 << 64), size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[origin:origin + size]] * powers[:size], out=sums[1:])
        begin, stop = start[low:high] - origin, end[low:high] - origin
        for row, length in enumerate(lengths or (None,)):
            if length is None:
                of, until = slice(None), stop
            else:
                of = np.flatnonzero(stop - begin > length)
                until = begin[of] + length
            span = (sums[until] - sums[begin[of]]) * inverses[begin[of]]
            result[row, low:high][of] = mix(span + (until - begin[of]).astype(np.uint64))
        low = high
    return result if lengths else result[0]


def span_texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[str]:
    raw = data.tobytes()
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist())]


def runs(counts: np.ndarray) -> np.ndarray:
    """0 .. count - 1 for each count, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
