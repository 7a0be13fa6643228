"""Word hashes of Arrow text columns, computed with array operations.

A word is a maximal run of word bytes.  Texts stay UTF-8: all separators are
ASCII, so a byte table tells words and separators apart.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Which bytes belong to words: all but blanks, or letters, digits and non-ASCII.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def _hash_piece(data: np.ndarray, row_starts: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; no word runs over a row start."""
    inside = word_bytes[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = row_starts[(row_starts > 0) & (row_starts < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _powers(max(PIECE_BYTES, 1 << max(0, len(data) - 1).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    return starts, mix((total[ends] - total[starts]) * down[starts])


def _pieces(data: np.ndarray, word_bytes: np.ndarray) -> Iterator[np.ndarray]:
    """One long text in pieces of about PIECE_BYTES that end at separators."""
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(~word_bytes[data[end : end + PIECE_BYTES]])
            end = end + int(gaps[0]) if len(gaps) else min(end + PIECE_BYTES, len(data))
            if len(gaps):
                break
        yield data[at:end]
        at = end


def word_hashes(column: pa.Array, word_bytes: np.ndarray = NOT_BLANK) -> Iterator[np.ndarray]:
    """For each text of the column, the 64-bit hashes of its words in order.

    Null texts have no words.  Memory stays near PIECE_BYTES times a small
    factor, plus eight bytes per word of the current text.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1)
        part = data[offsets[row] : offsets[last]]
        if last == row + 1 and len(part) > PIECE_BYTES:
            none = np.zeros(0, np.int64)
            yield np.concatenate([_hash_piece(x, none, word_bytes)[1] for x in _pieces(part, word_bytes)])
        elif not len(part):
            for _ in range(row, last):
                yield np.zeros(0, np.uint64)
        else:
            bounds = offsets[row : last + 1] - offsets[row]
            starts, hashes = _hash_piece(part, bounds, word_bytes)
            marks = np.searchsorted(starts, bounds)
            for i in range(last - row):
                yield hashes[marks[i] : marks[i + 1]]
        row = last


def count_words(column: pa.Array, word_bytes: np.ndarray = NOT_BLANK) -> np.ndarray:
    """Number of words of each text."""
    return np.fromiter((len(x) for x in word_hashes(column, word_bytes)), np.int64, len(column))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, sorted.

    A shorter text is one shingle; a text without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : len(words) - size + 1 + i]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
