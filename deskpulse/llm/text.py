"""Arrays of bytes, words and hashes from Arrow text columns.

The operators of this package read text inside Spark tasks as Arrow arrays.
These helpers walk such an array in blocks of bounded size, without making a
Python object per document, and find and hash words in them.  A null text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) of successive runs of whole texts."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    rows = len(texts)
    if not rows:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    low = 0
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def find_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes for which ``separator`` is false; runs end with their text."""
    inside = ~separator[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    starts[first] = inside[first]
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _FACTOR
    return values ^ (values >> np.uint64(32))


def powers(count: int) -> np.ndarray:
    out = np.full(max(count, 1), _FACTOR, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words without what separates them, and where each word begins in that."""
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    return data[np.arange(lengths.sum()) + np.repeat(starts - first, lengths)], first


def hash_words(letters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from what ``word_bytes`` returns."""
    if not len(first):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mix(np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place], first))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` word hashes."""
    count = max(len(hashes) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * _FACTOR + hashes[i:i + count]
    return mix(out)


def sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between successive offsets; 0 where there are none."""
    total = np.concatenate([np.zeros(1, np.result_type(values.dtype, np.int64)), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]
