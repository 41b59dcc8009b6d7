"""Word and shingle hashes of Arrow text columns, computed with numpy on whole byte buffers.

Words are maximal runs of bytes other than space and ``\\t``-``\\r``; ``A``-``Z``
are lower-cased first when asked for. UTF-8 never uses those bytes inside a longer
character, so bytes give the same words as characters do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time, so that its arrays stay in the processor's cache; a longer document is hashed alone.
PIECE_BYTES = 1 << 16
WORDS_PER_SHINGLE = 5

_RATIO = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SEPARATOR = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_SAME >= 65) & (_SAME <= 90), _SAME + 32, _SAME).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for short arrays much faster than ``np.unique``."""
    ordered = np.sort(values)
    new = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(1001, 1001 + WORDS_PER_SHINGLE, dtype=np.uint64)) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(max(size, PIECE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty) and the offset of each row in them."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1, offset=column.offset * 8)
    held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held, at


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of up to ``limit`` bytes, each of one row at least."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high
        low = high


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word crosses a bound."""
    inside = ~_SEPARATOR[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    powers = _power(_RATIO, len(data) + 1)
    back = _power(pow(_RATIO, -1, 1 << 64), len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(column: pa.Array, lower: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows: the hashes of their words, and where each row's words begin and end."""
    data, offsets = text_bytes(column)
    for low, high in pieces(offsets):
        part = (_LOWER if lower else _SAME)[data[offsets[low] : offsets[high]]]
        bounds = offsets[low : high + 1] - offsets[low]
        starts, ends = word_spans(part, bounds)
        yield span_hashes(part, starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's sorted distinct hashes of five-word shingles.

    A text of one to four words has one shingle, its whole sequence; a text
    without words has none.
    """
    size = WORDS_PER_SHINGLE
    for words, at in word_hashes(column):
        runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for place in range(size if len(runs) else 0):
            runs += words[place : place + len(runs)] * _PLACE[place]
        runs = mix(runs)
        for begin, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if end - begin >= size:
                yield distinct(runs[begin : end - size + 1])
            elif end > begin:
                whole = words[begin:end] * _PLACE[: end - begin]
                yield mix(whole.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - begin))
            else:
                yield runs[:0]
