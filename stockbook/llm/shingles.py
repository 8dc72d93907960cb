"""Sets of word shingles as sorted 64-bit hashes, computed for whole Arrow columns at once."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Bytes of text hashed together; a longer document is hashed alone.
SLICE_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: A value for each byte, with A-Z valued as a-z.
VALUES = mix(np.arange(1, 257, dtype=np.uint64))
VALUES[65:91] = VALUES[97:123]
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@functools.lru_cache(maxsize=8)
def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """Powers 0 to n of ``base``; lengths are rounded up so that few tables serve all calls."""
    return _powers(base, 1 << max(18, n.bit_length()))[: n + 1]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash for each run of bytes, given by ascending starts and ends.

    Every byte is hashed together with its place in the run, so that no pattern of
    few different bytes can cancel out.
    """
    cuts = np.concatenate([[0], starts, [len(data)]])
    places = np.arange(len(data)) - np.repeat(cuts[:-1], np.diff(cuts))
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values[data] + places.astype(np.uint64) * BASE), dtype=np.uint64)])
    return mix(total[ends] - total[starts])


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as first row, UTF-8 bytes and offsets within them; null texts are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, and the number of words in each text."""
    inside = np.concatenate([[False], ~BLANK[data], [False]])
    edges = inside[1:] != inside[:-1]
    # A text may end without a blank: cut there too, and once only where empty texts follow.
    joins = np.unique(offsets[1:-1])
    joins = joins[(joins > 0) & (joins < len(data))]
    joins = joins[inside[joins] & inside[joins + 1]]
    at = np.flatnonzero(edges)
    starts, ends = (np.sort(np.concatenate([x, joins]), kind="stable") if len(joins) else x for x in (at[::2], at[1::2]))
    return run_hashes(data, starts, ends, VALUES), np.diff(np.searchsorted(starts, offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``WIDTH`` words has its whole word sequence as its only
    shingle; one without words has none.
    """
    factors = powers(BASE, WIDTH)
    for _, data, offsets in text_slices(column):
        hashes, counts = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(hashes) - WIDTH + 1), np.uint64)
        for k in range(WIDTH):
            rolled += hashes[k : k + len(rolled)] * factors[k]
        rolled, start = mix(rolled), 0
        for n in counts.tolist():
            if n >= WIDTH:
                yield distinct(rolled[start : start + n - WIDTH + 1])
            elif n:
                yield mix((hashes[start : start + n] * factors[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
            else:
                yield np.empty(0, np.uint64)
            start += n
