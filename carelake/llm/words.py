"""Words and their 64-bit hashes, taken from whole Arrow columns at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  UTF-8 never uses those bytes inside
a longer character, so no text has to be decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Texts are worked on in slices of about so many bytes; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + SLICE_BYTES // 4), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all of them."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    """Words of a slice of rows: row i has hashes[bounds[i]:bounds[i + 1]] and data[cuts[i]:cuts[i + 1]]."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    cuts: np.ndarray


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, byte bounds of the rows, bytes) for runs of rows; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, bounds[row : end + 1] - bounds[row], data[bounds[row] : bounds[end]]
        row = end


def words(texts: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """Yield the words of a text column, a slice of rows at a time."""
    for row, bounds, data in slices(texts):
        data = LOWER[data]
        space = SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        inner = bounds[:-1][bounds[:-1] < len(data)]
        begins[inner] = ~space[inner]
        starts = np.flatnonzero(begins)
        if len(starts):
            values = (data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data))[: len(data)]
            values[space] = 0
            hashes = mix(np.add.reduceat(values, starts) * _powers(_INVERSE, len(data))[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(row, np.searchsorted(starts, bounds), hashes, starts, data, bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; of the whole sequence if it is shorter."""
    n = len(hashes)
    if not n:
        return hashes
    size = min(size, n)
    joined = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        joined = mix(joined + hashes[i : n - size + 1 + i] + np.uint64(i + 1))
    joined.sort()
    return joined[np.concatenate(([True], joined[1:] != joined[:-1]))]


def runs(inside: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, none of which goes on past a cut."""
    inner = cuts[(cuts > 0) & (cuts < len(inside))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[inner], last[inner - 1] = inside[inner], inside[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of spans, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
