"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

Texts stay in Arrow's buffers: no Python string is made for a word.  Batches
are cut into pieces of about a megabyte of whole texts, so memory is bounded
by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

#: Byte tables: True where the byte belongs to a word.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """Words of consecutive texts: ``starts``/``ends`` are byte places in ``data``.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``row`` is the
    place of the first text in its batch.
    """

    row: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    rolling: RollingHash

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes; a shorter word keeps its own hash."""
        return self.rolling(self.starts, np.minimum(self.ends, self.starts + size))


class RollingHash:
    """Hashes of any substrings of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data) + 1)[: len(data)], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * _power("down", _INVERSE, len(self.total))[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(which: str, factor: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(which)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES + 1), factor, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= 4 * PIECE_BYTES:
            _powers[which] = have
    return have


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the byte offsets of its texts (NULL: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(bounds: np.ndarray, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes; a longer single text is a range of its own."""
    at, n = 0, len(bounds) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield at, min(to, n)
        at = to


def words(column: pa.Array | pa.ChunkedArray, table: np.ndarray, fold: bool = True) -> Iterator[Words]:
    """Words of every text, A-Z folded to a-z unless told not to; a word never spans two texts."""
    data, bounds = text_bytes(column)
    for at, to in pieces(bounds):
        own = data[bounds[at] : bounds[to]]
        own = _LOWER[own] if fold else own
        edge = bounds[at : to + 1] - bounds[at]
        inside = np.zeros(len(own) + 2, bool)
        inside[1:-1] = table[own]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        if len(own):
            lead = edge[:-1][edge[:-1] < edge[1:]]
            begins[lead] = inside[1:-1][lead]
            tail = edge[1:][edge[:-1] < edge[1:]] - 1
            stops[tail] = inside[1:-1][tail]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        rolling = RollingHash(own)
        yield Words(at, own, edge, starts, ends, np.searchsorted(starts, edge), rolling(starts, ends), rolling)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (fewer words: one run of all)."""
    size = min(size, len(hashes))
    n = len(hashes) - size + 1 if size else 0
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out += hashes[k : k + n] * np.uint64((2 * k + 3) * 0x2545F4914F6CDD1D % (1 << 64) | 1)
    return mixed(out)
