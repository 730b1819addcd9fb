"""Words of Arrow text columns as 64-bit hashes, computed on whole byte buffers.

Texts are read in chunks of about a megabyte, so memory stays bounded whatever a batch holds; a longer text is
a chunk of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers evenly (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers for texts that fit a chunk, made once in a process."""
    return _powers(_BASE, CHUNK_BYTES + 1), _powers(_INVERSE, CHUNK_BYTES + 1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Chunk:
    """Rows ``first``.. of a column: their bytes, each text's bounds, each word's hash and bounds, each text's words."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of whole texts; a NULL text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words:
    """Splits texts into runs of ``word_bytes`` and hashes each run; with ``fold``, A-Z count as a-z."""

    def __init__(self, word_bytes: np.ndarray = NOT_SPACE, fold: bool = False):
        self.word = word_bytes
        value = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
        if fold:
            value[0x41:0x5B] = value[0x61:0x7B]
        self.value = value
        self.power, self.inverse = _chunk_powers()

    def __call__(self, column: pa.Array) -> Iterator[Chunk]:
        for first, data, bounds in text_chunks(column):
            n = len(data)
            if n >= len(self.power):
                power, inverse = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
            else:
                power, inverse = self.power, self.inverse
            inside = self.word[data]
            edge = bounds[(bounds > 0) & (bounds < n)]
            begins, stops = inside.copy(), inside.copy()
            begins[1:] &= ~inside[:-1]
            begins[edge] = inside[edge]
            stops[:-1] &= ~inside[1:]
            stops[edge - 1] = inside[edge - 1]
            starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
            total = np.zeros(n + 1, np.uint64)
            np.cumsum(self.value[data] * power[:n], out=total[1:])
            words = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
            yield Chunk(first, data, bounds, words, starts, ends, np.searchsorted(starts, bounds))


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words; the caller leaves out runs that cross texts."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i:i + n]
    return mix(out + np.uint64(k))
