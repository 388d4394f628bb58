"""Hashes of words and byte ranges, computed by NumPy on Arrow string columns.

A text is handled as its UTF-8 bytes.  The hash of any byte range comes from
two prefix sums of a polynomial modulo 2**64, so hashing every word or every
window of a text costs a few array operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    plain = mix(np.arange(1, 257, dtype=np.uint64))
    folded = plain.copy()
    folded[65:91] = plain[97:123]
    return plain, folded


PLAIN_CODES, FOLDED_CODES = _byte_codes()
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_MARK = np.zeros(256, dtype=bool)  # ASCII that is neither a letter nor a digit
IS_MARK[:128] = [not chr(b).isalnum() for b in range(128)]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about ``limit`` bytes: (first row, end row, their bytes, row offsets in them).

    NULL texts have no bytes.  A row is never cut, so a longer text is a slice of its own.
    """
    column = column.fill_null("")
    n = len(column)
    _, where, data = column.buffers()
    if n == 0:
        return
    offsets = np.frombuffer(where, dtype=np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class RangeHasher:
    """64-bit hashes of byte ranges; keeps the powers of the base between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = 1 << int(n - 1).bit_length()
            tables = []
            for base in (BASE, INVERSE_BASE):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                tables.append(np.multiply.accumulate(steps))
            self._up, self._down = tables
        return self._up, self._down

    def ranges(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``codes[start:end]`` for every pair of bounds."""
        up, down = self._powers(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])

    def words(self, data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, A-Z lower-cased, and how many words each row has.

        Words are maximal runs of bytes that are not ``between`` words: by
        default, of others than space and control characters 9 to 13.
        """
        inside = ~between[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        counts = np.diff(np.searchsorted(starts, offsets))
        hashes = np.empty(len(starts), dtype=np.uint64)
        word = 0
        while word < len(starts):  # a few megabytes at a time, so long texts stay cheap
            low = starts[word]
            end = max(word + 1, int(np.searchsorted(ends, low + SLICE_BYTES, side="right")))
            codes = FOLDED_CODES[data[low : ends[end - 1]]]
            hashes[word:end] = self.ranges(codes, starts[word:end] - low, ends[word:end] - low)
            word = end
        return hashes, counts


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has one shingle, its whole sequence; one without words has none.
    """
    bounds = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(len(words))
    end = np.repeat(bounds[1:], counts)
    joined = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        part = np.zeros(len(words), dtype=np.uint64)
        part[: len(words) - k] = words[k:]
        part[place + k >= end] = 0
        joined = mix(joined * np.uint64(BASE) + part + np.uint64(k))
    whole = place + size <= end
    whole[bounds[:-1][counts > 0]] = True
    return [np.unique(joined[a:b][whole[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
