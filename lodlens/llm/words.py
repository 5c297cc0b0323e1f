"""Word boundaries and word hashes of whole Arrow text columns, vectorised with NumPy.

A word is a maximal run of characters outside space and ``\\t``-``\\r``.  Those
separators are single bytes in UTF-8, so everything here works on the column's
byte buffer.  Work arrays are filled block by block: beside the text itself,
memory grows with the number of words only, also for one very long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SEPARATORS = (32, 9, 10, 11, 12, 13)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 19


@dataclass
class Words:
    """Words of a column: byte ranges in ``data`` and the row each belongs to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    bounds: np.ndarray  # words of row i are bounds[i] to bounds[i + 1]
    offsets: np.ndarray  # bytes of row i are offsets[i] to offsets[i + 1]

    def per_row(self, counts: np.ndarray) -> np.ndarray:
        """Sum a value of each word (or a flag) over each row."""
        sums = np.zeros(len(self.start) + 1, dtype=np.int64)
        np.cumsum(counts, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def split(texts: pa.Array | pa.ChunkedArray, lower: bool = False, lines: bool = False) -> Words:
    """Find every word of every text; a null text has none.

    ``lower`` lower-cases A-Z first.  ``lines`` breaks at ``\\n`` only, so that
    each non-empty line counts as one "word".
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=n + 1 + texts.offset)[texts.offset:] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        raw = _LOWER[raw]
    inside = raw != 10 if lines else _IS_WORD[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(raw))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(start, offsets)
    return Words(raw, start, end, np.repeat(np.arange(n), np.diff(bounds)), bounds, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < size:
        table = np.full(max(size, _BLOCK + 4096), base, dtype=np.uint64)
        table[0] = 1
        have = _powers[base] = np.multiply.accumulate(table)
    return have


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(words.start), dtype=np.uint64)
    i = 0
    while i < len(out):
        at = words.start[i]
        j = max(i + 1, int(np.searchsorted(words.end, at + _BLOCK, side="right")))
        size = int(words.end[j - 1] - at)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[words.data[at:at + size]] * _power_table(_BASE, size)[:size], out=sums[1:])
        lo, hi = words.start[i:j] - at, words.end[i:j] - at
        out[i:j] = (sums[hi] - sums[lo]) * _power_table(_BASE_INVERSE, size)[lo]
        i = j
    return mix(out)


def sequence_hashes(word_hashes: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word sequence ``lo[i]:hi[i]``; equal sequences hash alike wherever they stand."""
    n = len(word_hashes)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(word_hashes * _power_table(_BASE, n)[:n], out=sums[1:])
    return mix((sums[hi] - sums[lo]) * _power_table(_BASE_INVERSE, n + 1)[lo])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive words (rows are not looked at)."""
    n = max(0, len(word_hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= _STEP
        out += word_hashes[k:k + n]
    return mix(out)


def within_row(words: Words, size: int) -> np.ndarray:
    """Which runs of ``size`` consecutive words lie in one row."""
    n = max(0, len(words.row) - size + 1)
    return words.row[:n] == words.row[size - 1:size - 1 + n]


def slices(texts: pa.Array, most_bytes: int = 4 << 20, most_rows: int = 1 << 15):
    """Split a column into (first row, rows) ranges of about ``most_bytes`` of text; a longer text stands alone."""
    lengths = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(np.asarray(pa.compute.binary_length(texts).fill_null(0)), out=lengths[1:])
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(lengths, lengths[at] + most_bytes, side="right")) - 1)
        to = min(to, at + most_rows)
        yield at, to - at
        at = to
