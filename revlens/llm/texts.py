"""Hashed words of whole text columns, computed on the Arrow buffers.

The operators that look at every word of a corpus (near duplicates, repeated
passages, toxic passages, word statistics) run over billions of words, so no
Python object is made per word: a word's hash is the difference of two prefix
sums over the column's bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_random = np.random.default_rng(7)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: One random number for each byte; A-Z count as a-z.
_EXACT_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES = _EXACT_CODES.copy()
_CODES[65:91] = _CODES[97:123]
#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(first, last - first)
            first = last


class Words:
    """The words of a string column: ``hash``, ``start`` and ``end`` byte per word.

    Row i has the words ``row[i]:row[i + 1]``; ``bounds`` are the rows' bytes
    within ``data``.  Null texts have no words.  A-Z count as a-z unless
    ``exact``.
    """

    def __init__(self, column: pa.Array, separators: np.ndarray = SPACE, exact: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        values = column.buffers()[2]
        self.data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        self.bounds = offsets - offsets[0]
        n = len(self.data)
        solid = ~separators[self.data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        begins, ends = self.bounds[:-1], self.bounds[1:]
        first[begins[begins < n]] = solid[begins[begins < n]]
        last[ends[ends > 0] - 1] = solid[ends[ends > 0] - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self._prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((_EXACT_CODES if exact else _CODES)[self.data] * _power_table(_BASE, n), out=self._prefix[1:])
        self.hash = self.span_hash(self.start, self.end)
        self.row = np.searchsorted(self.start, self.bounds)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal text (ASCII case aside, unless ``exact``) gives equal hashes in every batch."""
        return mix((self._prefix[end] - self._prefix[start]) * _power_table(_INVERSE, len(self.data) + 1)[start])
