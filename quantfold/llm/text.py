"""Words, shingles and hashes of many texts at once, in numpy, for use inside Arrow batches.

A block is a run of whole texts of about a megabyte.  Its UTF-8 bytes are hashed
with one running sum, from which the hash of any word, line or n-gram follows
by subtraction, so no text is ever taken apart in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: With a megabyte of text, a block's arrays of 64-bit values take half the time and memory that they take with three.
BLOCK_BYTES = 1_000_000
BLOCK_ROWS = 4000
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_ODD = np.random.default_rng(20).integers(0, 1 << 62, 512, dtype=np.uint64) * np.uint64(4) + np.uint64(3)

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power(base: np.uint64, at: np.ndarray, size: int) -> np.ndarray:
    return _powers(int(base), max(20, int(size).bit_length()))[at]


class Block:
    """The bytes of some texts, and the words found in them.

    ``first`` and ``last`` are byte positions of words (end exclusive), ``doc``
    their text's number in the block, ``word`` their 64-bit hashes, and
    ``at[i]:at[i + 1]`` the words of text ``i``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        self.rows = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + self.rows + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.empty(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.bytes = raw
        self.folded = LOWER[raw] if lower else raw
        inside = ~separators[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(raw) else inside
        after = np.concatenate((inside[1:], [False])) if len(raw) else inside
        self.first = np.flatnonzero(inside & (~before | edge[:-1]))
        self.last = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.at = np.searchsorted(self.first, self.offsets)
        self.doc = np.repeat(np.arange(self.rows), np.diff(self.at))
        self._sums = None

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
        if self._sums is None:
            n = len(self.folded)
            terms = _VALUES[self.folded] * _power(_BASE, slice(0, n), n)
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        return mix((self._sums[last] - self._sums[first]) * _power(_BASE_INVERSE, first, len(self.folded)) + (last - first).astype(np.uint64))

    @property
    def word(self) -> np.ndarray:
        if not hasattr(self, "_word"):
            self._word = self.hashes(self.first, self.last)
        return self._word

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.at)

    def ngrams(self, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and first word positions of all runs of ``n`` words within a text.

        With ``short``, a text of fewer words (but not none) gives one run of all its words.
        """
        word, doc = self.word, self.doc
        end = self.at[1:][doc]
        position = np.arange(len(word))
        whole = position + n <= end
        if short:
            whole |= position == self.at[:-1][doc]
        start = position[whole]
        stop = end[whole]
        total = np.zeros(len(start), np.uint64)
        padded = np.concatenate((word, np.zeros(n, np.uint64)))
        for k in range(n):
            total += np.where(start + k < stop, padded[start + k] * _ODD[k], np.uint64(0))
        return mix(total), start


def sets_of(doc: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Distinct (text, value) pairs as sorted 64-bit keys: text number in the top 12 bits, 52 bits of the value."""
    keys = (doc.astype(np.uint64) << np.uint64(52)) | (values >> np.uint64(12))
    keys.sort()
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text each; one longer text is a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(size), 0
        while start < batch.num_rows:
            base = total[start - 1] if start else 0
            stop = max(start + 1, min(int(np.searchsorted(total, base + limit, "right")), start + BLOCK_ROWS))
            yield batch.slice(start, stop - start)
            start = stop


def per_block(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, text: str = "text") -> DataFrame:
    """Apply ``function`` to runs of whole rows of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            if (out := function(block)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def record(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column from flat values and the length of each list."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for each i, empty ranges included."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values))) if values.dtype == np.uint64 else np.concatenate(([0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


def byte_grams(block: Block, n: int, bits: int) -> np.ndarray:
    """Bucket (of ``1 << bits``) of the ``n`` bytes that start at each byte; see ``within`` for grams that leave their text."""
    raw = np.concatenate((block.folded, np.zeros(n - 1, np.uint8))).astype(np.uint64)
    total = np.zeros(len(block.folded), np.uint64)
    for k in range(n):
        total = total * np.uint64(257) + raw[k : k + len(total)]
    return ((total * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int32)


def within(block: Block, n: int) -> np.ndarray:
    """Whether the ``n`` bytes from each byte lie within one text."""
    inside = np.ones(len(block.folded) + 1, bool)
    for k in range(1, n):
        inside[np.maximum(block.offsets[1:] - k, 0)] = False
    return inside[:-1]
