"""Array helpers that the text operators share inside Spark tasks.

They work on the Arrow buffers that Spark hands to ``mapInArrow``: a whole batch
of texts is one byte array with row starts, so hashing runs over the batch and
not text by text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Odd 64-bit constants that spread bits when multiplied (golden ratio and two large primes).
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string or binary column and the start of each row (one entry more than rows).

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def binary_rows(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Slices of one array as a binary column; ``starts`` counts elements and has one entry more than rows."""
    offsets = (np.asarray(starts, np.int64) * data.itemsize).astype(np.int64)
    column = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])
    return column.cast(pa.binary())


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``limit`` bytes at most (a longer text comes alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        first, total = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if total and total + size > limit:
                yield batch.slice(first, row - first)
                first, total = row, 0
            total += size
        if first < len(sizes):
            yield batch.slice(first)


def add_columns(df: DataFrame, new: str, prepare: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
                sized_by: str) -> DataFrame:
    """Add columns (``new`` in DDL form) that Python computes for a batch of rows at a time.

    ``prepare`` runs once a task and returns the function that gives a batch's
    new columns. Batches are cut by the bytes of column ``sized_by``. Input
    columns named like new ones are replaced.
    """
    fields = StructType.fromDDL(new)
    kept = df.drop(*fields.names)
    schema = StructType([*kept.schema.fields, *fields.fields])
    width = len(kept.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in slices(batches, sized_by):
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *compute(batch)], names=schema.names)

    return kept.mapInArrow(run, schema)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place so that any of their bits can pick a bucket."""
    values ^= values >> np.uint64(32)
    values *= SPREAD[1]
    values ^= values >> np.uint64(29)
    values *= SPREAD[2]
    values ^= values >> np.uint64(32)
    return values


def sums_before(values: np.ndarray) -> np.ndarray:
    """Running sums with a leading zero, so that ``out[b] - out[a]`` sums ``values[a:b]``."""
    out = np.zeros(len(values) + 1, values.dtype if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=out[1:])
    return out


class WordHasher:
    """64-bit hashes of all words of a batch of texts.

    A word is a maximal run of bytes other than space and the ASCII controls 9
    to 13; A-Z count as a-z.
    """

    def __init__(self) -> None:
        folded = np.arange(256, dtype=np.uint64)
        folded[65:91] += np.uint64(32)
        self.values = mix((folded + np.uint64(1)) * SPREAD[0])
        self.gap = np.zeros(256, bool)
        self.gap[[32, *range(9, 14)]] = True

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words in order, and for each text the index of its first word (one entry more than texts)."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
        inside = ~self.gap[data]
        edge = np.empty(len(data), bool)
        edge[0] = True
        np.logical_not(inside[:-1], out=edge[1:])
        edge[starts[:-1][starts[:-1] < len(data)]] = True  # a word never crosses from one text to the next
        first = np.flatnonzero(inside & edge)
        # Bytes are weighted by their place in the word, so every word hashes alike wherever it stands.
        place = np.arange(len(data), dtype=np.int64)
        begin = np.zeros(len(data), np.int64)
        begin[first] = first
        place -= np.maximum.accumulate(begin)
        powers = np.multiply.accumulate(np.full(int(place[inside].max(initial=0)) + 1, SPREAD[0], np.uint64))
        weighted = np.where(inside, self.values[data] * powers[np.where(inside, place, 0)], np.uint64(0))
        hashes = mix(np.add.reduceat(weighted, first)) if len(first) else np.zeros(0, np.uint64)
        return hashes, np.searchsorted(first, starts)


class HashIndex:
    """A read-only hash table from 64-bit keys to positions, looked up for whole arrays at once.

    Open addressing with linear probing. ``find`` gives the position of each
    key in the array the index was built from, or -1.
    """

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.slots = np.full(1 << bits, -1, np.int32)
        waiting, at = np.arange(len(keys)), self._home(keys)
        while len(waiting):
            free = self.slots[at] < 0
            self.slots[at[free]] = waiting[free]  # of several keys for one slot, the last one stays
            self.keys[at[free]] = keys[waiting[free]]
            lost = self.slots[at] != waiting
            waiting, at = waiting[lost], (at[lost] + 1) & self.mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * SPREAD[0]) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = self._home(keys)
        found = self.slots[at]
        open_ = np.flatnonzero((found >= 0) & (self.keys[at] != keys))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            now = at[open_]
            found[open_] = self.slots[now]
            open_ = open_[(found[open_] >= 0) & (self.keys[now] != keys[open_])]
        return found
