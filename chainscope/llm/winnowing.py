"""Document fingerprints by winnowing.

All k-grams of a text are hashed; from every window of neighbouring hashes the
least is selected, the rightmost one of equals. Two texts that share a run of at
least ``window + gram - 1`` characters therefore share a selected hash, and
positions say where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope.llm.arrays import SPREAD, add_columns, mix

GRAM, WINDOW = 16, 32


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit hash of each run of ``gram`` values, combined from runs of doubling length."""
    sums, length = mix((codes.astype(np.uint64) + np.uint64(1)) * SPREAD[0]), 1
    while length < gram:
        step = min(length, gram - length)
        sums = sums[:len(sums) - step] * SPREAD[1] + sums[step:]
        sums ^= sums >> np.uint64(32)
        length += step
    return mix(sums) >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes of a text and their positions (code points from 0), in order.

    A text shorter than ``gram`` is one gram; one with fewer grams than
    ``window`` is one window; an empty text has no hashes.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    hashes = gram_hashes(codes, min(gram, len(codes)))
    # The upper half is the hash and the lower half falls with the position, so ties go to the right.
    least = (hashes << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    length, window = 1, min(window, len(hashes))
    while length < window:
        step = min(length, window - length)
        least = np.minimum(least[:len(least) - step], least[step:])
        length += step
    chosen = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))]
    positions = np.uint64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF))
    return (chosen >> np.uint64(32)).astype(np.int64), positions.astype(np.int32)


def fingerprint_texts(docs: DataFrame, columns: list[str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add ``<column>_hashes`` and ``<column>_positions`` for each text column named.

    A null text counts as empty and has empty lists. Input columns of those names are replaced.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        arrays = []
        for c in columns:
            found = [winnow(value or "", gram, window) for value in batch.column(c).to_pylist()]
            ends = np.cumsum([0, *(len(hashes) for hashes, _ in found)]).astype(np.int32)
            arrays += [pa.ListArray.from_arrays(ends, np.concatenate(parts)) for parts in zip(*found)]
        return arrays

    new = ", ".join(f"`{c}_hashes` array<bigint>, `{c}_positions` array<int>" for c in columns)
    return add_columns(docs, new, lambda: compute, columns[0])


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two hash lists; two empty lists are alike."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))), F.lit(1.0))
