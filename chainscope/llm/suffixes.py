"""Removal of repeated passages with difference-cover samples.

A passage is repeated if the same ``LENGTH`` bytes also start anywhere else.
Sorting every suffix of a corpus would move many times its size, so only the
suffixes at the places of a difference cover are compared first: whatever the
distance of two equal passages, both hold a sample at the same offset. Strings get names from
three names of shorter strings each, recursively, so that equal names mean equal strings. The
remaining suffixes are merged in afterwards, where a sample left the case open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainscope.llm.arrays import SPREAD, mix, utf8
from chainscope.llm.blocks import (
    answered, as_asked, block_rows, bucket_count, bucket_of, buckets_for, pack_blocks, packed, unpacked, with_answers)
from chainscope.session import run_dir
from chainscope.sources import tables

LENGTH = 200
#: Every distance is a difference of two of these places, modulo the period.
COVER, PERIOD = np.array([0, 2, 6, 24, 29, 40, 43, 55, 68, 75, 76, 85]), 133
#: A string of each length is named by three strings of a shorter length, which start at the given offsets.
TRIPLES = {24: (8, 8, 16), 68: (24, 22, 44), 200: (68, 66, 132), 332: (200, 66, 132)}
SAMPLE, AROUND = LENGTH - PERIOD + 1, LENGTH + PERIOD - 1
#: Text bytes of a block; a task holds several 64-bit numbers for each of them.
BLOCK_BYTES = 2 << 20
#: Elements named at a time, so that the work stays in the processor's cache.
CHUNK = 1 << 15
#: Answers about a sample: its string is unique, or repeated, or repeated with all that is around it; of the
#: last kind, one block stands for the others.
REPEATED, SETTLED, STANDS = 1, 2, 3


def join_names(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    names = first * SPREAD[0]
    names += second
    names *= SPREAD[1]
    names ^= names >> np.uint64(31)
    names += third
    names *= SPREAD[2]
    names ^= names >> np.uint64(29)
    return names


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the distinct values in ascending order: a place of each, the rank of every value, and how often each occurs.

    ``np.unique`` finds the first place of each, for which it sorts several times as long.
    """
    order = np.argsort(values)
    new = np.diff(values[order], prepend=~values[order[:1]]) != 0
    rank = np.empty(len(values), np.int32)
    rank[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    first = np.flatnonzero(new)
    return order[first], rank, np.diff(first, append=len(values))


class Block:
    """The bytes of a block's texts with names for their strings."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.starts = utf8(texts)
        self.base = np.empty(max(0, len(self.data) - SAMPLE + 1), np.uint64)
        for at in range(0, len(self.base), CHUNK):
            part = self.data[at:at + CHUNK + SAMPLE - 1]
            names = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).copy()  # eight bytes name themselves
            for length in (24, SAMPLE):
                _, b, c = TRIPLES[length]
                end = len(names) - c
                names = join_names(names[:end], names[b:b + end], names[c:])
            self.base[at:at + CHUNK] = names

    def names(self, at: np.ndarray, length: int) -> np.ndarray:
        """Names of the strings that start at the given places."""
        if length == SAMPLE:
            return self.base[at]
        if len(at) > CHUNK:
            return np.concatenate([self.names(at[a:a + CHUNK], length) for a in range(0, len(at), CHUNK)])
        shorter, b, c = TRIPLES[length]
        return join_names(self.names(at, shorter), self.names(at + b, shorter), self.names(at + c, shorter))

    def samples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the difference cover in each text that a sample fits behind, with start and end of their text."""
        lengths = np.diff(self.starts)
        grid = (np.arange(lengths.max(initial=0) // PERIOD + 1)[:, None] * PERIOD + COVER).ravel()
        counts = np.searchsorted(grid, lengths - SAMPLE, side="right")
        begin = np.repeat(self.starts[:-1], counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return begin + grid[place], begin, np.repeat(self.starts[1:], counts)

    def covered(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which bytes lie in any of the ranges (ends included), given with both ends in ascending order."""
        edge = np.zeros(len(self.data) + 1, np.int8)
        apart = np.flatnonzero(first[1:] > last[:-1] + 1) + 1
        edge[first[apart]] = 1
        edge[last[apart - 1] + 1] = -1
        edge[first[:1]] = 1
        edge[last[-1:] + 1] = -1
        return np.cumsum(edge[:-1], dtype=np.int8).view(bool)


class Samples:
    """A block's samples, reduced to distinct pairs of a sample's own name and the name of what is around it."""

    def __init__(self, block: Block, buckets: int) -> None:
        self.at, self.begin, self.end = block.samples()
        own = block.names(self.at, SAMPLE)
        around = np.zeros(len(own), np.uint64)
        inside = (self.at - self.begin >= PERIOD - 1) & (self.end - self.at >= LENGTH)
        around[inside] = block.names(self.at[inside] - (PERIOD - 1), AROUND) << np.uint64(2) | np.uint64(1)
        one, self.pair, count = distinct(mix(own * SPREAD[1] + around))
        self.own = own[one]
        #: Bit 0: the text goes on far enough on both sides; bit 1: the block has this pair more than once.
        self.around = around[one] | (count > 1).astype(np.uint64) << np.uint64(1)
        self.buckets = bucket_of(self.own, buckets)

    def packed(self) -> np.ndarray:
        return np.hstack([packed(self.own, 6), packed(self.around, 6)])


def compare_samples(names: np.ndarray) -> tuple[np.ndarray, int, int]:
    """What is known of each sample after all blocks have sent theirs."""
    own, around = unpacked(names[:, :6]), unpacked(names[:, 6:])
    times = 1 + (around >> np.uint64(1) & np.uint64(1)).astype(np.int64)
    _, group = np.unique(own, return_inverse=True)
    answers = (np.bincount(group, times)[group] > 1).astype(np.uint8)
    whole = np.flatnonzero((around & np.uint64(1) > 0) & (answers > 0))
    pairs = mix(own[whole] * SPREAD[1] + (around[whole] >> np.uint64(2)))
    _, first, group = np.unique(pairs, return_index=True, return_inverse=True)
    settled = np.bincount(group, times[whole])[group] > 1 if len(whole) else np.zeros(0, bool)
    answers[whole[settled]] = SETTLED
    answers[whole[settled & (first[group] == np.arange(len(whole)))]] = STANDS
    return answers, 0, 0


class OpenStarts:
    """The starts that samples leave open, to be compared one by one.

    These are the starts near a repeated sample that is not settled. Settled
    starts go along from the block that stands for the others, so that each open start can find its like.
    """

    def __init__(self, block: Block, buckets: int, answers: bytes) -> None:
        samples = Samples(block, buckets)
        found = as_asked(samples.buckets, np.frombuffer(answers, np.uint8))[samples.pair]
        first = np.maximum(samples.begin, samples.at - (PERIOD - 1))
        last = np.minimum(samples.at, samples.end - LENGTH)
        near = (found >= REPEATED) & (first <= last)
        stands = block.covered(first[found == STANDS], last[found == STANDS])
        self.settled = block.covered(first[found >= SETTLED], last[found >= SETTLED])
        self.places = np.flatnonzero(block.covered(first[near], last[near]) & (~self.settled | stands))
        names = block.names(self.places, LENGTH)
        names &= ~np.uint64(1)
        one, self.name, count = distinct(names)
        names = names[one]
        #: Bit 0: the block has this string more than once.
        self.names = names | (count > 1).astype(np.uint64)
        # The lower half picks the bucket, since only the low bytes of a name are sent.
        self.buckets = bucket_of(mix(names.copy()), buckets)


def compare_starts(names: np.ndarray) -> tuple[np.ndarray, int, int]:
    values = unpacked(names)
    _, group = np.unique(values >> np.uint64(1), return_inverse=True)
    return (np.bincount(group, 1 + (values & np.uint64(1)).astype(np.int64))[group] > 1).astype(np.uint8), 0, 0


def remove_repeats(docs: DataFrame, text: str = "text", work: str | None = None) -> DataFrame:
    """Add ``n_bytes``, ``removed`` and ``kept`` to every row: its length, removed byte ranges and remaining bytes.

    Removed is each byte within ``LENGTH`` bytes that also start at any other
    place, in the same text or another; all copies go, overlaps count. Texts are
    UTF-8 bytes, and a null counts as empty. Input columns named like new ones are replaced. Results between steps lie in ``work``.
    """
    work = work or run_dir(docs.sparkSession, "repeats")
    kept = docs.drop("n_bytes", "removed", "kept")
    blocks = pack_blocks(kept, text, f"{work}/blocks", BLOCK_BYTES)
    buckets = max(bucket_count(docs), buckets_for(blocks))

    def texts(rows: pa.StructArray) -> Block:
        return Block(rows.field(text))

    def ask_samples(rows: pa.StructArray, _: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        samples = Samples(texts(rows), buckets)
        return samples.buckets, samples.packed()

    def ask_starts(rows: pa.StructArray, earlier: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        starts = OpenStarts(texts(rows), buckets, earlier[0])
        return starts.buckets, packed(starts.names, 7)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, earlier in block_rows(batches):
            block = texts(rows)
            starts = OpenStarts(block, buckets, earlier[0])
            again = as_asked(starts.buckets, np.frombuffer(earlier[1], np.uint8))[starts.name] > 0
            first = np.union1d(np.flatnonzero(starts.settled), starts.places[again])
            gone = block.covered(first, first + LENGTH - 1)
            spans, remaining = [], []
            for a, b in zip(block.starts[:-1], block.starts[1:]):
                edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
                spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
                remaining.append(block.data[a:b][~gone[a:b]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*rows.flatten(), pa.array(np.diff(block.starts)), pa.array(spans, span), pa.array(remaining, pa.binary())],
                names=schema.names)

    schema = StructType([*kept.schema.fields, *StructType.fromDDL(
        "n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary").fields])
    samples = answered(blocks, ask_samples, compare_samples, 12, f"{work}/samples")
    starts = answered(with_answers(blocks, samples), ask_starts, compare_starts, 7, f"{work}/starts")
    return with_answers(blocks, samples, starts).mapInArrow(cut, schema)


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages that occur elsewhere are gone."""
    docs = tables.read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
