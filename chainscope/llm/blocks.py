"""Questions that blocks of documents put to the whole corpus.

Documents are packed into blocks of a few megabytes. Each block sends its
distinct names (of words or byte strings) to buckets; all blocks that know a name meet in the
same bucket, which answers every name of every block. A name goes out once a
block however often it occurs there, so frequent names don't pile up, and
answers come back in the order in which the block asked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from chainscope.llm.arrays import binary_rows, slices

#: Text bytes of a block (a longer text is a block of its own).
BLOCK_BYTES = 4 << 20
#: Blocks in a stored file. Spark decodes up to 4096 rows of a file at once, whatever their size.
FILE_BLOCKS = 16
BUCKETS_PER_PARTITION = 4
#: Text bytes whose names a bucket takes, if the buckets are counted by the size of the corpus (up to a name a byte).
BUCKET_BYTES = 4 << 20

#: From a block's documents and its earlier answers: the bucket of each name and the names, one row of bytes each.
Ask = Callable[[pa.StructArray, list[bytes]], tuple[np.ndarray, np.ndarray]]
#: From all names that reached a bucket: an answer to each, and two numbers about the bucket.
Answer = Callable[[np.ndarray], tuple[np.ndarray, int, int]]


def pack_blocks(docs: DataFrame, text: str, path: str, limit: int = BLOCK_BYTES) -> DataFrame:
    """Store documents as rows (block, size, docs) at ``path``.

    ``size`` counts the bytes of the texts; ``docs`` holds all columns of its documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, text, limit):
            rows = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.to_struct_array())
            size = pc.sum(pc.binary_length(batch.column(text)), min_count=0).cast(pa.int64()).as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([size], pa.int64()), rows], names=["block", "size", "docs"])
            block += 1

    schema = StructType([
        StructField("block", LongType()), StructField("size", LongType()), StructField("docs", ArrayType(docs.schema))])
    docs.mapInArrow(run, schema).write.option("compression", "zstd").option("maxRecordsPerFile", FILE_BLOCKS).parquet(path)
    return docs.sparkSession.read.parquet(path)


def packed(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bytes of 64-bit values, one row each."""
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def unpacked(rows: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(rows), 8), np.uint8)
    wide[:, :rows.shape[1]] = rows
    return wide.view("<u8").ravel()


def bucket_of(names: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets by the upper half of 64-bit names."""
    return ((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def bucket_count(df: DataFrame) -> int:
    return BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def buckets_for(blocks: DataFrame) -> int:
    """Buckets that keep each one small, however large the corpus."""
    return math.ceil((blocks.agg(F.sum("size")).first()[0] or 0) / BUCKET_BYTES)


def by_bucket(buckets: np.ndarray) -> np.ndarray:
    """The order that brings names to their buckets; 16 bits sort several times as fast."""
    return np.argsort(buckets.astype(np.uint16) if buckets.max(initial=0) < 1 << 16 else buckets, kind="stable")


def answered(blocks: DataFrame, ask: Ask, answer: Answer, width: int, path: str) -> DataFrame:
    """Put the names of all blocks to their buckets and store the answers at ``path``.

    A name has ``width`` bytes. Blocks from ``with_answers`` hand what they carry to ``ask``.
    The stored rows are (block, bucket, answer, first, second), the last two as given for the bucket.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, docs, earlier in block_rows(batches):
            buckets, names = ask(docs, earlier)
            order = by_bucket(buckets)
            ends = np.flatnonzero(np.diff(buckets[order], append=-1)) + 1
            if len(order):
                names = np.ascontiguousarray(names[order])
                yield pa.RecordBatch.from_arrays([
                    pa.array(buckets[order][ends - 1], pa.int32()), pa.array(np.full(len(ends), block), pa.int64()),
                    binary_rows(names.ravel(), np.concatenate([[0], ends]) * names.shape[1])], names=["bucket", "block", "names"])

    def reply(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        names = [np.frombuffer(value, np.uint8) for value in group["names"].to_pylist()]
        ends = np.cumsum([0, *(len(n) // width for n in names)])
        answers, first, second = answer(np.concatenate(names).reshape(-1, width))
        n = len(group)
        return pa.table([group["block"], group["bucket"], binary_rows(answers, ends),
                         pa.array([first] * n, pa.int64()), pa.array([second] * n, pa.int64())],
                        names=["block", "bucket", "answer", "first", "second"])

    (blocks.mapInArrow(send, "bucket int, block bigint, names binary").groupBy("bucket")
     .applyInArrow(reply, "block bigint, bucket int, answer binary, first bigint, second bigint")
     .write.parquet(path))
    return blocks.sparkSession.read.parquet(path)


def with_answers(blocks: DataFrame, *rounds: DataFrame) -> DataFrame:
    """Blocks with their answers, one column a round (null if a block had nothing to ask)."""
    for i, answers in enumerate(rounds):
        parts = F.sort_array(F.collect_list(F.struct("bucket", "answer")))
        joined = answers.groupBy("block").agg(parts.alias(f"answers_{i}"))
        blocks = blocks.join(joined, "block", "left")
    return blocks


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.StructArray, list[bytes]]]:
    """Each block's id, documents, and answers by round in the order of asking."""
    for batch in batches:
        rounds = [c for c in batch.schema.names if c.startswith("answers_")]
        for row in range(len(batch)):
            docs = batch.column("docs").slice(row, 1).flatten()
            earlier = [b"".join(part["answer"] for part in batch.column(c)[row].as_py() or []) for c in rounds]
            yield batch.column("block")[row].as_py(), docs, earlier


def as_asked(buckets: np.ndarray, answers: np.ndarray) -> np.ndarray:
    """Answers, which come by bucket, in the order of the names that ``ask`` gave."""
    out = np.empty_like(answers)
    out[by_bucket(buckets)] = answers
    return out
