"""Similarity join of documents on word n-grams with chosen paths.

Each text is the set of its five-word shingles. In every run a set picks a few of
its shingles by a hash that all sets share, about one in ``THRESHOLD`` times its size, and goes to
their buckets; similar sets pick a common one with a known chance. Small
buckets are compared by brute force, large ones are split by further
shingles first. Runs repeat until the chance to miss a pair is below target.

Buckets compare short sketches and only propose groups. Within each group
every pair is then measured on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.arrays import SPREAD, WordHasher, binary_rows, mix, slices, utf8
from chainscope.llm.blocks import bucket_count
from chainscope.llm.components import components
from chainscope.session import discard, run_dir
from chainscope.sources import tables

WORDS, THRESHOLD, RECALL = 5, 0.8, 0.9999
#: Members of a bucket that are compared at once, and how often larger buckets are split before they are dealt into cells.
LARGEST, DEPTH = 8192, 3
#: One-bit minimum hashes of a sketch, and the differing bits up to which a pair stays (a similarity of 0.6; a pair
#: at the threshold exceeds it less than once in a million, as further runs can't bring it back).
BITS = 256
MOST_BITS = int(BITS * (1 - 0.6) / 2)
#: Members of a group that one cell measures; larger groups take several cells.
CELL = 2048
FACTORS = (mix(np.arange(1, BITS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def run_count(recall: float) -> int:
    """Runs after which a pair at the threshold has met with the wanted chance, also in buckets split to full depth.

    At each level such a pair has one common pick on average if one set contains the other, and more if not.
    """
    met = 1.0
    for _ in range(DEPTH):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def alone(name: np.uint64) -> np.ndarray:
    """Three tokens for the only shingle of a text, since 32 bits would take different short texts for equal ones."""
    return np.sort((mix(name + SPREAD) >> np.uint64(32)).astype(np.uint32))


def shingles(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; one of fewer words has a single shingle, one without words none."""
    words, first = WordHasher()(data, starts)
    names = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        names *= SPREAD[0]
        names[:max(0, len(words) - k)] += words[k:]
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            own = np.unique((mix(names[a:b - WORDS + 1].copy()) >> np.uint64(32)).astype(np.uint32))
            out.append(own if len(own) > 1 else alone(names[a]))
        else:
            whole = mix(words[a:b] * np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64)).sum()
            out.append(alone(whole) if b > a else np.zeros(0, np.uint32))
    return out


def set_name(tokens: np.ndarray) -> int:
    return int(mix(mix(tokens.astype(np.uint64) * SPREAD[0]).sum(keepdims=True))[0] >> np.uint64(1))


def sketch(tokens: np.ndarray) -> bytes:
    least = np.full(BITS, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(tokens), 512):
        mixed = tokens[a:a + 512, None] * FACTORS
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        np.minimum(least, mixed.min(axis=0), out=least)
    return np.packbits((least * np.uint32(0x297A2D39) >> np.uint32(31)).astype(bool)).tobytes()


def picks(tokens: np.ndarray, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longer paths: for each given path the shingles that this set picks next, and which path each came from."""
    salted = mix(tokens.astype(np.uint64)[None, :] * SPREAD[0] + mix(paths.copy())[:, None])
    come, token = np.nonzero(salted < np.uint64(min(2 ** 64 - 1, int(2 ** 64 / (THRESHOLD * max(1, len(tokens)))))))
    return mix(salted[come, token] + np.uint64(1)).astype(np.int64), come


def text_key(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def store_sets(docs: DataFrame, text: str, path: str) -> DataFrame:
    """One row a text: its key and its set's name (``node``), size, shingles, sketch and first paths."""
    runs = np.arange(1, run_count(RECALL) + 1, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 19):
            sets = shingles(*utf8(batch.column("text")))
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays([
                batch.column("text_key"), pa.array(map(set_name, sets), pa.int64()), pa.array(np.diff(ends), pa.int64()),
                binary_rows(np.concatenate(sets), ends), pa.array([sketch(s) for s in sets], pa.binary()),
                pa.array([picks(s, runs)[0] for s in sets], pa.list_(pa.int64()))],
                names=["text_key", "node", "size", "shingles", "sketch", "paths"])

    (docs.select(text_key(text).alias("text_key"), F.coalesce(text, F.lit("")).alias("text")).dropDuplicates(["text_key"])
     .mapInArrow(run, "text_key binary, node bigint, size bigint, shingles binary, sketch binary, paths array<bigint>")
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def columns_of(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[n].to_numpy() for n in names]


def propose(rows: pa.Table) -> pa.Table:
    """Pairs with like sketches in each bucket (``key``), only as many as connect the alike."""
    rows = rows.sort_by([("key", "ascending"), ("node", "ascending")])
    key, node, size = columns_of(rows, "key", "node", "size")
    bits = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(rows), -1)
    parent = np.arange(len(rows))

    def root(at: np.ndarray) -> np.ndarray:
        while (parent[at] != at).any():
            at = parent[at]
        return at

    left, step, found = np.arange(len(rows)), 0, []
    while len(left):
        step += 1
        left = left[left + step < len(rows)]
        left = left[key[left] == key[left + step]]
        a, b = left, left + step
        near = np.minimum(size[a], size[b]) >= THRESHOLD * np.maximum(size[a], size[b])
        a, b = a[near], b[near]
        near = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1) <= MOST_BITS
        a, b = a[near], b[near]
        one, other = root(a), root(b)
        new = one != other
        parent[np.maximum(one, other)[new]] = np.minimum(one, other)[new]
        found.append(np.stack([node[a[new]], node[b[new]]]))
    pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return pa.table({"left": pairs[0], "right": pairs[1]})


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets have in common."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 1024
    for first in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        shared += holds @ holds.T
    return shared


def measure(rows: pa.Table) -> pa.Table:
    """For every set its links within its cell, and the first set of the cell it is connected to."""
    rows = rows.sort_by([("cell", "ascending"), ("node", "ascending")])
    cell, node, size, part, split = columns_of(rows, "cell", "node", "size", "part", "across")
    sets = [np.frombuffer(s, np.uint32) for s in rows["shingles"].to_pylist()]
    label, links = node.copy(), np.zeros(len(rows), np.int64)
    ends = np.flatnonzero(np.diff(cell)) + 1
    for a, b in zip([0, *ends.tolist()], [*ends.tolist(), len(rows)]):
        shared = shared_counts(sets[a:b])
        linked = np.empty(shared.shape, bool)
        for at in range(a, b, 256):  # the comparison takes several times the room of its result
            some, common = size[at:min(b, at + 256), None], shared[at - a:at - a + 256]
            linked[at - a:at - a + 256] = common >= THRESHOLD * (some + size[None, a:b] - common) - 1e-3
        del shared
        np.fill_diagonal(linked, False)
        if split[a]:
            linked &= part[a:b, None] != part[None, a:b]
        links[a:b] = linked.sum(axis=1)
        first, before = np.arange(b - a, dtype=np.int32), None
        while before is None or (first != before).any():
            before = first
            first = np.minimum(first, np.where(linked, first[None, :], b - a).min(axis=1))
            first = first[first]
        label[a:b] = node[a:b][first]
    return pa.table({"node": node, "label": label, "links": links})


def in_cells(members: DataFrame, key: str, most: int, cell: int) -> DataFrame:
    """Deal groups of over ``most`` members into cells, so that every two members meet in exactly one as a pair.

    Adds ``cell``, ``part`` and ``across`` (whether only members of different parts are to be paired).
    """
    sizes = members.groupBy(key).count().filter(F.col("count") > most)
    parts = F.coalesce(F.ceil(F.col("count") / cell), F.lit(1)).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    return (members.join(sizes, key, "left").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("cell", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
            .withColumn("across", F.col("part") != F.col("other")).drop("count", "other"))


def split_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Send the members of large buckets on along longer paths."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(s, np.uint32) for s in batch.column("shingles").to_pylist()]
            paths = [picks(s, np.array([k], np.int64).view(np.uint64))[0] for s, k in zip(sets, batch.column("key").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(paths, pa.list_(pa.int64()))], names=["node", "paths"])

    longer = members.select("key", "node").join(sets.select("node", "shingles"), "node").mapInArrow(run, "node bigint, paths array<bigint>")
    return longer.select("node", F.explode("paths").alias("key")).join(sets.select("node", "size", "sketch"), "node")


def similar_sets(sets: DataFrame, work: str, largest: int = LARGEST, cell: int = CELL) -> DataFrame:
    """(node, label, links) for all sets with a partner: the class they are in and how many others they are similar to."""
    spark, buckets = sets.sparkSession, bucket_count(sets)
    sets = sets.dropDuplicates(["node"])
    members = sets.select("node", "size", "sketch", F.explode(F.array_distinct("paths")).alias("key"))
    bucket = lambda key: F.pmod(F.xxhash64(key), F.lit(buckets))
    for depth in range(DEPTH):
        members.write.parquet(f"{work}/members_{depth}")
        members = spark.read.parquet(f"{work}/members_{depth}")
        large = members.groupBy("key").count().filter(F.col("count") > largest).select("key")
        last = depth == DEPTH - 1 or large.isEmpty()
        small = members if last else members.join(large, "key", "left_anti")
        if last:  # what no path splits any further
            small = in_cells(members, "key", largest, largest // 2).withColumn("key", F.col("cell"))
        (small.select("key", "node", "size", "sketch").groupBy(bucket("key")).applyInArrow(propose, "left bigint, right bigint")
         .write.mode("append").parquet(f"{work}/pairs"))
        if last:
            break
        members = split_buckets(members.join(large, "key", "left_semi"), sets)
    groups = components(spark.read.parquet(f"{work}/pairs"), "left", "right")
    dealt = in_cells(groups.withColumnRenamed("label", "group"), "group", cell, cell // 2)
    (dealt.join(sets.select("node", "size", "shingles"), "node")
     .select("cell", "node", "size", "part", "across", "shingles").groupBy(bucket("cell"))
     .applyInArrow(measure, "node bigint, label bigint, links bigint").write.parquet(f"{work}/measured"))
    measured = spark.read.parquet(f"{work}/measured")
    return (components(measured, "node", "label")
            .join(measured.groupBy("node").agg(F.sum("links").alias("links")), "node"))


def join_similar(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``class_id`` and ``n_links`` to every row.

    Texts are linked if their sets have a Jaccard similarity of ``THRESHOLD`` or
    more; linked texts and those with equal sets form a class. Its id is the least ``key`` in
    it (null if all are null). ``n_links`` counts the different sets that a text is linked to; copies don't add to it.
    Null and empty texts, and others without words, are alike. Input columns
    named like new ones are replaced.
    """
    spark = docs.sparkSession
    work, classes = run_dir(spark, "similar"), run_dir(spark, "classes")
    docs = docs.drop("class_id", "n_links", "_class", "_text_key")
    sets = store_sets(docs, text, f"{work}/sets")
    found = similar_sets(sets, work)
    texts = sets.select(F.col("text_key").alias("_text_key"), "node").join(found, "node", "left").select(
        "_text_key", F.coalesce("label", "node").alias("_class"), F.coalesce("links", F.lit(0)).alias("n_links"))
    keyed = docs.withColumn("_text_key", text_key(text))
    least = keyed.select("_text_key", F.col(key).alias("_id")).join(texts, "_text_key").groupBy("_class").agg(F.min("_id").alias("class_id"))
    texts.join(least, "_class").write.parquet(f"{classes}/texts")
    discard(spark, work)  # the shingles of all texts take more room than the texts
    return keyed.join(spark.read.parquet(f"{classes}/texts"), "_text_key").drop("_text_key")


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is the least of their class, one a class even if rows repeat."""
    joined = join_similar(docs, text, key)
    return joined.filter(F.col(key).eqNullSafe(F.col("class_id"))).dropDuplicates(["_class"]).select(*docs.columns)


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-equal documents that each document belongs to, and its number of links."""
    docs = tables.read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return join_similar(docs).select("doc_id", "class_id", "n_links")
