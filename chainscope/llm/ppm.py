"""Language-model scores by prediction by partial matching.

The model is a trie of byte contexts of up to ``ORDER`` bytes, counted over all
documents to learn from. A byte is predicted in the longest context the trie
knows; if it never followed there, the model escapes to the next shorter one,
leaves out the bytes already ruled out, and ends at equal chances for bytes
never seen. A document's score is the sum over its bytes and its end.

What a byte costs depends on itself and the ``ORDER`` bytes before it alone. So blocks of
documents ask for the cost of their distinct strings of that length, and the
trie stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainscope.llm.arrays import HashIndex, WordHasher, mix, utf8
from chainscope.llm.blocks import (
    answered, as_asked, block_rows, bucket_count, bucket_of, pack_blocks, packed, unpacked, with_answers)
from chainscope.session import run_dir
from chainscope.sources import tables

ORDER = 4
#: A byte that UTF-8 never uses: it stands before and after every text.
EDGE = b"\xff"
#: Marks names of words; the mark alone is the end of a text.
WORD = np.uint64(1 << 63)
BLOCK_BYTES = 8 << 20
#: Text bytes whose words are hashed at a time.
CHUNK = 1 << 18


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``ORDER`` bytes before it as one number, and where each text starts.

    A text has one entry a byte and one for its end.
    """
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    data = np.frombuffer(EDGE * ORDER + (EDGE * (ORDER + 1)).join(texts) + EDGE, np.uint8)
    strings = data[:-ORDER].astype(np.uint64)
    for i in range(1, ORDER + 1):
        strings <<= np.uint64(8)
        strings |= data[i:len(data) - ORDER + i]
    gaps = np.cumsum(lengths + ORDER)[:-1, None] - np.arange(1, ORDER + 1)
    return np.delete(strings, gaps.ravel()), np.concatenate([[0], np.cumsum(lengths)])


def counted(names: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names and how often each occurs where ``learn`` is true."""
    learned, count = np.unique(names[learn], return_counts=True)
    distinct = np.union1d(learned, names[~learn])
    total = np.zeros(len(distinct), np.int64)
    total[np.searchsorted(distinct, learned)] = count
    return distinct, total


class Names:
    """The distinct byte strings and words of a block's texts, with their counts in the texts to learn from."""

    def __init__(self, texts: pa.Array, learn: np.ndarray, buckets: int) -> None:
        data = [(t or b"").lower() for t in texts.cast(pa.binary()).to_pylist()]
        self.strings, self.string_starts = byte_strings(data)
        self.words, self.word_starts = text_words(data)
        self.distinct, count = counted(self.strings, np.repeat(learn, np.diff(self.string_starts)))
        self.distinct_words, word_count = counted(self.words, np.repeat(learn, np.diff(self.word_starts)))
        self.keys = np.concatenate([self.distinct, self.distinct_words])
        self.counts = np.concatenate([count, word_count])
        # All strings with the same two bytes before the last one meet, for they share contexts.
        shared = np.concatenate([self.distinct >> np.uint64(8) & np.uint64(0xFFFF), self.distinct_words])
        self.buckets = bucket_of(mix(shared + np.uint64(1)), buckets)


def text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words of each text and its end, and where each text starts."""
    hasher, parts, counts, first, size = WordHasher(), [], [], 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK or i == len(texts) - 1:
            words, starts = hasher(*utf8(pa.array(texts[first:i + 1], pa.binary())))
            parts.append(np.insert(words | WORD | np.uint64(1), starts[1:], WORD))
            counts.append(np.diff(starts) + 1)
            first, size = i + 1, 0
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


class Level:
    """For each row of a table of byte strings, what the trie holds of its last ``length`` bytes.

    ``n`` counts the string, ``total`` and ``kinds`` all bytes and distinct ones after
    its context, and ``ruled_out`` what those distinct bytes count in the next shorter context.
    """

    def __init__(self, strings: np.ndarray, n: np.ndarray, length: int, shorter: np.ndarray) -> None:
        tail = strings & np.uint64((1 << 8 * length) - 1)
        _, first, row = np.unique(tail, return_index=True, return_inverse=True)
        count = np.bincount(row, n)
        _, context = np.unique(tail[first] >> np.uint64(8), return_inverse=True)
        known = count > 0
        self.n = count[row]
        self.total, self.kinds, self.ruled_out = (
            np.bincount(context, w)[context][row] for w in (count, known, known * shorter[first]))


def tail_counts(strings: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    _, row = np.unique(strings & np.uint64((1 << 8 * length) - 1), return_inverse=True)
    return np.bincount(row, n)[row]


def costs(strings: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each distinct string after the bytes before it.

    ``strings`` must hold all known ones that share two bytes before the last;
    ``pairs`` counts every two neighbouring bytes of the corpus (65,536 numbers).
    """
    every = np.arange(1 << 16, dtype=np.uint64)
    singles = pairs.reshape(256, 256).sum(axis=0)
    pair, last = (strings & np.uint64(0xFFFF)).astype(np.int64), (strings & np.uint64(0xFF)).astype(np.int64)
    shorter = {length: tail_counts(strings, n, length - 1) for length in range(4, ORDER + 2)} | {3: pairs[pair]}
    levels = [Level(strings, n, length, shorter[length]) for length in range(ORDER + 1, 2, -1)]
    low = Level(every, pairs, 2, np.tile(singles, 256))
    for name in ("n", "total", "kinds", "ruled_out"):
        setattr(low, name, getattr(low, name)[pair])
    lowest = Level(np.arange(256, dtype=np.uint64), singles, 1, np.zeros(256))
    for name in ("n", "total", "kinds", "ruled_out"):
        setattr(lowest, name, getattr(lowest, name)[last])
    cost, open_ = np.zeros(len(strings)), np.ones(len(strings), bool)
    out, out_kinds = np.zeros(len(strings)), np.zeros(len(strings))
    for level in (*levels, low, lowest):
        new = level.kinds - out_kinds
        use = open_ & (level.total > 0) & (new > 0)  # a context without new bytes is passed through
        found = use & (level.n > 0)
        share = np.where(found, level.n, new)[use] / (level.total - out + new)[use]
        cost[use] += np.log10(share)
        open_ &= ~found
        known = level.total > 0
        out, out_kinds = np.where(known, level.ruled_out, out), np.where(known, level.kinds, out_kinds)
    cost[open_] -= np.log10(256 - out_kinds[open_])
    return cost


def count_pairs(blocks: DataFrame, text: str, learn: str) -> np.ndarray:
    """How often each byte follows each other one in the texts to learn from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, _ in block_rows(batches):
            texts = rows.field(text).filter(pc.fill_null(rows.field(learn), False)).cast(pa.binary())
            strings = byte_strings([(t or b"").lower() for t in texts.to_pylist()])[0] if len(texts) else np.zeros(0, np.uint64)
            pair, count = np.unique((strings & np.uint64(0xFFFF)).astype(np.uint16), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int32()), pa.array(count, pa.int64())], names=["pair", "n"])

    pairs = np.zeros(1 << 16, np.int64)
    for r in blocks.mapInArrow(run, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[r["pair"]] = r["n"]
    return pairs


def score_texts(docs: DataFrame, learn: Column, text: str = "text", work: str | None = None) -> DataFrame:
    """Add the model's score and that of a plain word count model to every row.

    The models learn from the rows where ``learn`` is true and score all.
    Letters A-Z count as a-z; a null text counts as empty and still has an end. New columns are
    ``n_tokens`` (words and the end), ``n_known`` (those seen in learning),
    ``train_tokens``, ``base_score`` and ``score`` (log10 probabilities).
    Input columns named like these are replaced. Results between steps lie in ``work``.
    """
    work = work or run_dir(docs.sparkSession, "scores")
    new = StructType.fromDDL("n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    docs = docs.withColumn("_learn", learn).drop(*new.names)
    schema = StructType([*docs.schema.fields, *new.fields])
    buckets = bucket_count(docs)
    blocks = pack_blocks(docs, text, f"{work}/blocks", BLOCK_BYTES)
    pairs = count_pairs(blocks, text, "_learn")

    def names(rows: pa.StructArray) -> Names:
        return Names(rows.field(text), pc.fill_null(rows.field("_learn"), False).to_numpy(zero_copy_only=False), buckets)

    def ask(rows: pa.StructArray, _: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        asked = names(rows)
        return asked.buckets, np.hstack([packed(asked.keys, 8), packed(asked.counts, 4)])

    def answer(asked: np.ndarray) -> tuple[np.ndarray, int, int]:
        keys, counts = unpacked(asked[:, :8]), unpacked(asked[:, 8:])
        distinct, row = np.unique(keys, return_inverse=True)
        n = np.bincount(row, counts)
        word = distinct >= WORD
        value = np.where(word, n, 0.0)
        value[~word] = costs(distinct[~word], n[~word], pairs)
        return value[row], int(n[word].sum()), int((n[word] > 0).sum())

    answers = answered(blocks, ask, answer, 12, f"{work}/answers")
    sums = answers.groupBy("bucket").agg(F.max("first").alias("n"), F.max("second").alias("v")).agg(F.sum("n"), F.sum("v")).first()
    tokens, distinct = sums[0] or 0, sums[1] or 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, earlier in block_rows(batches):
            asked = names(rows)
            values = as_asked(asked.buckets, np.frombuffer(earlier[0], np.float64))
            cost, known = values[:len(asked.distinct)], values[len(asked.distinct):]
            scores = np.add.reduceat(cost[HashIndex(asked.distinct).find(asked.strings)], asked.string_starts[:-1])
            seen = known[np.searchsorted(asked.distinct_words, asked.words)]
            n = np.diff(asked.word_starts)
            base = np.add.reduceat(np.log10(seen + 1), asked.word_starts[:-1]) - n * np.log10(tokens + distinct + 1)
            n_known = np.add.reduceat((seen > 0).astype(np.int64), asked.word_starts[:-1])
            yield pa.RecordBatch.from_arrays(
                [*rows.flatten(), pa.array(n), pa.array(n_known), pa.array(np.full(len(n), tokens)), pa.array(base), pa.array(scores)],
                names=schema.names)

    return with_answers(blocks, answers).mapInArrow(score, schema).drop("_learn")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of all documents; those whose id has the checksum remainder 2 (of 7) are held out from learning."""
    docs = tables.read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))
    scored = score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
