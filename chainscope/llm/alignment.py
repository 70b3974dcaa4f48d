"""Aligning the token ids of two tokenizers by how often their tokens share text, over a whole corpus.

Side A encodes a space and the text, side B the text alone and adds that space
itself, so both cover the same bytes. Tokens whose byte ranges overlap are
linked. Every block of documents writes its links as compressed runs, one for
each radix of the B id, sorted by B id, A id and document. Runs are merged
through a heap, some blocks at a time and then some merged runs at a time, so a
merge never holds more than a few runs however frequent a token is. Since B ids
come in order, an id's counts are complete, and its highest one known, as soon
as the merge leaves it. The counts go back the same way until each block
has those of its own links.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chainscope.llm.arrays import slices, sums_before
from chainscope.session import run_dir
from chainscope.sources import tables

#: Runs of a block, and blocks or merged runs that one merge takes.
RADIXES, FAN_IN = 32, 48
#: Bytes of text in a block, characters that are cut into words at once, and words that a task remembers.
BLOCK_BYTES, PIECE_CHARS, REMEMBERED = 4 << 20, 1 << 20, 600_000
#: A link's place in the sort order: B id, A id and the document's place in its block.
ID_BITS, DOC_BITS = 20, 24
#: A single space between two other characters: no token of either side reaches across it.
BORDER = re.compile(r"(?<=\S)(?= \S)")
A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
MEASURES = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Sides:
    """Both tokenizers, opened in each Python worker from their files' contents."""

    def __init__(self, a_json: bytes, b_model: bytes) -> None:
        self.a_json, self.b_model = a_json, b_model

    def open(self) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_buffer(self.a_json)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters.get(c, 0) for c in token)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.b_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of words that begin with the space before them."""
        return ([e.ids for e in self.a.encode_batch(words, add_special_tokens=False)],
                self.b.encode([w[1:] for w in words], num_threads=1))


class AlignedWords:
    """Alignments of the distinct words that a task has seen, as arrays that whole documents index."""

    def __init__(self, sides: Sides) -> None:
        self.sides = sides
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.good = np.zeros(0, bool)
        self.links = np.zeros(0, np.uint64)

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.place]
        if len(self.place) + len(new) > REMEMBERED:
            self.clear()
            new = list(words)
        if new:
            self._add(new)

    def find(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def _add(self, words: list[str]) -> None:
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw])
        sides = [Tokens(ids, table) for ids, table in zip(self.sides.encode(words), (self.sides.a_bytes, self.sides.b_bytes))]
        fits = np.logical_and(*(side.sizes() == sizes for side in sides))
        for side in sides:
            side.keep(fits)
        text = np.frombuffer(b"".join([r for r, f in zip(raw, fits.tolist()) if f]), np.uint8)
        differs = np.flatnonzero(np.logical_or(*(side.joined() != text for side in sides)))
        good = fits.copy()
        good[np.flatnonzero(fits)[np.searchsorted(np.cumsum(sizes[fits]), differs, "right")]] = False
        for side in sides:
            side.keep(good)
        a, b = sides
        ends_a, ends_b = a.ends(), b.ends()
        # B tokens that overlap an A token: from the one that its first byte lies in to the one that its last byte lies in.
        first = np.searchsorted(ends_b, np.concatenate([[0], ends_a[:-1]])[:len(ends_a)], "right")
        each = np.searchsorted(ends_b, ends_a, "left") - first + 1
        other = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - first, each)
        links = (b.ids[other].astype(np.uint64) << np.uint64(ID_BITS)) | np.repeat(a.ids, each).astype(np.uint64)
        n_links = np.diff(sums_before(each)[sums_before(a.count)])
        last_a, last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)  # tokens that end a group
        group_a, group_b = (np.cumsum(last) - last for last in (last_a, last_b))
        n_groups = np.diff(sums_before(last_a)[sums_before(a.count)])
        # Every token is written with what follows it, A tokens of a group before its B tokens.
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        written = list(map("".join, zip(map(str, np.concatenate([a.ids, b.ids])[order].tolist()),
                                        np.concatenate([np.where(last_a, "|", ","), np.where(last_b, ";", ",")])[order].tolist())))
        upto = sums_before(a.count + b.count).tolist()
        self.groups += ["".join(written[i:j])[:-1] for i, j in zip(upto, upto[1:])]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.counts = np.concatenate([self.counts, np.stack([a.count, b.count, n_groups, n_links], axis=1)])
        self.good, self.links = np.concatenate([self.good, good]), np.concatenate([self.links, links])
        self.link_start = sums_before(self.counts[:, 3])[:-1]


#: What this Python worker has learned, kept from one task to the next.
_known: dict[tuple[int, int], AlignedWords] = {}


def known_words(sides: Sides) -> AlignedWords:
    key = zlib.crc32(sides.a_json), zlib.crc32(sides.b_model)
    if key not in _known:
        sides.open()
        _known.clear()
        _known[key] = AlignedWords(sides)
    return _known[key]


class Tokens:
    """The ids of some words on one side, one after the other, and how many each word has."""

    def __init__(self, ids: list[list[int]], token_bytes: list[bytes]) -> None:
        self.count = np.array([len(x) for x in ids], np.int64)
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, self.count.sum())
        self.token_bytes = token_bytes
        self.width = np.array([len(t) for t in token_bytes])

    def sizes(self) -> np.ndarray:
        return np.diff(sums_before(self.width[self.ids])[sums_before(self.count)])

    def ends(self) -> np.ndarray:
        return np.cumsum(self.width[self.ids])

    def joined(self) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.token_bytes.__getitem__, self.ids.tolist())), np.uint8)

    def keep(self, words: np.ndarray) -> None:
        """Leave the other words without tokens."""
        self.ids = self.ids[np.repeat(words, self.count)]
        self.count = np.where(words, self.count, 0)


def pieces(texts: list[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
    """Texts behind a space, cut into words before every single space between other characters.

    Words come as rows (place of the text, words), about ``PIECE_CHARS`` characters at a time; a long text has several rows.
    """
    rows, size = [], 0
    for doc, text in enumerate(texts):
        text, at = " " + text if text else "", 0
        while at < len(text):
            border = BORDER.search(text, at + PIECE_CHARS) if at + PIECE_CHARS < len(text) else None
            end = border.start() if border else len(text)
            rows.append((doc, BORDER.split(text[at:end])))
            size, at = size + end - at, end
            if size >= PIECE_CHARS:
                yield rows
                rows, size = [], 0
    yield rows


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sums of their counts."""
    distinct, back = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, back, np.concatenate([np.zeros(0, np.int64), *counts]))
    return distinct, sums


def align_block(texts: list[str | None], known: AlignedWords) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Counts and group digest of each text, and the block's sorted links with how often each occurs."""
    counts, bad = np.zeros((len(texts), 4), np.int64), np.zeros(len(texts), bool)
    digests = [None] * len(texts)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    for rows in pieces(texts):
        known.learn(set().union(*(words for _, words in rows)))
        found = [np.zeros(0, np.uint64)]
        for doc, words in rows:
            at = known.find(words)
            bad[doc] |= not known.good[at].all()
            if bad[doc]:
                continue
            if digests[doc] is None:
                digests[doc] = hashlib.sha256()
            else:
                digests[doc].update(b";")
            digests[doc].update(";".join([known.groups[i] for i in at.tolist()]).encode())
            counts[doc] += known.counts[at].sum(axis=0)
            n = known.counts[at, 3]
            own = known.links[np.arange(n.sum()) + np.repeat(known.link_start[at] - np.cumsum(n) + n, n)]
            found.append((own << np.uint64(DOC_BITS)) | np.uint64(doc))
        links.append(np.unique(np.concatenate(found), return_counts=True))
    counts[bad] = 0
    keys, times = summed([x[0] for x in links], [x[1] for x in links])
    kept = ~bad[(keys & np.uint64((1 << DOC_BITS) - 1)).astype(np.int64)]
    return counts, ["" if b or d is None else d.hexdigest() for b, d in zip(bad, digests)], keys[kept], times[kept]


def pack(*columns: np.ndarray) -> bytes:
    """64-bit columns of one length, compressed with bytes of equal weight side by side."""
    planes = np.stack([c.astype("<i8" if c.dtype.kind == "i" else "<u8").view(np.uint8).reshape(-1, 8).T for c in columns])
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(run: bytes, columns: int) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(run), np.uint8).reshape(columns, 8, -1)
    first, *others = (np.ascontiguousarray(p.T).view("<u8").ravel() for p in planes)
    return [first, *(c.view(np.int64) for c in others)]


def merged(runs: list[list[np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each B id in ascending order: its distinct links over all runs, and how often each occurs."""
    def parts(number: int, links: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        ids = links >> np.uint64(ID_BITS)
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for lo, hi in zip(cuts, cuts[1:]):
            yield int(ids[lo]), number, links[lo:hi], counts[lo:hi]

    in_order = heapq.merge(*(parts(i, *run) for i, run in enumerate(runs) if len(run[0])))
    for _, same in groupby(in_order, key=itemgetter(0)):
        rows = list(same)
        yield summed([r[2] for r in rows], [r[3] for r in rows])


def write_blocks(docs: DataFrame, text: str, sides: Sides, path: str) -> DataFrame:
    """Store rows (block, docs, runs): documents with their own counts in place of the text, and their links."""
    measures = StructType.fromDDL(MEASURES)
    kept = [c for c in docs.columns if c not in {text, *measures.names}]
    docs = docs.select(F.col(f"`{text}`").alias("\ntext"), *[f"`{c}`" for c in kept])
    fields = StructType([*docs.schema.fields[1:], *measures.fields])
    schema = (StructType().add("block", "long").add("docs", ArrayType(fields))
              .add("runs", ArrayType(StructType.fromDDL("radix int, run binary"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = known_words(sides), TaskContext.get().partitionId() << 32
        for batch in slices(batches, "\ntext", BLOCK_BYTES):
            counts, digests, links, times = align_block(batch.column(0).to_pylist(), known)
            later = pa.array(np.zeros(len(batch), np.int64))  # filled in once the whole corpus is counted
            rows = pa.StructArray.from_arrays([*batch.columns[1:], *map(pa.array, counts.T), later, later, pa.array(digests, pa.string())], names=fields.names)
            radix = (links >> np.uint64(ID_BITS + DOC_BITS)) % np.uint64(RADIXES)
            runs = [{"radix": r, "run": pack(links[radix == r], times[radix == r])} for r in np.unique(radix).tolist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([block], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                pa.array([runs], pa.list_(pa.struct([("radix", pa.int32()), ("run", pa.binary())])))], names=schema.names)
            block += 1

    docs.mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def sum_runs(shift: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Merge the runs of one radix into one run of links and counts."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        runs = []
        for value in group["run"].to_pylist():
            links, counts = unpack(value, 2)
            runs.append(summed([links >> np.uint64(shift)], [counts]) if shift else (links, counts))
        parts = list(merged(runs))
        return pa.table({"radix": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int64()),
                         "run": pa.array([pack(*map(np.concatenate, zip(*parts)))], pa.binary())})
    return run


def mark_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each complete run which links have their B id's highest count."""
    for batch in batches:
        out = []
        for value in batch.column("run").to_pylist():
            links, counts = unpack(value, 2)
            ids = links >> np.uint64(ID_BITS)
            starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(ids)))
            out.append(pack(links, counts, (counts == highest).astype(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("radix"), batch.column("part"), pa.array(out, pa.binary())], names=["radix", "part", "run"])


def hand_down(shift: int) -> Callable[[pa.Table], pa.Table]:
    """Give each run of a merge the corpus-wide counts of its links, or its documents the sums of theirs if ``shift`` is set."""
    def run(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: not r["complete"])
        links, counts, best = unpack(rows[0]["run"], 3)
        out = []
        for row in rows[1:]:
            keys, times = unpack(row["run"], 2)
            at = np.searchsorted(links, keys >> np.uint64(shift))
            if shift:
                doc = (keys & np.uint64((1 << shift) - 1)).astype(np.int64)
                sums = np.zeros((2, int(doc.max()) + 1), np.int64)
                np.add.at(sums[0], doc, times * best[at])
                np.add.at(sums[1], doc, times * counts[at])
                out.append(pack(*sums))
            else:
                out.append(pack(keys, counts[at], best[at]))
        return pa.table({"radix": pa.array([r["radix"] for r in rows[1:]], pa.int32()), "part": pa.array([r["part"] for r in rows[1:]], pa.int64()),
                         "run": pa.array(out, pa.binary())})
    return run


def count_links(runs: DataFrame, folder: str, shift: int = 0) -> tuple[DataFrame, DataFrame]:
    """The complete runs of the corpus, and what ``hand_down`` gives each of ``runs`` (radix, part, run).

    Runs are merged ``FAN_IN`` at a time, and the merged ones again, until each radix has one.
    """
    spark, row = runs.sparkSession, "radix int, part bigint, run binary"
    merges = -(-runs.select("part").distinct().count() // FAN_IN)
    merge = F.pmod(F.xxhash64("part"), F.lit(max(1, merges)))
    level = f"{folder}/{max(1, merges)}"
    runs.groupBy("radix", merge.alias("merge")).applyInArrow(sum_runs(shift), row).write.parquet(level)
    parents = spark.read.parquet(level)
    if merges <= 1:
        parents.mapInArrow(mark_best, row).write.parquet(f"{folder}/complete")
        complete = answers = spark.read.parquet(f"{folder}/complete")
    else:
        complete, answers = count_links(parents, folder)
    asked = runs.select("radix", merge.alias("merge"), "part", "run", F.lit(False).alias("complete"))
    told = answers.select("radix", F.col("part").alias("merge"), "part", "run", F.lit(True).alias("complete"))
    return complete, asked.union(told).groupBy("radix", "merge").applyInArrow(hand_down(shift), row)


def align_tokens(docs: DataFrame, sides: Sides, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Measure each document's alignment, and count which ids of both tokenizers share text.

    The first result has the documents without their text, with ``n_a`` and
    ``n_b`` tokens, ``n_groups`` (shortest stretches at whose ends both sides
    have a border), ``n_links``, ``n_best`` (links whose pair of ids is the most
    frequent one of its B id, ties included), ``count_sum`` (the corpus-wide counts of
    all links) and a digest of the groups. Null and empty texts, and those that
    a side can't give back byte for byte, have zeros and an empty digest. Columns named like
    these are replaced. The second result has the rows (b, a, links, best).
    """
    folder = run_dir(docs.sparkSession, "alignment")
    blocks = write_blocks(docs, text, sides, f"{folder}/blocks")
    runs = blocks.select(F.col("block").alias("part"), F.explode("runs").alias("r")).select("r.radix", "part", "r.run")
    complete, sums = count_links(runs, folder, DOC_BITS)
    sums = sums.groupBy(F.col("part").alias("block")).agg(F.collect_list("run").alias("sums"))
    measured = blocks.select("block", "docs").join(sums, "block", "left")
    fields = blocks.schema["docs"].dataType.elementType

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = pa.RecordBatch.from_struct_array(batch.column("docs").slice(row, 1).flatten())
                total = np.zeros((2, len(own)), np.int64)
                for value in batch.column("sums")[row].as_py() or []:
                    best, counts = unpack(value, 2)
                    total[:, :len(best)] += best.view(np.int64), counts
                columns = own.columns
                columns[-3:-1] = map(pa.array, total)
                yield pa.RecordBatch.from_arrays(columns, names=fields.names)

    return measured.mapInArrow(fill, fields), complete.mapInArrow(list_links, "b int, a int, links bigint, best boolean")


def list_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch.column("run").to_pylist():
            links, counts, best = unpack(value, 3)
            yield pa.RecordBatch.from_arrays([
                pa.array((links >> np.uint64(ID_BITS)).astype(np.int32)), pa.array((links & np.uint64((1 << ID_BITS) - 1)).astype(np.int32)),
                pa.array(counts), pa.array(best.astype(bool))], names=["b", "a", "links", "best"])


def read_sides(tokenizer_dir: str) -> Sides:
    """Side A from a byte-level vocabulary of the tokenizers library, side B from a model of sentencepiece."""
    with open(os.path.join(tokenizer_dir, A_FILE), "rb") as a, open(os.path.join(tokenizer_dir, B_FILE), "rb") as b:
        return Sides(a.read(), b.read())


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    docs = tables.read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return align_tokens(docs, read_sides(tokenizer_dir or os.environ["TOKENIZER_DIR"]))[0]
