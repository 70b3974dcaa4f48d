"""Byte-level BPE encoding and decoding with whole-matrix merges.

The distinct pieces of a batch are sorted by length into padded matrices of
token ids. In every round each row merges its leftmost pair of least rank, and
the gap is closed. Pair ranks come from a hash table, so a round is a few array
operations, whatever the number of pieces.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.arrays import HashIndex, add_columns
from chainscope.sources import tables

#: How text is cut into pieces, which are encoded each for itself.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_50k.tiktoken"
NO_MERGE = np.iinfo(np.int32).max
#: Pieces over this many bytes merge with a heap instead, since a matrix round costs the piece's whole length.
WIDEST = 256
#: Elements of one merge matrix, and pieces remembered by a task.
CELLS, REMEMBERED = 1 << 18, 150_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of ``base64 rank`` lines; a token's rank is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTable:
    """The merges that a rank table allows, ready to be sent to tasks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.fromiter(pairs, np.uint64, len(pairs))
        self.merged = np.fromiter(pairs.values(), np.int32, len(pairs))

    def index(self) -> None:
        self.lookup = HashIndex(self.pairs)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``NO_MERGE``; -1 marks padding."""
        key = (np.maximum(left, 0).astype(np.uint64) << np.uint64(32)) | np.maximum(right, 0).astype(np.uint64)
        at = self.lookup.find(key.ravel()).reshape(key.shape)
        return np.where((at >= 0) & (left >= 0) & (right >= 0), self.merged[at], NO_MERGE)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as packed little-endian unsigned 32-bit numbers."""
        out: list[bytes] = [b""] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > WIDEST:
                out[i] = self._merge_long(piece)
            else:
                rest.append(i)
        rest.sort(key=lambda i: len(pieces[i]))
        while rest:
            width = len(pieces[rest[0]])
            width = min(WIDEST, width + width // 4)  # rows of nearly one length share a matrix
            count = max(1, CELLS // width)
            rows = [i for i in rest[:count] if len(pieces[i]) <= width]
            rest = rest[len(rows):]
            for i, ids in zip(rows, self._merge_rows([pieces[i] for i in rows])):
                out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        columns = np.arange(lengths.max())
        ids = np.full((len(pieces), len(columns)), -1, np.int64)
        ids[columns < lengths[:, None]] = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        out: list[bytes] = [b""] * len(pieces)
        row = np.arange(len(pieces))
        while True:
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            best = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), NO_MERGE)
            done = best == NO_MERGE
            if done.any():
                for i, tokens in zip(row[done], ids[done]):
                    out[i] = tokens[tokens >= 0].astype("<u4").tobytes()
                ids, ranks, at, best, row = ids[~done], ranks[~done], at[~done], best[~done], row[~done]
                if not len(row):
                    return out
            n = np.arange(len(row))
            ids[n, at] = best
            # Close the gap: ids lose the column after the merged one, ranks lose the merged pair.
            keep = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, keep + (keep > at[:, None]), axis=1)
            keep = keep[:-1]
            ranks = np.take_along_axis(ranks, keep + (keep >= at[:, None]), axis=1)
            left, right = at > 0, at < ranks.shape[1]
            ranks[n[left], at[left] - 1] = self.rank(ids[n[left], at[left] - 1], ids[n[left], at[left]])
            ranks[n[right], at[right]] = self.rank(ids[n[right], at[right]], ids[n[right], at[right] + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece: a heap of pairs over a linked list."""
        ids = self.first[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        token = [piece[i:i + 1] for i in range(len(piece))]
        ranks = self.ranks
        heap = [(r, i) for i in range(len(ids) - 1) if (r := ranks.get(token[i] + token[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or ranks.get(token[i] + token[j]) != rank:
                continue  # one of the two has merged since
            token[i], ids[i], ids[j] = token[i] + token[j], rank, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if (r := ranks.get(token[i] + token[after[i]])) is not None:
                    heapq.heappush(heap, (r, i))
            if before[i] >= 0 and (r := ranks.get(token[before[i]] + token[i])) is not None:
                heapq.heappush(heap, (r, before[i]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as packed little-endian unsigned 32-bit numbers.

    A null text counts as empty and has no ids. An input column named like the new one is replaced.
    """
    table = MergeTable(ranks)

    def prepare() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        table.index()
        cut, known = regex.compile(PIECES).findall, {}

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = [cut(value or "") for value in batch.column(text).to_pylist()]
            distinct = set().union(*texts)
            new = list(distinct - known.keys())
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(distinct)
            known.update(zip(new, table.encode([piece.encode() for piece in new])))
            return [pa.array([b"".join(map(known.__getitem__, pieces)) for pieces in texts], pa.binary())]

        return compute

    return add_columns(docs, f"`{out}` binary", prepare, text)


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes."""
    tokens = {rank: token for token, rank in ranks.items()}

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))
                          for packed in batch.column(ids).to_pylist()], pa.binary())]

    return add_columns(encoded, f"`{out}` binary", lambda: compute, ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = tables.read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = encode_texts(docs, ranks).drop("text")
    return decode_texts(encoded, ranks).select(
        "doc_id", token_count(F.col("token_ids")).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
