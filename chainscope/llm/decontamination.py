"""Benchmark decontamination with the q-gram lemma.

Letters are compared without case, and any run of white space counts as one space. A segment is any stretch of ``SEGMENT`` characters of a benchmark item, or a whole shorter
item. A copy of a segment with at most ``edits`` changed characters still shares a fixed
number of q-grams with it, and these lie on neighbouring diagonals (place in the text
minus place in the item). So shared q-grams are sorted into overlapping bands of
diagonals; only segments that reach the lemma's bound within a band are aligned.
Every second q-gram already tells most texts without a copy, and these aren't searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.arrays import SPREAD, HashIndex, add_columns, sums_before
from chainscope.sources import tables

#: Short enough that a copy with all edits allowed keeps a q-gram, for every length from ``SHORTEST`` on.
GRAM = 11
#: Characters under which an item can't be told from chance.
SHORTEST = 24
#: Characters of a segment and the share of them that may be edited.
SEGMENT, EDIT_SHARE = 100, 0.06
#: Characters of benchmark items matched in one pass over the documents; a larger benchmark takes several passes.
CHARS_PER_PASS = 5_000_000
#: Segments aligned at once, and pairs of equal q-grams counted at once.
ALIGNED, COUNTED = 1024, 1 << 20
#: Texts are first checked together, about so many characters at a time, by every second q-gram.
CHECKED = 1 << 16
#: Fewer q-grams than this occur by chance in most texts, so that the first check would only add work.
TELLING = 4


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points with A-Z as a-z and runs of white space as one space, and where in the text each one stands."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes >= 65) & (codes < 91)] += 32
    gap = (codes == 32) | (codes >= 9) & (codes < 14)
    codes[gap] = 32
    kept = np.flatnonzero(~(gap & np.concatenate([[False], gap[:-1]])))
    return codes[kept], kept


def gram_names(data: np.ndarray, step: int = 1) -> np.ndarray:
    """A name for the ``GRAM`` characters from each place on, or from every second place (``step`` 2)."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    # Names of 2, 4 and 8 characters, then 8 + 3: each is the earlier part times a power of one base plus the later part.
    base, count, pair = int(SPREAD[0]), (len(data) - GRAM) // step + 1, 2 // step
    power = [np.uint64(pow(base, k, 1 << 64)) for k in range(5)]
    one = data.astype(np.uint64) + np.uint64(1)
    two = one[:-1:step] * power[1] + one[1::step]
    four = two[:-pair] * power[2] + two[pair:]
    eight = four[:count] * power[4] + four[2 * pair:][:count]
    three = two[4 * pair:][:count] * power[1] + one[10::step]
    return (eight * power[3] + three) * power[1]  # the last factor lets every character reach the highest bits


class Items:
    """Benchmark items, one after the other, and an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], shortest: int = SHORTEST) -> None:
        texts = [(item, fold(text)[0]) for item, text in items]
        texts = [(item, data) for item, data in texts if len(data) >= max(shortest, GRAM)]
        self.items = np.array([item for item, _ in texts], np.int64)
        self.starts = sums_before(np.array([len(data) for _, data in texts], np.int64))
        self.data = np.concatenate([np.zeros(0, np.uint32), *(data for _, data in texts)])
        #: Length of each item's segments, and the edits allowed in one.
        self.lengths = np.minimum(np.diff(self.starts), SEGMENT)
        self.edits = (self.lengths * EDIT_SHARE).astype(np.int64)
        #: The q-gram lemma: so many q-grams survive the edits.
        self.bound = self.lengths - GRAM + 1 - GRAM * self.edits
        #: Edits leave one stretch more than there are edits, and of n q-grams in a row every second one is n // 2 at least.
        self.half_bound = -((self.lengths - self.edits - GRAM * (self.edits + 1)) // -2)
        names = gram_names(self.data)
        place = np.arange(len(names))
        place = place[place + GRAM <= self.starts[self.item_at(place) + 1]]
        place = place[np.argsort(names[place], kind="stable")]
        self.names, self.first, self.count = np.unique(names[place], return_index=True, return_counts=True)
        self.place = place

    def item_at(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, place, "right") - 1

    def index(self) -> None:
        self.lookup = HashIndex(self.names)
        self.marks = np.zeros(1 << 20, bool)
        self.marks[self.names >> np.uint64(44)] = True

    def suspects(self, texts: list[str]) -> np.ndarray:
        """Whether each text may hold a copy, told from every second q-gram."""
        if not len(self.items) or self.half_bound.min() < TELLING:
            return np.full(len(texts), len(self.items) > 0)
        found, starts = np.zeros(len(texts), bool), sums_before(np.array([len(text) + 1 for text in texts], np.int64))
        least, reach, first = int(self.half_bound.min()), SEGMENT + int(self.edits.max()), 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + CHECKED, "right")) - 1)
            data, kept = fold("\0".join(texts[first:last]))
            grams = gram_names(data, 2)
            at = np.flatnonzero(self.marks[grams >> np.uint64(44)])
            at = at[self.lookup.find(grams[at]) >= 0] * 2
            full = at[:max(0, len(at) - least + 1)]
            full = full[at[least - 1:] - full <= reach]
            found[np.searchsorted(starts, starts[first] + kept[full], "right") - 1] = True
            first = last
        return found

    def search(self, data: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Item, start, end and edits of each copy in a folded text."""
        if not len(self.items):
            return []
        grams = gram_names(data)
        at = np.flatnonzero(self.marks[grams >> np.uint64(44)])
        known = self.lookup.find(grams[at])
        at, known = at[known >= 0], known[known >= 0]
        # A text stretch as long as a segment must hold the bound's number of known q-grams, whichever they are.
        least, reach = int(self.bound.min()), SEGMENT + int(self.edits.max())
        if len(at) < least:
            return []
        full = np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] <= reach)
        inside = np.bincount(full, minlength=len(at) + 1) - np.bincount(full + least, minlength=len(at) + 1)
        inside = np.cumsum(inside[:len(at)]) > 0
        at, known = at[inside], known[inside]
        # A stretch of the text at a time, each with the beginning of the next one, so that no copy is cut.
        total, found, first = np.cumsum(self.count[known]), [], 0
        while first < len(at):
            last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + COUNTED, "right")))
            upto = int(np.searchsorted(at, at[last - 1] + 2 * reach, "right"))
            found += self.match(data, at[first:upto], known[first:upto])
            first = last
        return found

    def match(self, data: np.ndarray, at: np.ndarray, known: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Copies among the known q-grams at some places of the text."""
        count = self.count[known]
        posting = np.repeat(self.first[known] - np.cumsum(count) + count, count) + np.arange(count.sum())
        place = self.place[posting]
        found = []
        item, start, diagonal = self.segments(place, np.repeat(at, count) - place)
        for a in range(0, len(item), ALIGNED):
            found += self.align(data, item[a:a + ALIGNED], start[a:a + ALIGNED], diagonal[a:a + ALIGNED])
        return found

    def segments(self, place: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, start and first diagonal of each segment that shares enough q-grams within a band of diagonals.

        Bands are twice as wide as the edits can shift a copy and overlap by half, so one of them holds the whole copy.
        """
        half = int(self.edits.max()) * 2 + 1
        band = (diagonal + len(self.data)) // half
        key = np.sort(np.concatenate([band + 1, band]) << 32 | np.tile(place, 2))
        key = key[np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]]
        band, place = key >> 32, key & (1 << 32) - 1
        item = self.item_at(place)
        reach, last = self.lengths[item] - GRAM, np.arange(len(key)) + self.bound[item] - 1
        inside = last < len(key)
        last[~inside] = 0
        inside &= (band[last] == band) & (item[last] == item) & (place[last] - place <= reach)
        band, item, first, last, reach = band[inside], item[inside], place[inside], place[last[inside]], reach[inside]
        # All segments from the one that ends with the last of these q-grams to the one that starts with the first.
        low = np.maximum(last - reach, self.starts[item])
        high = np.minimum(first, self.starts[item + 1] - self.lengths[item])
        again = (band[1:] == band[:-1]) & (item[1:] == item[:-1])
        low[1:][again] = np.maximum(low[1:], high[:-1] + 1)[again]
        count = high - low + 1
        start = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(item, count), start, np.repeat((band - 1) * half - len(self.data), count)

    def align(self, data: np.ndarray, item: np.ndarray, start: np.ndarray, diagonal: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Align each segment within its band of diagonals; keep those within the edit budget."""
        width, pad = 2 * (int(self.edits.max()) * 2 + 1), SEGMENT + 64
        text = np.concatenate([np.zeros(pad, np.uint32), data, np.zeros(pad + SEGMENT, np.uint32)])
        near = text[diagonal + start + pad + np.arange(width + SEGMENT - 1)[:, None]]  # what each segment may meet, a column each
        lanes = np.arange(width, dtype=np.int16)[:, None]
        cost = np.zeros((width + 1, len(item)), np.int16)  # a copy may start on any diagonal of the band
        cost[width] = SEGMENT
        found = []
        for i in range(SEGMENT):
            differs = near[i:i + width] != self.data[start + i]
            step = np.minimum(cost[:-1] + differs, cost[1:] + np.int16(1))
            cost[:-1] = np.minimum.accumulate(step - lanes, axis=0) + lanes
            ends = self.lengths[item] == i + 1
            if i % 8 == 7 or ends.any():
                edits = cost.min(axis=0)
                good = edits <= self.edits[item]
                done = np.flatnonzero(ends & good)
                end = np.minimum((diagonal + start)[done] + cost[:, done].argmin(axis=0) + i + 1, len(data))
                found += zip(self.items[item[done]].tolist(), np.maximum(end - i - 1, 0).tolist(), end.tolist(), edits[done].tolist())
                left = good & ~ends
                item, start, diagonal, cost, near = item[left], start[left], diagonal[left], cost[:, left], near[:, left]
                if not len(item):
                    break
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Add ``leaks`` to every row: the benchmark items it copies from, each with place and edits.

    Any ``SEGMENT`` characters of an item count as copied, and shorter items as a whole.
    ``start`` and ``end`` (bytes) span the copied segments, and ``edits`` is the least
    number over them. A text without copies, or a null one, has an
    empty list. Items without text or under ``shortest`` characters (``GRAM`` at least) match nothing. An input column named ``leaks`` is replaced.
    """
    leaks = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())]))
    found = docs.drop("leaks")
    passes = []
    for items in benchmark_passes(benchmark.select(item, item_text).filter(F.col(item_text).isNotNull()), shortest):
        def prepare(items: Items = items) -> Callable[[pa.RecordBatch], list[pa.Array]]:
            items.index()

            def compute(batch: pa.RecordBatch) -> list[pa.Array]:
                out = []
                values = [value or "" for value in batch.column(text).to_pylist()]
                for value, suspect in zip(values, items.suspects(values)):
                    if not suspect:
                        out.append([])
                        continue
                    data, kept = fold(value)
                    merged: dict[int, list[int]] = {}
                    for name, start, end, edits in items.search(data):
                        m = merged.setdefault(name, [start, end, edits])
                        m[:] = min(m[0], start), max(m[1], end), min(m[2], edits)
                    out.append([{"item_id": k, "start": len(value[:kept[s]].encode()), "end": len(value[:kept[e - 1] + 1].encode()), "edits": n}
                                for k, (s, e, n) in sorted(merged.items())])
                return [pa.array(out, leaks)]

            return compute

        passes.append(f"_leaks_{len(passes)}")
        found = add_columns(found, f"{passes[-1]} array<struct<item_id:bigint,start:bigint,end:bigint,edits:bigint>>", prepare, text)
    empty = F.from_json(F.lit("[]"), "array<struct<item_id:bigint,start:bigint,end:bigint,edits:bigint>>")
    return found.withColumn("leaks", F.concat(*passes) if passes else empty).drop(*passes)


def benchmark_passes(items: DataFrame, shortest: int) -> Iterator[Items]:
    """The benchmark in parts of a bounded size, read one after the other."""
    part: list[tuple[int, str]] = []
    size = 0
    for key, text in items.orderBy(*items.columns).toLocalIterator():
        part.append((key, text))
        size += len(text)
        if size >= CHARS_PER_PASS:
            yield Items(part, shortest)
            part, size = [], 0
    if part:
        yield Items(part, shortest)


def find_document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items it copies from."""
    docs = tables.read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = find_leaks(docs, tables.read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), F.col("leaks.item_id").alias("item_ids"), "leaks")
