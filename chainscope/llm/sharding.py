"""Sharding through fixed virtual slots.

Every record hashes into one of a few thousand slots for good. Only the small
slot-to-shard map decides where a slot lives: it is balanced by the bytes per
slot, stored with a version, and edited (not rebuilt) when loads or the number
of shards change, so a rebalancing moves few records.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.session import run_dir
from chainscope.sources import tables
from chainscope.sources.sinks import names

SLOTS = 8192
#: Bytes that storing a record takes besides its text.
RECORD_OVERHEAD = 16


def slot_of(keys: list[str], slots: int = SLOTS) -> Column:
    """The virtual slot of a record; it depends on its keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def numbers(values: list[int]) -> Column:
    """A list of numbers as one constant of the plan."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def slot_loads(records: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of every slot from columns ``virtual_slot`` and ``size``: two lists of ``slots`` numbers."""
    loads, rows = [0] * slots, [0] * slots
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n")).collect():
        loads[r["virtual_slot"]], rows[r["virtual_slot"]] = r["b"], r["n"]
    return loads, rows


def place_slots(loads: list[int], shards: int) -> list[int]:
    """A first slot-to-shard map: heaviest slots first, each into the lightest shard so far."""
    heap = [(0, 0, shard) for shard in range(shards)]
    placed = [0] * len(loads)
    for slot in sorted(range(len(loads)), key=lambda s: (-loads[s], s)):
        total, count, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (total + loads[slot], count + 1, shard))
    return placed


def rebalance(placed: list[int], loads: list[int], shards: int, tolerance: float = 0.02) -> list[int]:
    """Edit a map for new loads or another number of shards, moving few slots.

    Slots of shards that no longer exist move first. Then the heaviest shard
    gives slots to the lightest until it is within ``tolerance`` of the mean or
    no move narrows the gap.
    """
    placed = list(placed)
    members: list[list[int]] = [[] for _ in range(shards)]
    totals = [0] * shards
    homeless = []
    for slot, shard in enumerate(placed):
        if shard < shards:
            members[shard].append(slot)
            totals[shard] += loads[slot]
        else:
            homeless.append(slot)

    def move(slot: int, to: int) -> None:
        placed[slot] = to
        members[to].append(slot)
        totals[to] += loads[slot]

    for slot in sorted(homeless, key=lambda s: -loads[s]):
        move(slot, min(range(shards), key=totals.__getitem__))
    mean = sum(totals) / shards
    while True:
        high, low = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[high] - totals[low]
        movable = [s for s in members[high] if 0 < loads[s] < gap]
        if totals[high] <= mean * (1 + tolerance) and totals[low] >= mean * (1 - tolerance) or not movable:
            return placed
        slot = min(movable, key=lambda s: (abs(gap / 2 - loads[s]), s))
        members[high].remove(slot)
        totals[high] -= loads[slot]
        move(slot, low)


def save_slot_map(spark: SparkSession, placed: list[int], path: str, version: int) -> None:
    """Add one version of the map to the table at ``path``; a version that is there already is an error."""
    spark.range(len(placed)).select(
        F.col("id").cast("int").alias("slot"), F.element_at(numbers(placed), F.col("id").cast("int") + 1).cast("int").alias("shard"),
    ).coalesce(1).write.mode("error").parquet(f"{path}/version={version}")


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[int]]:
    """The newest (or the given) version of a stored map."""
    stored = spark.read.parquet(path)
    version = stored.agg(F.max("version")).first()[0] if version is None else version
    return version, [r["shard"] for r in stored.filter(F.col("version") == version).orderBy("slot").collect()]


def assign_shards(records: DataFrame, placed: list[int], rows: list[int], order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place within its shard (0, 1, 2, ... without gaps).

    Records are numbered within their virtual slot, and each slot starts where
    the slots before it in the same shard end, so no shard is sorted as a whole.
    """
    starts, used = [0] * len(placed), {}
    for virtual, shard in enumerate(placed):
        starts[virtual] = used.get(shard, 0)
        used[shard] = starts[virtual] + rows[virtual]
    at = F.col("virtual_slot") + 1
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (records.withColumn("shard", F.element_at(numbers(placed), at).cast("int"))
            .withColumn("slot", F.element_at(numbers(starts), at) + number))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40, store: str | None = None) -> DataFrame:
    """Every document's shard, with shards of nearly equal bytes.

    A null text has no bytes and counts as empty; repeated rows are placed each
    for itself. ``store`` keeps the versioned map (default: a new folder under
    the shared folder): a store without a map gets version 1, and an existing map is edited and saved as the next version.
    """
    work = run_dir(spark, "shards")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    (tables.read_table(spark, data_dir, "documents", ["doc_id", "text"])
     .select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
             F.crc32(text).alias("text_crc32"), slot_of(["doc_id"]).alias("virtual_slot"))
     .write.parquet(f"{work}/records"))
    records = spark.read.parquet(f"{work}/records")
    loads, rows = slot_loads(records)
    store = store or f"{work}/map"
    if not names(spark, store):
        version, placed = 1, place_slots(loads, shards)
    else:
        version, placed = load_slot_map(spark, store)
        version, placed = version + 1, rebalance(placed, loads, shards)
    save_slot_map(spark, placed, store, version)
    return (assign_shards(records, placed, rows, ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.lit(version).alias("map_version")))
