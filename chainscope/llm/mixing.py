"""Mixing sources to target weights by fitting each source's budget exactly.

Only the documents' lengths decide whether a budget can be met, so a source is
reduced to how many documents it has of each length. Whole passes over the
source come first, then an equal share of every length, and a bounded-knapsack
dynamic program fills what remains of the budget to the word. Which documents
of a length are taken is drawn by a seeded hash.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.functions.ranking import global_dense_rank
from chainscope.plans.common import materialize
from chainscope.sources import tables

WORDS = r"[^\x20\x09-\x0D]+"
#: No document is used more often than this.
MOST_REPEATS = 3
#: Documents of one source and length are drawn in so many slices, so that a common length is spread over tasks.
SLICES = 1024
#: Words of the budget that are left to the dynamic program at least, if equal shares leave so many.
FITTED_WORDS = 1 << 14


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A source's name in code-point order, with null as a source of its own after all others."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def weights_in_order(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources in code-point order, null last."""
    ranks = global_dense_rank(docs.select(source_key(F.col(source)).alias("key")), "key", "rank")
    turn = F.get(F.lit(list(weights)).cast("array<double>"), F.col("rank") % len(weights))
    return ranks.select(F.when(F.col("key") != "~", F.substring("key", F.lit(2), F.length("key"))).alias("source"), turn.alias("weight"))


def share_targets(sources: DataFrame, total: float, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target``: shares of ``total`` by ``weight``, none above ``most`` times its ``source_size``.

    What a full source can't take is shared among the others by weight. One
    level times the weight is every open source's target; it rises until no
    further source fills up.
    """
    cap, weight = F.col("source_size") * float(most), F.coalesce("weight", F.lit(0.0))
    level, full = 0.0, -1
    while True:
        is_full = cap <= level * weight
        row = sources.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, cap)).alias("taken"),
                          F.sum(F.when(~is_full, weight)).alias("open")).first()
        if row["full"] == full or not row["open"]:
            return sources.withColumn("target", F.least(cap, F.lit(level) * weight) if row["open"] else F.when(weight > 0, cap).otherwise(0.0))
        full, level = row["full"], max(level, (total - (row["taken"] or 0.0)) / row["open"])


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come nearest to ``budget``.

    ``sizes`` are distinct and positive. Every size gives an equal share first,
    rounded down; the sizes that lost most by this give one more each, and
    the dynamic program fills the rest. Its table is as long as the largest
    document at most, beside ``FITTED_WORDS``.
    """
    share = counts * (budget / max(1, int(sizes @ counts)))
    take = np.minimum(np.floor(share), counts).astype(np.int64)
    order = np.argsort(take - share, kind="stable")
    rest = budget - int(take @ sizes)
    for i in order.tolist():
        if take[i] < counts[i] and sizes[i] <= rest - FITTED_WORDS:
            take[i] += 1
            rest -= int(sizes[i])
    if rest <= 0:
        return take
    # Each item is some documents of one size; sums beyond twice the rest are worse than taking nothing.
    usable = [i for i in order.tolist() if counts[i] > take[i] and sizes[i] <= 2 * rest]
    step = math.gcd(*(int(sizes[i]) for i in usable)) if usable else 1
    nearest = min(rest % step, -rest % step)
    made_by = np.full(2 * rest + 1, -1, np.int64)  # the item that first made a sum possible
    possible = np.zeros(2 * rest + 1, bool)
    possible[0] = True
    items: list[tuple[int, int]] = []
    for i in usable:
        left, copies = min(int(counts[i] - take[i]), 2 * rest // int(sizes[i])), 1
        while left > 0:
            copies = min(copies, left)
            width = copies * int(sizes[i])
            if width <= 2 * rest:
                new = np.flatnonzero(possible[:-width] & ~possible[width:]) + width
                made_by[new] = len(items)
                possible[new] = True
                items.append((i, copies))
            left, copies = left - copies, copies * 2
        if possible[rest - nearest] or possible[rest + nearest]:
            break
    sums = np.flatnonzero(possible)
    at = int(sums[np.argmin(np.abs(sums - rest))])
    while at:
        i, copies = items[made_by[at]]
        take[i] += copies
        at -= copies * int(sizes[i])
    return take


def plan_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source's lengths: how often all documents are used, and how many of each length once more.

    A source of n words has fewer than sqrt(2n) different lengths, so they fit in one task.
    """
    lengths = lengths.sort_values("size", ignore_index=True)
    sizes, counts = lengths["size"].to_numpy(np.int64), lengths["docs"].to_numpy(np.int64)
    whole, target = int(sizes @ counts), float(lengths["target"].iloc[0])
    passes = int(target // whole) if whole else 0
    extra = np.zeros(len(sizes), np.int64)
    some = sizes > 0
    if whole:
        extra[some] = fit_budget(sizes[some], counts[some], round(target - passes * whole))
    return pd.DataFrame({"key": lengths["key"], "size": sizes, "passes": passes, "extra": extra})


def mix_sources(docs: DataFrame, weights: DataFrame, total: int | None = None, most: int = MOST_REPEATS,
                doc_id: str = "doc_id", source: str = "source", size: str = "size", seed: int = 0) -> DataFrame:
    """Decide how often each document goes into a mix of ``total`` words (by default as many as there are).

    ``docs`` has a row for each document with its ``size`` in words, ``weights`` the rows (source, weight). Added
    are ``source_size``, ``target`` (words that the source should give) and
    ``taken`` (words that this document gives, repeats counted); input columns named like these are
    replaced. A null source is a source like others, one without a weight gives nothing, and a null size counts as 0.
    Documents of a source differ by one repeat at most. Repeated rows count each for itself.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    drawn = F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"))
    sized = materialize(docs.select(F.struct(*[f"`{c}`" for c in kept]).alias("doc"), source_key(F.col(f"`{source}`")).alias("key"),
                                    F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)).alias("size"), drawn.alias("draw"),
                                    F.pmod(drawn, F.lit(SLICES)).alias("slice")))
    slices = materialize(sized.groupBy("key", "size", "slice").agg(F.count(F.lit(1)).alias("docs")))
    lengths = slices.groupBy("key", "size").agg(F.sum("docs").alias("docs"))
    sources = lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    sources = materialize(sources.join(weights.select(source_key(F.col("source")).alias("key"), F.col("weight").cast("double")), "key", "left"))
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = materialize(share_targets(sources, total, most).select("key", "source_size", "target"))
    plan = (lengths.join(targets.select("key", "target"), "key").groupBy("key")
            .applyInPandas(plan_source, "key string, size long, passes long, extra long"))
    # The extra documents of a length come from its first slices, and from the slice where they run out by rank.
    before = F.sum("docs").over(Window.partitionBy("key", "size").orderBy("slice")) - F.col("docs")
    quotas = (slices.withColumn("before", before).join(plan, ["key", "size"])
              .select("key", "size", "slice", "passes", (F.col("extra") - F.col("before")).alias("quota")))
    place = F.row_number().over(Window.partitionBy("key", "size", "slice").orderBy("draw", f"doc.`{doc_id}`"))
    times = F.col("passes") + (place <= F.col("quota")).cast("long")
    return (sized.join(quotas, ["key", "size", "slice"]).withColumn("taken", F.col("size") * times)
            .join(targets, "key").select("doc.*", "source_size", "target", "taken"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with the weights 1, 2 and 3 dealt in turn to their sources."""
    docs = tables.read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    docs = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(docs, weights_in_order(docs, (1, 2, 3))).select("doc_id", "size", "source_size", "target", "taken")
