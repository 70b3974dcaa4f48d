"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.plans.common import materialize


def signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, label) for every node with an edge to another one; the label is the component's least node.

    Alternates two steps until nothing changes: each node hands its least
    neighbour to its greater neighbours, then to its smaller ones. The number
    of steps grows with the logarithm of the longest path.
    """
    now = materialize(edges.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                      .filter("high > low").distinct())
    before, state = None, signature(now)
    while state != before:
        both = now.select(F.col("high").alias("node"), F.col("low").alias("other")).union(now.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        large = (both.filter("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        ends = F.explode(F.array("high", "low"))
        now = materialize(large.join(least, "high").select(ends.alias("high"), F.col("least").alias("low"))
                          .filter("high > low").distinct())
        before, state = state, signature(now)
    return now.select(F.col("high").alias("node"), F.col("low").alias("label")).union(now.select("low", "low").distinct())
