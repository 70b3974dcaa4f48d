"""Market payloads: price histories and chain TVL series, cleaned into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.functions.dates import epoch_day

# A finite decimal or scientific number written as text.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def read_price_history(feeds: DataFrame) -> DataFrame:
    """One row per (coin_id, ts) from ``prices`` arrays of [epoch ms, price].

    Where fetches overlap, the point comes from the latest fetch that contains it.
    """
    points = feeds.select("coin_id", "fetched_at", F.explode("prices").alias("_p"))
    rows = points.select("coin_id", "fetched_at",
                         F.timestamp_millis(F.col("_p")[0].cast("long")).alias("ts"),
                         F.col("_p")[1].alias("price"))
    return rows.groupBy("coin_id", "ts").agg(F.max_by("price", "fetched_at").alias("price"))


def read_chain_tvl(series: DataFrame, divisor: float = 1.0) -> DataFrame:
    """Rows whose ``tvl`` text is a finite number; date becomes the UTC day, tvl is divided by ``divisor``."""
    ok = series.filter(F.col("tvl").rlike(NUMBER))
    value = F.trim("tvl").try_cast("double")
    return (ok.select("chain", epoch_day("date").alias("date"), (value / F.lit(float(divisor))).alias("tvl"))
            .filter(F.col("tvl").isNotNull() & ~F.isnan("tvl") & (F.abs("tvl") != F.lit(float("inf")))))
