"""The protocol dimension: cleaning, broad types, TVL totals and pickers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions.text import MISSING_SYMBOLS, dict_value_sum, nan_to_null, null_if_in

DIMENSION_COLUMNS = ["id", "name", "slug", "category", "type", "symbol", "asset_token", "address", "mcap", "total_tvl"]


def with_type(protocols: DataFrame, taxonomy: DataFrame, default: str = "default") -> DataFrame:
    """Add ``type``: the taxonomy's broad type for an exactly equal category, else ``default``.

    The taxonomy is a fixed lookup of a few dozen categories, so it is broadcast.
    """
    lookup = F.broadcast(taxonomy.select(F.col("category").alias("_cat"), F.col("type").alias("_type")))
    return (protocols.join(lookup, protocols["category"] == lookup["_cat"], "left")
            .withColumn("type", F.coalesce(F.col("_type"), F.lit(default)))
            .drop("_cat", "_type"))


def total_tvl(headers: DataFrame) -> Column:
    """Sum of the per-chain TVL dictionary, preferring the current one when present."""
    return F.when(F.col("current_chain_tvls").isNotNull(), dict_value_sum(F.col("current_chain_tvls"))) \
        .otherwise(dict_value_sum(F.col("chain_tvls")))


def load_protocol_headers(headers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Clean the downloaded protocol list into the protocol dimension.

    Placeholder symbols become null, NaN market caps become null, the broad type
    comes from the taxonomy ("default" if unmapped) and ``total_tvl`` sums the
    per-chain TVL text.
    """
    cleaned = headers.select(
        "id", "name", "slug", "category",
        null_if_in(F.col("symbol"), MISSING_SYMBOLS).alias("symbol"),
        null_if_in(F.col("asset_token"), MISSING_SYMBOLS).alias("asset_token"),
        null_if_in(F.col("address"), ["None"]).alias("address"),
        nan_to_null(F.col("mcap")).alias("mcap"),
        total_tvl(headers).alias("total_tvl"),
    )
    return with_type(cleaned, taxonomy).select(*DIMENSION_COLUMNS)


def protocol_directory(headers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Protocol id to name and broad type ("Unknown" when unmapped), for graph nodes."""
    return with_type(headers.select("id", "name", "category"), taxonomy, default="Unknown").select("id", "name", "type")


def distinct_slugs(headers: DataFrame) -> DataFrame:
    return headers.select("slug").distinct()


def protocols_by_mcap(headers: DataFrame) -> DataFrame:
    """Distinct (name, mcap) pairs, largest market cap first, nulls last."""
    return (headers.select("name", nan_to_null(F.col("mcap")).alias("mcap")).distinct()
            .orderBy(F.col("mcap").desc_nulls_last(), F.col("name").asc()))


def top_protocols(headers: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` protocol names with the largest summed TVL that have a usable address.

    The address is that of the smallest id (as a string) among the name's rows
    with an address; names without one drop out.
    """
    usable = F.when(F.col("address").isNotNull() & (F.col("address") != "None"), F.col("address"))
    grouped = (headers.select("name", "id", usable.alias("address"), total_tvl(headers).alias("total_tvl"))
               .groupBy("name")
               .agg(F.sum("total_tvl").alias("tvl"),
                    F.min_by("address", F.when(F.col("address").isNotNull(), F.col("id"))).alias("address"))
               .filter(F.col("address").isNotNull()))
    # A distributed top-n (each partition keeps n rows); the rank is then taken over n rows only.
    order = [F.col("tvl").desc(), F.col("name").asc()]
    top = grouped.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "name", "tvl", "address")


def minmax_scale(df: DataFrame, column: str, lo: float = 5.0, hi: float = 150.0, out: str = "scaled") -> DataFrame:
    """Linear rescale of ``column`` into [lo, hi]; a constant column maps to ``hi``.

    The global min and max are one aggregate row, broadcast and joined back.
    """
    bounds = df.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi")).withColumn("_one", F.lit(1))
    x = F.col(column)
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(float(hi))).otherwise(
        F.lit(float(lo)) + (x - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(float(hi - lo)))
    return (df.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one")
            .withColumn(out, scaled).drop("_lo", "_hi", "_one"))
