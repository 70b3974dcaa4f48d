"""Series shaping behind dashboards: top-N with Other, nested top-k, ranks, stacks and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.functions import dates
from chainscope.functions.ranking import global_dense_rank, next_value, ordered_prefix_sums, top_n_per_group

OTHER = "Other"


def top_tokens_with_other(rollup: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` tokens by all-time USD keep their name, the rest become "Other"; USD summed per date."""
    totals = rollup.groupBy("token_name").agg(F.sum("usd").alias("_t"))
    keep = totals.orderBy(F.col("_t").desc(), F.col("token_name").asc()).limit(n).select(
        "token_name", F.lit(True).alias("_keep"))
    tagged = rollup.join(F.broadcast(keep), "token_name", "left")
    name = F.when(F.col("_keep"), F.col("token_name")).otherwise(F.lit(OTHER))
    return tagged.groupBy("aggregated_date", name.alias("token_name")).agg(F.sum("usd").alias("usd"))


def nested_top_k(latest: DataFrame, groups: int = 10, cells: int = 100) -> DataFrame:
    """Top types by USD (the rest as "Combined type"), and within each the top rows (the rest as "Others")."""
    type_totals = latest.groupBy("type").agg(F.sum("usd").alias("_t"))
    keep = type_totals.orderBy(F.col("_t").desc(), F.col("type").asc()).limit(groups).select(
        F.col("type").alias("_kt"))
    grouped = (latest.join(F.broadcast(keep), latest["type"] == F.col("_kt"), "left")
               .withColumn("group", F.coalesce(F.col("_kt"), F.lit("Combined type"))))
    order = [F.col("usd").desc(), F.col("protocol_name").asc(), F.col("chain_name").asc(), F.col("id").asc()]
    top = top_n_per_group(grouped, ["group"], order, cells, rank="_r",
                          salt_columns=["id", "chain_name", "protocol_name"])
    kept = top.select(F.col("group").alias("type"),
                      F.concat_ws(" / ", "protocol_name", "chain_name").alias("item"), "usd")
    top_keys = top.select("group", "id", "chain_name", "protocol_name").withColumn("_in", F.lit(True))
    rest = (grouped.join(top_keys, ["group", "id", "chain_name", "protocol_name"], "left")
            .filter(F.col("_in").isNull())
            .groupBy(F.col("group").alias("type")).agg(F.sum("usd").alias("usd"))
            .select("type", F.lit("Others").alias("item"), "usd"))
    return kept.unionByName(rest).groupBy("type", "item").agg(F.sum("usd").alias("usd"))


def protocol_month_values(rollup: DataFrame) -> DataFrame:
    """Summed USD per (aggregated_date, protocol_name) of a monthly rollup; NaN counts 0."""
    usd = F.when(F.isnan("usd"), F.lit(0.0)).otherwise(F.col("usd"))
    return rollup.groupBy("aggregated_date", "protocol_name").agg(F.sum(usd).alias("value"))


def rank_per_period(values: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` protocols per month with a 0-based rank and the previous month's value (0 if none)."""
    order = [F.col("value").desc(), F.col("protocol_name").asc()]
    top = top_n_per_group(values, ["aggregated_date"], order, n, rank="_r", salt_columns=["protocol_name"])
    prev = values.select(F.add_months("aggregated_date", 1).alias("aggregated_date"), "protocol_name",
                         F.col("value").alias("_prev"))
    return (top.join(prev, ["aggregated_date", "protocol_name"], "left")
            .select("aggregated_date", "protocol_name", "value", (F.col("_r") - 1).cast("int").alias("rank"),
                    F.coalesce("_prev", F.lit(0.0)).alias("previous")))


def stack_series(values: DataFrame) -> DataFrame:
    """Stacked-area bounds per month; protocols ordered by their peak month (earliest on ties), then name."""
    peak = values.groupBy("protocol_name").agg(
        F.min_by("aggregated_date", F.struct((-F.col("value")).alias("v"), F.col("aggregated_date").alias("d")))
        .alias("_peak"))
    keyed = peak.select("protocol_name", F.concat_ws("|", F.date_format("_peak", "yyyy-MM-dd"), "protocol_name")
                        .alias("_key"))
    positions = global_dense_rank(keyed, "_key", out="_pos").join(keyed, "_key")
    placed = values.join(positions.select("protocol_name", "_pos"), "protocol_name")
    stacked = ordered_prefix_sums(placed, ["aggregated_date"], "_pos", "value")
    return stacked.select("aggregated_date", "protocol_name", "value", F.col("before").alias("lower"),
                          (F.col("before") + F.col("value")).alias("upper"))


def swap_volume(swaps: DataFrame, platforms: list[str] | None = None, token: str = "USDX", as_of="2024-12-30",
                days: int = 30) -> DataFrame:
    """USD volume per listed platform (exact names) for swaps with ``token`` on either side, trailing days."""
    start = dates.midnight_epoch(dates.to_date(as_of) - dt.timedelta(days=days))
    df = swaps.filter((F.col("block_timestamp") >= F.timestamp_seconds(F.lit(start)))
                      & ((F.col("token_in") == token) | (F.col("token_out") == token)))
    if platforms is not None:
        df = df.filter(F.col("platform").isin(*platforms))
    return (df.groupBy("platform").agg(F.sum("amount_in_usd").alias("volume"))
            .orderBy(F.col("volume").desc_nulls_last(), F.col("platform").asc()))


def calendar_grid(series: DataFrame, year: int = 2024) -> DataFrame:
    """One year of a dated series by 0-based month and day of month."""
    return (series.filter(F.year("date") == year)
            .select((F.month("date") - 1).cast("int").alias("month"), F.dayofmonth("date").cast("int").alias("day"),
                    "tvl"))


def first_drop_near_event(prices: DataFrame, events: DataFrame, lookback: int = 5) -> DataFrame:
    """Per event, the first price point from ``event - lookback`` days whose next price is lower.

    Null prices are skipped. The event list is a parameter-sized table, so it is
    broadcast for the range condition on time.
    """
    valid = prices.filter(F.col("price").isNotNull())
    drops = next_value(valid, ["coin_id"], "ts", "price", "_next").filter(F.col("_next") < F.col("price"))
    ev = events.select("coin_id", "event_date",
                       F.timestamp_seconds(F.unix_date(F.date_sub("event_date", lookback)).cast("long") * 86400)
                       .alias("_from"))
    cond = (drops["coin_id"] == ev["coin_id"]) & (drops["ts"] >= ev["_from"])
    joined = drops.join(F.broadcast(ev), cond).select(ev["coin_id"], "event_date", "ts", "price")
    first = joined.groupBy("coin_id", "event_date").agg(F.min_by(F.struct("ts", "price"), "ts").alias("_p"))
    return first.select("coin_id", "event_date", F.col("_p.ts").alias("drop_ts"),
                        (F.col("_p.ts") + F.expr("INTERVAL 1 DAY")).alias("until_ts"), F.col("_p.price").alias("price"))
