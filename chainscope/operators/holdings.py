"""Operators over the holdings fact: filters, time-bucketed rollups and comparisons.

Holdings are levels (what a protocol holds of a token on a chain at a time),
keyed by the series ``(id, chain_name, token_name)`` and an epoch-seconds
``date``. Date filters are written as epoch ranges on the raw column so they
reach the Parquet scan; the protocol dimension is joined after filtering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions import dates
from chainscope.functions.ranking import global_dense_rank

SERIES = ["id", "chain_name", "token_name"]
ROLLUP_KEYS = ["aggregated_date", "id", "protocol_name", "category", "type", "chain_name", "token_name"]


def positive(df: DataFrame) -> DataFrame:
    """Rows with quantity > 0 and value_usd > 0; null and NaN fail (NaN sorts above all numbers in Spark)."""
    q, v = F.col("quantity"), F.col("value_usd")
    return df.filter((q > 0) & (v > 0) & ~F.isnan(q) & ~F.isnan(v))


def labels(dimension: DataFrame) -> DataFrame:
    """The protocol columns a rollup carries: id, protocol_name, category, type."""
    return dimension.select("id", F.col("name").alias("protocol_name"), "category", "type")


def enrich(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner join of holdings to the protocol dimension on id (unknown ids drop).

    The dimension is small next to the fact; adaptive execution turns this into
    a broadcast join when its measured size allows, and a shuffle join otherwise.
    """
    return fact.join(labels(dimension), "id", "inner")


def filter_holdings(fact: DataFrame, dimension: DataFrame | None = None, token: str | None = None,
                    protocol: str | None = None, start=None, end=None, edges_only: bool = False) -> DataFrame:
    """Positive holdings rows, optionally for one token, one protocol name and a date range.

    With both ``start`` and ``end``, dates lie between their UTC midnights
    inclusive, or with ``edges_only`` equal one of them. Repeated rows stay.
    """
    df = positive(fact)
    if token is not None:
        df = df.filter(F.col("token_name") == F.lit(token))
    if start is not None and end is not None:
        t0, t1 = dates.midnight_epoch(start), dates.midnight_epoch(end)
        df = df.filter(F.col("date").isin(t0, t1)) if edges_only else df.filter(F.col("date").between(t0, t1))
    if protocol is not None:
        if dimension is None:
            raise ValueError("a protocol filter needs the protocol dimension")
        ids = dimension.filter(F.col("name") == F.lit(protocol)).select("id")
        df = df.join(ids, "id", "left_semi")
    return df


def rows_by_ids(fact: DataFrame, ids: list[str]) -> DataFrame:
    """Every holdings row of the listed protocol ids, unchanged (an IN filter pushed to the scan)."""
    return fact.filter(F.col("id").isin(*[str(i) for i in ids]))


def rollup_holdings(fact: DataFrame, dimension: DataFrame, granularity: str = "monthly", agg: str = "avg",
                    token: str | None = None, protocol: str | None = None, start=None, end=None,
                    edges_only: bool = False) -> DataFrame:
    """Average (or summed) holdings per bucket, protocol, chain and token.

    Positive rows only, inner-joined to the dimension. Buckets are the UTC day
    truncated to the granularity (weeks start on Monday). ``agg="sum"`` gives the
    summed form.
    """
    dates.check_granularity(granularity)
    if agg not in ("avg", "sum"):
        raise ValueError("agg must be 'avg' or 'sum'")
    df = filter_holdings(fact, dimension, token=token, protocol=protocol, start=start, end=end, edges_only=edges_only)
    df = enrich(df, dimension).withColumn("aggregated_date", dates.bucket(dates.epoch_day("date"), granularity))
    fn = F.avg if agg == "avg" else F.sum
    return df.groupBy(*ROLLUP_KEYS).agg(fn("quantity").alias("qty"), fn("value_usd").alias("usd"))


def token_distribution(fact: DataFrame, dimension: DataFrame, token: str = "USDX", granularity: str = "monthly") -> DataFrame:
    """Where one token is held: average holdings by protocol and chain per bucket."""
    return rollup_holdings(fact, dimension, granularity, token=token)


def token_distribution_sums(fact: DataFrame, dimension: DataFrame, token: str = "USDX",
                            granularity: str = "monthly") -> DataFrame:
    """The summed form of ``token_distribution`` (no token column)."""
    return (rollup_holdings(fact, dimension, granularity, agg="sum", token=token)
            .select("aggregated_date", "id", "protocol_name", "category", "type", "chain_name",
                    F.col("qty").alias("total_quantity"), F.col("usd").alias("total_value_usd")))


def protocol_holdings(fact: DataFrame, dimension: DataFrame, protocol: str = "Aurum Lend",
                      granularity: str = "monthly") -> DataFrame:
    """What one protocol name holds per bucket, by chain and token; namesakes each keep their id."""
    return rollup_holdings(fact, dimension, granularity, protocol=protocol)


def protocol_holdings_sums(fact: DataFrame, dimension: DataFrame, protocol: str = "Aurum Lend",
                           granularity: str = "monthly") -> DataFrame:
    """The summed form of ``protocol_holdings``."""
    return (rollup_holdings(fact, dimension, granularity, agg="sum", protocol=protocol)
            .withColumnsRenamed({"qty": "total_quantity", "usd": "total_value_usd"}))


def latest_period(fact: DataFrame, dimension: DataFrame, token: str | None = None) -> DataFrame:
    """The monthly rollup at its latest bucket.

    The latest month with rows is looked up first, so only that month's
    holdings are rolled up, whatever the length of the history.
    """
    last_dates = filter_holdings(fact, token=token).groupBy("id").agg(F.max("date").alias("date"))
    month = (last_dates.join(dimension.select("id"), "id", "left_semi")
             .agg(F.max(dates.bucket(dates.epoch_day("date"), "monthly"))).first()[0])
    lo, hi = dates.month_range(month.year, month.month) if month else (0, 0)
    return rollup_holdings(fact.filter((F.col("date") >= lo) & (F.col("date") < hi)), dimension, "monthly", token=token)


def monthly_average(fact: DataFrame, year: int = 2024, month: int = 6) -> DataFrame:
    """Average quantity and USD per series over one UTC month; no positivity filter, no join."""
    lo, hi = dates.month_range(year, month)
    return (fact.filter((F.col("date") >= lo) & (F.col("date") < hi))
            .groupBy(*SERIES)
            .agg(F.avg("quantity").alias("avg_quantity"), F.avg("value_usd").alias("avg_value_usd"))
            .select(*SERIES, F.lit(f"{year:04d}-{month:02d}").alias("year_month"), "avg_quantity", "avg_value_usd"))


def compare_months(fact: DataFrame, month1: tuple[int, int] = (2024, 5), month2: tuple[int, int] = (2024, 6)) -> DataFrame:
    """Series whose monthly average quantity or USD changed between two months.

    One scan of both months and one conditional aggregation; series must have rows in both.
    """
    lo1, hi1 = dates.month_range(*month1)
    lo2, hi2 = dates.month_range(*month2)
    d = F.col("date")
    in1, in2 = (d >= lo1) & (d < hi1), (d >= lo2) & (d < hi2)
    agg = (fact.filter(in1 | in2)
           .groupBy(*SERIES)
           .agg(F.avg(F.when(in1, F.col("quantity"))).alias("avg_quantity_1"),
                F.avg(F.when(in1, F.col("value_usd"))).alias("avg_value_usd_1"),
                F.avg(F.when(in2, F.col("quantity"))).alias("avg_quantity_2"),
                F.avg(F.when(in2, F.col("value_usd"))).alias("avg_value_usd_2"),
                F.count(F.when(in1, 1)).alias("_n1"), F.count(F.when(in2, 1)).alias("_n2")))
    changed = ~F.col("avg_quantity_1").eqNullSafe(F.col("avg_quantity_2")) | \
        ~F.col("avg_value_usd_1").eqNullSafe(F.col("avg_value_usd_2"))
    return (agg.filter((F.col("_n1") > 0) & (F.col("_n2") > 0) & changed)
            .withColumn("quantity_change", F.col("avg_quantity_2") - F.col("avg_quantity_1"))
            .withColumn("value_usd_change", F.col("avg_value_usd_2") - F.col("avg_value_usd_1"))
            .drop("_n1", "_n2"))


def status_of(before: Column, after: Column) -> Column:
    """"opened" or "closed" for a series with rows at only one of two times, null otherwise."""
    return F.when((before == 0) & (after > 0), "opened").when((before > 0) & (after == 0), "closed")


def opened_closed_months(fact: DataFrame, month1: tuple[int, int] = (2024, 5),
                         month2: tuple[int, int] = (2024, 6)) -> DataFrame:
    """Series with rows in only one of two months, with their averages there; ``compare_months`` has the others."""
    (lo1, hi1), (lo2, hi2) = dates.month_range(*month1), dates.month_range(*month2)
    d = F.col("date")
    in1, in2 = (d >= lo1) & (d < hi1), (d >= lo2) & (d < hi2)
    return (fact.filter(in1 | in2).groupBy(*SERIES)
            .agg(status_of(F.count(F.when(in1, 1)), F.count(F.when(in2, 1))).alias("status"),
                 F.avg("quantity").alias("avg_quantity"), F.avg("value_usd").alias("avg_value_usd"))
            .filter(F.col("status").isNotNull())
            .select(*SERIES, "status", "avg_quantity", "avg_value_usd"))


def opened_closed_positions(fact: DataFrame, dimension: DataFrame, start="2024-06-03",
                            granularity: str = "daily") -> DataFrame:
    """Series held at only one of ``start`` and one period later; ``period_change`` has the others."""
    t0, t1 = dates.midnight_epoch(start), dates.midnight_epoch(dates.add_period(start, granularity))
    df = enrich(positive(fact.filter(F.col("date").isin(t0, t1))), dimension)
    at0, at1 = F.col("date") == t0, F.col("date") == t1
    keys = ["id", "protocol_name", "category", "type", "chain_name", "token_name"]
    agg = df.groupBy(*keys).agg(status_of(F.count(F.when(at0, 1)), F.count(F.when(at1, 1))).alias("status"),
                                F.avg("quantity").alias("_q"), F.avg("value_usd").alias("_v"))
    opened = F.col("status") == "opened"
    return agg.filter(F.col("status").isNotNull()).select(
        F.lit(dates.to_date(start)).alias("aggregated_date"), *keys, "status",
        F.when(opened, 0.0).otherwise(F.col("_q")).alias("qty"), F.when(opened, 0.0).otherwise(F.col("_v")).alias("usd"),
        F.when(opened, F.col("_q")).otherwise(-F.col("_q")).alias("qty_change"),
        F.when(opened, F.col("_v")).otherwise(-F.col("_v")).alias("usd_change"))


def audit_holdings(fact: DataFrame, headers: DataFrame) -> DataFrame:
    """Per protocol id of either table: rows loaded twice, rows without positive values, and days without rows.

    Rows are first counted per id, series and instant, then per id and day, so
    a protocol with many rows reaches the window over its days as one row a day.
    """
    accepted = F.coalesce((F.col("quantity") > 0) & ~F.isnan("quantity") & (F.col("value_usd") > 0) & ~F.isnan("value_usd"), F.lit(False))
    points = fact.groupBy(*SERIES, "date").agg(F.count(F.lit(1)).alias("n"), F.count_if(~accepted).alias("r"))
    days = points.groupBy("id", dates.epoch_day("date").alias("day")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("again"), F.sum("r").alias("r"))
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("id").orderBy("day"))) - 1
    audited = days.withColumn("gap", F.coalesce(gap, F.lit(0))).groupBy("id").agg(
        F.sum("n").alias("entries"), F.sum("again").alias("repeated"), F.sum("r").alias("rejected"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("gap").alias("missing_days"),
        F.max("gap").cast("long").alias("longest_gap"))
    known = headers.select("id").distinct().withColumn("known", F.lit(True))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return audited.join(known, "id", "full").select(
        "id", F.coalesce("known", F.lit(False)).alias("known"), count("entries"), count("repeated"), count("rejected"),
        "first_day", "last_day", count("missing_days"), count("longest_gap"))


def period_change(fact: DataFrame, dimension: DataFrame, start="2024-06-03", granularity: str = "daily") -> DataFrame:
    """Change of each series between ``start`` and one period later.

    Only rows exactly at either UTC midnight count (an IN filter on the raw
    epoch); a series must be present at both instants. Start levels are the
    averages at ``start``; changes are the averages at t1 minus those.
    """
    t0 = dates.midnight_epoch(start)
    t1 = dates.midnight_epoch(dates.add_period(start, granularity))
    df = enrich(positive(fact.filter(F.col("date").isin(t0, t1))), dimension)
    at0, at1 = F.col("date") == t0, F.col("date") == t1
    agg = (df.groupBy("id", "protocol_name", "category", "type", "chain_name", "token_name")
           .agg(F.avg(F.when(at0, F.col("quantity"))).alias("qty"),
                F.avg(F.when(at0, F.col("value_usd"))).alias("usd"),
                F.avg(F.when(at1, F.col("quantity"))).alias("_q1"),
                F.avg(F.when(at1, F.col("value_usd"))).alias("_v1"),
                F.count(F.when(at0, 1)).alias("_n0"), F.count(F.when(at1, 1)).alias("_n1")))
    return (agg.filter((F.col("_n0") > 0) & (F.col("_n1") > 0))
            .select(F.lit(dates.to_date(start)).alias("aggregated_date"),
                    "id", "protocol_name", "category", "type", "chain_name", "token_name", "qty", "usd",
                    (F.col("_q1") - F.col("qty")).alias("qty_change"),
                    (F.col("_v1") - F.col("usd")).alias("usd_change")))


def high_water_marks(fact: DataFrame) -> DataFrame:
    """Latest date held per series, whatever its values."""
    return fact.groupBy(*SERIES).agg(F.max("date").alias("latest_date"))


def distinct_tokens(fact: DataFrame) -> DataFrame:
    return fact.select("token_name").distinct()


def token_frequency(fact: DataFrame) -> DataFrame:
    """Rows per token name, most frequent first (ties by name)."""
    return (fact.groupBy("token_name").agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy(F.col("frequency").desc(), F.col("token_name").asc()))


def daily_entries(fact: DataFrame) -> DataFrame:
    """Holdings rows per protocol id and UTC day (days with rows only)."""
    return fact.select("id", dates.epoch_day("date").alias("day")).groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("entries"))


def activity_matrix(fact: DataFrame) -> DataFrame:
    """Entries per protocol id and UTC day over every day seen, zeros included."""
    return activity_grid(daily_entries(fact))


def activity_grid(daily: DataFrame) -> DataFrame:
    """Dense ids x days grid of ``daily_entries``, zeros included.

    The grid is the output's own size. Ids, days and counts all come from
    ``daily`` (read several times, so materialise it first); the day list is
    tiny (one row per calendar day) and broadcast. ``protocol_rank`` is the
    0-based position of the id among sorted distinct ids.
    """
    ranks = global_dense_rank(daily, "id", out="protocol_rank")
    days = daily.select("day").distinct().withColumn("_one", F.lit(1))
    grid = ranks.withColumn("_one", F.lit(1)).join(F.broadcast(days), "_one").drop("_one")
    return (grid.join(daily, ["id", "day"], "left")
            .select("id", "protocol_rank", "day", F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
                    F.when(F.col("entries") > 0, 1).otherwise(0).cast("int").alias("present")))


def approx_token_spread(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct protocols per token and UTC day, over rows with quantity > 0.

    Uses mergeable HLL sketches (partial aggregation before the shuffle). The
    sketch keeps exact coupon lists while small, so small counts are exact.
    """
    return (fact.filter((F.col("quantity") > 0) & ~F.isnan("quantity"))
            .select("token_name", dates.epoch_day("date").alias("day"), "id")
            .groupBy("token_name", "day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("protocols")))


def hierarchy_totals(rollup: DataFrame) -> DataFrame:
    """Totals of a (latest) token rollup at root, type and protocol level, largest first.

    One ``rollup`` aggregation; ``grouping_id`` gives the level.
    """
    agg = (rollup.rollup("type", "protocol_name").agg(F.sum("usd").alias("usd"), F.grouping_id().alias("_g"))
           .select(F.when(F.col("_g") == 3, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int").alias("level"),
                   "type", "protocol_name", "usd"))
    return agg.orderBy("level", F.col("usd").desc(), F.col("type").asc_nulls_first(),
                       F.col("protocol_name").asc_nulls_first())

