"""Holder concentration: Gini, wealth ratios, pyramids, valuations and daily Gini series.

Ranks come from ``functions.ranking``: equal balances collapse to one row with
a copy count, and positions are exact without sending an asset's holders to a
single task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions import dates
from chainscope.functions.order_changes import weighted_rank_sums
from chainscope.functions.ranking import ascending_weighted_sums, gini_from_sums, value_ranks
from chainscope.session import shared_dir

DEFAULT_EDGES = (0, 1, 10, 100, 1000, 10000, 100000, 1000000, math.inf)


def gini_by_group(holders: DataFrame, by: list[str], value: str = "balance") -> DataFrame:
    """Gini of positive values per group, with the holder count."""
    sums = ascending_weighted_sums(holders.filter(F.col(value) > 0), by, value)
    return gini_from_sums(sums).select(*by, F.col("n").cast("long").alias("holders"), "gini")


def wealth_ratio(holders: DataFrame, top: float = 90, bottom: float = 10, by: list[str] = ("asset",),
                 value: str = "balance") -> DataFrame:
    """Sum of the richest slice over the poorest slice, values ascending with 0-based index i.

    rich: i >= floor(n * top / 100); poor: i <= floor(n * bottom / 100). Each
    distinct value's copies occupy positions k .. k + c - 1, so the slices are
    counted per distinct value without materialising positions.
    """
    keys = list(by)
    r = value_ranks(holders, keys, value)
    cut_hi = F.floor(F.col("n").cast("double") * F.lit(float(top)) / 100)
    cut_lo = F.floor(F.col("n").cast("double") * F.lit(float(bottom)) / 100)
    last = F.col("k") + F.col("c") - 1
    in_rich = F.greatest(F.lit(0), last - F.greatest(F.col("k"), cut_hi) + 1)
    in_poor = F.greatest(F.lit(0), F.least(last, cut_lo) - F.col("k") + 1)
    agg = r.groupBy(*keys).agg(F.max("n").alias("holders"),
                               F.sum(F.col("x") * in_rich).alias("rich"),
                               F.sum(F.col("x") * in_poor).alias("poor"))
    return agg.select(*keys, F.col("holders").cast("long"), F.col("rich").cast("double"), F.col("poor").cast("double"),
                      F.when(F.col("poor") != 0, F.bround(F.col("rich") / F.col("poor"), 2)).alias("ratio"))


def token_units(holders: DataFrame, quotes: DataFrame, default_decimals: int = 18) -> DataFrame:
    """Add ``units`` = balance / 10^decimals and the asset's quote columns (fixed-size quote list, broadcast)."""
    q = quotes.select(F.col("coin_id").alias("asset"), "decimals", "current_price", "circulating_supply", "total_supply")
    joined = holders.join(F.broadcast(q), "asset", "left")
    dec = F.coalesce(F.col("decimals"), F.lit(default_decimals)).cast("double")
    return joined.withColumn("units", F.col("balance").cast("double") / F.pow(F.lit(10.0), dec))


def holder_pyramid(holders: DataFrame, quotes: DataFrame, edges=DEFAULT_EDGES, mode: str = "token") -> DataFrame:
    """Holders per left-closed wealth bin [edge_k, edge_k+1), empty bins included.

    Bins use token units (or USD in ``usd`` mode). Percentages are of all the
    asset's holders and token units; in ``usd`` mode the amount share uses only
    binned holders.
    """
    if mode not in ("token", "usd"):
        raise ValueError("mode must be 'token' or 'usd'")
    edges = [float(e) for e in edges]
    units = token_units(holders, quotes)
    v = F.col("units") * F.col("current_price") if mode == "usd" else F.col("units")
    bin_of = F.lit(None).cast("int")
    for k in range(len(edges) - 2, -1, -1):
        bin_of = F.when((v >= F.lit(edges[k])) & (v < F.lit(edges[k + 1])), F.lit(k)).otherwise(bin_of)
    tagged = units.withColumn("bin", bin_of)
    per_bin = tagged.filter(F.col("bin").isNotNull()).groupBy("asset", "bin").agg(
        F.count(F.lit(1)).alias("_h"), F.sum("units").alias("_amt"))
    totals = tagged.groupBy("asset").agg(
        F.count(F.lit(1)).alias("_all_h"), F.sum("units").alias("_all_amt"),
        F.sum(F.when(F.col("bin").isNotNull(), F.col("units"))).alias("_binned_amt"))
    lowers = F.array(*[F.lit(e) for e in edges[:-1]])
    grid = totals.select("*", F.posexplode(lowers).alias("bin", "lower"))
    out = grid.join(per_bin, ["asset", "bin"], "left")
    denom = F.col("_binned_amt") if mode == "usd" else F.col("_all_amt")
    h = F.coalesce(F.col("_h"), F.lit(0))
    amt = F.coalesce(F.col("_amt"), F.lit(0.0))
    return out.select("asset", F.col("bin").cast("int"), "lower", h.cast("long").alias("holders"), amt.alias("amount"),
                      (h / F.col("_all_h") * 100).alias("pct_holders"),
                      F.when(denom != 0, amt / denom * 100).alias("pct_amount"))


def value_holdings(top: DataFrame, quotes: DataFrame) -> DataFrame:
    """USD value of top holders and their share of market value (total and circulating supply)."""
    u = token_units(top, quotes)
    price = F.col("current_price")
    usd = F.bround(F.col("units") * price, 2)

    def share(supply: str):
        mv = price * F.col(supply)
        return F.when(price.isNotNull() & (price != 0) & F.col(supply).isNotNull() & (F.col(supply) != 0),
                      F.bround(usd / mv * 100, 2))

    out = u.select("asset", "rank", "address", usd.alias("usd"), share("total_supply").alias("pct_total"),
                   share("circulating_supply").alias("pct_circulating"))
    running = Window.partitionBy("asset").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("cum_pct_total", F.sum("pct_total").over(running))


def wealth_summary(holders: DataFrame, quotes: DataFrame, top: float = 90, bottom: float = 10) -> DataFrame:
    """Price, holder count, market values, value per holder and the wealth ratio per asset."""
    ratio = wealth_ratio(holders, top, bottom).select("asset", "holders", "ratio")
    q = quotes.select(F.col("coin_id").alias("asset"), F.col("current_price").alias("price"),
                      "total_supply", "circulating_supply")
    out = ratio.join(F.broadcast(q), "asset", "left")
    mvc = F.col("price") * F.col("circulating_supply")
    return out.select("asset", "price", "holders", (F.col("price") * F.col("total_supply")).alias("market_value_total"),
                      mvc.alias("market_value_circulating"), (mvc / F.col("holders")).alias("value_per_holder"),
                      "ratio")


def balance_changes(flows: DataFrame, start, end) -> DataFrame:
    """(asset, day, value, copies): how many positive balances of a size come or go on each day of [start, end].

    ``flows`` is a daily net flow (one row per asset, address and date). The running sum is a window per address
    ordered by day, whose size is bounded by the address's active days. What happened before ``start`` counts as of
    that day, where changes that cancel out leave no row.
    """
    lo, hi = dates.to_date(start), dates.to_date(end)
    f = flows.filter(F.col("date") <= F.lit(hi)).select("asset", "address", "date", "net")
    w = Window.partitionBy("asset", "address").orderBy("date")
    after = F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, 0))
    running = f.select("asset", "address", "date", after.alias("after")).withColumn("before", F.lag("after").over(w))
    both = F.array(F.struct(F.col("after").cast("double").alias("value"), F.lit(1).alias("copies")),
                   F.struct(F.col("before").cast("double").alias("value"), F.lit(-1).alias("copies")))
    return (running.select("asset", F.greatest("date", F.lit(lo)).alias("day"), F.inline(both)).filter(F.col("value") > 0)
            .groupBy("asset", "day", "value").agg(F.sum("copies").alias("copies")).filter(F.col("copies") != 0))


def value_ranges(changes: DataFrame, size: int) -> DataFrame:
    """Add ``range``, which ascends with the value: ranges span a factor of 1024 at most and about ``size`` changes.

    Their borders come from a quantile sketch of each asset, so it doesn't matter how close together its values lie.
    """
    steps = 256
    sketch = changes.groupBy("asset").agg(
        F.least(F.ceil(F.count(F.lit(1)) / size), F.lit(steps)).alias("_ranges"),
        F.percentile_approx("value", [i / steps for i in range(1, steps)], 4 * steps).alias("_borders"))
    place = F.when(F.col("_ranges") == 1, 0).otherwise(
        F.floor(F.size(F.filter("_borders", lambda b: b < F.col("value"))) * F.col("_ranges") / steps))
    return (changes.join(sketch, "asset")
            .withColumn("range", (F.floor(F.log2("value") / 10) * steps + place).cast("long")).drop("_ranges", "_borders"))


def daily_gini(flows: DataFrame, start="2024-01-01", end="2024-12-30", assets: DataFrame | None = None,
               range_size: int = 1 << 16) -> DataFrame:
    """Gini of positive balances per asset for every day in [start, end], quiet days included.

    The work grows with the changes of balances, not with holders times days:
    each range of values keeps its rank sums up to date as balances enter and
    leave it, and a day combines the ranges of its asset. Days without holders get holders 0 and a null Gini.
    ``assets`` (an ``asset`` column) lists the assets of the day grid; pass a
    cheap source of it, such as the raw table's asset column, so the grid does
    not re-derive the flows. It defaults to the assets of ``flows``.
    """
    lo, hi = dates.to_date(start), dates.to_date(end)
    shared_dir(flows.sparkSession)
    changes = value_ranges(balance_changes(flows, lo, hi).checkpoint(), range_size)

    def follow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sums = weighted_rank_sums(rows["day"].to_numpy(), rows["value"].to_numpy(), rows["copies"].to_numpy())
        return sums.assign(asset=key[0], range=key[1])

    sums = (changes.withColumn("day", F.unix_date("day")).groupBy("asset", "range")
            .applyInPandas(follow, "asset string, range long, day int, n double, sum_x double, sum_ix double"))
    until = F.coalesce(F.lead("day").over(Window.partitionBy("asset", "range").orderBy("day")) - 1, F.unix_date(F.lit(hi)))
    daily = (sums.withColumn("until", until).filter(F.col("n") > 0)
             .withColumn("day", F.explode(F.sequence(F.date_from_unix_date("day"), F.date_from_unix_date("until")))))
    below = F.sum("n").over(Window.partitionBy("asset", "day").orderBy("range")) - F.col("n")
    total = (daily.withColumn("sum_ix", F.col("sum_ix") + below * F.col("sum_x"))
             .groupBy("asset", "day").agg(*[F.sum(c).alias(c) for c in ("n", "sum_x", "sum_ix")]))
    g = gini_from_sums(total)
    grid = (assets if assets is not None else flows).select("asset").distinct().select(
        "asset", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    return (grid.join(g, ["asset", "day"], "left")
            .select("asset", "day", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("holders"), "gini"))


def balance_quantiles(holders: DataFrame, quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of balances in token units per asset (rank error <= n / accuracy)."""
    u = token_units(holders, quotes)
    q = F.percentile_approx("units", [0.5, 0.9, 0.99], accuracy)
    agg = u.groupBy("asset").agg(F.count(F.lit(1)).alias("holders"), q.alias("_q"))
    return agg.select("asset", "holders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def daily_active_addresses(ledger: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct sender/receiver addresses per asset and day (HLL sketch; exact while small)."""
    addr = ledger.select("asset", "date", F.explode(F.array(F.lower("address_from"), F.lower("address_to"))).alias("a"))
    return addr.groupBy("asset", "date").agg(F.hll_sketch_estimate(F.hll_sketch_agg("a", lg_k)).alias("addresses"))
