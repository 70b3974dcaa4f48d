"""Governance stake panels: running totals, year-end snapshots and their distribution statistics.

The panel is dense (every date x every address), which is the size of the
output itself; the date list is short (one row per snapshot date) and is
broadcast to build it. Per-year statistics use exact distributed order
statistics rather than collecting a year's stakes into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions.ranking import ascending_weighted_sums, gini_from_sums, value_ranks


def stake_amounts(stakes: DataFrame) -> DataFrame:
    """One row per (stake_date, user_address) with the summed amount (null counts 0).

    ``running_stake`` reads its input three times (dates, addresses, amounts);
    materialise this aggregate first so the raw snapshots are scanned once.
    """
    return stakes.groupBy("stake_date", "user_address").agg(
        F.sum(F.coalesce(F.col("cumulative_stake"), F.lit(0.0))).alias("cumulative_stake"))


def running_stake(stakes: DataFrame) -> DataFrame:
    """Dense (stake_date, user_address) panel of stakes accumulated over dates.

    A month's amount sums its rows (null counts 0, no row gives 0); the window
    per address runs over the snapshot dates only. ``stakes`` may be raw rows
    or ``stake_amounts`` of them.
    """
    amounts = stake_amounts(stakes).withColumnRenamed("cumulative_stake", "_amt")
    dates_ = stakes.select("stake_date").distinct().withColumn("_one", F.lit(1))
    addresses = stakes.select("user_address").distinct().withColumn("_one", F.lit(1))
    grid = addresses.join(F.broadcast(dates_), "_one").drop("_one")
    w = Window.partitionBy("user_address").orderBy("stake_date").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(amounts, ["stake_date", "user_address"], "left")
            .withColumn("stake", F.sum(F.coalesce(F.col("_amt"), F.lit(0.0))).over(w))
            .select("stake_date", "user_address", "stake"))


def year_end_stake(panel: DataFrame) -> DataFrame:
    """Each address's panel value at the latest panel date of every year."""
    last = panel.groupBy(F.year("stake_date").alias("year")).agg(F.max("stake_date").alias("stake_date"))
    return (panel.join(F.broadcast(last), "stake_date")
            .select(F.col("year").cast("int"), "user_address", "stake"))


def stake_gini(panel: DataFrame) -> DataFrame:
    """Gini across all panel addresses per date, zero stakes included (0 when all are zero)."""
    counts = panel.groupBy("stake_date").agg(F.count(F.lit(1)).alias("_all"))
    sums = ascending_weighted_sums(panel.filter(F.col("stake") > 0), ["stake_date"], "stake")
    joined = counts.join(sums, "stake_date", "left").withColumn(
        "_zeros", (F.col("_all") - F.coalesce(F.col("n"), F.lit(0.0))).cast("double"))
    return gini_from_sums(joined, zeros="_zeros").select("stake_date", "gini")


def _quantiles(ranked: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Linear-interpolated quantiles at 0-based positions p * (n - 1), all in one aggregation of ``value_ranks`` rows."""
    def covers(j):
        return (F.col("k") <= j) & (j < F.col("k") + F.col("c"))

    aggs, outs = [], []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when(covers(lo), F.col("x"))).alias(f"_{name}_lo"),
                 F.max(F.when(covers(hi), F.col("x"))).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_f")]
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        outs.append((lo_v + F.col(f"_{name}_f") * (hi_v - lo_v)).alias(name))
    return ranked.groupBy("year").agg(*aggs).select("year", *outs)


def stake_box_stats(year_end: DataFrame) -> DataFrame:
    """Per year: quartiles by linear interpolation, 1.5 x IQR whiskers and the outlier count."""
    return box_stats(value_ranks(year_end, ["year"], "stake"))


def box_stats(ranked: DataFrame) -> DataFrame:
    """Box-plot numbers per year from ``value_ranks`` rows (distinct values with copies and positions).

    Two aggregations over the distinct values: quartiles, then whiskers (the
    most extreme values inside the 1.5 x IQR fences) and the copies outside the
    fences, which are exactly the values beyond the whiskers. ``ranked`` is
    read twice; materialise it first.
    """
    q = _quantiles(ranked, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.select("*", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hf"))
    x = F.col("x")
    out = ranked.join(F.broadcast(fences), "year").groupBy("year", "q1", "median", "q3").agg(
        F.min(F.when(x >= F.col("_lf"), x)).alias("low"), F.max(F.when(x <= F.col("_hf"), x)).alias("high"),
        F.sum(F.when((x < F.col("_lf")) | (x > F.col("_hf")), F.col("c")).otherwise(F.lit(0))).alias("outliers"))
    return out.select(F.col("year").cast("int"), "q1", "median", "q3", "low", "high", F.col("outliers").cast("long"))


def stake_density(year_end: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian kernel density per year on an even grid from min to max (Scott's bandwidth).

    Equal stakes collapse to one row with a count; the grid (years x points,
    a bounded size) is broadcast to the collapsed stakes.
    """
    stats = (year_end.groupBy("year")
             .agg(F.count(F.lit(1)).alias("n"), F.min("stake").alias("lo"), F.max("stake").alias("hi"),
                  F.stddev_samp("stake").alias("sd"))
             .filter((F.col("n") >= 2) & (F.col("hi") > F.col("lo")) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    step = (F.col("hi") - F.col("lo")) / F.lit(max(points - 1, 1))
    grid = stats.select("year", "n", "h", F.posexplode(F.array_repeat(F.lit(0), points)).alias("point", "_z"),
                        "lo", "hi") \
        .withColumn("x", F.when(F.col("point") == points - 1, F.col("hi")).otherwise(F.col("lo") + F.col("point") * step)) \
        .select("year", "point", "x", "n", "h")
    collapsed = year_end.groupBy("year", "stake").agg(F.count(F.lit(1)).alias("c"))
    kernel = F.col("c") * F.exp(-F.pow(F.col("x") - F.col("stake"), 2) / (2 * F.col("h") * F.col("h")))
    dens = (collapsed.join(F.broadcast(grid), "year")
            .groupBy("year", "point", "x", "n", "h").agg(F.sum(kernel).alias("_k")))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return dens.select(F.col("year").cast("int"), F.col("point").cast("int"), "x", (F.col("_k") / norm).alias("density"))


def stake_histogram(year_end: DataFrame, bins: int = 10) -> DataFrame:
    """Counts per year over that year's own equal-width bins of [min, max], empty bins included."""
    stats = year_end.groupBy("year").agg(F.min("stake").alias("lo"), F.max("stake").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("stake") - F.col("lo")) / width).cast("int")
    binned = year_end.join(F.broadcast(stats), "year").withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))))
    counts = binned.groupBy("year", "bin").agg(F.count(F.lit(1)).alias("_c"))
    grid = stats.select("year", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["year", "bin"], "left")
            .select(F.col("year").cast("int"), F.col("bin").cast("int"),
                    (F.col("lo") + F.col("bin") * ((F.col("hi") - F.col("lo")) / F.lit(float(bins)))).alias("lower"),
                    F.coalesce("_c", F.lit(0)).cast("long").alias("count")))


def top_addresses_with_other(panel: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` addresses by name keep their stake; all others are summed as "Other" per date."""
    named = panel.select("user_address").distinct().orderBy("user_address").limit(n).withColumn("_keep", F.lit(True))
    tagged = panel.join(F.broadcast(named), "user_address", "left")
    name = F.when(F.col("_keep"), F.col("user_address")).otherwise(F.lit("Other"))
    return tagged.groupBy("stake_date", name.alias("user_address")).agg(F.sum("stake").alias("stake"))
