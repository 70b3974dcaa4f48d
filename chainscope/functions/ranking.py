"""Exact ranking and order statistics that do not funnel a whole group into one task.

A window partitioned only by a group key (or by nothing) sends every row of
that group to a single task. The helpers here keep exact results while
spreading work:

* ``global_dense_rank`` ranks distinct values over the whole table by range
  partitioning, ranking inside each range and adding per-range offsets (one
  row per partition, so the broadcast is bounded by the partition count).
* ``ascending_weighted_sums`` gives, per group, n, sum(x) and sum(i * x_i) for
  values sorted ascending with i from 1 (what the Gini coefficient needs). It
  first collapses equal values to (value, copies) so a value repeated millions
  of times is one row, then ranks inside monotone value buckets and combines
  bucket totals with bucket offsets. Buckets only affect parallelism, never
  the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainscope.session import shared_dir

# Buckets per factor e of value: bucket = floor(ln(x) * BUCKETS_PER_E). Monotone in x.
BUCKETS_PER_E = 64


def global_dense_rank(df: DataFrame, column: str, out: str = "rank0", partitions: int | None = None) -> DataFrame:
    """Distinct values of ``column`` with their 0-based rank in ascending order.

    The ranges are checkpointed: they are read twice, and drawn anew they could differ.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.select(column).distinct().repartitionByRange(n, F.col(column))
              .withColumn("_pid", F.spark_partition_id()))
    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
                           .alias("_off"))
    local = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(column)) - 1)
    return (local.join(F.broadcast(offsets), "_pid")
            .select(column, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_r")).cast("int").alias(out)))


def value_bucket(x: Column) -> Column:
    """A monotone bucket of a positive value (ties and near values share a bucket)."""
    return F.floor(F.log(x.cast("double")) * F.lit(BUCKETS_PER_E)).cast("long")


def ascending_weighted_sums(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Per group of ``by``: n, sum(x) and sum(i * x_i) over positive values x sorted ascending.

    Values must be positive (zeros can be added analytically, see ``gini``).
    Computed in double precision.
    """
    x = F.col(value).cast("double")
    collapsed = (df.select(*by, x.alias("_x")).groupBy(*by, "_x").agg(F.count(F.lit(1)).cast("double").alias("_c"))
                 .withColumn("_b", value_bucket(F.col("_x"))))
    within = Window.partitionBy(*by, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    # k: copies of strictly smaller values inside the bucket; c copies of x occupy ranks k+1 .. k+c.
    ranked = collapsed.withColumn("_k", F.coalesce(F.sum("_c").over(within), F.lit(0.0)))
    per_bucket = ranked.groupBy(*by, "_b").agg(
        F.sum("_c").alias("_n"),
        F.sum(F.col("_x") * F.col("_c")).alias("_s"),
        F.sum(F.col("_x") * (F.col("_c") * F.col("_k") + F.col("_c") * (F.col("_c") + 1) / 2)).alias("_w"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    with_offset = per_bucket.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0.0)))
    return with_offset.groupBy(*by).agg(
        F.sum("_n").alias("n"), F.sum("_s").alias("sum_x"),
        F.sum(F.col("_w") + F.col("_off") * F.col("_s")).alias("sum_ix"))


def gini(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Exact Gini coefficient per group: 2*sum(i*x_i)/(n*sum(x)) - (n+1)/n, values ascending.

    Groups are those with at least one positive value; see ``gini_from_sums``
    for adding zero values.
    """
    sums = ascending_weighted_sums(df.filter(F.col(value) > 0), by, value)
    return gini_from_sums(sums)


def gini_from_sums(sums: DataFrame, zeros: str | None = None) -> DataFrame:
    """Gini from ``n``, ``sum_x`` and ``sum_ix`` columns, plus an optional zero-count column.

    Zeros sort first, so they shift each positive value's rank by the zero
    count z (adding z * sum(x) to sum(i * x_i)) and add z to n. A group whose
    values are all zero gives 0.
    """
    z = F.coalesce(F.col(zeros), F.lit(0.0)) if zeros else F.lit(0.0)
    n = F.coalesce(F.col("n"), F.lit(0.0)) + z
    s = F.coalesce(F.col("sum_x"), F.lit(0.0))
    six = F.coalesce(F.col("sum_ix"), F.lit(0.0)) + z * s
    g = F.when(s > 0, F.lit(2.0) * six / (n * s) - (n + 1) / n).when(n > 0, F.lit(0.0))
    return sums.withColumn("gini", g)


def value_ranks(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Distinct values per group with their copies and exact position among the group's sorted values.

    Returns ``by`` columns plus ``x`` (value as double), ``c`` (copies), ``k``
    (copies of strictly smaller values in the group, so the copies occupy
    0-based positions k .. k + c - 1) and ``n`` (group size).
    """
    x = F.col(value).cast("double")
    collapsed = (df.select(*by, x.alias("x")).groupBy(*by, "x").agg(F.count(F.lit(1)).cast("long").alias("c"))
                 .withColumn("_b", _signed_bucket(F.col("x"))))
    within = Window.partitionBy(*by, "_b").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = collapsed.withColumn("_k", F.coalesce(F.sum("c").over(within), F.lit(0)))
    buckets = ranked.groupBy(*by, "_b").agg(F.sum("c").alias("_bn"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(*by)
    offsets = buckets.select(*by, "_b", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
                             F.sum("_bn").over(total).alias("n"))
    return (ranked.join(offsets, [*by, "_b"])
            .select(*by, "x", "c", (F.col("_off") + F.col("_k")).cast("long").alias("k"), F.col("n").cast("long")))


def _signed_bucket(x: Column) -> Column:
    """Monotone bucket for any double: negatives below zero below positives."""
    mag = F.floor(F.log(F.abs(x)) * F.lit(BUCKETS_PER_E)).cast("long")
    return F.when(x > 0, mag + F.lit(1 << 20)).when(x < 0, F.lit(1 << 19) - mag).otherwise(F.lit(1 << 19) + 1)


def top_n_per_group(df: DataFrame, by: list[str], order: list[Column], n: int, rank: str = "rank",
                    salt_columns: list[str] | None = None, salts: int = 64) -> DataFrame:
    """The first ``n`` rows of each group under ``order`` with a 1-based ``rank``.

    Exact and skew-proof: rows are first ranked inside (group, salt) slices, only
    each slice's first n survive, and the survivors (at most salts * n per
    group) are ranked again per group. ``order`` must be a total order.
    """
    salt_cols = salt_columns or df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts)))
    local = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(*by, "_salt").orderBy(*order)))
             .filter(F.col("_r") <= n).drop("_r", "_salt"))
    return (local.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int"))
            .filter(F.col(rank) <= n))


def next_value(df: DataFrame, by: list[str], at: str, value: str, out: str = "next_value") -> DataFrame:
    """Add the ``value`` of the next row of the group in time order (``at`` is a timestamp), null for the last one.

    Every month of a group is ordered by itself, and its last row takes the
    first value of the group's next month with rows. So only one row a month meets in one task, not the whole history.
    """
    ranged = df.withColumn("_month", F.trunc(at, "month"))
    heads = ranged.groupBy(*by, "_month").agg(F.min_by(value, at).alias("_head"))
    later = heads.select(*by, "_month", F.lead("_head").over(Window.partitionBy(*by).orderBy("_month")).alias("_later"))
    inside = Window.partitionBy(*by, "_month").orderBy(at)
    is_last = F.lead(F.lit(1)).over(inside).isNull()
    return (ranged.withColumn("_next", F.lead(value).over(inside)).withColumn("_last", is_last)
            .join(later, [*by, "_month"])
            .withColumn(out, F.when(F.col("_last"), F.col("_later")).otherwise(F.col("_next")))
            .drop("_month", "_next", "_last", "_later"))


def ordered_prefix_sums(df: DataFrame, by: list[str], position: str, value: str, bucket_size: int = 1024) -> DataFrame:
    """Add ``before``: the sum of ``value`` over rows of the group with a smaller ``position``.

    ``position`` is a precomputed global order (e.g. from ``global_dense_rank``).
    Rows are summed inside (group, position bucket) slices and bucket totals are
    added as offsets, so no group is sorted in one task.
    """
    b = (F.col(position) / F.lit(bucket_size)).cast("long")
    tagged = df.withColumn("_pb", b)
    inside = Window.partitionBy(*by, "_pb").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_in", F.coalesce(F.sum(value).over(inside), F.lit(0.0)))
    totals = tagged.groupBy(*by, "_pb").agg(F.sum(value).alias("_bt"))
    earlier = Window.partitionBy(*by).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_pb", F.coalesce(F.sum("_bt").over(earlier), F.lit(0.0)).alias("_off"))
    return (local.join(offsets, [*by, "_pb"])
            .withColumn("before", F.col("_off") + F.col("_in")).drop("_pb", "_in", "_off"))
