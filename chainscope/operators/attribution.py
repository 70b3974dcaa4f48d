"""What moved the value locked in a protocol: tokens that came in, tokens that left, or prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions import dates
from chainscope.operators.holdings import SERIES


def _amount(name: str) -> Column:
    """A column that is a finite number of at least 0."""
    return (F.col(name) >= 0) & (F.col(name) < float("inf"))


def observations(fact: DataFrame) -> DataFrame:
    """Average quantity and value of each series at each of its dates, over rows where both are finite and not negative."""
    return (fact.filter(_amount("quantity") & _amount("value_usd")).groupBy(*SERIES, "date")
            .agg(F.avg("quantity").alias("quantity"), F.avg("value_usd").alias("value_usd")))


def attribute_changes(fact: DataFrame) -> DataFrame:
    """Monthly change in value locked per protocol, split into inflow, outflow and price moves.

    Each observation is compared with its series' previous one, however old (nothing before the first). Added
    quantity counts at the later unit price, removed quantity at the earlier one, in the later observation's month.
    ``closing_usd`` sums the series' latest values at the month's end, and ``price_usd`` is what inflow and outflow
    leave unexplained. Months without an observation of the protocol have no row.
    """
    past = Window.partitionBy(*SERIES).orderBy("date")
    q, v = F.col("quantity"), F.col("value_usd")
    q0, v0 = (F.coalesce(F.lag(c).over(past), F.lit(0.0)) for c in ("quantity", "value_usd"))
    moves = observations(fact).withColumns({"_q0": q0, "_v0": v0, "month": F.trunc(dates.epoch_day("date"), "month")}).select(
        *SERIES, "month", "date", "value_usd",
        F.when(q > F.col("_q0"), (q - F.col("_q0")) * (v / q)).otherwise(0.0).alias("inflow_usd"),
        F.when(q < F.col("_q0"), (F.col("_q0") - q) * (F.col("_v0") / F.col("_q0"))).otherwise(0.0).alias("outflow_usd"))
    series = moves.groupBy(*SERIES, "month").agg(
        F.sum("inflow_usd").alias("inflow_usd"), F.sum("outflow_usd").alias("outflow_usd"), F.max_by("value_usd", "date").alias("value_usd"))

    # A value stands until the month before the series' next observation, or to the protocol's last month. Summing the
    # values that stand in a month, rather than adding up changes, leaves no rounding behind once a huge value is gone.
    last = (fact.filter(_amount("quantity") & _amount("value_usd")).groupBy("id")
            .agg(F.trunc(dates.epoch_day(F.max("date")), "month").alias("_last")))
    following = F.lead("month").over(Window.partitionBy(*SERIES).orderBy("month"))
    standing = (series.withColumn("_next", following).join(last, "id")
                .withColumn("_until", F.coalesce(F.add_months("_next", -1), "_last"))
                .select("id", F.col("month").alias("_own"), "inflow_usd", "outflow_usd", "value_usd",
                        F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("month")))
    own = F.col("month") == F.col("_own")
    months = standing.groupBy("id", "month").agg(
        F.sum(F.when(own, F.col("inflow_usd"))).alias("inflow_usd"), F.sum(F.when(own, F.col("outflow_usd"))).alias("outflow_usd"),
        F.sum("value_usd").alias("closing_usd")).filter(F.col("inflow_usd").isNotNull())
    before = F.coalesce(F.lag("closing_usd").over(Window.partitionBy("id").orderBy("month")), F.lit(0.0))
    return months.withColumn("price_usd", F.col("closing_usd") - before - F.col("inflow_usd") + F.col("outflow_usd")).select(
        "id", "month", "inflow_usd", "outflow_usd", "price_usd", "closing_usd")
