"""Opened and closed series, summed rollups and the audit, on worked rows and against their counterparts."""

import datetime as dt

from pyspark.sql import functions as F

from chainscope.operators import holdings as ops
from chainscope.plans import holdings

DAY = 86400
T0 = int(dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc).timestamp())
FACT = "id string, chain_name string, date bigint, token_name string, quantity double, value_usd double"


def test_opened_and_closed_positions(spark):
    fact = spark.createDataFrame([
        ("1", "A", T0, "both", 1.0, 2.0), ("1", "A", T0 + DAY, "both", 1.0, 3.0),
        ("1", "A", T0, "gone", 4.0, 8.0), ("1", "A", T0, "gone", 6.0, 12.0), ("1", "A", T0 + DAY, "gone", 0.0, 5.0),
        ("1", "A", T0 + DAY, "new", 2.0, 7.0), ("1", "A", T0 + 5, "late", 1.0, 1.0), ("9", "A", T0, "unknown", 1.0, 1.0)], FACT)
    dimension = spark.createDataFrame([("1", "P", "Lending", "Credit")], "id string, name string, category string, type string")
    found = ops.opened_closed_positions(fact, dimension).select("token_name", "status", "qty", "usd", "qty_change", "usd_change")
    assert sorted(map(tuple, found.collect())) == [("gone", "closed", 5.0, 10.0, -5.0, -10.0), ("new", "opened", 0.0, 0.0, 2.0, 7.0)]


def test_opened_and_closed_months_are_the_rest_of_the_series(spark, sf001):
    fact = holdings.holdings(spark, sf001)
    month = F.date_format(F.timestamp_seconds("date"), "yyyy-MM")
    may, june = (set(map(tuple, fact.filter(month == m).select(*ops.SERIES).distinct().collect())) for m in ("2024-05", "2024-06"))
    found = {tuple(r[:3]): r["status"] for r in holdings.opened_closed_months(spark, sf001).collect()}
    assert found == {s: "closed" for s in may - june} | {s: "opened" for s in june - may}


def test_sums_are_averages_times_rows(spark, sf001):
    keys = ["aggregated_date", "id", "chain_name", "token_name"]
    sums = holdings.protocol_holdings_sums(spark, sf001)
    means = holdings.protocol_holdings(spark, sf001)
    both = sums.join(means.select(*keys, "usd"), keys)
    assert both.count() == sums.count() == means.count() > 0
    assert both.filter(F.abs(F.col("total_value_usd") / F.col("usd") - F.round(F.col("total_value_usd") / F.col("usd"))) > 1e-6).count() == 0


def test_audit(spark):
    fact = spark.createDataFrame([
        ("1", "A", T0, "x", 1.0, 1.0), ("1", "A", T0, "x", 1.0, None), ("1", "A", T0 + 5, "x", float("nan"), 1.0),
        ("1", "B", T0 + 4 * DAY, "x", 1.0, 1.0), ("1", "B", T0 + 6 * DAY, "x", 0.0, 1.0), ("2", "A", T0, "x", 1.0, 1.0)], FACT)
    headers = spark.createDataFrame([("1",), ("3",)], "id string")
    day = lambda n: dt.date(2024, 6, 3) + dt.timedelta(n)
    assert sorted(map(tuple, ops.audit_holdings(fact, headers).collect())) == [
        ("1", True, 5, 1, 3, day(0), day(6), 4, 3), ("2", False, 1, 0, 0, day(0), day(0), 0, 0),
        ("3", True, 0, 0, 0, None, None, 0, 0)]
