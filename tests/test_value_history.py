"""What moved locked value, how old balances are and which history was revised, on worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from chainscope.operators.attribution import attribute_changes
from chainscope.operators.ledger import balance_age

DAY = 86400
JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))
NAN = float("nan")


def at(day):
    return (day - dt.date(1970, 1, 1)).days * DAY


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_value_changes_split_into_flows_and_prices(spark):
    fact = spark.createDataFrame(
        [("p", "one", at(JAN), "A", 10.0, 20.0), ("p", "one", at(JAN), "A", 10.0, 20.0),  # loaded twice
         ("p", "one", at(JAN) + DAY, "A", NAN, 5.0), ("p", "one", at(JAN) + DAY, "A", -1.0, 5.0), ("p", "one", at(JAN) + DAY, "A", 1.0, None),
         ("p", "one", at(MAR), "A", 4.0, 12.0),  # 6 left at a price of 2, then the rest rose to 3
         ("p", "two", at(FEB), "B", 1.0, 1e30), ("p", "two", at(FEB) + DAY, "B", 0.0, 0.0),
         ("q", "one", at(APR), "A", 5.0, 5.0)],
        "id string, chain_name string, date long, token_name string, quantity double, value_usd double")
    got = {(i, m): tuple(rest) for i, m, *rest in attribute_changes(fact).collect()}
    assert got == {("p", JAN): (20.0, 0.0, 0.0, 20.0), ("p", FEB): (1e30, 1e30, 0.0, 20.0),
                   ("p", MAR): (0.0, 12.0, 4.0, 12.0), ("q", APR): (5.0, 0.0, 0.0, 5.0)}


def transfers(spark, data):
    data = [(*row, amount if amount is None else Decimal(amount)) for *row, amount in data]
    return spark.createDataFrame(data, "asset string, date date, address_from string, address_to string, amount decimal(38,0)")


def test_oldest_units_leave_first(spark):
    ledger = transfers(spark, [
        ("x", JAN, "0", "a", 10), ("x", FEB, "0", "a", 5), ("x", FEB, "a", "a", 100), ("x", MAR, "a", "b", 8),
        ("x", MAR, "0", "b", None), ("x", APR, "0", "a", 50)])
    assert rows(balance_age(ledger, "2024-03-31")) == [
        ("x", JAN, 2.0, 1, pytest.approx(2 / 15)), ("x", FEB, 5.0, 1, pytest.approx(5 / 15)), ("x", MAR, 8.0, 1, pytest.approx(8 / 15))]


def test_no_balances_have_no_age(spark):
    assert rows(balance_age(transfers(spark, []))) == []
