"""The scheduled refresh, the page stream and priced transfers on small rows and on the tables."""

import datetime as dt

import pytest

from chainscope.operators.ledger import daily_transfer_value
from chainscope.plans import holdings, refresh


def test_transfers_take_the_latest_price_so_far(spark):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    prices = spark.createDataFrame(
        [("gold", at(2, 6), 10.0), ("gold", at(2, 12), 20.0), ("gold", at(2, 18), float("nan")), ("gold", at(3, 0), None),
         ("iron", at(9, 0), 1.0), (None, at(1, 0), 5.0)], "coin_id string, ts timestamp, price double")
    moves = [("gold", at(1, 0), 100), ("gold", at(2, 6), 100), ("gold", at(2, 11), 200), ("gold", at(2, 23), 100),
             ("gold", at(2, 23), None), ("gold", at(7, 1), 300), ("iron", at(8, 0), 100), ("salt", at(8, 0), 100), (None, at(8, 0), 100)]
    ledger = spark.createDataFrame([(a, t.date(), int(t.timestamp()), v) for a, t, v in moves],
                                   "asset string, date date, time_stamp bigint, amount bigint")
    quotes = spark.createDataFrame([("gold", 2), ("iron", 2)], "coin_id string, decimals int")
    got = {(r.asset, r.date.day): (r.transfers, r.priced, r.usd) for r in daily_transfer_value(ledger, prices, quotes).collect()}
    assert got == {("gold", 1): (1, 0, None), ("gold", 2): (3, 3, 10.0 + 20.0 + 20.0), ("gold", 7): (1, 1, 60.0),
                   ("iron", 8): (1, 0, None), ("salt", 8): (1, 0, None), (None, 8): (1, 0, None)}
