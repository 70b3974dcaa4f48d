"""Rank sums kept up to date with changes against sums over the whole multiset of each day."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from chainscope.functions.order_changes import weighted_rank_sums
from chainscope.operators import inequality, ledger


@pytest.mark.parametrize("seed", range(12))
def test_sums_after_each_day_equal_a_recount(seed):
    r = random.Random(seed)
    held, changes, expected = Counter(), [], []
    values = [r.uniform(1, 900) * 10 ** (seed % 5 * 8) for _ in range(r.choice([1, 3, 40]))]
    for day in range(r.choice([1, 6, 60])):
        today = Counter()
        for _ in range(r.randint(0, 12)):
            value = r.choice(values)
            today[value] += r.choice([1, 1, 5]) if not held[value] + today[value] or r.random() < 0.5 else -1
        today = {v: c for v, c in today.items() if c}
        changes += [(day, v, c) for v, c in today.items()]
        held.update(today)
        if today:
            rows = sorted(held.elements())
            expected.append((day, len(rows), sum(rows), sum(i * x for i, x in enumerate(rows, 1))))
    if changes:
        found = weighted_rank_sums(*(np.array(c) for c in zip(*changes)))
        assert found.to_numpy() == pytest.approx(np.array(expected, float), rel=1e-13)


def test_a_vanished_giant_leaves_no_trace():
    found = weighted_rank_sums(np.array([1, 1, 1, 2]), np.array([1.0, 3.0, 1000.0, 1000.0]), np.array([1, 1, 10 ** 6, -10 ** 6]))
    assert tuple(found.iloc[-1]) == pytest.approx((2, 2, 4, 7), rel=1e-12)


def test_daily_gini_equals_a_recount_of_holders(spark):
    r = random.Random(1)
    first = dt.date(2024, 1, 1)
    flows = {(a, h, first + dt.timedelta(r.randint(-9, 19))): r.choice([-5, 1, 1, 7, 10 ** 9, 3 * 10 ** 20]) for a in "xy" for h in range(30) for _ in range(6)}
    df = spark.createDataFrame([(a, str(h), d, Decimal(n)) for (a, h, d), n in flows.items()], "asset string, address string, date date, net decimal(38,0)")
    for size in (1 << 16, 8):
        found = inequality.daily_gini(df, "2024-01-01", "2024-01-15", range_size=size).collect()
        assert len(found) == 30
        for row in found:
            balances = Counter()
            for (a, h, d), n in flows.items():
                if a == row["asset"] and d <= row["day"]:
                    balances[h] += n
            x = sorted(b for b in balances.values() if b > 0)
            gini = 2 * sum(i * v for i, v in enumerate(x, 1)) / (len(x) * sum(x)) - (len(x) + 1) / len(x)
            assert row["holders"] == len(x) and row["gini"] == pytest.approx(gini, abs=1e-12)


def test_history_before_the_range_brings_one_row_an_address(spark):
    r = random.Random(2)
    first, most = dt.date(2024, 1, 1), 10 ** 38 - 1
    rows = [(r.choice("xy"), first + dt.timedelta(r.randint(-90, 9)), str(r.randrange(9)), str(r.randrange(9)), r.choice([None, 0, 1, 7, 10 ** 20])) for _ in range(600)]
    rows += [("x", None, "1", "2", 5), ("x", first, None, "3", 5), ("x", first - dt.timedelta(1), "4", None, 3), ("y", first - dt.timedelta(200), "1", "1", 9)]
    # Made-up amounts of one day whose sum has no exact value, so that all of that day is left out.
    huge = [("y", first - dt.timedelta(300), "huge", "3", most)] * 2 + [("y", first - dt.timedelta(300), "4", "3", 10 ** 21)]
    for transfers in (rows, rows + huge):
        df = spark.createDataFrame([(a, d, f, t, None if n is None else Decimal(n)) for a, d, f, t, n in transfers],
                                   "asset string, date date, address_from string, address_to string, amount decimal(38,0)")
        daily, short = ledger.daily_net_flow(df), ledger.daily_net_flow(df, since=first)
        early = Counter((row["asset"], row["address"]) for row in short.filter(short["date"] < first).collect())
        assert (set(early.values()) == {1}) == (transfers is rows)
        series = [sorted(map(tuple, inequality.daily_gini(flows, first, "2024-01-10").collect())) for flows in (daily, short)]
        assert len(series[0]) == 20 and series[0] == series[1]
