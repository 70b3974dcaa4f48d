"""Hand-worked cases for the operators, on small rows built here (odd rows included)."""

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import functions as F

from chainscope.functions.dates import midnight_epoch
from chainscope.operators import graph, holdings, inequality, ledger, resolution, shaping, stakes
from chainscope.operators.dimension import load_protocol_headers, minmax_scale
from chainscope.sources import sinks

D1 = midnight_epoch("2024-01-01")
D2 = midnight_epoch("2024-01-02")
DAY = 86400

DOC_SCHEMA = ("slug string, fetched_at timestamp, id string, chain_tvls map<string, struct<"
              "tokens_in_usd: array<struct<date: double, tokens: map<string,double>>>, "
              "tokens: array<struct<date: double, tokens: map<string,double>>>>>")
FACT_SCHEMA = "id string, chain_name string, date bigint, token_name string, quantity double, value_usd double"
LEDGER_SCHEMA = "asset string, date date, address_from string, address_to string, amount decimal(38,0)"


def ledger_rows(spark, rows):
    exact = [(*r[:4], None if r[4] is None else decimal.Decimal(r[4])) for r in rows]
    return spark.createDataFrame(exact, LEDGER_SCHEMA)


def balances(spark, values):
    return spark.createDataFrame([("t", decimal.Decimal(v)) for v in values], "asset string, balance decimal(38,0)")


def _dimension(spark, rows):
    headers = spark.createDataFrame(rows, "id string, name string, slug string, category string, symbol string, "
                                          "asset_token string, address string, mcap double, chain_tvls string, "
                                          "current_chain_tvls string")
    taxonomy = spark.createDataFrame([("Dexes", "Trading")], "category string, type string")
    return load_protocol_headers(headers, taxonomy)


def test_dimension_cleans_sentinels_and_sums_tvl(spark):
    dim = _dimension(spark, [
        ("1", "A", "a", "Dexes", "-", None, "None", float("nan"), "{'X': 1.5, 'Y': None}", None),
        ("2", "B", "b", None, "None", "TK", "0xAB", 3.0, "{'X': 1}", "{'Z': nan, 'W': 2e3}"),
        ("3", "C", "c", "dexes", "S", None, None, None, "not a dict", None),
        ("4", "D", "d", "Dexes", "S", None, None, None, None, "{}"),
    ]).orderBy("id").collect()
    assert [r.total_tvl for r in dim] == [1.5, 2000.0, 0.0, 0.0]
    assert [r.type for r in dim] == ["Trading", "default", "default", "Trading"]
    assert dim[0].symbol is None and dim[0].address is None and dim[0].mcap is None
    assert dim[1].symbol is None and dim[1].asset_token == "TK" and dim[1].address == "0xAB"


def test_rollup_average_and_sum(spark):
    fact = spark.createDataFrame([("1", "C", D1, "X", 1.0, 10.0), ("1", "C", D1 + DAY, "X", 1.0, 30.0),
                                  ("1", "C", D1 + 2 * DAY, "X", 1.0, 0.0), ("1", "C", D1, "X", 1.0, float("nan")),
                                  ("9", "C", D1, "X", 1.0, 10.0)], FACT_SCHEMA)
    dim = _dimension(spark, [("1", "P", "p", "Dexes", None, None, None, None, None, None)])
    avg = holdings.rollup_holdings(fact, dim, "monthly").collect()
    total = holdings.rollup_holdings(fact, dim, "monthly", agg="sum").collect()
    assert [(r.aggregated_date, r.usd) for r in avg] == [(dt.date(2024, 1, 1), 20.0)]
    assert [r.usd for r in total] == [40.0]


def test_weekly_buckets_start_on_monday(spark):
    sunday = midnight_epoch("2024-01-07")
    fact = spark.createDataFrame([("1", "C", sunday, "X", 1.0, 1.0)], FACT_SCHEMA)
    dim = _dimension(spark, [("1", "P", "p", "Dexes", None, None, None, None, None, None)])
    assert holdings.rollup_holdings(fact, dim, "weekly").collect()[0].aggregated_date == dt.date(2024, 1, 1)
    with pytest.raises(ValueError):
        holdings.rollup_holdings(fact, dim, "hourly")


def test_period_change_needs_both_instants(spark):
    fact = spark.createDataFrame([("1", "C", D1, "X", 1.0, 100.0), ("1", "C", D2, "X", 1.0, 130.0),
                                  ("1", "C", D1, "Y", 1.0, 50.0), ("1", "C", D2, "Y", 1.0, 50.0),
                                  ("1", "C", D1, "Z", 1.0, 20.0), ("1", "C", D2 + 5, "Z", 1.0, 20.0)], FACT_SCHEMA)
    dim = _dimension(spark, [("1", "P", "p", "Dexes", None, None, None, None, None, None)])
    rows = holdings.period_change(fact, dim, "2024-01-01", "daily").select("token_name", "usd", "usd_change").collect()
    assert sorted(tuple(r) for r in rows) == [("X", 100.0, 30.0), ("Y", 50.0, 0.0)]


def test_symbol_index_smallest_tvl_wins(spark):
    dim = _dimension(spark, [("1", "A", "a", None, "S", None, None, None, "{'X': 900}", None),
                             ("2", "B", "b", None, None, "S", None, None, "{'X': 5}", None)])
    assert [tuple(r) for r in resolution.symbol_index(dim).collect()] == [("S", "2")]


def test_classify_tokens_first_rule_wins(spark):
    names = ["ALPHA", "A-LP", "UNKNOWN-1", "a-lp", "ETH", None]
    fact = spark.createDataFrame([("1", "C", D1, n, 1.0, 1.0) for n in names], FACT_SCHEMA)
    index = spark.createDataFrame([("ZZZ", "9")], "symbol string, id string")
    got = {r.token_name: r["class"] for r in resolution.classify_tokens(fact, index).collect()}
    assert got == {"ALPHA": "LP", "A-LP": "LP", "UNKNOWN-1": "UNKNOWN", "a-lp": "OTHER", "ETH": "PRIMARY"}


def test_fuzzy_match_score(spark):
    tokens = spark.createDataFrame([("aa", "aa")], "doc string, text string")
    prots = spark.createDataFrame([("1", "aa bb"), ("2", "cc")], "doc string, text string")
    vectors = resolution.tfidf_vectors(tokens, prots)
    dim = spark.createDataFrame([("1", 1.0), ("2", 2.0)], "id string, total_tvl double")
    rows = resolution.match_tokens(vectors, dim, 0.2).collect()
    assert [(r.token_name, r.id) for r in rows] == [("aa", "1")]
    assert rows[0].score == pytest.approx(0.605349, abs=1e-6)


def test_netting_and_self_links(spark):
    links = spark.createDataFrame([("A", "B", 10.0), ("B", "A", 4.0), ("A", "C", 3.0), ("C", "A", 3.0),
                                   ("A", "A", 10.0)], "source string, target string, size double")
    assert sorted(tuple(r) for r in graph.net_edges(links).collect()) == [("A", "A", 10.0), ("A", "B", 6.0)]


def test_shared_exposure_shares(spark):
    fact = spark.createDataFrame([("1", "C", D1, "x", 1.0, 10.0), ("1", "C", D1, "y", 1.0, 5.0),
                                  ("2", "C", D1, "x", 1.0, 4.0)], FACT_SCHEMA)
    dim = spark.createDataFrame([("1", "n1", "c", "P"), ("2", "n2", "c", "Q")],
                                "id string, name string, category string, type string")
    got = {(r.type_a, r.type_b): r.share for r in graph.shared_exposure(fact, dim, "2024-01-01", "2024-01-02").collect()}
    assert got == pytest.approx({("P", "P"): 30 / 46, ("P", "Q"): 4 / 46, ("Q", "P"): 4 / 46, ("Q", "Q"): 8 / 46})


def test_holders_and_traceback(spark):
    day = dt.date(2024, 1, 1)
    led = ledger_rows(spark, [("t", day, "mint", "a", 100), ("t", day, "a", "pool", 40)])
    held = {r.address: int(r.balance) for r in ledger.holders_as_of(led, "2024-01-01").collect()}
    assert held == {"a": 60, "pool": 40}
    code = spark.createDataFrame([("pool", "0x60")], "address string, code string")
    traced, _ = ledger.clean_ledger(led, code, "2024-01-01", top=0, traceback=["pool"])
    assert {r.address: int(r.balance) for r in traced.collect()} == {"a": 100}
    excluded, removed = ledger.clean_ledger(led, code, "2024-01-01", top=0, exclude=["POOL"])
    assert {r.address: int(r.balance) for r in excluded.collect()} == {"a": 60}
    assert [(r.address, r.reason) for r in removed.collect()] == [("pool", "excluded")]


def test_detected_contracts_leave_balances(spark):
    day = dt.date(2024, 1, 1)
    led = ledger_rows(spark, [("t", day, "mint", "a", 100), ("t", day, "a", "pool", 40)])
    code = spark.createDataFrame([("pool", "0x60"), ("a", "0x")], "address string, code string")
    balances, removed = ledger.clean_ledger(led, code, "2024-01-01", top=2)
    assert {r.address for r in balances.collect()} == {"a"}
    assert [(r.address, r.reason) for r in removed.collect()] == [("pool", "detected")]


def test_daily_net_flow_self_transfer_and_nulls(spark):
    day = dt.date(2024, 1, 1)
    led = ledger_rows(spark, [("t", day, "a", "a", 5), ("t", day, "a", "b", None)])
    got = {r.address: (int(r.inflow), int(r.outflow), int(r.net)) for r in ledger.daily_net_flow(led).collect()}
    assert got == {"a": (5, 5, 0), "b": (0, 0, 0)}


def test_holders_with_sums_beyond_38_digits_are_reported(spark):
    day, most = dt.date(2024, 1, 1), 10 ** 38 - 1
    led = ledger_rows(spark, [("t", day, "a", "b", most), ("t", day, "c", "b", most), ("t", day, "b", "d", 5)])
    assert [(r.address, r.inflow, r.outflow) for r in ledger.overflowing_holders(led).collect()] == [("b", 2e38, 5.0)]
    assert {r.address for r in ledger.holders_as_of(led).collect()} == {"d"}


def test_pyramid_bins(spark):
    holders = balances(spark, [5, 10, 100])
    quotes = spark.createDataFrame([("t", 1, 1.0, None, 1.0)],
                                   "coin_id string, decimals int, current_price double, circulating_supply double, "
                                   "total_supply double")
    rows = inequality.holder_pyramid(holders, quotes, (-math.inf, 1, 10, 100, math.inf)).orderBy("bin").collect()
    assert [r.holders for r in rows] == [1, 1, 1, 0]
    assert sum(r.pct_holders for r in rows) == pytest.approx(100.0)


def test_wealth_ratio(spark):
    holders = balances(spark, range(1, 11))
    row = inequality.wealth_ratio(holders, 90, 10).collect()[0]
    assert (row.holders, row.rich, row.poor, row.ratio) == (10, 10.0, 3.0, 3.33)


@pytest.mark.parametrize("values, expected", [([1, 2, 3, 4], 0.25), ([5, 5], 0.0), ([7], 0.0)])
def test_gini_cases(spark, values, expected):
    holders = balances(spark, values)
    assert inequality.gini_by_group(holders, ["asset"]).collect()[0].gini == pytest.approx(expected, abs=1e-12)


def test_daily_gini_quiet_days(spark):
    d = dt.date(2024, 1, 1)
    led = ledger_rows(spark, [("t", d, "mint", "a", 100), ("t", d + dt.timedelta(days=2), "a", "b", 25)])
    flows = ledger.daily_net_flow(led)
    rows = inequality.daily_gini(flows, d, d + dt.timedelta(days=2)).orderBy("day").collect()
    assert [r.gini for r in rows] == pytest.approx([0.0, 0.0, 0.25])
    assert [r.holders for r in rows] == [1, 1, 2]


def test_stake_gini_counts_zeros(spark):
    panel = spark.createDataFrame([(dt.date(2024, 1, 1), f"a{i}", float(v)) for i, v in enumerate([0, 0, 0, 8])] +
                                  [(dt.date(2024, 2, 1), f"a{i}", 0.0) for i in range(4)],
                                  "stake_date date, user_address string, stake double")
    got = {r.stake_date: r.gini for r in stakes.stake_gini(panel).collect()}
    assert got == {dt.date(2024, 1, 1): pytest.approx(0.75), dt.date(2024, 2, 1): 0.0}


def test_running_stake_is_dense(spark):
    snaps = spark.createDataFrame([(dt.date(2024, 1, 1), "a", 1.0), (dt.date(2024, 1, 1), "a", None),
                                   (dt.date(2024, 2, 1), "b", 2.0), (dt.date(2024, 2, 1), "a", 3.0),
                                   (dt.date(2024, 2, 1), "a", 3.0)],
                                  "stake_date date, user_address string, cumulative_stake double")
    got = sorted(tuple(r) for r in stakes.running_stake(snaps).collect())
    assert got == [(dt.date(2024, 1, 1), "a", 1.0), (dt.date(2024, 1, 1), "b", 0.0),
                   (dt.date(2024, 2, 1), "a", 7.0), (dt.date(2024, 2, 1), "b", 2.0)]


def test_first_drop(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    prices = spark.createDataFrame([("c", base + dt.timedelta(days=i), p) for i, p in enumerate([5.0, 6.0, 4.0, 3.0])],
                                   "coin_id string, ts timestamp, price double")
    events = spark.createDataFrame([("c", dt.date(2024, 1, 6))], "coin_id string, event_date date")
    row = shaping.first_drop_near_event(prices, events, 5).collect()[0]
    assert row.price == 6.0 and row.until_ts - row.drop_ts == dt.timedelta(days=1)


def test_minmax_constant_column(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0)], "id string, v double")
    assert [r.scaled for r in minmax_scale(df, "v", 5, 150).collect()] == [150.0, 150.0]


def test_upsert_replaces_matching_keys(spark):
    target = spark.createDataFrame([(1, "A", 10), (2, "B", 20), (2, "B", 20)], "id int, name string, value int")
    updates = spark.createDataFrame([(2, "B", 25), (3, "C", 30)], "id int, name string, value int")
    got = sorted(tuple(r) for r in sinks.upsert(target, updates, ["id"]).collect())
    assert got == [(1, "A", 10), (2, "B", 25), (3, "C", 30)]


def test_top_tokens_fold_into_other(spark):
    rollup = spark.createDataFrame([(dt.date(2024, 1, 1), "X", 5.0), (dt.date(2024, 1, 1), "Y", 1.0),
                                    (dt.date(2024, 1, 1), "Z", 2.0)], "aggregated_date date, token_name string, usd double")
    got = sorted(tuple(r) for r in shaping.top_tokens_with_other(rollup, 1).collect())
    assert got == [(dt.date(2024, 1, 1), "Other", 3.0), (dt.date(2024, 1, 1), "X", 5.0)]


def test_publish_batch_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    table = str(tmp_path / "t")
    assert sinks.publish_batch(df, table, "b1")
    assert not sinks.publish_batch(df, table, "b1")
    assert sinks.read_batches(spark, table).count() == 1
    assert F is not None


def test_recode_event_log(spark):
    from chainscope.operators.events import recode_event_log

    log = spark.createDataFrame([("S", "1957 Oct  4"), ("X", "1958 Feb  1"), ("Y", "bad date"), ("Z", "1960 Jan 12")],
                                "code string, date_text string")
    lookup = spark.createDataFrame([("S", "Success"), ("X", "Failure")], "code string, name string")
    rows = recode_event_log(log, lookup, ["Success"]).orderBy("date").collect()
    assert [(r.code, r.name, r.date) for r in rows] == [("S", "Success", dt.date(1957, 10, 4)),
                                                        ("X", "Other", dt.date(1958, 2, 1)),
                                                        ("Z", "Other", dt.date(1960, 1, 12))]


def test_neighborhood_matches_brute_force(spark):
    # Made-up graph: a chain, a branch, a self-loop, a repeated link and a node no seed reaches.
    links = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "E"), ("B", "F"), ("F", "F"), ("C", "B"), ("X", "Y"),
             ("A", "B")]
    merged = spark.createDataFrame([(s, t, 1.0, dt.date(2024, 1, 1)) for s, t in links],
                                   "source string, target string, size double, last_day date")
    adjacency = {}
    for s, t in links:
        adjacency.setdefault(s, set()).add(t)
        adjacency.setdefault(t, set()).add(s)
    for seeds, hops in ((["A"], 0), (["A"], 1), (["A"], 3), (["C", "Q"], 2), (["Y"], 5)):
        want, frontier = {s: 0 for s in seeds if s in adjacency}, [s for s in seeds if s in adjacency]
        for hop in range(1, hops + 1):
            frontier = sorted({n for f in frontier for n in adjacency[f]} - set(want))
            want.update({n: hop for n in frontier})
        got = {r.node: r.distance for r in graph.neighborhood(merged, seeds, hops).collect()}
        assert got == want, (seeds, hops)
