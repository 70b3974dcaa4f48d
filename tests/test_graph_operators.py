"""Flow-graph operators on a few worked rows; swapping source and target anywhere gives other results."""

import datetime as dt
from collections import defaultdict

import pytest

from chainscope.operators import graph as g
from chainscope.plans import concentration, graph, ledger

D1, D2, D3 = (dt.date(2024, 6, d) for d in (1, 2, 3))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def grouped(spark):
    """Holder Lend sent 10 on one chain and 5 without a chain to Dex, got 4 back, and moved 3 within itself; Dex got 1 from Fund."""
    data = [("Lend", "Dex", "Lend", "one", 10.0, 1.0, 100.0, 7.0), ("Lend", "Dex", "Lend", None, 5.0, 2.0, 50.0, 0.0),
            ("Dex", "Lend", "Lend", "one", 4.0, 3.0, 20.0, 0.0), ("Lend", "Lend", "Lend", "two", 3.0, 4.0, 30.0, 0.0),
            ("Fund", "Dex", "Dex", "two", 1.0, 5.0, 9.0, 1.0)]
    return spark.createDataFrame(data, "source_group string, target_group string, holder_group string, chain_name string, "
                                       "usd double, qty double, holder_usd double, holder_qty double")


def test_links_sum_by_direction_and_count_self_links_twice(grouped):
    assert rows(g.category_links(grouped)) == [("Dex", "Lend", 4.0), ("Fund", "Dex", 1.0), ("Lend", "Dex", 15.0), ("Lend", "Lend", 6.0)]
    assert ("Lend", "Lend", 8.0) in rows(g.category_links(grouped, "qty"))


def test_node_sizes_are_what_holders_start_with(grouped):
    links = g.category_links(grouped)
    assert rows(g.node_sizes(grouped, links)) == [("Dex", 9.0), ("Fund", 0.0), ("Lend", 200.0)]
    assert rows(g.node_sizes(grouped, links, "qty")) == [("Dex", 1.0), ("Fund", 0.0), ("Lend", 7.0)]


def test_chain_breakdown_has_subtotals(grouped):
    found = {(r["source"], r["target"]): (r["total"], r["by_chain"]) for r in g.edge_chain_breakdown(grouped).collect()}
    assert found == {("Lend", "Dex"): (15.0, {"one": 10.0, "Unknown": 5.0}), ("Dex", "Lend"): (4.0, {"one": 4.0}),
                     ("Lend", "Lend"): (3.0, {"two": 3.0}), ("Fund", "Dex"): (1.0, {"two": 1.0})}


def test_endpoints_carry_the_size_of_their_own_node(grouped):
    links = g.category_links(grouped)
    found = g.edge_endpoints(g.net_edges(links), g.node_sizes(grouped, links).filter("node != 'Fund'"))
    assert rows(found) == [("Fund", "Dex", "source", "Fund", 0.0, 1.0), ("Fund", "Dex", "target", "Dex", 9.0, 1.0),
                           ("Lend", "Dex", "source", "Lend", 200.0, 11.0), ("Lend", "Dex", "target", "Dex", 9.0, 11.0),
                           ("Lend", "Lend", "source", "Lend", 200.0, 6.0), ("Lend", "Lend", "target", "Lend", 200.0, 6.0)]


@pytest.fixture(scope="module")
def daily(spark):
    links = [(D1, "a", "b", 1.0), (D1, "b", "b", 2.0), (D2, "b", "a", 4.0), (D2, "a", "b", 8.0), (D3, "c", "a", 16.0)]
    return spark.createDataFrame(links, "day date, source string, target string, size double")


def test_merged_links_keep_their_direction_and_last_day(daily):
    assert rows(g.merge_snapshots(daily)) == [("a", "b", 9.0, D2), ("b", "a", 4.0, D2), ("b", "b", 2.0, D1), ("c", "a", 16.0, D3)]


def test_degrees_count_daily_links_and_days_present(spark, daily):
    nodes = spark.createDataFrame([(D1, "a"), (D1, "b"), (D2, "a"), (D2, "b"), (D3, "a"), (D3, "c"), (D3, "d")], "day date, node string")
    degrees = g.node_degrees(nodes, daily)
    assert rows(degrees) == [("a", 4, 3), ("b", 5, 2), ("c", 1, 1), ("d", 0, 1)]
    merged = g.merge_snapshots(daily)
    assert rows(g.prune_by_degree(merged, degrees, 4)) == [("a", "b", 9.0, D2), ("b", "a", 4.0, D2), ("b", "b", 2.0, D1)]
    assert rows(g.prune_by_degree(merged, degrees, 5)) == [("b", "b", 2.0, D1)]


def test_links_repeat_for_every_day_whose_window_holds_them(daily):
    found = g.links_in_window(daily.filter("source = 'a' or source = 'c'"), D1, dt.date(2024, 6, 5), span=2)
    days = defaultdict(list)
    for as_of, day, source, target, size in rows(found):
        days[day, source, target, size].append(as_of.day)
    assert days == {(D1, "a", "b", 1.0): [1, 2, 3], (D2, "a", "b", 8.0): [2, 3, 4], (D3, "c", "a", 16.0): [3, 4]}


def test_protocol_network_equals_a_recount_of_its_edges(spark, sf001):
    names = {r["id"]: r["name"] for r in graph.Folder(spark, sf001).directory.collect()}
    flows, held, ends = defaultdict(float), defaultdict(float), set()
    for r in graph.flow_edges(spark, sf001).collect():
        flows[r["source"], r["target"]] += r["usd"] * (2 if r["source"] == r["target"] else 1)
        held[names[r["holder_id"]]] += r["holder_usd"]
        ends |= {r["source"], r["target"]}
    net = {(a, b): size - (flows.get((b, a), 0) if a != b else 0) for (a, b), size in flows.items()}
    found = graph.flow_network(spark, sf001, level="protocol").collect()
    links = {(r["source"], r["target"]): r["size"] for r in found if r["element"] == "link"}
    assert links == pytest.approx({k: v for k, v in net.items() if v > 0})
    assert {r["node"]: r["size"] for r in found if r["element"] == "node"} == pytest.approx({n: held.get(n, 0.0) for n in ends})


def test_concentration_report_equals_a_recount_of_clean_balances(spark, sf001):
    balances = defaultdict(list)
    for r in ledger.clean_ledger(spark, sf001, "2024-06-30").collect():
        balances[r["asset"]].append(float(r["balance"]))
    report = concentration.concentration_report(spark, sf001, "2024-06-30", start="2024-06-29", end="2024-06-30").collect()
    assert report
    for r in report:
        x = sorted(balances[r["asset"]])
        gini = 2 * sum(i * v for i, v in enumerate(x, 1)) / (len(x) * sum(x)) - (len(x) + 1) / len(x)
        assert r["holders"] == len(x) == sum(b["holders"] for b in r["pyramid"]) and r["gini"] == pytest.approx(gini)
        assert [h["rank"] for h in r["top_holders"]] == list(range(1, min(20, len(x)) + 1)) and len(r["daily_gini"]) == 2
