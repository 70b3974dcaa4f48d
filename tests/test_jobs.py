"""Jobs without reference SQL, checked against brute-force recomputations over the sf0.01 tables."""

import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainscope.plans import graph, holdings, ledger, resolution
from chainscope.plans.common import Folder


def test_match_tokens_equals_full_matrix(spark, sf001):
    folder = Folder(spark, sf001)
    vec = folder.vectors.toPandas()
    tvl = dict(folder.protocols.select("id", "total_tvl").toPandas().values)
    tok = defaultdict(dict)
    pro = defaultdict(dict)
    for kind, doc, term, w in vec.itertuples(index=False):
        (tok if kind == "token" else pro)[doc][term] = w
    for threshold in (0.2, 0.05):
        expected = {}
        for t, tv in tok.items():
            scored = [(round(sum(w * pv.get(term, 0.0) for term, w in tv.items()), 6), p) for p, pv in pro.items()]
            ok = [(s, p) for s, p in scored if s >= threshold]
            if ok:
                s, p = sorted(ok, key=lambda sp: (-sp[0], -tvl[sp[1]], sp[1]))[0]
                expected[t] = (p, s)
        got = {r.token_name: (r.id, r.score) for r in
               resolution.match_tokens(spark, sf001, threshold).collect()}
        assert got == expected


def test_tfidf_vectors_are_unit_length(spark, sf001):
    norms = (resolution.tfidf_vectors(spark, sf001).groupBy("kind", "doc")
             .agg(F.sum(F.col("weight") * F.col("weight")).alias("n2")).collect())
    assert norms and all(math.isclose(r.n2, 1.0, rel_tol=1e-9) for r in norms)


def test_approx_daily_active_addresses_within_bounds(spark, sf001):
    exact = (ledger.read_transfer_pages(spark, sf001)
             .select("asset", "date", F.explode(F.array("address_from", "address_to")).alias("a"))
             .groupBy("asset", "date").agg(F.countDistinct("a").alias("exact")))
    joined = ledger.approx_daily_active_addresses(spark, sf001).join(exact, ["asset", "date"], "full").collect()
    for r in joined:
        assert r.addresses is not None and r.exact is not None
        if r.exact < 100:
            assert r.addresses == r.exact
        else:
            assert abs(r.addresses - r.exact) <= 0.05 * r.exact


def test_approx_token_spread_within_bounds(spark, sf001):
    h = holdings.high_water_marks(spark, sf001)  # warm the reader
    assert h.count() > 0
    fact = pd.read_parquet(os.path.join(sf001, "holdings.parquet"))
    fact = fact[fact.quantity > 0]
    fact["day"] = pd.to_datetime(fact.date // 86400, unit="D").dt.date
    exact = fact.groupby(["token_name", "day"]).id.nunique().to_dict()
    got = {(r.token_name, r.day): r.protocols for r in holdings.approx_token_spread(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] == n if n < 100 else abs(got[key] - n) <= 0.05 * n


def test_balance_quantiles_rank_error(spark, sf001):
    holders = ledger.holders_as_of(spark, sf001).toPandas()
    quotes = pd.read_parquet(os.path.join(sf001, "asset_quotes.parquet")).set_index("coin_id")
    rows = {r.asset: r for r in ledger.approx_balance_quantiles(spark, sf001).collect()}
    for asset, grp in holders.groupby("asset"):
        dec = int(quotes.decimals.get(asset, 18)) if asset in quotes.index else 18
        units = sorted(float(b) / 10 ** dec for b in grp.balance)
        n = len(units)
        for p, got in ((0.5, rows[asset].p50), (0.9, rows[asset].p90), (0.99, rows[asset].p99)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, u in enumerate(units) if math.isclose(u, got, rel_tol=1e-12)]
            assert positions and min(abs(i - target) for i in positions) <= max(1, 0.01 * n)


def test_daily_gini_equals_recomputed_days(spark, sf001):
    series = {(r.asset, r.day): r for r in ledger.daily_gini(spark, sf001, "2024-06-28", "2024-07-02").collect()}
    for day in ("2024-06-28", "2024-06-30", "2024-07-02"):
        point = {r.asset: r for r in ledger.gini_by_asset(spark, sf001, day).collect()}
        for (asset, d), r in series.items():
            if str(d) != day:
                continue
            if asset in point:
                assert r.holders == point[asset].holders
                assert r.gini == pytest.approx(point[asset].gini, rel=1e-9)
            else:
                assert r.holders == 0 and r.gini is None


def test_read_transfer_pages_keeps_last_page_of_each_block(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "token_transfers.parquet"))
    last = raw.groupby(["asset", "block_number"]).page.transform("max")
    kept = raw[raw.page == last]
    got = ledger.read_transfer_pages(spark, sf001)
    assert got.count() == len(kept)
    bad = kept[~kept.value.fillna("").str.fullmatch(r"[0-9]{1,38}")]
    assert got.filter(F.col("amount").isNull()).count() == len(bad)
    assert ledger.transfer_amount_rejects(spark, sf001).count() == len(bad)


def test_backfill_day_equals_single_date_graph(spark, sf001, tmp_path):
    stored = graph.backfill_networks(spark, sf001, "2024-06-01", "2024-06-05", str(tmp_path / "net"))
    for day in ("2024-06-02", "2024-06-04"):
        single = sorted((r.source, r.target, round(r.size, 6)) for r in graph.net_edges(spark, sf001, day).collect())
        daily = sorted((r.source, r.target, round(r.size, 6)) for r in
                       stored.filter(F.col("day") == day).collect())
        assert daily == single


def test_net_edges_are_netted(spark, sf001):
    rows = graph.net_edges(spark, sf001).collect()
    pairs = Counter(frozenset((r.source, r.target)) for r in rows if r.source != r.target)
    assert all(c == 1 for c in pairs.values())
    assert all(r.size > 0 for r in rows if r.source != r.target)


def test_shared_exposure_shares_sum_to_one(spark, sf001):
    totals = graph.shared_exposure(spark, sf001).groupBy("day").agg(F.sum("share").alias("s")).collect()
    assert totals and all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in totals)


def test_token_map_covers_every_token(spark, sf001):
    tokens = holdings.distinct_tokens(spark, sf001).filter(F.col("token_name").isNotNull())
    mapped = resolution.token_map(spark, sf001)
    assert tokens.join(mapped, "token_name", "left_anti").count() == 0
    assert re.match(r"^[A-Z]+$", mapped.select("class").first()["class"])
