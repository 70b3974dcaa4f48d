"""Looking through issued tokens, compared with the solved system of equations."""

import numpy as np
import pytest

from chainscope.operators.exposure import look_through


def traced(spark, holdings, issuers):
    direct = spark.createDataFrame([(i, t, float(v)) for i, t, v in holdings], "id string, token_name string, direct_usd double")
    return {(r["id"], r["token_name"]): (r["direct_usd"], r["ultimate_usd"])
            for r in look_through(direct, spark.createDataFrame(issuers, "token_name string, issuer_id string")).collect()}


def solved(holdings, issuers):
    """Ultimate values by linear equations, for issuers from whom some token that ends value can be reached."""
    ids, tokens = sorted({i for i, _, _ in holdings}), sorted({t for _, t, _ in holdings})
    value = np.zeros((len(ids), len(tokens)))
    for i, t, v in holdings:
        value[ids.index(i), tokens.index(t)] = v
    share = value / value.sum(1, keepdims=True)
    issuer = dict(issuers)
    passing = np.array([[issuer.get(t) == i for i in ids] for t in tokens], float)
    step, end = share @ passing, share * (passing.sum(1) == 0)
    live = end.sum(1) > 0
    for _ in ids:
        live |= step @ live > 0
    ends = np.zeros_like(end)
    ends[live] = np.linalg.solve(np.eye(live.sum()) - step[np.ix_(live, live)], end[live])
    return {(i, t): value[a].sum() * ends[a, b] for a, i in enumerate(ids) for b, t in enumerate(tokens)}


def test_value_passes_through_a_chain_of_issuers(spark):
    holdings = [("fund", "LENDX", 100), ("lend", "POOL", 30), ("lend", "GOLD", 10), ("pool", "GOLD", 1), ("pool", "SILVER", 2)]
    got = traced(spark, holdings, [("LENDX", "lend"), ("POOL", "pool"), ("SILVER", "nobody"), ("GOLD", None)])
    assert got[("fund", "GOLD")] == (0.0, pytest.approx(50.0)) and got[("fund", "SILVER")] == (0.0, pytest.approx(50.0))
    assert got[("fund", "LENDX")] == (100.0, 0.0) and got[("pool", "SILVER")] == (2.0, 2.0)


def test_circles_keep_what_never_leaves(spark):
    """a and b only hold each other's tokens; own holds almost only its own token; c and d pass value round and leak a fiftieth."""
    holdings = [("a", "B", 5), ("b", "A", 7), ("fund", "A", 60), ("fund", "GOLD", 40), ("own", "OWN", 1e12), ("own", "GOLD", 1),
                ("c", "D", 1), ("d", "C", 49), ("d", "GOLD", 1), ("self", "SELF", 3)]
    got = traced(spark, holdings, [("A", "a"), ("B", "b"), ("OWN", "own"), ("C", "c"), ("D", "d"), ("SELF", "self")])
    assert got[("fund", "GOLD")] == (40.0, pytest.approx(40.0)) and got[("a", "B")] == (5.0, 0.0) and ("a", "GOLD") not in got
    assert got[("own", "GOLD")] == (1.0, pytest.approx(1e12 + 1)) and got[("self", "SELF")] == (3.0, 0.0)
    assert got[("c", "GOLD")] == (0.0, pytest.approx(1.0, rel=1e-6)) and got[("d", "GOLD")][1] == pytest.approx(50.0, rel=1e-6)


def test_random_holdings_match_the_equations(spark):
    random = np.random.default_rng(5)
    ids, tokens = [f"p{i}" for i in range(12)], [f"T{i}" for i in range(16)]
    holdings = [(i, t, random.integers(1, 1000)) for i in ids[:10] for t in tokens if random.random() < 0.15]
    issuers = [(t, i) for t, i in zip(tokens, ids)]
    got, expected = traced(spark, holdings, issuers), solved(holdings, issuers)
    worth = {i: sum(v for h, _, v in holdings if h == i) for i in ids}
    assert {(i, t) for i, t, _ in holdings} <= set(got)
    for key, value in expected.items():
        assert got.get(key, (0.0, 0.0))[1] == pytest.approx(value, abs=1e-6 * worth[key[0]])


def test_nothing_held_gives_no_rows(spark):
    assert traced(spark, [], []) == {}
