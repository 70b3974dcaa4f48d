"""Distributed exact ranking helpers agree with direct single-machine computations."""

import datetime as dt
import decimal
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainscope.functions.ranking import global_dense_rank, next_value, ordered_prefix_sums, top_n_per_group, value_ranks
from chainscope.operators import inequality, stakes


def brute_gini(xs):
    xs = sorted(xs)
    n, s = len(xs), sum(xs)
    return 2 * sum((i + 1) * x for i, x in enumerate(xs)) / (n * s) - (n + 1) / n


def sample(seed, n):
    rng = random.Random(seed)
    # Repeated values, values across many magnitudes and values that share a bucket.
    pool = [rng.choice([1, 2, 3, 10 ** rng.randint(0, 30), rng.randint(1, 10 ** 6), 1000001, 1000002])
            for _ in range(n)]
    return pool


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gini_matches_brute_force(spark, seed):
    groups = {g: sample(seed * 10 + g, 50 + 40 * g) for g in range(3)}
    rows = [(f"g{g}", decimal.Decimal(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "asset string, balance decimal(38,0)")
    got = {r.asset: (r.holders, r.gini) for r in inequality.gini_by_group(df, ["asset"]).collect()}
    for g, vs in groups.items():
        assert got[f"g{g}"][0] == len(vs)
        assert got[f"g{g}"][1] == pytest.approx(brute_gini(vs), rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("seed", [4, 5])
def test_wealth_ratio_matches_brute_force(spark, seed):
    vs = sample(seed, 137)
    df = spark.createDataFrame([("t", decimal.Decimal(v)) for v in vs], "asset string, balance decimal(38,0)")
    row = inequality.wealth_ratio(df, 90, 10).collect()[0]
    xs = sorted(vs)
    n = len(xs)
    rich = sum(x for i, x in enumerate(xs) if i >= int(n * 90 / 100))
    poor = sum(x for i, x in enumerate(xs) if i <= int(n * 10 / 100))
    assert row.rich == pytest.approx(rich, rel=1e-12)
    assert row.poor == pytest.approx(poor, rel=1e-12)


def test_value_ranks_positions(spark):
    vs = [5.0, -2.0, 0.0, 5.0, 3.0, -2.0, 7.0]
    df = spark.createDataFrame([("g", v) for v in vs], "g string, v double")
    got = {r.x: (r.c, r.k, r.n) for r in value_ranks(df, ["g"], "v").collect()}
    assert got == {-2.0: (2, 0, 7), 0.0: (1, 2, 7), 3.0: (1, 3, 7), 5.0: (2, 4, 7), 7.0: (1, 6, 7)}


def test_global_dense_rank(spark):
    values = [f"id{i % 37:03d}" for i in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "id string")
    got = {r.id: r.rank0 for r in global_dense_rank(df, "id", partitions=5).collect()}
    assert got == {v: i for i, v in enumerate(sorted(set(values)))}


def test_top_n_per_group_matches_sort(spark):
    rng = random.Random(7)
    rows = [(f"g{rng.randint(0, 2)}", f"a{i}", rng.randint(0, 20)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, a string, v int")
    got = sorted((r.g, r.rank, r.a) for r in top_n_per_group(
        df, ["g"], [F.col("v").desc(), F.col("a").asc()], 5, salt_columns=["a"], salts=8).collect())
    expected = []
    for g in sorted({r[0] for r in rows}):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(best)]
    assert got == sorted(expected)


def test_ordered_prefix_sums(spark):
    rows = [("m", i, float(i % 5)) for i in range(50)]
    df = spark.createDataFrame(rows, "m string, pos int, v double")
    got = {r.pos: r.before for r in ordered_prefix_sums(df, ["m"], "pos", "v", bucket_size=7).collect()}
    assert got == {i: float(sum(j % 5 for j in range(i))) for i in range(50)}


def test_box_histogram_density_match_numpy(spark):
    rng = np.random.default_rng(3)
    vs = np.concatenate([rng.integers(0, 50, 60), [500.0, 0.0, 0.0]]).astype(float)
    df = spark.createDataFrame([(2024, f"a{i}", float(v)) for i, v in enumerate(vs)],
                               "year int, user_address string, stake double")
    box = stakes.stake_box_stats(df).collect()[0]
    q1, med, q3 = np.percentile(vs, [25, 50, 75])
    assert (box.q1, box.median, box.q3) == pytest.approx((q1, med, q3))
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert box.low == vs[vs >= lo_f].min() and box.high == vs[vs <= hi_f].max()
    assert box.outliers == int(((vs < box.low) | (vs > box.high)).sum())
    hist = {r.bin: r["count"] for r in stakes.stake_histogram(df, 10).collect()}
    counts, _ = np.histogram(vs, bins=10, range=(vs.min(), vs.max()))
    assert [hist[b] for b in range(10)] == list(counts)
    dens = {r.point: (r.x, r.density) for r in stakes.stake_density(df, 5).collect()}
    h = vs.std(ddof=1) * len(vs) ** -0.2
    for _, (x, d) in dens.items():
        direct = np.exp(-((x - vs) ** 2) / (2 * h * h)).sum() / (len(vs) * h * np.sqrt(2 * np.pi))
        assert d == pytest.approx(direct, rel=1e-9)


def test_next_value_crosses_months(spark):
    r = random.Random(4)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(c, base + dt.timedelta(days=d), r.random()) for c in "ab" for d in r.sample(range(400), 40)]
    expected = {}
    for c in "ab":
        own = sorted((t, v) for k, t, v in rows if k == c)
        expected |= {(c, v): after[1] if after else None for (_, v), after in zip(own, [*own[1:], None])}
    found = next_value(spark.createDataFrame(rows, "coin string, ts timestamp, v double"), ["coin"], "ts", "v")
    assert found.columns == ["coin", "ts", "v", "next_value"]
    assert {(row["coin"], row["v"]): row["next_value"] for row in found.collect()} == expected
