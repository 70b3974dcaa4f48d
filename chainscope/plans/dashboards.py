"""Dashboard tables: stake panels and their statistics, top-N shaping, swaps, prices and chain series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.functions import dates
from chainscope.functions.ranking import value_ranks
from chainscope.operators import holdings as hops
from chainscope.operators import shaping
from chainscope.operators import stakes as st
from chainscope.plans.common import Folder, materialize, protocols
from chainscope.plans.holdings import (PROTOCOL_HOLDINGS_AURUM_LEND_MONTHLY_SQL, ROLLUP_HOLDINGS_MONTHLY_SQL,
                                      TOKEN_DISTRIBUTION_USDX_MONTHLY_SQL)
from chainscope.sources import market, tables

DEFAULT_EVENTS = (("aurum-dollar", "2024-11-01"), ("wrapped-ether-x", "2024-12-01"))


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense stake panel, built from the snapshots' per-date amounts (checkpointed: read three times)."""
    raw = tables.read_table(spark, data_dir, "stake_snapshots", ["stake_date", "user_address", "cumulative_stake"])
    return st.running_stake(materialize(st.stake_amounts(raw)))


def running_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir)


def year_end_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.year_end_stake(_panel(spark, data_dir))


def stake_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stake_gini(_panel(spark, data_dir))


def _year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(st.year_end_stake(_panel(spark, data_dir)))


def stake_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of year-end stakes; the per-year value ranks are checkpointed (read twice)."""
    return st.box_stats(materialize(value_ranks(_year_end(spark, data_dir), ["year"], "stake")))


def stake_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    return st.stake_density(_year_end(spark, data_dir), points)


def stake_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return st.stake_histogram(_year_end(spark, data_dir), bins)


def top_addresses_with_other(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return st.top_addresses_with_other(_panel(spark, data_dir), n)


def top_tokens_with_other(spark: SparkSession, data_dir: str, protocol: str = "Aurum Lend", n: int = 20,
                          granularity: str = "monthly") -> DataFrame:
    rollup = hops.protocol_holdings(tables.holdings(spark, data_dir), protocols(spark, data_dir), protocol, granularity)
    return shaping.top_tokens_with_other(rollup, n)


def nested_top_k(spark: SparkSession, data_dir: str, token: str = "USDX", groups: int = 10,
                 cells: int = 100) -> DataFrame:
    latest = hops.latest_period(tables.holdings(spark, data_dir), protocols(spark, data_dir), token)
    return shaping.nested_top_k(materialize(latest), groups, cells)


def _month_values(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = Folder(spark, data_dir)
    rollup = hops.rollup_holdings(folder.holdings, folder.protocols, "monthly")
    return materialize(shaping.protocol_month_values(rollup))


def rank_per_period(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return shaping.rank_per_period(_month_values(spark, data_dir), n)


def stack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return shaping.stack_series(_month_values(spark, data_dir))


def swap_volume(spark: SparkSession, data_dir: str, platforms=None, token: str = "USDX", as_of="2024-12-30",
                days: int = 30) -> DataFrame:
    swaps = tables.read_table(spark, data_dir, "dex_swaps",
                              ["block_timestamp", "platform", "token_in", "token_out", "amount_in_usd"])
    return shaping.swap_volume(swaps, None if platforms is None else list(platforms), token, as_of, days)


def read_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.read_price_history(tables.read_table(spark, data_dir, "price_feeds"))


def read_chain_tvl(spark: SparkSession, data_dir: str, divisor: float = 1.0) -> DataFrame:
    return market.read_chain_tvl(tables.read_table(spark, data_dir, "chain_tvl_series"), divisor)


def calendar_grid(spark: SparkSession, data_dir: str, chain: str | None = None, year: int = 2024) -> DataFrame:
    series = read_chain_tvl(spark, data_dir)
    picked = series.filter(F.col("chain").isNull() if chain is None else F.col("chain") == chain)
    return shaping.calendar_grid(picked, year)


def first_drop_near_event(spark: SparkSession, data_dir: str, events=DEFAULT_EVENTS, lookback: int = 5) -> DataFrame:
    ev = spark.createDataFrame([(c, dates.to_date(d)) for c, d in events], "coin_id string, event_date date")
    return shaping.first_drop_near_event(read_price_history(spark, data_dir), ev, lookback)


# Reference SQL (DuckDB) for the default parameters, over views named after the tables.
RUNNING_STAKE_SQL = """
WITH d AS (SELECT DISTINCT stake_date FROM stake_snapshots),
a AS (SELECT DISTINCT user_address FROM stake_snapshots),
m AS (SELECT stake_date, user_address, SUM(COALESCE(cumulative_stake, 0)) AS amt FROM stake_snapshots GROUP BY 1, 2)
SELECT d.stake_date, a.user_address,
       SUM(COALESCE(m.amt, 0)) OVER (PARTITION BY a.user_address ORDER BY d.stake_date) AS stake
FROM d CROSS JOIN a LEFT JOIN m ON m.stake_date = d.stake_date AND m.user_address = a.user_address
"""

YEAR_END_STAKE_SQL = "WITH panel AS (" + RUNNING_STAKE_SQL + """)
SELECT CAST(year(stake_date) AS INTEGER) AS year, user_address, stake FROM panel
WHERE stake_date IN (SELECT MAX(stake_date) FROM panel GROUP BY year(stake_date))
"""

STAKE_GINI_SQL = "WITH panel AS (" + RUNNING_STAKE_SQL + """)
SELECT stake_date,
       CASE WHEN SUM(stake) = 0 THEN 0.0
            ELSE 2 * SUM(i * stake) / (COUNT(*) * SUM(stake)) - (COUNT(*) + 1.0) / COUNT(*) END AS gini
FROM (SELECT *, row_number() OVER (PARTITION BY stake_date ORDER BY stake) AS i FROM panel)
GROUP BY 1
"""

SWAP_VOLUME_USDX_30D_SQL = """
SELECT platform, SUM(amount_in_usd) AS volume FROM dex_swaps
WHERE block_timestamp >= TIMESTAMPTZ '2024-11-30 00:00:00+00' AND (token_in = 'USDX' OR token_out = 'USDX')
GROUP BY 1 ORDER BY volume DESC NULLS LAST, platform
"""

READ_CHAIN_TVL_SQL = """
SELECT chain, DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS date, CAST(trim(tvl) AS DOUBLE) AS tvl
FROM chain_tvl_series
WHERE regexp_full_match(tvl, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
"""

# Year-end stakes over ten equal-width bins per year, empty bins included.
STAKE_HISTOGRAM_10_SQL = "WITH y AS (" + YEAR_END_STAKE_SQL + """),
st AS (SELECT year, MIN(stake) AS lo, MAX(stake) AS hi FROM y GROUP BY 1),
b AS (SELECT y.year, CASE WHEN st.hi = st.lo THEN 0
                          ELSE LEAST(CAST(floor((y.stake - st.lo) / ((st.hi - st.lo) / 10.0)) AS INTEGER), 9) END AS bin
      FROM y JOIN st ON y.year = st.year),
g AS (SELECT st.year, CAST(r.range AS INTEGER) AS bin, st.lo, st.hi FROM st CROSS JOIN range(10) r)
SELECT g.year, g.bin, g.lo + g.bin * ((g.hi - g.lo) / 10.0) AS lower, COUNT(b.bin) AS count
FROM g LEFT JOIN b ON b.year = g.year AND b.bin = g.bin
GROUP BY g.year, g.bin, g.lo, g.hi
"""

# The all-chain series of 2024 by 0-based month and day of month.
CALENDAR_GRID_ALL_CHAINS_2024_SQL = "WITH s AS (" + READ_CHAIN_TVL_SQL + """)
SELECT CAST(month(date) - 1 AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day, tvl
FROM s WHERE chain IS NULL AND year(date) = 2024
"""

# One point per (coin, epoch-ms time), from the latest fetch holding it.
READ_PRICE_HISTORY_SQL = """
WITH pts AS (SELECT coin_id, fetched_at, unnest(prices) AS p FROM price_feeds),
ranked AS (SELECT coin_id, make_timestamp(CAST(trunc(p[1]) AS BIGINT) * 1000) AS ts, p[2] AS price,
                  row_number() OVER (PARTITION BY coin_id, CAST(trunc(p[1]) AS BIGINT) ORDER BY fetched_at DESC) AS rn
           FROM pts)
SELECT coin_id, ts, price FROM ranked WHERE rn = 1
"""

# Top ten protocols per month by summed monthly-average USD, with the previous month's value.
RANK_PER_PERIOD_10_SQL = "WITH r AS (" + ROLLUP_HOLDINGS_MONTHLY_SQL + """),
v AS (SELECT aggregated_date, protocol_name, SUM(CASE WHEN isnan(usd) THEN 0 ELSE usd END) AS value FROM r GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY aggregated_date ORDER BY value DESC, protocol_name) - 1 AS rank FROM v)
SELECT k.aggregated_date, k.protocol_name, k.value, CAST(k.rank AS INTEGER) AS rank, COALESCE(p.value, 0.0) AS previous
FROM k LEFT JOIN v p
  ON p.protocol_name = k.protocol_name AND p.aggregated_date = CAST(k.aggregated_date - INTERVAL 1 MONTH AS DATE)
WHERE k.rank < 10
"""

# Stacked bounds per month, protocols ordered by their peak month (earliest on ties), then name.
STACK_SERIES_SQL = "WITH r AS (" + ROLLUP_HOLDINGS_MONTHLY_SQL + """),
v AS (SELECT aggregated_date, protocol_name, SUM(usd) AS value FROM r GROUP BY 1, 2),
pk AS (SELECT protocol_name, aggregated_date AS peak
       FROM (SELECT *, row_number() OVER (PARTITION BY protocol_name ORDER BY value DESC, aggregated_date) AS rn FROM v)
       WHERE rn = 1),
o AS (SELECT protocol_name, row_number() OVER (ORDER BY peak, protocol_name) AS pos FROM pk),
s AS (SELECT v.aggregated_date, v.protocol_name, v.value,
             COALESCE(SUM(v.value) OVER (PARTITION BY v.aggregated_date ORDER BY o.pos
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower
      FROM v JOIN o ON v.protocol_name = o.protocol_name)
SELECT aggregated_date, protocol_name, value, lower, lower + value AS upper FROM s
"""

# Aurum Lend's 20 largest tokens by all-time USD, the rest folded into Other, per month.
TOP_TOKENS_AURUM_LEND_20_SQL = "WITH r AS (" + PROTOCOL_HOLDINGS_AURUM_LEND_MONTHLY_SQL + """),
t AS (SELECT token_name FROM r GROUP BY 1 ORDER BY SUM(usd) DESC, token_name LIMIT 20)
SELECT aggregated_date, CASE WHEN token_name IN (SELECT token_name FROM t) THEN token_name ELSE 'Other' END AS token_name,
       SUM(usd) AS usd
FROM r GROUP BY 1, 2
"""

# The first five addresses by name keep their panel stake; the rest are summed as Other.
TOP_ADDRESSES_5_SQL = "WITH panel AS (" + RUNNING_STAKE_SQL + """),
named AS (SELECT DISTINCT user_address FROM panel ORDER BY user_address LIMIT 5)
SELECT stake_date, CASE WHEN user_address IN (SELECT user_address FROM named) THEN user_address ELSE 'Other' END
       AS user_address, SUM(stake) AS stake
FROM panel GROUP BY 1, 2
"""

# The first falling price point from five days before each default event.
FIRST_DROP_NEAR_EVENT_SQL = "WITH p AS (" + READ_PRICE_HISTORY_SQL + """),
ev AS (SELECT * FROM (VALUES ('aurum-dollar', DATE '2024-11-01'), ('wrapped-ether-x', DATE '2024-12-01'))
       AS ev(coin_id, event_date)),
c AS (SELECT ev.coin_id, ev.event_date, p.ts, p.price,
             lead(p.price) OVER (PARTITION BY ev.coin_id, ev.event_date ORDER BY p.ts) AS nxt
      FROM ev JOIN p ON p.coin_id = ev.coin_id AND p.price IS NOT NULL
                    AND p.ts >= CAST(ev.event_date - INTERVAL 5 DAY AS TIMESTAMP)),
d AS (SELECT *, row_number() OVER (PARTITION BY coin_id, event_date ORDER BY ts) AS rn FROM c WHERE nxt < price)
SELECT coin_id, event_date, ts AS drop_ts, ts + INTERVAL 1 DAY AS until_ts, price FROM d WHERE rn = 1
"""

# Quartiles (linear between order statistics), 1.5 x IQR whiskers and outlier counts of year-end stakes.
STAKE_BOX_STATS_SQL = "WITH y AS (" + YEAR_END_STAKE_SQL + """),
q AS (SELECT year, quantile_cont(stake, 0.25) AS q1, quantile_cont(stake, 0.5) AS median,
             quantile_cont(stake, 0.75) AS q3 FROM y GROUP BY year),
w AS (SELECT q.year, q.q1, q.median, q.q3,
             MIN(CASE WHEN y.stake >= q.q1 - 1.5 * (q.q3 - q.q1) THEN y.stake END) AS low,
             MAX(CASE WHEN y.stake <= q.q3 + 1.5 * (q.q3 - q.q1) THEN y.stake END) AS high
      FROM q JOIN y ON y.year = q.year GROUP BY 1, 2, 3, 4)
SELECT w.year, w.q1, w.median, w.q3, w.low, w.high,
       COUNT(CASE WHEN y.stake < w.low OR y.stake > w.high THEN 1 END) AS outliers
FROM w JOIN y ON y.year = w.year GROUP BY 1, 2, 3, 4, 5, 6
"""

# Gaussian kernel density of year-end stakes on 100 even points per year (bandwidth sd * n^-1/5).
STAKE_DENSITY_100_SQL = "WITH y AS (" + YEAR_END_STAKE_SQL + """),
st AS (SELECT year, COUNT(*) AS n, MIN(stake) AS lo, MAX(stake) AS hi, stddev_samp(stake) AS sd
       FROM y GROUP BY year HAVING COUNT(*) >= 2 AND MAX(stake) > MIN(stake)),
g AS (SELECT year, n, sd * power(n, -0.2) AS h, CAST(r.range AS INTEGER) AS point,
             CASE WHEN r.range = 99 THEN hi ELSE lo + r.range * ((hi - lo) / 99) END AS x
      FROM st CROSS JOIN range(100) r)
SELECT g.year, g.point, g.x,
       SUM(exp(-power(g.x - y.stake, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN y ON y.year = g.year GROUP BY g.year, g.point, g.x, g.n, g.h
"""

# Latest USDX month: the top 10 types (rest "Combined type"), and in each the top 100 rows (rest "Others").
NESTED_TOP_K_USDX_SQL = "WITH r AS (" + TOKEN_DISTRIBUTION_USDX_MONTHLY_SQL + """),
l AS (SELECT * FROM r WHERE aggregated_date = (SELECT MAX(aggregated_date) FROM r)),
kt AS (SELECT type FROM l GROUP BY type ORDER BY SUM(usd) DESC, type LIMIT 10),
g AS (SELECT l.*, COALESCE(kt.type, 'Combined type') AS grp FROM l LEFT JOIN kt ON l.type = kt.type),
rk AS (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY usd DESC, protocol_name ASC NULLS FIRST,
                                   chain_name ASC NULLS FIRST, id ASC NULLS FIRST) AS rn FROM g)
SELECT grp AS type, CASE WHEN rn <= 100 THEN concat_ws(' / ', protocol_name, chain_name) ELSE 'Others' END AS item,
       SUM(usd) AS usd
FROM rk GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "nested_top_k": NESTED_TOP_K_USDX_SQL,
    "stake_box_stats": STAKE_BOX_STATS_SQL,
    "stake_density": STAKE_DENSITY_100_SQL,
    "first_drop_near_event": FIRST_DROP_NEAR_EVENT_SQL,
    "rank_per_period": RANK_PER_PERIOD_10_SQL,
    "stack_series": STACK_SERIES_SQL,
    "top_tokens_with_other": TOP_TOKENS_AURUM_LEND_20_SQL,
    "top_addresses_with_other": TOP_ADDRESSES_5_SQL,
    "stake_histogram": STAKE_HISTOGRAM_10_SQL,
    "calendar_grid": CALENDAR_GRID_ALL_CHAINS_2024_SQL,
    "read_price_history": READ_PRICE_HISTORY_SQL,
    "running_stake": RUNNING_STAKE_SQL,
    "year_end_stake": YEAR_END_STAKE_SQL,
    "stake_gini": STAKE_GINI_SQL,
    "swap_volume": SWAP_VOLUME_USDX_30D_SQL,
    "read_chain_tvl": READ_CHAIN_TVL_SQL,
}
