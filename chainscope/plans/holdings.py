"""Holdings reports: filters, rollups, comparisons and simple listings over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.operators import attribution
from chainscope.operators import dimension as dim
from chainscope.operators import holdings as ops
from chainscope.plans.common import holdings, materialize, protocols
from chainscope.sources import tables


def filter_holdings(spark: SparkSession, data_dir: str, token: str | None = None, protocol: str | None = None,
                    start=None, end=None, edges_only: bool = False) -> DataFrame:
    """Positive holdings rows, optionally for a token, a protocol name and a date range."""
    return ops.filter_holdings(holdings(spark, data_dir), tables.protocol_headers(spark, data_dir),
                               token=token, protocol=protocol, start=start, end=end, edges_only=edges_only)


def rows_by_ids(spark: SparkSession, data_dir: str, ids: list[str] = ("1", "2", "3")) -> DataFrame:
    """Holdings rows of a list of protocol ids."""
    return ops.rows_by_ids(holdings(spark, data_dir), list(ids))


def rollup_holdings(spark: SparkSession, data_dir: str, granularity: str = "monthly") -> DataFrame:
    """Average holdings per bucket, protocol, chain and token."""
    return ops.rollup_holdings(holdings(spark, data_dir), protocols(spark, data_dir), granularity)


def token_distribution(spark: SparkSession, data_dir: str, token: str = "USDX", granularity: str = "monthly") -> DataFrame:
    """Average holdings of one token by protocol and chain per bucket."""
    return ops.token_distribution(holdings(spark, data_dir), protocols(spark, data_dir), token, granularity)


def token_distribution_sums(spark: SparkSession, data_dir: str, token: str = "USDX",
                            granularity: str = "monthly") -> DataFrame:
    """Summed holdings of one token by protocol and chain per bucket."""
    return ops.token_distribution_sums(holdings(spark, data_dir), protocols(spark, data_dir), token, granularity)


def protocol_holdings(spark: SparkSession, data_dir: str, protocol: str = "Aurum Lend",
                      granularity: str = "monthly") -> DataFrame:
    """Average holdings of one protocol name by chain and token per bucket."""
    return ops.protocol_holdings(holdings(spark, data_dir), protocols(spark, data_dir), protocol, granularity)


def protocol_holdings_sums(spark: SparkSession, data_dir: str, protocol: str = "Aurum Lend",
                           granularity: str = "monthly") -> DataFrame:
    """Summed holdings of one protocol name by chain and token per bucket."""
    return ops.protocol_holdings_sums(holdings(spark, data_dir), protocols(spark, data_dir), protocol, granularity)


def attribute_tvl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each protocol's monthly change in value locked, split into tokens that came in, tokens that left and price moves."""
    return attribution.attribute_changes(holdings(spark, data_dir))


def opened_closed_months(spark: SparkSession, data_dir: str, month1=(2024, 5), month2=(2024, 6)) -> DataFrame:
    return ops.opened_closed_months(holdings(spark, data_dir), tuple(month1), tuple(month2))


def opened_closed_positions(spark: SparkSession, data_dir: str, start="2024-06-03", granularity: str = "daily") -> DataFrame:
    return ops.opened_closed_positions(holdings(spark, data_dir), protocols(spark, data_dir), start, granularity)


def audit_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.audit_holdings(holdings(spark, data_dir), tables.read_table(spark, data_dir, "protocol_headers", ["id"]))


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly rollup over all tokens at its latest bucket."""
    return ops.latest_period(holdings(spark, data_dir), protocols(spark, data_dir))


def monthly_average(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 6) -> DataFrame:
    return ops.monthly_average(holdings(spark, data_dir), year, month)


def compare_months(spark: SparkSession, data_dir: str, month1=(2024, 5), month2=(2024, 6)) -> DataFrame:
    return ops.compare_months(holdings(spark, data_dir), tuple(month1), tuple(month2))


def period_change(spark: SparkSession, data_dir: str, start="2024-06-03", granularity: str = "daily") -> DataFrame:
    return ops.period_change(holdings(spark, data_dir), protocols(spark, data_dir), start, granularity)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.high_water_marks(holdings(spark, data_dir))


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_tokens(holdings(spark, data_dir))


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.token_frequency(holdings(spark, data_dir))


def activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol x day entry counts; the per-day counts are checkpointed so holdings are scanned once."""
    return ops.activity_grid(materialize(ops.daily_entries(holdings(spark, data_dir))))


def approx_token_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_token_spread(holdings(spark, data_dir))


def hierarchy_totals(spark: SparkSession, data_dir: str, token: str = "USDX") -> DataFrame:
    """Root, type and protocol totals of one token's latest monthly holdings."""
    return ops.hierarchy_totals(ops.latest_period(holdings(spark, data_dir), protocols(spark, data_dir), token))


def load_protocol_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned protocol dimension (see ``plans.ingest`` for the job that stores it)."""
    return protocols(spark, data_dir)


def protocol_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim.protocol_directory(tables.protocol_headers(spark, data_dir), tables.category_types(spark, data_dir))


def distinct_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim.distinct_slugs(tables.protocol_headers(spark, data_dir))


def protocols_by_mcap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim.protocols_by_mcap(tables.protocol_headers(spark, data_dir))


def top_protocols(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return dim.top_protocols(tables.protocol_headers(spark, data_dir), n)


def minmax_scale(spark: SparkSession, data_dir: str, lo: float = 5.0, hi: float = 150.0) -> DataFrame:
    """Protocol total TVL rescaled linearly into [lo, hi], as for node sizes."""
    tvl = protocols(spark, data_dir).select("id", "total_tvl")
    return dim.minmax_scale(tvl, "total_tvl", lo, hi).select("id", "total_tvl", F.col("scaled"))


# Reference SQL (DuckDB) for the default parameters, over views named after the tables.
_LABELLED_POSITIVE_HOLDINGS = """
WITH p AS (
  SELECT ph.id, ph.name AS protocol_name, ph.category, COALESCE(ct.type, 'default') AS type
  FROM protocol_headers ph LEFT JOIN category_types ct ON ph.category = ct.category),
h AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS day FROM holdings
  WHERE quantity > 0 AND value_usd > 0 AND NOT isnan(quantity) AND NOT isnan(value_usd))
"""

ROLLUP_HOLDINGS_MONTHLY_SQL = _LABELLED_POSITIVE_HOLDINGS + """
SELECT CAST(date_trunc('month', h.day) AS DATE) AS aggregated_date, h.id, p.protocol_name, p.category, p.type,
       h.chain_name, h.token_name, AVG(h.quantity) AS qty, AVG(h.value_usd) AS usd
FROM h JOIN p ON h.id = p.id
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

TOKEN_DISTRIBUTION_USDX_MONTHLY_SQL = _LABELLED_POSITIVE_HOLDINGS + """
SELECT CAST(date_trunc('month', h.day) AS DATE) AS aggregated_date, h.id, p.protocol_name, p.category, p.type,
       h.chain_name, h.token_name, AVG(h.quantity) AS qty, AVG(h.value_usd) AS usd
FROM h JOIN p ON h.id = p.id
WHERE h.token_name = 'USDX'
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

TOKEN_DISTRIBUTION_SUMS_USDX_MONTHLY_SQL = _LABELLED_POSITIVE_HOLDINGS + """
SELECT CAST(date_trunc('month', h.day) AS DATE) AS aggregated_date, h.id, p.protocol_name, p.category, p.type,
       h.chain_name, SUM(h.quantity) AS total_quantity, SUM(h.value_usd) AS total_value_usd
FROM h JOIN p ON h.id = p.id
WHERE h.token_name = 'USDX'
GROUP BY 1, 2, 3, 4, 5, 6
"""

PROTOCOL_HOLDINGS_AURUM_LEND_MONTHLY_SQL = _LABELLED_POSITIVE_HOLDINGS + """
SELECT CAST(date_trunc('month', h.day) AS DATE) AS aggregated_date, h.id, p.protocol_name, p.category, p.type,
       h.chain_name, h.token_name, AVG(h.quantity) AS qty, AVG(h.value_usd) AS usd
FROM h JOIN p ON h.id = p.id
WHERE p.protocol_name = 'Aurum Lend'
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

LATEST_MONTHLY_ROLLUP_SQL = "WITH r AS (" + ROLLUP_HOLDINGS_MONTHLY_SQL + """)
SELECT * FROM r WHERE aggregated_date = (SELECT MAX(aggregated_date) FROM r)
"""

PERIOD_CHANGE_DAILY_SQL = _LABELLED_POSITIVE_HOLDINGS + """,
t AS (SELECT epoch(TIMESTAMP '2024-06-03') AS t0, epoch(TIMESTAMP '2024-06-04') AS t1),
g AS (
  SELECT h.id, p.protocol_name, p.category, p.type, h.chain_name, h.token_name,
         AVG(CASE WHEN h.date = t.t0 THEN h.quantity END) AS qty,
         AVG(CASE WHEN h.date = t.t0 THEN h.value_usd END) AS usd,
         AVG(CASE WHEN h.date = t.t1 THEN h.quantity END) AS q1,
         AVG(CASE WHEN h.date = t.t1 THEN h.value_usd END) AS v1
  FROM h JOIN p ON h.id = p.id, t
  WHERE h.date IN (t.t0, t.t1)
  GROUP BY 1, 2, 3, 4, 5, 6)
SELECT DATE '2024-06-03' AS aggregated_date, id, protocol_name, category, type, chain_name, token_name,
       qty, usd, q1 - qty AS qty_change, v1 - usd AS usd_change
FROM g WHERE qty IS NOT NULL AND q1 IS NOT NULL
"""

MONTHLY_AVERAGE_2024_06_SQL = """
SELECT id, chain_name, token_name, '2024-06' AS year_month, AVG(quantity) AS avg_quantity,
       AVG(value_usd) AS avg_value_usd
FROM holdings
WHERE date >= epoch(TIMESTAMP '2024-06-01') AND date < epoch(TIMESTAMP '2024-07-01')
GROUP BY 1, 2, 3
"""

COMPARE_MONTHS_2024_05_06_SQL = """
WITH m AS (
  SELECT id, chain_name, token_name,
         AVG(CASE WHEN date < epoch(TIMESTAMP '2024-06-01') THEN quantity END) AS avg_quantity_1,
         AVG(CASE WHEN date < epoch(TIMESTAMP '2024-06-01') THEN value_usd END) AS avg_value_usd_1,
         AVG(CASE WHEN date >= epoch(TIMESTAMP '2024-06-01') THEN quantity END) AS avg_quantity_2,
         AVG(CASE WHEN date >= epoch(TIMESTAMP '2024-06-01') THEN value_usd END) AS avg_value_usd_2,
         COUNT(CASE WHEN date < epoch(TIMESTAMP '2024-06-01') THEN 1 END) AS n1,
         COUNT(CASE WHEN date >= epoch(TIMESTAMP '2024-06-01') THEN 1 END) AS n2
  FROM holdings
  WHERE date >= epoch(TIMESTAMP '2024-05-01') AND date < epoch(TIMESTAMP '2024-07-01')
  GROUP BY 1, 2, 3)
SELECT id, chain_name, token_name, avg_quantity_1, avg_value_usd_1, avg_quantity_2, avg_value_usd_2,
       avg_quantity_2 - avg_quantity_1 AS quantity_change, avg_value_usd_2 - avg_value_usd_1 AS value_usd_change
FROM m
WHERE n1 > 0 AND n2 > 0
  AND (avg_quantity_1 IS DISTINCT FROM avg_quantity_2 OR avg_value_usd_1 IS DISTINCT FROM avg_value_usd_2)
"""

HIGH_WATER_MARKS_SQL = """
SELECT id, chain_name, token_name, MAX(date) AS latest_date FROM holdings GROUP BY 1, 2, 3
"""

DISTINCT_TOKENS_SQL = "SELECT DISTINCT token_name FROM holdings"

TOKEN_FREQUENCY_SQL = """
SELECT token_name, COUNT(*) AS frequency FROM holdings GROUP BY 1 ORDER BY frequency DESC, token_name
"""

FILTER_POSITIVE_HOLDINGS_SQL = """
SELECT id, chain_name, date, token_name, quantity, value_usd FROM holdings
WHERE quantity > 0 AND value_usd > 0 AND NOT isnan(quantity) AND NOT isnan(value_usd)
"""

ROWS_OF_IDS_1_2_3_SQL = """
SELECT id, chain_name, date, token_name, quantity, value_usd FROM holdings WHERE id IN ('1', '2', '3')
"""

ACTIVITY_MATRIX_SQL = """
WITH d AS (SELECT id, DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS day FROM holdings),
ids AS (SELECT id, CAST(dense_rank() OVER (ORDER BY id) - 1 AS INTEGER) AS protocol_rank
        FROM (SELECT DISTINCT id FROM d)),
days AS (SELECT DISTINCT day FROM d),
c AS (SELECT id, day, COUNT(*) AS entries FROM d GROUP BY 1, 2)
SELECT ids.id, ids.protocol_rank, days.day, COALESCE(c.entries, 0) AS entries,
       CAST(CASE WHEN c.entries > 0 THEN 1 ELSE 0 END AS INTEGER) AS present
FROM ids CROSS JOIN days LEFT JOIN c ON c.id = ids.id AND c.day = days.day
"""

PROTOCOL_DIRECTORY_SQL = """
SELECT ph.id, ph.name, COALESCE(ct.type, 'Unknown') AS type
FROM protocol_headers ph LEFT JOIN category_types ct ON ph.category = ct.category
"""

DISTINCT_SLUGS_SQL = "SELECT DISTINCT slug FROM protocol_headers"

PROTOCOLS_BY_MCAP_SQL = """
SELECT DISTINCT name, CASE WHEN isnan(mcap) THEN NULL ELSE mcap END AS mcap FROM protocol_headers
ORDER BY mcap DESC NULLS LAST, name
"""

# Root, type and protocol totals of USDX's latest monthly distribution.
HIERARCHY_TOTALS_USDX_SQL = "WITH r AS (" + TOKEN_DISTRIBUTION_USDX_MONTHLY_SQL + """),
l AS (SELECT * FROM r WHERE aggregated_date = (SELECT MAX(aggregated_date) FROM r))
SELECT CAST(0 AS INTEGER) AS level, CAST(NULL AS VARCHAR) AS type, CAST(NULL AS VARCHAR) AS protocol_name,
       SUM(usd) AS usd FROM l
UNION ALL SELECT 1, type, NULL, SUM(usd) FROM l GROUP BY type
UNION ALL SELECT 2, type, protocol_name, SUM(usd) FROM l GROUP BY type, protocol_name
"""

# Sum of the numeric values of a per-chain TVL dictionary written as text (None and nan count 0).
_TVL_TEXT_SUM = ("COALESCE(list_sum(list_transform(regexp_extract_all({col}, "
                 "':\\s*(-?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)', 1), lambda x: CAST(x AS DOUBLE))), 0.0)")

# The cleaned protocol dimension as a CTE named dim. The per-chain TVL texts of the tables are well-formed
# dictionaries (values are numbers, None or nan), so summing the numbers after each colon gives total_tvl.
DIMENSION_CTE_SQL = """
WITH dim AS (
  SELECT ph.id, ph.name, ph.slug, ph.category, COALESCE(ct.type, 'default') AS type,
         CASE WHEN ph.symbol IN ('-', 'None') THEN NULL ELSE ph.symbol END AS symbol,
         CASE WHEN ph.asset_token IN ('-', 'None') THEN NULL ELSE ph.asset_token END AS asset_token,
         CASE WHEN ph.address = 'None' THEN NULL ELSE ph.address END AS address,
         CASE WHEN isnan(ph.mcap) THEN NULL ELSE ph.mcap END AS mcap,
         CASE WHEN ph.current_chain_tvls IS NOT NULL THEN """ + _TVL_TEXT_SUM.format(col="ph.current_chain_tvls") + """
              ELSE """ + _TVL_TEXT_SUM.format(col="ph.chain_tvls") + """ END AS total_tvl
  FROM protocol_headers ph LEFT JOIN category_types ct ON ph.category = ct.category)
"""

# Protocol total TVL rescaled into [5, 150].
MINMAX_SCALE_SQL = DIMENSION_CTE_SQL + """, b AS (SELECT MIN(total_tvl) AS lo, MAX(total_tvl) AS hi FROM dim)
SELECT id, total_tvl, CASE WHEN b.hi = b.lo THEN 150.0 ELSE 5.0 + (total_tvl - b.lo) / (b.hi - b.lo) * 145.0 END
       AS scaled
FROM dim CROSS JOIN b
"""

# The 50 protocol names with the largest summed TVL that have a usable address (that of their smallest id).
TOP_PROTOCOLS_50_SQL = """
WITH t AS (
  SELECT name, id, CASE WHEN address IS NOT NULL AND address <> 'None' THEN address END AS address,
         CASE WHEN current_chain_tvls IS NOT NULL THEN """ + _TVL_TEXT_SUM.format(col="current_chain_tvls") + """
              ELSE """ + _TVL_TEXT_SUM.format(col="chain_tvls") + """ END AS total_tvl
  FROM protocol_headers),
g AS (SELECT name, SUM(total_tvl) AS tvl, arg_min(address, id) FILTER (WHERE address IS NOT NULL) AS address
      FROM t GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY tvl DESC, name) AS INTEGER) AS rank, name, tvl, address
FROM g WHERE address IS NOT NULL ORDER BY tvl DESC, name LIMIT 50
"""

# Each observation against its series' previous one; closing values look up every series' latest value at each month's end.
ATTRIBUTE_TVL_CHANGES_SQL = """
WITH o AS (SELECT id, chain_name, token_name, date, AVG(quantity) AS q, AVG(value_usd) AS v,
                  CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER)) AS DATE) AS month
           FROM holdings WHERE isfinite(quantity) AND isfinite(value_usd) AND quantity >= 0 AND value_usd >= 0 GROUP BY ALL),
c AS (SELECT *, COALESCE(lag(q) OVER s, 0) AS q0, COALESCE(lag(v) OVER s, 0) AS v0 FROM o
      WINDOW s AS (PARTITION BY id, chain_name, token_name ORDER BY date)),
m AS (SELECT id, month, SUM(CASE WHEN q > q0 THEN (q - q0) * (v / q) ELSE 0 END) AS inflow_usd,
             SUM(CASE WHEN q < q0 THEN (q0 - q) * (v0 / q0) ELSE 0 END) AS outflow_usd FROM c GROUP BY ALL),
latest AS (SELECT m.id, m.month, o.chain_name, o.token_name, arg_max(o.v, o.date) AS v
           FROM m JOIN o ON o.id = m.id AND o.month <= m.month GROUP BY ALL),
closing AS (SELECT id, month, SUM(v) AS closing_usd FROM latest GROUP BY ALL)
SELECT id, month, inflow_usd, outflow_usd,
       closing_usd - COALESCE(lag(closing_usd) OVER (PARTITION BY id ORDER BY month), 0) - inflow_usd + outflow_usd AS price_usd,
       closing_usd
FROM m JOIN closing USING (id, month)
"""

REFERENCE_SQL = {
    "attribute_tvl_changes": ATTRIBUTE_TVL_CHANGES_SQL,
    "top_protocols": TOP_PROTOCOLS_50_SQL,
    "minmax_scale": MINMAX_SCALE_SQL,
    "hierarchy_totals": HIERARCHY_TOTALS_USDX_SQL,
    "rollup_holdings": ROLLUP_HOLDINGS_MONTHLY_SQL,
    "token_distribution": TOKEN_DISTRIBUTION_USDX_MONTHLY_SQL,
    "token_distribution_sums": TOKEN_DISTRIBUTION_SUMS_USDX_MONTHLY_SQL,
    "protocol_holdings": PROTOCOL_HOLDINGS_AURUM_LEND_MONTHLY_SQL,
    "latest_period": LATEST_MONTHLY_ROLLUP_SQL,
    "period_change": PERIOD_CHANGE_DAILY_SQL,
    "monthly_average": MONTHLY_AVERAGE_2024_06_SQL,
    "compare_months": COMPARE_MONTHS_2024_05_06_SQL,
    "high_water_marks": HIGH_WATER_MARKS_SQL,
    "distinct_tokens": DISTINCT_TOKENS_SQL,
    "token_frequency": TOKEN_FREQUENCY_SQL,
    "filter_holdings": FILTER_POSITIVE_HOLDINGS_SQL,
    "rows_by_ids": ROWS_OF_IDS_1_2_3_SQL,
    "activity_matrix": ACTIVITY_MATRIX_SQL,
    "protocol_directory": PROTOCOL_DIRECTORY_SQL,
    "distinct_slugs": DISTINCT_SLUGS_SQL,
    "protocols_by_mcap": PROTOCOLS_BY_MCAP_SQL,
}
