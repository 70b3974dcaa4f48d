"""Holder analysis jobs over the transfer ledger of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.operators import inequality as ineq
from chainscope.operators import ledger as led
from chainscope.operators.dimension import top_protocols as top_protocol_names
from chainscope.plans.dashboards import READ_PRICE_HISTORY_SQL, read_price_history
from chainscope.plans.holdings import TOP_PROTOCOLS_50_SQL
from chainscope.sources import tables
from chainscope.sources import transfers as tr

AS_OF = "2024-06-30"


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.read_transfer_pages(tables.read_table(spark, data_dir, "token_transfers"))


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "asset_quotes")


def bytecode(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "contract_code", ["address", "code"])


def read_transfer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ledger with the repeated block of each page removed."""
    return ledger(spark, data_dir).select(*tr.LEDGER_COLUMNS)


def transfer_amount_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose raw value is not an exact integer amount, with that value."""
    return tr.amount_rejects(tables.read_table(spark, data_dir, "token_transfers"))


def overflowing_holders(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Holders whose sums are too large for an exact balance and are therefore missing from ``holders_as_of``."""
    return led.overflowing_holders(ledger(spark, data_dir), as_of)


def exclude_transfers(spark: SparkSession, data_dir: str, addresses=("0x0000000000000000000000000000000000000000",)) -> DataFrame:
    """Ledger rows whose sender and receiver are outside the list (default: the zero address)."""
    out = led.exclude_transfers(ledger(spark, data_dir), addresses)
    return out.select("asset", "block_number", "tx_hash", "date", "address_from", "address_to", "amount")


def daily_net_flow(spark: SparkSession, data_dir: str, exclude=()) -> DataFrame:
    return led.daily_net_flow(ledger(spark, data_dir), exclude)


def daily_transfer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD value moved per asset and day at the prices known when each transfer happened."""
    return led.daily_transfer_value(ledger(spark, data_dir), read_price_history(spark, data_dir), quotes(spark, data_dir))


def holders_as_of(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return led.holders_as_of(ledger(spark, data_dir), as_of)


def balance_age(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each asset's balances by the month in which their holders received them, oldest units leaving first."""
    return led.balance_age(ledger(spark, data_dir), as_of)


def top_holders(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 20) -> DataFrame:
    return led.top_holders(holders_as_of(spark, data_dir, as_of), n)


def label_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.label_addresses(led.addresses_of(ledger(spark, data_dir)), bytecode(spark, data_dir))


def clean_ledger(spark: SparkSession, data_dir: str, as_of=AS_OF, top: int = 20, traceback=(), exclude=()) -> DataFrame:
    """Holder balances with detected, excluded and traced contracts removed."""
    balances, _ = led.clean_ledger(ledger(spark, data_dir), bytecode(spark, data_dir), as_of, top, traceback, exclude)
    return balances


def clean_ledger_removed(spark: SparkSession, data_dir: str, as_of=AS_OF, top: int = 20, traceback=(),
                         exclude=()) -> DataFrame:
    """The per-asset list of addresses ``clean_ledger`` removed, with the reason."""
    _, removed = led.clean_ledger(ledger(spark, data_dir), bytecode(spark, data_dir), as_of, top, traceback, exclude)
    return removed


def holder_pyramid(spark: SparkSession, data_dir: str, as_of=AS_OF, edges=ineq.DEFAULT_EDGES,
                   mode: str = "token") -> DataFrame:
    return ineq.holder_pyramid(holders_as_of(spark, data_dir, as_of), quotes(spark, data_dir), edges, mode)


def wealth_ratio(spark: SparkSession, data_dir: str, as_of=AS_OF, top: float = 90, bottom: float = 10) -> DataFrame:
    return ineq.wealth_ratio(holders_as_of(spark, data_dir, as_of), top, bottom)


def value_holdings(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 20) -> DataFrame:
    return ineq.value_holdings(top_holders(spark, data_dir, as_of, n), quotes(spark, data_dir))


def wealth_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return ineq.wealth_summary(holders_as_of(spark, data_dir, as_of), quotes(spark, data_dir))


def gini_by_asset(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return ineq.gini_by_group(holders_as_of(spark, data_dir, as_of), ["asset"])


def daily_gini(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-12-30") -> DataFrame:
    """Gini of holder balances per asset for every day of [start, end]; the day grid's assets come from a
    one-column scan of the transfers rather than from a second pass over the ledger."""
    assets = tables.read_table(spark, data_dir, "token_transfers", ["asset"])
    return ineq.daily_gini(led.daily_net_flow(ledger(spark, data_dir), since=start), start, end, assets)


def approx_balance_quantiles(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return ineq.balance_quantiles(holders_as_of(spark, data_dir, as_of), quotes(spark, data_dir))


def approx_daily_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ineq.daily_active_addresses(ledger(spark, data_dir))


def read_market_quotes(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Price and supplies for requested coin ids (default: every asset in the ledger), null when unknown."""
    if ids is None:
        wanted = tables.read_table(spark, data_dir, "token_transfers", ["asset"]).select(F.col("asset").alias("coin_id"))
    else:
        wanted = spark.createDataFrame([(str(i),) for i in ids], "coin_id string")
    q = quotes(spark, data_dir).select("coin_id", "current_price", "circulating_supply", "total_supply")
    return wanted.distinct().join(F.broadcast(q), "coin_id", "left")


def resolve_asset_ids(spark: SparkSession, data_dir: str, names=None, overrides=None) -> DataFrame:
    """Asset names -> coin ids (default names: the top protocols by TVL, as for a holder report)."""
    if names is None:
        wanted = top_protocol_names(tables.protocol_headers(spark, data_dir)).select("name")
    else:
        wanted = spark.createDataFrame([(str(n),) for n in names], "name string")
    return led.resolve_asset_ids(wanted, quotes(spark, data_dir), overrides)


# Reference SQL (DuckDB) for the default parameters, over views named after the tables.
_LEDGER = """
WITH raw AS (
  SELECT *, MAX(page) OVER (PARTITION BY asset, block_number) AS last_page FROM token_transfers),
ledger AS (
  SELECT asset, page, CAST(block_number AS BIGINT) AS block_number, CAST(time_stamp AS BIGINT) AS time_stamp,
         DATE '1970-01-01' + CAST(floor(CAST(time_stamp AS BIGINT) / 86400) AS INTEGER) AS date,
         tx_hash, lower(from_addr) AS address_from, lower(to_addr) AS address_to,
         CASE WHEN regexp_full_match(value, '[0-9]{1,38}') THEN CAST(value AS DECIMAL(38,0)) END AS amount
  FROM raw WHERE page = last_page),
legs AS (
  SELECT asset, date, address_to AS address, COALESCE(amount, 0) AS inflow, CAST(0 AS DECIMAL(38,0)) AS outflow
  FROM ledger
  UNION ALL
  SELECT asset, date, address_from, CAST(0 AS DECIMAL(38,0)), COALESCE(amount, 0) FROM ledger)
"""

_HOLDERS = _LEDGER + """,
holders AS (
  SELECT asset, address, CAST(SUM(inflow) - SUM(outflow) AS DECIMAL(38,0)) AS balance
  FROM legs WHERE date <= DATE '2024-06-30' GROUP BY 1, 2
  HAVING SUM(inflow) - SUM(outflow) > 0)
"""

DAILY_NET_FLOW_SQL = _LEDGER + """
SELECT asset, date, address, CAST(SUM(inflow) AS DECIMAL(38,0)) AS inflow, CAST(SUM(outflow) AS DECIMAL(38,0)) AS outflow,
       CAST(SUM(inflow) - SUM(outflow) AS DECIMAL(38,0)) AS net
FROM legs GROUP BY 1, 2, 3
"""

HOLDERS_AS_OF_2024_06_30_SQL = _HOLDERS + "SELECT * FROM holders"

# A holder's units of a month: what the balance still covers once all later receipts are taken from it.
BALANCE_AGE_SQL = _HOLDERS + """,
receipts AS (SELECT asset, address_to AS address, CAST(date_trunc('month', date) AS DATE) AS received_month,
                    SUM(COALESCE(amount, 0)) AS received
             FROM ledger WHERE date <= DATE '2024-06-30' AND address_from <> address_to GROUP BY ALL),
later AS (SELECT *, COALESCE(SUM(received) OVER (PARTITION BY asset, address ORDER BY received_month DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later FROM receipts),
units AS (SELECT asset, received_month, least(received, balance - later) AS units FROM later JOIN holders USING (asset, address))
SELECT asset, received_month, SUM(CAST(units AS DOUBLE)) AS amount, COUNT(*) AS holders,
       SUM(CAST(units AS DOUBLE)) / ANY_VALUE(total) AS share
FROM units JOIN (SELECT asset, SUM(CAST(balance AS DOUBLE)) AS total FROM holders GROUP BY asset) USING (asset)
WHERE units > 0 GROUP BY asset, received_month
"""

TOP_20_HOLDERS_SQL = _HOLDERS + """
SELECT asset, CAST(rank AS INTEGER) AS rank, address, balance FROM (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY balance DESC, address) AS rank FROM holders)
WHERE rank <= 20
"""

GINI_BY_ASSET_SQL = _HOLDERS + """
SELECT asset, COUNT(*) AS holders,
       2 * SUM(i * x) / (COUNT(*) * SUM(x)) - (COUNT(*) + 1.0) / COUNT(*) AS gini
FROM (SELECT asset, CAST(balance AS DOUBLE) AS x,
             row_number() OVER (PARTITION BY asset ORDER BY balance) AS i FROM holders)
GROUP BY 1
"""

WEALTH_RATIO_90_10_SQL = _HOLDERS + """
SELECT asset, holders, rich, poor, CASE WHEN poor <> 0 THEN round_even(rich / poor, 2) END AS ratio FROM (
  SELECT asset, COUNT(*) AS holders,
         SUM(CASE WHEN i >= floor(n * 90 / 100.0) THEN x END) AS rich,
         SUM(CASE WHEN i <= floor(n * 10 / 100.0) THEN x END) AS poor
  FROM (SELECT asset, CAST(balance AS DOUBLE) AS x,
               row_number() OVER (PARTITION BY asset ORDER BY balance) - 1 AS i,
               COUNT(*) OVER (PARTITION BY asset) AS n FROM holders)
  GROUP BY 1)
"""

LABEL_ADDRESSES_SQL = _LEDGER + """
SELECT a.address, CASE WHEN c.code IS NOT NULL AND c.code <> '0x' THEN 'contract' ELSE 'address' END AS label
FROM (SELECT address_from AS address FROM ledger UNION SELECT address_to FROM ledger) a
LEFT JOIN contract_code c ON lower(c.address) = a.address
"""

EXCLUDE_ZERO_ADDRESS_SQL = _LEDGER + """
SELECT asset, block_number, tx_hash, date, address_from, address_to, amount FROM ledger
WHERE address_from <> '0x0000000000000000000000000000000000000000'
  AND address_to <> '0x0000000000000000000000000000000000000000'
"""

# Price, holders, market values, value per holder and the 90/10 wealth ratio per asset with holders.
WEALTH_SUMMARY_SQL = "WITH w AS (" + WEALTH_RATIO_90_10_SQL + """)
SELECT w.asset, q.current_price AS price, w.holders, q.current_price * q.total_supply AS market_value_total,
       q.current_price * q.circulating_supply AS market_value_circulating,
       q.current_price * q.circulating_supply / w.holders AS value_per_holder, w.ratio
FROM w LEFT JOIN asset_quotes q ON q.coin_id = w.asset
"""

# The 20 largest holders per asset valued in USD, with shares of market value and their running total.
VALUE_HOLDINGS_20_SQL = "WITH t AS (" + TOP_20_HOLDERS_SQL + """),
u AS (SELECT t.asset, t.rank, t.address, q.current_price AS price, q.total_supply, q.circulating_supply,
             round_even(CAST(t.balance AS DOUBLE) / power(10.0, COALESCE(q.decimals, 18)) * q.current_price, 2) AS usd
      FROM t LEFT JOIN asset_quotes q ON q.coin_id = t.asset),
v AS (SELECT asset, rank, address, usd,
             CASE WHEN price <> 0 AND total_supply <> 0 THEN round_even(usd / (price * total_supply) * 100, 2) END
               AS pct_total,
             CASE WHEN price <> 0 AND circulating_supply <> 0
                  THEN round_even(usd / (price * circulating_supply) * 100, 2) END AS pct_circulating
      FROM u)
SELECT *, SUM(pct_total) OVER (PARTITION BY asset ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          AS cum_pct_total
FROM v
"""

# Holders per left-closed token-unit bin with edges 0, 1, 10, ..., 10^6, infinity; empty bins included.
HOLDER_PYRAMID_TOKEN_SQL = _HOLDERS + """,
u AS (SELECT h.asset, CAST(h.balance AS DOUBLE) / power(10.0, COALESCE(q.decimals, 18)) AS units
      FROM holders h LEFT JOIN asset_quotes q ON q.coin_id = h.asset),
e AS (SELECT * FROM (VALUES (0, 0.0, 1.0), (1, 1.0, 10.0), (2, 10.0, 100.0), (3, 100.0, 1000.0),
                            (4, 1000.0, 10000.0), (5, 10000.0, 100000.0), (6, 100000.0, 1000000.0),
                            (7, 1000000.0, 'inf'::DOUBLE)) AS e(bin, lower, upper)),
tot AS (SELECT asset, COUNT(*) AS all_h, SUM(units) AS all_amt FROM u GROUP BY 1),
per AS (SELECT u.asset, e.bin, COUNT(*) AS h, SUM(u.units) AS amt
        FROM u JOIN e ON u.units >= e.lower AND u.units < e.upper GROUP BY 1, 2)
SELECT tot.asset, e.bin, e.lower, COALESCE(per.h, 0) AS holders, COALESCE(per.amt, 0.0) AS amount,
       COALESCE(per.h, 0) / tot.all_h * 100 AS pct_holders,
       CASE WHEN tot.all_amt <> 0 THEN COALESCE(per.amt, 0.0) / tot.all_amt * 100 END AS pct_amount
FROM tot CROSS JOIN e LEFT JOIN per ON per.asset = tot.asset AND per.bin = e.bin
"""

# Price and supplies of every asset in the ledger, null where the quotes lack it.
READ_MARKET_QUOTES_SQL = """
SELECT w.coin_id, q.current_price, q.circulating_supply, q.total_supply
FROM (SELECT DISTINCT asset AS coin_id FROM token_transfers) w LEFT JOIN asset_quotes q ON q.coin_id = w.coin_id
"""

# The top protocols' names resolved to quote ids by case-insensitive name (greatest id), else the name itself.
RESOLVE_TOP_PROTOCOL_IDS_SQL = "WITH tp AS (" + TOP_PROTOCOLS_50_SQL + """),
d AS (SELECT lower(name) AS lname, MAX(coin_id) AS coin_id FROM asset_quotes GROUP BY 1)
SELECT n.name, COALESCE(d.coin_id, n.name) AS coin_id
FROM (SELECT DISTINCT name FROM tp) n LEFT JOIN d ON d.lname = lower(n.name)
"""

# The typed ledger: each block's rows from the greatest page holding it.
_LAST_PAGE_ROWS = """
WITH raw AS (
  SELECT *, MAX(page) OVER (PARTITION BY asset, block_number) AS last_page FROM token_transfers)
"""

READ_TRANSFER_PAGES_SQL = _LAST_PAGE_ROWS + """
SELECT asset, CAST(page AS INTEGER) AS page, TRY_CAST(block_number AS BIGINT) AS block_number,
       TRY_CAST(time_stamp AS BIGINT) AS time_stamp,
       DATE '1970-01-01' + CAST(floor(TRY_CAST(time_stamp AS BIGINT) / 86400) AS INTEGER) AS date,
       TRY_CAST(transaction_index AS BIGINT) AS transaction_index, tx_hash,
       lower(from_addr) AS address_from, lower(to_addr) AS address_to,
       CASE WHEN regexp_full_match(value, '[0-9]{1,38}') THEN CAST(value AS DECIMAL(38,0)) END AS amount,
       TRY_CAST(gas AS BIGINT) AS gas, TRY_CAST(gas_price AS BIGINT) AS gas_price,
       TRY_CAST(gas_used AS BIGINT) AS gas_used, TRY_CAST(cumulative_gas_used AS BIGINT) AS cumulative_gas_used
FROM raw WHERE page = last_page
"""

# Kept ledger rows whose raw value is not an exact integer amount, with that value.
TRANSFER_AMOUNT_REJECTS_SQL = _LAST_PAGE_ROWS + """
SELECT asset, page, TRY_CAST(block_number AS BIGINT) AS block_number, tx_hash, lower(from_addr) AS address_from,
       lower(to_addr) AS address_to, value AS raw_value
FROM raw WHERE page = last_page AND (value IS NULL OR NOT regexp_full_match(value, '[0-9]{1,38}'))
"""

# Gini of positive balances per asset for each day of 2024-01-01..2024-12-30; a balance holds from the day
# of its change until the next change.
DAILY_GINI_2024_SQL = _LEDGER + """,
flows AS (SELECT asset, address, date, SUM(inflow) - SUM(outflow) AS net FROM legs WHERE date IS NOT NULL
          GROUP BY 1, 2, 3),
spans AS (SELECT asset, address, date AS d0, lead(date) OVER (PARTITION BY asset, address ORDER BY date) AS d1,
                 SUM(net) OVER (PARTITION BY asset, address ORDER BY date ROWS UNBOUNDED PRECEDING) AS balance
          FROM flows),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
held AS (SELECT s.asset, days.day, CAST(s.balance AS DOUBLE) AS x FROM spans s
         JOIN days ON days.day >= s.d0 AND (s.d1 IS NULL OR days.day < s.d1) WHERE s.balance > 0),
g AS (SELECT asset, day, COUNT(*) AS holders,
             2 * SUM(i * x) / (COUNT(*) * SUM(x)) - (COUNT(*) + 1.0) / COUNT(*) AS gini
      FROM (SELECT *, row_number() OVER (PARTITION BY asset, day ORDER BY x) AS i FROM held) GROUP BY 1, 2)
SELECT a.asset, days.day, COALESCE(g.holders, 0) AS holders, g.gini
FROM (SELECT DISTINCT asset FROM token_transfers) a CROSS JOIN days
LEFT JOIN g ON g.asset = a.asset AND g.day = days.day
"""

# Contracts (known bytecode other than 0x) among each asset's top 20 holders on 2024-06-30.
_DETECTED_CONTRACTS = _HOLDERS + """,
tops AS (SELECT asset, address FROM (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY balance DESC, address) AS rk FROM holders) WHERE rk <= 20),
detected AS (SELECT DISTINCT t.asset, t.address FROM tops t JOIN contract_code c ON lower(c.address) = t.address
             WHERE c.code IS NOT NULL AND c.code <> '0x')
"""

# Holders on 2024-06-30 without the detected contracts (no traceback or excluded addresses).
CLEAN_LEDGER_SQL = _DETECTED_CONTRACTS + """
SELECT asset, address, balance FROM holders h
WHERE NOT EXISTS (SELECT 1 FROM detected d WHERE d.asset = h.asset AND d.address = h.address)
"""

CLEAN_LEDGER_REMOVED_SQL = _DETECTED_CONTRACTS + "SELECT asset, address, 'detected' AS reason FROM detected"

# Each transfer takes the latest price at or before it.
DAILY_TRANSFER_VALUE_SQL = _LEDGER + """,
pts AS (SELECT coin_id, epoch_ms(ts) AS at, price FROM (""" + READ_PRICE_HISTORY_SQL + """) WHERE price IS NOT NULL AND NOT isnan(price)),
timed AS (SELECT *, time_stamp * 1000 AS at FROM ledger),
valued AS (
  SELECT t.asset, t.date, t.amount, p.price, CAST(t.amount AS DOUBLE) / pow(10, COALESCE(q.decimals, 18)) * p.price AS usd
  FROM timed t ASOF LEFT JOIN pts p ON p.coin_id = t.asset AND t.at >= p.at
  LEFT JOIN asset_quotes q ON q.coin_id = t.asset)
SELECT asset, date, COUNT(amount) AS transfers, COUNT(usd) AS priced, SUM(usd) AS usd FROM valued GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "balance_age": BALANCE_AGE_SQL,
    "daily_transfer_value": DAILY_TRANSFER_VALUE_SQL,
    "clean_ledger": CLEAN_LEDGER_SQL,
    "clean_ledger_removed": CLEAN_LEDGER_REMOVED_SQL,
    "daily_gini": DAILY_GINI_2024_SQL,
    "read_transfer_pages": READ_TRANSFER_PAGES_SQL,
    "transfer_amount_rejects": TRANSFER_AMOUNT_REJECTS_SQL,
    "read_market_quotes": READ_MARKET_QUOTES_SQL,
    "resolve_asset_ids": RESOLVE_TOP_PROTOCOL_IDS_SQL,
    "wealth_summary": WEALTH_SUMMARY_SQL,
    "value_holdings": VALUE_HOLDINGS_20_SQL,
    "holder_pyramid": HOLDER_PYRAMID_TOKEN_SQL,
    "daily_net_flow": DAILY_NET_FLOW_SQL,
    "holders_as_of": HOLDERS_AS_OF_2024_06_30_SQL,
    "top_holders": TOP_20_HOLDERS_SQL,
    "gini_by_asset": GINI_BY_ASSET_SQL,
    "wealth_ratio": WEALTH_RATIO_90_10_SQL,
    "label_addresses": LABEL_ADDRESSES_SQL,
    "exclude_transfers": EXCLUDE_ZERO_ADDRESS_SQL,
}
