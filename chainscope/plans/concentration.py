"""Holder concentration report for the tokens of the largest protocols.

The top protocols by TVL name the assets (resolved to market-data ids); for
each asset that has a ledger the report carries its holder pyramid, its
valued top holders and its daily Gini series, one row per asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.operators import inequality as ineq
from chainscope.operators import ledger as led
from chainscope.operators.dimension import top_protocols
from chainscope.plans.common import materialize, protocols
from chainscope.plans.ledger import bytecode, ledger, quotes
from chainscope.sources import tables


def concentration_report(spark: SparkSession, data_dir: str, as_of="2024-06-30", n_protocols: int = 50,
                         top: int = 20, start="2024-01-01", end="2024-12-30", overrides=None) -> DataFrame:
    """One row per reported asset: holders and Gini as of a date, pyramid, top holders and daily Gini."""
    headers = tables.protocol_headers(spark, data_dir)
    names = top_protocols(headers, n_protocols).select("name", "rank")
    q = quotes(spark, data_dir)
    # A protocol's token: its symbol listed in the quotes (case-insensitive), else its name resolved to an id.
    symbols = (protocols(spark, data_dir).filter(F.col("symbol").isNotNull())
               .groupBy("name").agg(F.min(F.upper("symbol")).alias("_sym")))
    by_symbol = q.groupBy(F.upper("symbol").alias("_sym")).agg(F.max("coin_id").alias("_sid"))
    by_name = led.resolve_asset_ids(names, q, overrides)
    ids = (names.join(symbols, "name", "left").join(F.broadcast(by_symbol), "_sym", "left")
           .join(by_name, "name", "left")
           .select("name", "rank", F.coalesce("_sid", "coin_id").alias("coin_id")))
    raw = ledger(spark, data_dir)
    listed = tables.read_table(spark, data_dir, "token_transfers", ["asset"]).select(F.col("asset").alias("coin_id"))
    assets = ids.join(listed.distinct(), "coin_id") \
        .select(F.col("coin_id").alias("asset"), F.col("name").alias("protocol_name"), F.col("rank").alias("protocol_rank"))
    scoped = materialize(raw.join(F.broadcast(assets.select("asset")), "asset", "left_semi"))
    balances, removed = led.clean_ledger(scoped, bytecode(spark, data_dir), as_of, top)
    balances = materialize(balances)
    pyramid = ineq.holder_pyramid(balances, q).groupBy("asset").agg(F.sort_array(F.collect_list(
        F.struct("bin", "lower", "holders", "amount", "pct_holders", "pct_amount"))).alias("pyramid"))
    valued = ineq.value_holdings(led.top_holders(balances, top), q).groupBy("asset").agg(F.sort_array(
        F.collect_list(F.struct("rank", "address", "usd", "pct_total", "pct_circulating", "cum_pct_total")))
        .alias("top_holders"))
    flows = led.daily_net_flow(scoped).join(removed.select("asset", "address"), ["asset", "address"], "left_anti")
    series = ineq.daily_gini(flows, start, end).groupBy("asset").agg(
        F.sort_array(F.collect_list(F.struct("day", "holders", "gini"))).alias("daily_gini"))
    summary = ineq.gini_by_group(balances, ["asset"])
    return (assets.join(summary, "asset", "left").join(pyramid, "asset", "left")
            .join(valued, "asset", "left").join(series, "asset", "left"))
