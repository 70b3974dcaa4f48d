"""Readers for the landed Parquet tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers select
only the columns the jobs use, so column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainscope.session import configure

HOLDINGS_COLUMNS = ["id", "chain_name", "date", "token_name", "quantity", "value_usd"]
PROTOCOL_COLUMNS = [
    "id", "name", "slug", "category", "symbol", "asset_token", "address", "mcap",
    "chain_tvls", "current_chain_tvls", "description",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table of a data folder, optionally projected to ``columns``."""
    configure(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings", HOLDINGS_COLUMNS)


def protocol_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "protocol_headers", PROTOCOL_COLUMNS)


def category_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_types", ["category", "type", "label"])


def issuer_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issuer_overrides", ["token_name", "protocol_name"])
