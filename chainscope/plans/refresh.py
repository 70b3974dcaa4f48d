"""The scheduled refresh: all stored tables brought up to date in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainscope.operators import holdings as hops
from chainscope.plans import ingest
from chainscope.plans.common import Folder, materialize
from chainscope.plans.resolution import store_token_map
from chainscope.session import run_dir
from chainscope.sources import sinks


def refresh_warehouse(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Reload protocols, append new document rows to holdings, then rebuild the token and activity maps.

    ``store`` holds the tables ``protocols`` (replaced as a whole), ``holdings``
    (appended to), ``token_map`` and ``activity`` (both rebuilt from the grown
    holdings). A second run on the same documents appends nothing. Returns the activity map.
    """
    root = (store or run_dir(spark, "warehouse")).rstrip("/")
    ingest.ingest_tvl_documents(spark, data_dir, root)
    grown = sinks.read_batches(spark, ingest.holdings_table(spark, data_dir, root))
    store_token_map(Folder(spark, data_dir, holdings=grown), f"{root}/token_map", refresh=True)
    sinks.overwrite(hops.activity_grid(materialize(hops.daily_entries(grown))), f"{root}/activity")
    return spark.read.parquet(f"{root}/activity")
