"""Token transfer pages as returned by a block explorer, normalised into a typed ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope.functions.dates import epoch_day
from chainscope.session import shared_dir

# A raw amount is exact when it is only digits, at most 38 of them (DECIMAL(38,0)).
EXACT_AMOUNT = r"^[0-9]{1,38}$"

# Repeated blocks up to this number are broadcast (a few MB); more of them are joined by shuffle.
BROADCAST_BLOCKS = 50_000

# Field names of an entry as the explorer returns it, and the columns they fill.
PAGE_FIELDS = {"timeStamp": "time_stamp", "blockNumber": "block_number", "transactionIndex": "transaction_index",
               "hash": "tx_hash", "from": "from_addr", "to": "to_addr", "value": "value", "gas": "gas",
               "gasPrice": "gas_price", "gasUsed": "gas_used", "cumulativeGasUsed": "cumulative_gas_used"}

LEDGER_COLUMNS = ["asset", "page", "block_number", "time_stamp", "date", "transaction_index", "tx_hash",
                  "address_from", "address_to", "amount", "gas", "gas_price", "gas_used", "cumulative_gas_used"]


def repeated_blocks(raw: DataFrame) -> DataFrame:
    """Blocks that several pages hold, with the greatest of those pages: about one for each page border."""
    pages = raw.groupBy(F.col("asset").alias("_asset"), F.col("block_number").alias("_block")).agg(
        F.min("page").alias("_first"), F.max("page").alias("_last"))
    return pages.filter(F.col("_first") < F.col("_last")).drop("_first")


def _last_page_rows(raw: DataFrame) -> DataFrame:
    """Rows of each (asset, block) from the greatest page holding that block.

    Consecutive pages repeat the previous page's last block; identical rows on
    one page are real repeats and all stay. The few repeated blocks are found
    first from three columns, so the transfers themselves are only filtered and
    later date filters reach their scan.
    """
    shared_dir(raw.sparkSession)
    repeated = repeated_blocks(raw).checkpoint()
    if repeated.count() <= BROADCAST_BLOCKS:
        repeated = F.broadcast(repeated)
    same = F.col("asset").eqNullSafe(F.col("_asset")) & F.col("block_number").eqNullSafe(F.col("_block"))
    return (raw.filter(F.col("page").isNotNull()).join(repeated, same, "left")
            .filter(F.col("_last").isNull() | (F.col("page") == F.col("_last"))).drop("_asset", "_block", "_last"))


def amount(value: Column) -> Column:
    return F.when(value.rlike(EXACT_AMOUNT), value.cast("decimal(38,0)"))


def read_transfer_pages(raw: DataFrame) -> DataFrame:
    """Typed ledger: one row per kept entry, repeated page overlaps removed."""
    return typed(_last_page_rows(raw))


def typed(raw: DataFrame) -> DataFrame:
    return raw.select(
        "asset", F.col("page").cast("int"),
        F.col("block_number").try_cast("bigint").alias("block_number"),
        F.col("time_stamp").try_cast("bigint").alias("time_stamp"),
        epoch_day(F.col("time_stamp").try_cast("bigint")).alias("date"),
        F.col("transaction_index").try_cast("bigint").alias("transaction_index"),
        "tx_hash",
        F.lower("from_addr").alias("address_from"), F.lower("to_addr").alias("address_to"),
        amount(F.col("value")).alias("amount"),
        F.col("gas").try_cast("bigint").alias("gas"),
        F.col("gas_price").try_cast("bigint").alias("gas_price"),
        F.col("gas_used").try_cast("bigint").alias("gas_used"),
        F.col("cumulative_gas_used").try_cast("bigint").alias("cumulative_gas_used"),
    )


def current_rows(entries: DataFrame) -> DataFrame:
    """The ledger that typed entries of many pages make: repeated blocks count only from their greatest page."""
    return _last_page_rows(entries).select(*LEDGER_COLUMNS)


def page_entries(documents: DataFrame) -> DataFrame:
    """Typed entries of pages as downloaded: (asset, page, ``result``), the last a list of entries."""
    entry = documents.select("asset", "page", F.explode("result").alias("_e"))
    return typed(entry.select("asset", "page", *[F.col(f"_e.{field}").alias(name) for field, name in PAGE_FIELDS.items()]))


def amount_rejects(raw: DataFrame) -> DataFrame:
    """Kept ledger rows whose amount is not an exact integer, with their raw value."""
    return (_last_page_rows(raw).filter(~F.col("value").rlike(EXACT_AMOUNT) | F.col("value").isNull())
            .select("asset", "page", F.col("block_number").try_cast("bigint").alias("block_number"), "tx_hash",
                    F.lower("from_addr").alias("address_from"), F.lower("to_addr").alias("address_to"),
                    F.col("value").alias("raw_value")))
