"""Readers for downloaded payloads landed as files, and generic file scans.

The protocol list and the per-protocol documents arrive as JSON files written
by a downloader (one array file for the list, one document file per protocol
named ``<slug>.json``). These readers turn them into the same shapes as the
``protocol_headers`` and ``tvl_documents`` tables, with declared schemas, so
type inference never turns token names into struct fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.session import configure

# Protocol list as downloaded: API field names. Per-chain TVL objects are kept
# as their JSON text (a string field over an object keeps the raw text).
HEADER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("assetToken", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("mcap", T.DoubleType()),
    T.StructField("chainTvls", T.StringType()),
    T.StructField("currentChainTvls", T.StringType()),
    T.StructField("description", T.StringType()),
])

_POINTS = T.ArrayType(T.StructType([
    T.StructField("date", T.DoubleType()),
    T.StructField("tokens", T.MapType(T.StringType(), T.DoubleType())),
]))

# One protocol document as downloaded. Epochs are read as double: a long field
# would silently null fractional seconds.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("chainTvls", T.MapType(T.StringType(), T.StructType([
        T.StructField("tokensInUsd", _POINTS),
        T.StructField("tokens", _POINTS),
    ]))),
])

FORMATS = ("parquet", "csv", "tsv", "json")


def read_files(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
               header: bool = True) -> DataFrame:
    """Scan Parquet, CSV, TSV (tab-separated CSV) or JSON-lines files.

    Text formats take an explicit ``schema`` where one is given; otherwise CSV
    and TSV columns stay strings rather than being inferred in an extra pass.
    """
    configure(spark)
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {', '.join(FORMATS)}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    reader = reader.option("header", str(header).lower())
    if fmt == "tsv":
        reader = reader.option("sep", "\t")
    return reader.csv(path)


def scan_table(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """A whole Parquet table, or any ``limit`` of its rows for a quick look."""
    df = read_files(spark, path, "parquet")
    return df.limit(int(limit)) if limit is not None else df


def read_protocol_headers(spark: SparkSession, path: str) -> DataFrame:
    """The downloaded protocol list (a JSON array) in the shape of the ``protocol_headers`` table."""
    configure(spark)
    raw = spark.read.schema(HEADER_SCHEMA).option("multiLine", "true").json(path)
    return raw.select("id", "name", "slug", "category", "symbol", F.col("assetToken").alias("asset_token"),
                      "address", "mcap", F.col("chainTvls").alias("chain_tvls"),
                      F.col("currentChainTvls").alias("current_chain_tvls"), "description")


def read_protocol_documents(spark: SparkSession, path: str, slugs: list[str] | None = None) -> DataFrame:
    """Landed protocol documents in the shape of the ``tvl_documents`` table.

    One multi-line JSON document per file; ``slug`` is the file name without
    ``.json`` and ``fetched_at`` the file's modification time. ``slugs``
    restricts the scan to those protocols' files.
    """
    configure(spark)
    raw = spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", "true").json(path)
    slug = F.regexp_replace(F.col("_metadata.file_name"), r"\.json$", "")
    docs = raw.select(slug.alias("slug"), F.col("_metadata.file_modification_time").alias("fetched_at"), "id",
                      F.transform_values("chainTvls", lambda _, v: F.struct(
                          v["tokensInUsd"].alias("tokens_in_usd"), v["tokens"].alias("tokens"))).alias("chain_tvls"))
    docs = docs.filter(F.col("id").isNotNull() & F.col("chain_tvls").isNotNull())
    return docs.filter(F.col("slug").isin(*slugs)) if slugs is not None else docs


def read_document_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every fetch of every protocol document from files under ``slug=<slug>/fetched_us=<epoch microseconds>``.

    The columns are those of the ``tvl_documents`` table, and ``unreadable``, the text of a file that is no such
    document (null otherwise). A file without an id or chains keeps its row.
    """
    configure(spark)
    schema = T.StructType([*DOCUMENT_SCHEMA.fields, T.StructField("unreadable", T.StringType()),
                           T.StructField("slug", T.StringType()), T.StructField("fetched_us", T.LongType())])
    raw = (spark.read.schema(schema).option("multiLine", "true").option("columnNameOfCorruptRecord", "unreadable").json(path))
    whole = F.col("unreadable").isNull()  # of a broken file, the part before the break would be read
    chains = F.transform_values("chainTvls", lambda _, v: F.struct(v["tokensInUsd"].alias("tokens_in_usd"), v["tokens"].alias("tokens")))
    return raw.select("slug", F.timestamp_micros("fetched_us").alias("fetched_at"), F.when(whole, F.col("id")).alias("id"),
                      F.when(whole, chains).alias("chain_tvls"), "unreadable")


def read_network_documents(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Stored graph documents (day, nodes, links) with ``start <= day <= end``, one a day."""
    configure(spark)
    schema = ("nodes array<struct<node:string,size:double>>, links array<struct<source:string,target:string,size:double>>, day date")
    day = F.col("day")
    return spark.read.schema(schema).json(path).filter((day >= F.lit(str(start)).cast("date")) & (day <= F.lit(str(end)).cast("date")))


def read_network_snapshots(spark: SparkSession, root: str, start, end) -> tuple[DataFrame, DataFrame]:
    """Stored daily graphs (nodes, links) with ``start <= day <= end``.

    The graph store is partitioned by ``day``, so the range prunes partitions
    and days that were never stored are simply absent.
    """
    configure(spark)
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    in_range = (F.col("day") >= lo) & (F.col("day") <= hi)
    base = root.rstrip("/")
    nodes = spark.read.parquet(f"{base}/nodes").filter(in_range & F.col("node").isNotNull())
    links = spark.read.parquet(f"{base}/links").filter(in_range & F.col("source").isNotNull())
    return nodes, links
