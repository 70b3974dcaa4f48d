"""Sinks: create, append, overwrite, publish staged batches and export files.

Tables are Parquet folders addressed by path. Appends of a job's batch are
staged in a hidden folder and published with one directory rename, so readers
never see half a batch and a re-run of the same batch id is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# CSV values keep their outer spaces, which the writer trims by default.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


def create_if_absent(df: DataFrame, path: str) -> bool:
    """Materialise once; returns False (and writes nothing) when the table already exists."""
    if exists(df.sparkSession, path):
        return False
    df.write.mode("errorifexists").parquet(path)
    return True


def append_or_create(df: DataFrame, path: str) -> None:
    """Create the table if absent, otherwise append (matched by column name)."""
    spark = df.sparkSession
    if exists(spark, path):
        current = spark.read.parquet(path).columns
        df = df.select(*current)
    df.write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace a table's contents (a full reload; never an append)."""
    df.write.mode("overwrite").parquet(path)


def truncate(spark: SparkSession, path: str) -> None:
    """Empty an existing table ahead of a full reload, keeping its schema (the folder stays a valid table)."""
    current = spark.read.parquet(path)
    spark.createDataFrame([], current.schema).write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def publish_batch(df: DataFrame, table: str, batch: str, column: str = "load_batch") -> bool:
    """Write ``df`` as partition ``column=batch`` of ``table`` atomically.

    The rows are written to ``table/_staging/<batch>`` and the folder is renamed
    into place. An already published batch is left alone (returns False), so a
    retried batch adds nothing.
    """
    spark = df.sparkSession
    final = f"{table.rstrip('/')}/{column}={batch}"
    if exists(spark, final):
        return False
    staging = f"{table.rstrip('/')}/_staging/{batch}"
    df.write.mode("overwrite").parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish batch {batch} into {table}")
    return True


def read_batches(spark: SparkSession, table: str, column: str = "load_batch") -> DataFrame:
    """All published batches of a table, without the batch column."""
    return spark.read.parquet(table).drop(column)


def export(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """CSV with a header, JSON lines or Parquet output."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError("format must be csv, json or parquet")


def export_chunked(df: DataFrame, path: str, max_rows: int = 100000, fmt: str = "csv") -> None:
    """Write files of at most ``max_rows`` rows each (each with its own header for CSV)."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", int(max_rows))
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError("format must be csv or parquet")


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key has no update, plus every update (a new table, not in place)."""
    return target.join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates.select(*target.columns))
