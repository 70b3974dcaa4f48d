"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries and adaptive execution
# (runtime broadcast conversion, partition coalescing and skew-join splitting).
# Rows reach Python in batches bounded by bytes, since 10,000 long texts at once take tens of megabytes several times over.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


# Folders that run_dir has made in this process.
_made: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "chainscope") -> SparkSession:
    """A session for command-line use and tests; clusters pass their own."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Within this block, list and read folders of many small files in few tasks.

    By default Spark lists each of up to 10,000 folders in a task of its own and counts a file as 4 MB more than it
    holds, so that starting tasks costs more than reading. What is read must also be computed within the block.
    """
    settings = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.conf.get("spark.sql.shuffle.partitions"),
                "spark.sql.files.openCostInBytes": str(256 << 10)}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without either gets a fresh private folder, so a
    cluster job never silently writes to one machine's disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="chainscope-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def input_store(spark: SparkSession, name: str, *inputs: object) -> str:
    """The folder under the shared folder where a job keeps results for the same inputs (data folder, parameters)."""
    key = hashlib.sha256("\n".join(str(i).rstrip("/") for i in inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{name}-{key}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate results that ``run_dir`` made in this process, and no other."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _made.remove(path)
