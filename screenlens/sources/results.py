"""The verdict result table: append-only ``(id string, crystal boolean)`` rows.

Two stores are supported.

* A **Parquet folder**. Each appended batch lands in its own partition
  directory ``batch=<id>``: rows are written through Spark's commit protocol
  into a hidden staging directory, which is then renamed into place, so
  readers see a batch whole or not at all, and a batch id that is already
  present is skipped (exactly once per batch id, also across retries and
  restarts). Appending the same rows under a new batch id doubles them: the
  table has no key.
* A **JDBC table** ``(id text, crystal boolean)``, appended in batches of
  10,000 rows over a bounded number of connections.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERDICT_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType(), True), T.StructField("crystal", T.BooleanType(), True)]
)
#: Rows per JDBC insert batch and the default number of concurrent connections.
JDBC_BATCH_SIZE = 10000
JDBC_CONNECTIONS = 16
#: Connection limit of the database; writers stay below it.
JDBC_CONNECTION_LIMIT = 100
#: Schemes of object stores that rename a folder by copying its files.
COPYING_STORES = {"s3", "s3a", "s3n", "gs", "wasb", "wasbs"}


def _fs(spark: SparkSession, path: str):
    """Hadoop filesystem and path objects (driver-side metadata calls only)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def has_batches(spark: SparkSession, folder: str) -> bool:
    """Whether any batch was committed to a folder."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/batch=*")
    return len(fs.globStatus(p) or []) > 0


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, so that it can be read even when no job writes a file there."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def new_batch_id(label: str) -> str:
    """A fresh batch id for one run of a job."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def batch_committed(spark: SparkSession, folder: str, batch_id: str | int) -> bool:
    fs, p = _fs(spark, f"{folder.rstrip('/')}/batch={batch_id}")
    return fs.exists(p)


def append_batch(df: DataFrame, folder: str, batch_id: str | int) -> bool:
    """Append ``df`` as batch ``batch_id``; returns False (and adds nothing) if it was already committed."""
    spark = df.sparkSession
    if batch_committed(spark, folder, batch_id):
        return False
    staged = staging_dir(folder, f"batch={batch_id}")
    df.write.mode("error").parquet(staged)
    return commit_staged(spark, staged, folder, batch_id)


def commit_staged(spark: SparkSession, staged_dir: str, folder: str, batch_id: str | int) -> bool:
    """Move an already written directory into ``folder`` as batch ``batch_id``.

    The rename fails when the batch exists, so of several writers with one
    batch id exactly one succeeds; the others get False. Object stores copy
    instead of renaming, so readers could see a part of a batch: their folders
    are refused.
    """
    fs, final = _fs(spark, f"{folder.rstrip('/')}/batch={batch_id}")
    scheme = fs.getUri().getScheme()
    if scheme in COPYING_STORES:
        raise ValueError(f"{folder}: {scheme} has no atomic rename; keep result folders on HDFS or a mounted disk")
    if fs.exists(final):
        return False
    fs.mkdirs(final.getParent())
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    no_overwrite = spark._sc._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(hadoop.Path(staged_dir)), fs.makeQualified(final), no_overwrite)
    except Py4JJavaError:
        if fs.exists(final):
            return False
        raise
    return True


def staging_dir(folder: str, label: str) -> str:
    """A new hidden directory inside ``folder`` for writing a batch before it is committed."""
    return f"{folder.rstrip('/')}/_staging/{label}-{os.urandom(6).hex()}"


def read_results(spark: SparkSession, folder: str, columns=("id", "crystal")) -> DataFrame:
    """All committed batches of a result folder (staging directories are hidden)."""
    df = spark.read.option("basePath", folder).parquet(folder)
    return df.select(*columns) if columns else df


def write_results_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = JDBC_BATCH_SIZE,
    connections: int = JDBC_CONNECTIONS,
) -> None:
    """Append verdict rows to a JDBC table in batches, over at most ``connections`` connections."""
    if connections >= JDBC_CONNECTION_LIMIT:
        raise ValueError(f"connections must stay below the database limit of {JDBC_CONNECTION_LIMIT}")
    rows = df.select(F.col("id").cast("string"), F.col("crystal").cast("boolean"))
    (
        rows.write.option("batchsize", int(batch_size))
        .option("numPartitions", int(connections))
        .jdbc(url, table, mode="append", properties=properties or {})
    )


def read_results_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read the JDBC result table; filters on ``crystal`` are pushed to the database."""
    return spark.read.jdbc(url, table, properties=properties or {}).select(
        F.col("id").cast("string").alias("id"), F.col("crystal").cast("boolean").alias("crystal")
    )
