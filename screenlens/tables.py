"""Access to the stored tables of an installation.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``image_files`` (the image tree as a binary-file listing stores it),
``store_objects`` (listing of the object-store mirror), ``record_shards``
(members of the ingest archives), ``model_replies`` (ranked classes from the
scoring model), ``verdicts`` (the append-only result table), ``uploads`` (web
form uploads), ``label_records`` (labels exported from extracted records) and
``captures`` (the imagers' log of the photographs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenlens.sources.files import deal_files


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, length, content)`` of the stored image tree, spread over tasks however the table is laid out."""
    return deal_files(read_table(spark, tables_dir, "image_files").select("path", "length", "content"))
