"""Operators over label records exported from extracted archives ``(image_id, label_text)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.functions.common import strip_space
from screenlens.functions.labels import exported_id, exported_verdict


def export_labels(df: DataFrame) -> DataFrame:
    """``(id int, crystal boolean)`` rows: integer ids (NULL when not decimal) and positive-label verdicts."""
    return df.select(exported_id("image_id").alias("id"), exported_verdict("label_text").alias("crystal"))


def label_record_conflicts(df: DataFrame) -> DataFrame:
    """Trimmed ids that carry two or more distinct non-NULL labels, with all their rows counted.

    Rows are first combined per (id, label), so the per-id array holds each
    distinct label once however many rows repeat it.
    """
    per_label = (
        df.select(strip_space("image_id").alias("image_id"), "label_text")
        .groupBy("image_id", "label_text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = per_label.groupBy("image_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_list("label_text")).alias("labels"),
    )
    return per_id.where(F.size("labels") >= 2).select("image_id", "labels", "n_rows")


def quarantine_by_run(entries: DataFrame) -> DataFrame:
    """Quarantined files and records per job run and reason; rows that a retried task wrote again count once."""
    once = entries.groupBy("job", "run_id", "source", "record_index", "reason").agg(F.min("quarantined_at").alias("at"))
    return once.groupBy("job", "run_id", "reason").agg(
        F.count_if(F.col("record_index").isNull()).alias("n_files"), F.count("record_index").alias("n_records"), F.min("at").alias("first_at")
    )
