"""Operators over web uploads ``(filename, contents, last_modified)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.functions.uploads import (
    data_uri_mime,
    decode_payload,
    has_data_header,
)
from screenlens.operators.images import decode_image_column
from screenlens.session import register_codecs


def decode_uploads(df: DataFrame) -> DataFrame:
    """Each upload with its declared mime type and the decoded payload bytes (NULL when malformed)."""
    return df.select(
        "filename",
        data_uri_mime("contents").alias("mime"),
        decode_payload("contents").alias("bytes"),
        "last_modified",
        "contents",
    )


def describe_uploads(df: DataFrame) -> DataFrame:
    """``(filename, mime, n_bytes, bytes_md5)`` of every upload, repeats kept."""
    d = decode_uploads(df)
    return d.select(
        "filename",
        "mime",
        F.length("bytes").alias("n_bytes"),
        F.md5("bytes").alias("bytes_md5"),
    )


def upload_quality_report(df: DataFrame) -> DataFrame:
    """Uploads per first blocking problem: NULL contents, bad base64, not an image, no header, else ok."""
    register_codecs(df.sparkSession)
    d = decode_uploads(df)
    image = decode_image_column(F.col("bytes"), F.col("filename"))
    status = (
        F.when(F.col("contents").isNull(), F.lit("null_contents"))
        .when(F.col("bytes").isNull(), F.lit("bad_base64"))
        .when(image.getField("height") <= 0, F.lit("not_image"))
        .when(~has_data_header("contents"), F.lit("no_header"))
        .otherwise(F.lit("ok"))
    )
    return d.select(status.alias("status")).groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))


def repeat_uploads(df: DataFrame) -> DataFrame:
    """Pictures uploaded two or more times, from the decoded bytes.

    Two-level aggregation: first per (content digest, filename), then per
    digest. Both levels combine map-side, so a picture uploaded very often
    under many names never gathers its names in one task.
    """
    d = decode_uploads(df).where(F.col("bytes").isNotNull()).select(
        F.sha2("bytes", 256).alias("key"), F.md5("bytes").alias("bytes_md5"), "filename", "last_modified"
    )
    # Both digests are keys (each is a function of the bytes), so both levels
    # stay hash aggregations with no per-group string buffer.
    per_name = d.groupBy("key", "bytes_md5", "filename").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("last_modified").alias("first_ms"),
        F.max("last_modified").alias("last_ms"),
    )
    per_picture = per_name.groupBy("key", "bytes_md5").agg(
        F.sum("n").cast("bigint").alias("n_uploads"),
        F.count(F.lit(1)).alias("n_names"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )
    return per_picture.where(F.col("n_uploads") >= 2).select("bytes_md5", "n_uploads", "n_names", "first_ms", "last_ms")


def top_upload_names(df: DataFrame, support: float = 0.01) -> DataFrame:
    """File names making up at least ``support`` of all uploads, with their counts.

    Counts combine map-side per name; the threshold is a scalar subquery
    counting the input rows (answered from Parquet footers where possible).
    """
    per_name = df.groupBy("filename").agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return per_name.where(F.col("n") >= F.lit(support) * total).select(
        "filename", F.col("n").cast("double").alias("count_estimate")
    )
