"""Image-level jobs over the stored image table, each ``(spark, tables_dir) -> DataFrame``.

The stored ``image_files`` table holds encoded bytes; these jobs decode them in
the JVM, transform pixels in Arrow batches and aggregate with built-in
functions. Only ``path``, ``length`` and ``content`` are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.functions.labels import CLASS_NAMES, folder_label
from screenlens.functions.paths import folder, is_hidden
from screenlens.operators import images as I
from screenlens.operators.captures import imager_drift_by_week as _imager_drift_by_week
from screenlens.session import register_codecs
from screenlens.tables import read_image_files, read_table


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded images; the pixel operators leave out what did not decode, so no filter decodes it once more."""
    return I.decode_images(read_image_files(spark, tables_dir)).drop("content")


def _with_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded images with their width and height as plain columns (canvases never grow)."""
    return _decoded(spark, tables_dir).select(
        "path", "image", F.col("image.width").alias("width"), F.col("image.height").alias("height")
    )


def normalize_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-channel true-colour images with a position-weighted pixel checksum."""
    out = I.normalize_channels(_with_dims(spark, tables_dir), with_checksum=True, keep_image=False)
    return out.select("path", "width", "height", "checksum")


def mirror_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-right mirrored images with their pixel checksum."""
    out = I.mirror_images(_with_dims(spark, tables_dir), with_checksum=True, keep_image=False)
    return out.select("path", "width", "height", "checksum")


def rotate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each image rotated by 0, 90, 180 and 270 degrees, with pixel checksums."""
    out = I.rotate_images(_with_dims(spark, tables_dir), with_checksum=True, keep_image=False)
    return out.select("path", "degrees", "width", "height", "checksum")


def augment_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight variants of each image, with pixel checksums."""
    out = I.augment_images(_with_dims(spark, tables_dir), with_checksum=True, keep_image=False)
    return out.select("path", "variant", "width", "height", "checksum")


def encode_images(spark: SparkSession, tables_dir: str, fmt: str = "jpeg", quality: int = 75) -> DataFrame:
    """Normalised images encoded to JPEG (or PNG), decoded again and measured."""
    norm = I.normalize_channels(_decoded(spark, tables_dir).select("path", "image"))
    enc = I.encode_images(norm, fmt=fmt, quality=quality).select("path", "encoded")
    again = I.decode_images(enc, content_col="encoded").select("path", "image")
    dims = again.select("path", "image", F.col("image.width").alias("width"), F.col("image.height").alias("height"))
    means = I.image_channel_means(dims)
    return means.select("path", "width", "height", "mean_b", "mean_g", "mean_r")


def image_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images per class folder and stored shape (-1 for undecodable or empty files)."""
    d = I.image_shapes(_decoded(spark, tables_dir))
    return (
        d.select(folder("path").alias("folder"), "width", "height", "n_channels", "length")
        .groupBy("folder", "width", "height", "n_channels")
        .agg(F.count(F.lit(1)).alias("n_images"), F.avg("length").alias("mean_length"))
    )


def approx_brightness_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per label: exact image count and approximate quartiles of the mean pixel value."""
    files = read_image_files(spark, tables_dir)
    labelled = files.select("path", "content", folder_label("path").alias("label")).where(F.col("label").isNotNull())
    dec = I.decode_images(labelled).select("label", "image")
    bright = I.image_channel_means(dec).select("label", "brightness")
    q = F.percentile_approx("brightness", [0.25, 0.5, 0.75], accuracy)
    return (
        bright.groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_images"), q.alias("q"))
        .select("label", "n_images", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def invalid_images_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that classification or training cannot use, with the first reason that applies.

    The decoder runs only for rows that are neither empty nor hidden: CASE
    branches are evaluated in order.
    """
    files = read_image_files(spark, tables_dir)
    register_codecs(spark)
    img = I.decode_image_column(F.col("content"), F.col("path"))
    reason = (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(is_hidden("path"), F.lit("hidden"))
        .when(img.getField("height") <= 0, F.lit("undecodable"))
        .when(~folder("path").isin(list(CLASS_NAMES)) | folder("path").isNull(), F.lit("unknown_folder"))
        .when(~F.col("path").endswith(".jpeg"), F.lit("extension"))
    )
    # A filter on the reason would move to where the table is read, and decode each image once more.
    return files.select("path", "length", F.explode(F.array_compact(F.array(reason))).alias("reason"))


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table of what the inputs hold that no job can use: ``(source, problem, n_rows)``.

    Image files by first quarantine reason, record shards with broken tails
    and unlabelled records, uploads by blocking status, and label records
    whose id is not an integer or whose label is no known class. Each part is
    its own distributed report; the union is a few dozen rows.
    """
    from screenlens.functions.labels import exported_id
    from screenlens.operators.uploads import upload_quality_report
    from screenlens.sources.tfrecord import shard_integrity

    images = (
        invalid_images_report(spark, tables_dir)
        .groupBy(F.col("reason").alias("problem"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("image_files").alias("source"), "problem", "n_rows")
    )
    shards = shard_integrity(read_table(spark, tables_dir, "record_shards")).distinct()
    shard_rows = shards.agg(
        F.count_if("broken").alias("broken_tail"), F.coalesce(F.sum("n_unlabelled"), F.lit(0)).alias("unlabelled")
    ).select(
        F.lit("record_shards").alias("source"),
        F.explode(F.array(
            F.struct(F.lit("broken_tail").alias("problem"), F.col("broken_tail").cast("bigint").alias("n_rows")),
            F.struct(F.lit("unlabelled_record").alias("problem"), F.col("unlabelled").cast("bigint").alias("n_rows")),
        )).alias("p"),
    ).select("source", "p.problem", "p.n_rows")
    uploads = (
        upload_quality_report(read_table(spark, tables_dir, "uploads"))
        .where(F.col("status") != "ok")
        .select(F.lit("uploads").alias("source"), F.col("status").alias("problem"), "n_rows")
    )
    labels = read_table(spark, tables_dir, "label_records")
    label_rows = labels.agg(
        F.count_if(exported_id("image_id").isNull()).alias("bad_id"),
        F.count_if(~F.coalesce(F.col("label_text").isin(list(CLASS_NAMES)), F.lit(False))).alias("unknown_label"),
    ).select(
        F.lit("label_records").alias("source"),
        F.explode(F.array(
            F.struct(F.lit("bad_id").alias("problem"), F.col("bad_id").alias("n_rows")),
            F.struct(F.lit("unknown_label").alias("problem"), F.col("unknown_label").alias("n_rows")),
        )).alias("p"),
    ).select("source", "p.problem", "p.n_rows")
    return images.unionByName(shard_rows).unionByName(uploads).unionByName(label_rows)


def imager_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean brightness per imager and week, to notice a failing lamp."""
    return _imager_drift_by_week(read_table(spark, tables_dir, "captures"), _decoded(spark, tables_dir))
