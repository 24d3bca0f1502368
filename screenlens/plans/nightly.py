"""Jobs that run again and again over growing inputs and add only what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.functions.labels import top_class
from screenlens.models.ranking import POOLED_LINEAR, rank_images
from screenlens.operators.captures import drop_history
from screenlens.operators.images import decode_image_column
from screenlens.operators.uploads import decode_uploads
from screenlens.operators.verdicts import conform_verdicts
from screenlens.plans.classification import RankingClassifier, classify_files
from screenlens.session import cut_lineage, register_codecs, work_dir
from screenlens.sources.files import CLASSIFY_GLOB, read_files, scan_binary_files, write_files
from screenlens.sources.results import append_batch, has_batches, new_batch_id, read_results
from screenlens.tables import read_table


def incremental_classification_job(
    spark: SparkSession, result_folder: str, quarantine_folder: str, classifier: RankingClassifier, glob: str = CLASSIFY_GLOB,
    alias: tuple[str, str] | None = None,
) -> DataFrame:
    """Score the image files that have no verdict yet and append theirs; returns the appended rows.

    The tree is only listed, and the stored ids are taken off the listing before
    any file is read. A stored NULL verdict counts as one. New files that do not
    decode are listed in ``quarantine_folder`` and tried again by the next run.
    """
    listed = scan_binary_files(spark, glob, alias).select("path", "length")
    if has_batches(spark, result_folder):
        listed = listed.join(read_results(spark, result_folder).select(F.col("id").alias("path")), "path", "left_anti")
    new = cut_lineage(listed.hint("rebalance"))
    contents = read_files(new, rebase_to=(alias[1], alias[0]) if alias else None)
    scored = cut_lineage(classify_files(contents, classifier))
    verdicts = conform_verdicts(scored.where("crystal is not null").select(F.col("path").alias("id"), "crystal"))
    batch = new_batch_id("new-images")
    broken = scored.where("crystal is null").select("path", "length")
    if not broken.isEmpty():
        append_batch(broken, quarantine_folder, batch)
    if not verdicts.isEmpty():
        append_batch(verdicts, result_folder, batch)
    return verdicts


def archive_uploads_job(
    uploads: DataFrame, output_root: str, quarantine_folder: str, model_path: str, loader: str = POOLED_LINEAR, batch_size: int = 64,
    folder: str = "uploads-jpg",
) -> DataFrame:
    """File each distinct uploaded picture once in the image tree, under the class that the model ranks first.

    Returns ``(content_md5, length, n_uploads, label_text, path)`` per picture;
    ``path`` lies under ``output_root``. Files are named by their content, so
    that another run leaves the same ones. Uploads without a picture are
    appended to ``quarantine_folder`` as ``(filename, last_modified, reason)``.
    """
    register_codecs(uploads.sparkSession)
    received = decode_uploads(uploads).select("filename", "last_modified", "contents", "bytes", F.sha2("bytes", 256).alias("digest"))
    # Copies are combined before the shuffle, so a picture's bytes move once per task at most.
    pictures = received.where("bytes is not null").groupBy("digest").agg(F.count(F.lit(1)).alias("n_uploads"), F.any_value("bytes").alias("content"))
    decoded = pictures.withColumn("image", decode_image_column(F.col("content"), F.col("digest")))
    ranked = cut_lineage(rank_images(decoded, model_path, batch_size, keep_invalid=True, loader=loader))

    md5 = F.md5("content")
    path = F.concat(F.lit(f"{folder}/"), top_class("classes"), F.lit("/"), md5, F.lit(".jpeg"))
    filed = ranked.where("classes is not null").withColumn("path", path)
    write_files(filed.select("path", "content"), rebase_to=("", output_root))

    unreadable = ranked.where("classes is null").select("digest", F.lit("not_image").alias("unreadable"))
    reason = F.when(F.col("contents").isNull(), "null_contents").when(F.col("digest").isNull(), "bad_base64").otherwise(F.col("unreadable"))
    unusable = received.join(unreadable, "digest", "left").select("filename", "last_modified", reason.alias("reason")).where("reason is not null")
    append_batch(unusable, quarantine_folder, new_batch_id("uploads"))
    return filed.select(md5.alias("content_md5"), F.length("content").cast("bigint").alias("length"), "n_uploads", top_class("classes").alias("label_text"), "path")


def drop_history_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the history of every drop as a table for later reports, and return it as read back."""
    output = output or work_dir(spark, "drop-history")
    drop_history(read_table(spark, tables_dir, "captures"), read_table(spark, tables_dir, "verdicts")).write.parquet(output)
    return spark.read.parquet(output)
