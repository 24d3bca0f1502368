"""Jobs that settle what the images show, and which of them to train and test with.

Each writes its tables below ``output`` (a new folder where none is given) and
returns the main one as read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.functions.labels import CLASS_NAMES, POSITIVE_CLASS, folder_label, top_class
from screenlens.functions.paths import folder
from screenlens.operators.captures import drop_onsets, onset_contradictions, scored_photographs
from screenlens.operators.consensus import weigh_answers
from screenlens.operators.images import decode_images
from screenlens.operators.splits import group_images, split_groups
from screenlens.operators.tree import content_key
from screenlens.operators.verdicts import settle_verdicts
from screenlens.session import cut_lineage, register_codecs, work_dir
from screenlens.tables import read_image_files, read_table


def drop_onset_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Date the growth of a crystal in each drop (``drops``) and list the photographs that contradict it (``review``)."""
    output = output or work_dir(spark, "drop-onsets")
    photographs = cut_lineage(scored_photographs(read_table(spark, tables_dir, "captures"), read_table(spark, tables_dir, "verdicts")))
    drop_onsets(photographs).write.parquet(f"{output}/drops")
    drops = spark.read.parquet(f"{output}/drops")
    onset_contradictions(photographs, drops).write.parquet(f"{output}/review")
    return drops


def split_by_drop_job(spark: SparkSession, tables_dir: str, output: str | None = None, test_share: float = 0.2) -> DataFrame:
    """Divide the labelled images that decode into train and test, keeping drops and copies of a picture on one side."""
    output = output or work_dir(spark, "split-by-drop")
    register_codecs(spark)
    labelled = read_image_files(spark, tables_dir).select("path", "content", folder_label("path").alias("label")).where("label is not null")
    # What does not decode explodes to no row; a filter would move to where the table is read, and decode there.
    label = F.explode(F.when(F.col("image.width") > 0, F.array(F.col("label").cast("int"))))
    images = cut_lineage(decode_images(labelled).select("path", label.alias("label"), content_key().alias("digest")))
    grouped = cut_lineage(group_images(images, read_table(spark, tables_dir, "captures")).select("path", "label", "group_path"))
    split_groups(grouped, test_share).write.partitionBy("split").parquet(output)
    return spark.read.parquet(output).select("path", "label", "group_path", "split")


def _answer(class_name: Column) -> Column:
    """Whether a class is the positive one; NULL for names that are no class."""
    return F.when(class_name.isin(list(CLASS_NAMES)), class_name == POSITIVE_CLASS)


def consensus_labels_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Weigh class folder, model reply and stored verdicts into one probability per image (``images``); ``rates`` tells how reliable each is."""
    output = output or work_dir(spark, "consensus")
    files = read_table(spark, tables_dir, "image_files").select("path", _answer(folder("path")).alias("folder"))
    replies = read_table(spark, tables_dir, "model_replies").groupBy(F.col("id").alias("path")).agg(F.max(_answer(top_class("classes"))).alias("reply"))
    verdicts = settle_verdicts(read_table(spark, tables_dir, "verdicts")).select(F.col("id").alias("path"), F.col("crystal").alias("verdict"))
    answers = cut_lineage(files.join(replies, "path", "left").join(verdicts, "path", "left"))
    images, rates = weigh_answers(answers, ["folder", "reply", "verdict"])
    rates.write.parquet(f"{output}/rates")
    images.select("path", "n_answers", "probability").write.parquet(f"{output}/images")
    return spark.read.parquet(f"{output}/images")
