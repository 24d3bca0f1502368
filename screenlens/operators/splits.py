"""Divide images into train and test so that related ones stay together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.operators.components import connected_components

#: A group may hold this part of the test set at most; larger ones are for training, so that the test set keeps its size.
LARGEST_PART = 0.1


def group_images(images: DataFrame, captures: DataFrame) -> DataFrame:
    """Add ``group_path``, the first path of all images that belong with one of ``images (path, digest, ...)``.

    Images belong together when their digests are equal or when ``captures``
    gives them the same plate and well, and so do those that others link.
    """
    drops = captures.where("plate is not null and well is not null").select("path", "plate", "well").distinct().join(images.select("path"), "path")

    def links(rows: DataFrame, *keys: str) -> DataFrame:
        firsts = rows.groupBy(*keys).agg(F.min("path").alias("first"), F.max("path").alias("last")).where("first < last")
        return rows.join(firsts, list(keys)).where("path != first").select(F.col("path").alias("a"), F.col("first").alias("b"))

    groups = connected_components(links(images, "digest").union(links(drops, "plate", "well")))
    found = images.join(groups.withColumnRenamed("id", "path"), "path", "left")
    return found.withColumn("group_path", F.coalesce("component", "path")).drop("component")


def split_groups(images: DataFrame, test_share: float) -> DataFrame:
    """Add ``split``, `train` or `test`, by a hash of ``group_path``; about ``test_share`` of the images are for testing."""
    sizes = images.groupBy("group_path").agg(F.count(F.lit(1)).alias("size"))
    total = images.count()
    limit = max(1, int(total * test_share * LARGEST_PART))
    eligible = sizes.where(F.col("size") <= limit).agg(F.sum("size")).first()[0] or 1
    chance = min(1.0, test_share * total / eligible)
    is_test = (F.col("size") <= limit) & (F.pmod(F.xxhash64("group_path"), F.lit(1_000_000)) < chance * 1_000_000)
    return images.join(sizes, "group_path").withColumn("split", F.when(is_test, "test").otherwise("train")).drop("size")
