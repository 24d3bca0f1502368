"""Operators over a listing of the image tree ``(path, modification_time, length[, content])``.

The listing may come from a binary-file scan of the tree or from a stored
table of it. Operators that only need metadata select it first, so a Parquet
scan never reads the ``content`` column for them. Operators that compare file
contents shuffle a 256-bit digest of the bytes, never the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.functions.common import count_where
from screenlens.functions.labels import (
    CLASS_NAMES,
    POSITIVE_CLASS,
    SPLIT_FOLDERS,
    label_of_class,
    path_verdict,
)
from screenlens.functions.paths import (
    bucket,
    folder,
    is_hidden,
    split_folder,
    strip_last_extension,
    strip_scheme,
)
from screenlens.functions.waves import wave_of
from screenlens.session import cut_lineage


def content_key(content="content"):
    """Grouping key for exact byte equality: SHA-256 of the bytes."""
    return F.sha2(F.col(content) if isinstance(content, str) else content, 256)


def label_by_folder(df: DataFrame, classes: Sequence[str] = CLASS_NAMES, positive: str = POSITIVE_CLASS) -> DataFrame:
    """Rows in a known class folder, with ``label_text`` (the folder) and ``label`` (1 = positive)."""
    return (
        df.select("path", folder("path").alias("label_text"))
        .where(F.col("label_text").isin(list(classes)))
        .withColumn("label", label_of_class("label_text", classes, positive))
    )


def assemble_splits(df: DataFrame, classes: Sequence[str] = CLASS_NAMES, positive: str = POSITIVE_CLASS) -> DataFrame:
    """Labelled rows of both splits in one frame: ``(path, split, label)``.

    One scan with a filter is the bag union of the labelled class folders of
    each split; nothing is sampled.
    """
    sf = split_folder("path")
    return (
        df.select("path", sf.alias("split_folder"), folder("path").alias("label_text"))
        .where(F.col("split_folder").isin(list(SPLIT_FOLDERS)) & F.col("label_text").isin(list(classes)))
        .select(
            "path",
            F.regexp_replace("split_folder", "-jpg$", "").alias("split"),
            label_of_class("label_text", classes, positive).alias("label"),
        )
    )


def train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training and test sets as two frames over the same plan."""
    both = assemble_splits(df)
    return both.where(F.col("split") == "train"), both.where(F.col("split") == "test")


def union_labelled(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of separately read labelled inputs."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def class_balance(df: DataFrame) -> DataFrame:
    """Per split: labelled images per class, the positive share and the majority-class share."""
    labelled = df.select(
        F.regexp_replace(split_folder("path"), "-jpg$", "").alias("split"),
        split_folder("path").alias("sf"),
        folder("path").alias("c"),
    ).where(F.col("sf").isin(list(SPLIT_FOLDERS)) & F.col("c").isin(list(CLASS_NAMES)))
    counts = labelled.groupBy("split").agg(
        count_where(F.col("c") == "Clear").alias("n_clear"),
        count_where(F.col("c") == "Crystals").alias("n_crystals"),
        count_where(F.col("c") == "Other").alias("n_other"),
        count_where(F.col("c") == "Precipitate").alias("n_precipitate"),
        F.count(F.lit(1)).alias("total"),
    )
    share = F.col("n_crystals") / F.col("total")
    return counts.select(
        "split", "n_clear", "n_crystals", "n_other", "n_precipitate",
        share.alias("positive_share"),
        F.greatest(share, 1 - share).alias("majority_share"),
    )


def classify_by_path(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Model-free classifier: ``(id, crystal)`` with crystal = the path contains ``Crystal``."""
    return df.select(F.col(path_col).alias("id"), path_verdict(path_col).alias("crystal"))


def tree_inventory(df: DataFrame) -> DataFrame:
    """Per (bucket, split, folder): files, bytes, empty files and modification-time range."""
    return (
        df.select(
            bucket("path").alias("bucket"),
            split_folder("path").alias("split"),
            folder("path").alias("folder"),
            "length",
            "modification_time",
        )
        .groupBy("bucket", "split", "folder")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
            count_where(F.col("length") == 0).alias("n_empty"),
            F.min("modification_time").alias("first_modified"),
            F.max("modification_time").alias("last_modified"),
        )
    )


def variant_paths(df: DataFrame, n_variants: int = 8, extension: str = ".jpeg") -> DataFrame:
    """Eight output names per path: ``<stem>-<k>.jpeg`` and the object key without the scheme."""
    out = F.concat(strip_last_extension("path"), F.lit("-"), F.col("variant").cast("string"), F.lit(extension))
    return (
        df.select("path", F.explode(F.sequence(F.lit(0), F.lit(n_variants - 1))).alias("variant"))
        .withColumn("out_path", out)
        .withColumn("object_key", strip_scheme("out_path"))
    )


def split_into_waves(df: DataFrame, seed: int = 0, weights: Sequence[float] | None = None, id_col: str = "path") -> DataFrame:
    """Add a ``wave`` column from a seeded md5 hash of the id."""
    return df.withColumn("wave", wave_of(id_col, seed, weights))


def duplicate_image_contents(df: DataFrame) -> DataFrame:
    """Contents stored under two or more paths, with their sorted class folders.

    Grouping is on a digest of the bytes; the folder set per content is at most
    the number of distinct folder names, so the collected array stays small.
    """
    rows = df.where(F.col("length") > 0).select(
        content_key().alias("key"), F.md5("content").alias("content_md5"), folder("path").alias("folder")
    )
    # Both digests are keys (each is a function of the bytes), so the
    # aggregation stays a hash aggregation with no per-group string buffer.
    grouped = rows.groupBy("key", "content_md5").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.array_sort(F.collect_set("folder")).alias("folders"),
    )
    return grouped.where(F.col("n_paths") >= 2).select(
        "content_md5",
        "n_paths",
        "folders",
        (F.array_contains("folders", POSITIVE_CLASS) & (F.size("folders") > 1)).alias("conflicting"),
    )


def train_test_leakage(df: DataFrame) -> DataFrame:
    """Contents present in both the train and the test split, with all their paths.

    File bytes are read and hashed once into slim ``(path, split, digest)``
    rows, which are checkpointed. The leaking contents are then found from
    counts, and only their rows are grouped to list paths, so a content that
    does not leak never builds an array however many copies it has.
    """
    rows = cut_lineage(df.where((F.col("length") > 0) & split_folder("path").isin(list(SPLIT_FOLDERS))).select(
        "path", split_folder("path").alias("sf"), content_key().alias("key"), F.md5("content").alias("content_md5")
    ))
    counts = rows.groupBy("key", "content_md5").agg(
        count_where(F.col("sf") == "train-jpg").alias("n_train"),
        count_where(F.col("sf") == "test-jpg").alias("n_test"),
    ).where((F.col("n_train") > 0) & (F.col("n_test") > 0))
    leaking = rows.join(counts.select("key"), "key", "left_semi")
    paths = leaking.groupBy("key").agg(F.array_sort(F.collect_list("path")).alias("paths"))
    return counts.join(paths, "key").select("content_md5", "n_train", "n_test", "paths")


def approx_distinct_contents(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Non-empty files and a HyperLogLog++ estimate of their distinct contents (capped at the file count)."""
    rows = df.where(F.col("length") > 0)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.approx_count_distinct("content", rsd).alias("est"),
    )
    return agg.select("n_files", F.least(F.col("est"), F.col("n_files")).cast("double").alias("distinct_estimate"))


def approx_length_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per class folder: exact file count and approximate p50/p90/p99 of the file size."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (
        df.select(folder("path").alias("folder"), "length")
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("n_files"), q.alias("q"))
        .select(
            "folder",
            "n_files",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def listable(df: DataFrame) -> DataFrame:
    """Rows a file listing would return: non-empty and not hidden."""
    return df.where((F.col("length") > 0) & ~is_hidden("path"))
