"""Operators over ranked model replies ``(id string, classes array<string>)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.functions.labels import (
    POSITIVE_CLASS,
    folder_label,
    path_verdict,
    top_class,
    top_class_verdict,
)
from screenlens.functions.paths import split_folder


def top_class_verdicts(df: DataFrame) -> DataFrame:
    """``(id, crystal)``: crystal when the first-ranked class is exactly the positive class."""
    return df.select("id", top_class_verdict("classes").alias("crystal"))


def reply_top_class_counts(df: DataFrame) -> DataFrame:
    """Rows per first-ranked class, malformed replies (NULL top class) as one group."""
    return df.groupBy(top_class("classes").alias("top_class")).agg(F.count(F.lit(1)).alias("n_rows"))


def crystal_runner_up(df: DataFrame) -> DataFrame:
    """Distinct ids ranked the positive class second, with a different non-NULL first class."""
    first = F.try_element_at("classes", F.lit(1))
    second = F.try_element_at("classes", F.lit(2))
    return (
        df.where((second == POSITIVE_CLASS) & first.isNotNull() & (first != POSITIVE_CLASS))
        .select("id", first.alias("top_class"))
        .distinct()
    )


def distinct_replies(df: DataFrame) -> DataFrame:
    """One reply per id.

    Rows with the same id are copies, so a distinct over ``(id, classes)``
    keeps one per id; as a plain hash aggregation on both columns it needs
    no sort.
    """
    return df.select("id", "classes").distinct()


def model_vs_path_agreement(df: DataFrame) -> DataFrame:
    """Two-by-two table of model verdict against path verdict over distinct ids."""
    return (
        distinct_replies(df)
        .select(top_class_verdict("classes").alias("model_crystal"), path_verdict("id").alias("path_crystal"))
        .groupBy("model_crystal", "path_crystal")
        .agg(F.count(F.lit(1)).alias("n_ids"))
    )


def model_reply_accuracy(df: DataFrame) -> DataFrame:
    """Per split: how often the top-class verdict agrees with the class folder of the scored id."""
    scored = distinct_replies(df).select(
        split_folder("id").alias("split"),
        top_class_verdict("classes").alias("verdict"),
        folder_label("id").alias("label"),
    ).where(F.col("verdict").isNotNull() & F.col("label").isNotNull())
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("verdict") == (F.col("label") == 1)).cast("double")).alias("accuracy"),
    )


def reply_rank_matrix(df: DataFrame) -> DataFrame:
    """Counts of (first class, second class) over distinct ids: which classes the model confuses.

    Replies with fewer than two classes give a NULL second class.
    """
    return (
        distinct_replies(df)
        .select(
            F.try_element_at("classes", F.lit(1)).alias("first_class"),
            F.try_element_at("classes", F.lit(2)).alias("second_class"),
        )
        .groupBy("first_class", "second_class")
        .agg(F.count(F.lit(1)).alias("n_ids"))
    )


def model_verdict_disagreements(replies: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Images whose settled stored verdict differs from the model's top-class verdict.

    Stored verdicts are settled per id first (conflicting or all-NULL ids have
    no settled verdict and are left out), so the join sees one row per id on
    each side whatever the number of reruns.
    """
    from screenlens.operators.verdicts import settle_verdicts

    model = distinct_replies(replies).select("id", top_class_verdict("classes").alias("model_crystal")).where(
        F.col("model_crystal").isNotNull()
    )
    stored = settle_verdicts(verdicts).where(F.col("crystal").isNotNull()).select(
        "id", F.col("crystal").alias("stored_crystal"), "n_rows"
    )
    return model.join(stored, "id").where(F.col("model_crystal") != F.col("stored_crystal")).select(
        "id", "stored_crystal", "model_crystal", "n_rows"
    )
