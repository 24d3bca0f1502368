"""Operators over the verdict result table ``(id string, crystal boolean)``.

The table is append-only and keyless: reruns append the same rows again and a
second classifier may append the opposite verdict. Every operator here is a
plain DataFrame plan. Aggregations combine map-side before they shuffle, so an
id that holds a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.functions.common import count_where
from screenlens.functions.labels import folder_label
from screenlens.functions.paths import folder, split_folder


def conform_verdicts(df: DataFrame, id_col: str = "id", crystal_col: str = "crystal", keep: tuple[str, ...] = ()) -> DataFrame:
    """Impose the non-null ``(id string, crystal boolean)`` schema, failing on any NULL.

    A NULL raises an error naming the column when the rows are evaluated, so a
    write of the result fails as a whole and commits nothing.
    """

    def required(name: str, dtype: str, filler):
        c = F.col(name).cast(dtype)
        checked = F.when(c.isNull(), F.raise_error(F.lit(f"conform_verdicts: NULL in column {name}"))).otherwise(c)
        # The trailing literal is never reached (NULL raises first); it makes
        # the column non-nullable in the schema.
        return F.coalesce(checked, F.lit(filler)).alias(name)

    return df.select(
        required(id_col, "string", "").alias("id"), required(crystal_col, "boolean", False).alias("crystal"), *keep
    )


def filter_by_verdict(df: DataFrame, flag: bool = True, crystal_col: str = "crystal") -> DataFrame:
    """Rows whose verdict IS ``flag``; NULL verdicts match neither flag."""
    return df.where(F.col(crystal_col).eqNullSafe(F.lit(bool(flag))))


def verdict_counts(df: DataFrame, crystal_col: str = "crystal") -> DataFrame:
    """One row ``(crystals, junk)`` from a single scan; ``(0, 0)`` on an empty table."""
    c = F.col(crystal_col)
    return df.agg(count_where(c).alias("crystals"), count_where(~c).alias("junk"))


def _per_id(df: DataFrame) -> DataFrame:
    c = F.col("crystal")
    return (
        df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            count_where(c).alias("n_true"),
            count_where(~c).alias("n_false"),
            count_where(c.isNull()).alias("n_null"),
        )
    )


def settle_verdicts(df: DataFrame) -> DataFrame:
    """One row per non-NULL id; ``crystal`` is NULL on conflict or when every verdict is NULL."""
    per_id = _per_id(df)
    settled = (
        F.when((F.col("n_true") > 0) & (F.col("n_false") == 0), F.lit(True))
        .when((F.col("n_false") > 0) & (F.col("n_true") == 0), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
    return per_id.select("id", "n_rows", "n_true", "n_false", settled.alias("crystal"))


def conflicting_verdicts(df: DataFrame) -> DataFrame:
    """Ids reported both as crystal and as not crystal, with both counts."""
    return _per_id(df).where((F.col("n_true") > 0) & (F.col("n_false") > 0)).select("id", "n_true", "n_false")


def verdict_duplicates_report(df: DataFrame) -> DataFrame:
    """How far reruns inflated the table: rows, distinct rows and ids stored more than once.

    Distinct ``(id, crystal)`` rows are counted per id from three flags, so the
    plan needs one shuffle on ``id`` and never a distinct over whole rows.
    """
    c = F.col("crystal")
    per_id = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        (
            F.max(c.eqNullSafe(True).cast("int"))
            + F.max(c.eqNullSafe(False).cast("int"))
            + F.max(c.isNull().cast("int"))
        ).alias("k"),
    )
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        count_where(F.col("id").isNotNull() & (F.col("n") > 1)).alias("n_repeated_ids"),
    ).withColumn("excess_rows", F.col("n_rows") - F.col("n_distinct_rows"))


def approx_distinct_ids(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-NULL ids."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("ids_estimate"),
    )


def _labelled_counts(verdicts: DataFrame, images: DataFrame) -> DataFrame:
    """Per image in a known class folder: its split, label and true/false verdict row counts.

    Verdicts are combined per id before the join (one shuffle on ``id``,
    which the join reuses), so a repeated id costs one row however many
    times it was appended.
    """
    per_id = _per_id(verdicts).where((F.col("n_true") + F.col("n_false")) > 0).select("id", "n_true", "n_false")
    imgs = images.select(
        F.col("path").alias("id"),
        split_folder("path").alias("split"),
        folder_label("path").alias("label"),
    ).where(F.col("label").isNotNull())
    return per_id.join(imgs, "id", "inner")


def accuracy(df: DataFrame, prediction_col: str = "prediction", label_col: str = "label", weight_col: str | None = None) -> DataFrame:
    """Share of rows whose prediction equals the label; NULL on no rows.

    With ``weight_col`` each row counts that many times.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    hit = (F.col(prediction_col) == F.col(label_col).cast("double")).cast("long")
    agg = df.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("n"),
        F.sum(w * hit).alias("hits"),
    )
    return agg.select("n", F.when(F.col("n") > 0, F.col("hits") / F.col("n")).alias("accuracy"))


def stored_verdict_accuracy(verdicts: DataFrame, images: DataFrame) -> DataFrame:
    """Accuracy of stored verdicts against the class folder of their image (repeated rows count each time)."""
    c = _labelled_counts(verdicts, images)
    # Each image contributes its true rows as prediction 1 and its false rows as prediction 0.
    rows = c.select(
        F.explode(F.array(
            F.struct(F.lit(1.0).alias("prediction"), F.col("label"), F.col("n_true").alias("w")),
            F.struct(F.lit(0.0).alias("prediction"), F.col("label"), F.col("n_false").alias("w")),
        )).alias("r")
    ).select("r.*")
    return accuracy(rows, weight_col="w")


def verdict_confusion(verdicts: DataFrame, images: DataFrame) -> DataFrame:
    """Per split: tp, fp, fn, tn and precision/recall of stored verdicts against folder labels."""
    c = _labelled_counts(verdicts, images)
    lab = F.col("label") == 1

    def wsum(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("bigint")

    out = c.groupBy("split").agg(
        wsum(lab, "n_true").alias("tp"),
        wsum(~lab, "n_true").alias("fp"),
        wsum(lab, "n_false").alias("fn"),
        wsum(~lab, "n_false").alias("tn"),
    )
    return out.select(
        "split", "tp", "fp", "fn", "tn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


def orphan_verdicts(verdicts: DataFrame, images: DataFrame) -> DataFrame:
    """Distinct non-NULL verdict ids that name no image path, with their row counts."""
    per_id = verdicts.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    paths = images.select(F.col("path").alias("id"))
    return per_id.join(paths, "id", "left_anti").select(
        "id", "n_rows", F.col("id").rlike(r"^[0-9]+\z").alias("is_numeric")
    )


def unclassified_images(images: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Listable image files (non-empty, not hidden) whose path has no verdict row."""
    from screenlens.functions.paths import is_hidden

    candidates = images.where((F.col("length") > 0) & ~is_hidden("path")).select("path", "length")
    ids = verdicts.where(F.col("id").isNotNull()).select(F.col("id").alias("path")).distinct()
    return candidates.join(ids, "path", "left_anti")


def verdict_counts_by_folder(images: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per (bucket, split, folder): images, crystal/junk/NULL verdict rows and unscored images."""
    from screenlens.functions.paths import bucket

    per_id = _per_id(verdicts).select(
        F.col("id").alias("path"), "n_rows", "n_true", "n_false", "n_null"
    )
    imgs = images.select(
        "path",
        bucket("path").alias("bucket"),
        split_folder("path").alias("split"),
        folder("path").alias("folder"),
    )
    joined = imgs.join(per_id, "path", "left")
    return joined.groupBy("bucket", "split", "folder").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.coalesce(F.sum("n_true"), F.lit(0)).cast("bigint").alias("crystals"),
        F.coalesce(F.sum("n_false"), F.lit(0)).cast("bigint").alias("junk"),
        F.coalesce(F.sum("n_null"), F.lit(0)).cast("bigint").alias("nulls"),
        count_where(F.col("n_rows").isNull()).alias("unscored"),
    )


def verdict_drift_by_day(images: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per UTC day of the images' modification time: images, scored images and verdict rows.

    A shift in the crystal share from one day to the next points at a change
    in imaging or in the classifier. Verdicts are combined per id before the
    join, so repeated rows cost nothing in the shuffle.
    """
    per_id = _per_id(verdicts).select(F.col("id").alias("path"), "n_true", "n_false")
    # The UTC calendar day, whatever the session time zone.
    utc_wall_clock = F.to_utc_timestamp("modification_time", F.current_timezone())
    days = images.select("path", F.to_date(utc_wall_clock).alias("day"))
    joined = days.join(per_id, "path", "left")
    out = joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_images"),
        count_where((F.col("n_true") + F.col("n_false")) > 0).alias("n_scored"),
        F.coalesce(F.sum("n_true"), F.lit(0)).cast("bigint").alias("crystal_rows"),
        F.coalesce(F.sum("n_false"), F.lit(0)).cast("bigint").alias("junk_rows"),
    )
    total = F.col("crystal_rows") + F.col("junk_rows")
    return out.withColumn("crystal_share", F.when(total > 0, F.col("crystal_rows") / total))
