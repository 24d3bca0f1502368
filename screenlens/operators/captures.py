"""Operators over the imagers' log ``captures (path, plate, well, imager, imaged_at)``.

A drop is one well of one plate; it is photographed again and again while a
crystal may grow in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlens.operators.images import image_channel_means
from screenlens.operators.verdicts import settle_verdicts


def drop_history(captures: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per drop: its images, those with a settled verdict and with a crystal, and when one was first seen.

    Photographs without plate or well belong to no drop, and repeated log rows
    count once. The first crystal is the earliest image with a time and a
    positive verdict; of equal times, the first path.
    """
    images = captures.where("plate is not null and well is not null").groupBy("plate", "well", "path").agg(F.min("imaged_at").alias("imaged_at"))
    settled = settle_verdicts(verdicts).select(F.col("id").alias("path"), "crystal")
    seen = F.when(F.col("crystal") & F.col("imaged_at").isNotNull(), F.struct("imaged_at", "path"))
    drops = images.join(settled, "path", "left").groupBy("plate", "well").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count("crystal").alias("n_scored"),
        F.count_if("crystal").alias("n_crystals"),
        F.min("imaged_at").alias("first_imaged_at"),
        F.max("imaged_at").alias("last_imaged_at"),
        F.min(seen).alias("first"),
    )
    return drops.select("*", F.col("first.imaged_at").alias("first_crystal_at"), F.col("first.path").alias("first_crystal_path")).drop("first")


def scored_photographs(captures: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``(plate, well, path, imaged_at, crystal)``: photographs of drops that have a time and a settled verdict, each once."""
    taken = captures.where("plate is not null and well is not null and imaged_at is not null").select("plate", "well", "path", "imaged_at").distinct()
    settled = settle_verdicts(verdicts).where("crystal is not null").select(F.col("id").alias("path"), "crystal")
    return taken.join(settled, "path").select("plate", "well", "path", "imaged_at", "crystal")


def drop_onsets(photographs: DataFrame) -> DataFrame:
    """When a crystal appeared in each drop: the time that the fewest of its :func:`scored_photographs` contradict.

    A crystal stays once grown, so photographs before the onset should show none
    and later ones should. ``onset_at`` is NULL where having no crystal at all
    is contradicted as little; of several times, the latest is taken.
    """
    times = photographs.groupBy("plate", "well", "imaged_at").agg(F.count_if("crystal").alias("yes"), F.count_if(~F.col("crystal")).alias("no"))
    earlier = Window.partitionBy("plate", "well").orderBy("imaged_at").rowsBetween(Window.unboundedPreceding, -1)
    # An onset is contradicted by every crystal before it and by every clear drop from it on.
    excess = F.coalesce(F.sum(F.col("yes") - F.col("no")).over(earlier), F.lit(0))
    best = F.min(F.struct("excess", (-F.unix_micros("imaged_at")).alias("latest"), "imaged_at"))
    drops = times.withColumn("excess", excess).groupBy("plate", "well").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), best.alias("best"))
    with_onset = F.col("no") + F.col("best.excess")
    return drops.select(
        "plate", "well", (F.col("yes") + F.col("no")).alias("n_scored"), F.when(with_onset < F.col("yes"), F.col("best.imaged_at")).alias("onset_at"),
        F.least(with_onset, "yes").alias("n_contradictions"),
    )


def onset_contradictions(photographs: DataFrame, onsets: DataFrame) -> DataFrame:
    """The photographs whose verdict contradicts the onset of their drop."""
    grown = F.coalesce(F.col("imaged_at") >= F.col("onset_at"), F.lit(False))
    return photographs.join(onsets.select("plate", "well", "onset_at"), ["plate", "well"]).where(F.col("crystal") != grown)


def plate_hit_rates(captures: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per plate: its drops, those with a verdict, and the share of these that have shown a crystal."""
    plates = drop_history(captures, verdicts).groupBy("plate").agg(
        F.count(F.lit(1)).alias("n_drops"),
        F.count_if(F.col("n_scored") > 0).alias("n_scored"),
        F.count_if(F.col("n_crystals") > 0).alias("n_hits"),
    )
    return plates.withColumn("hit_rate", F.try_divide("n_hits", "n_scored"))


def week_of(instant: Column) -> Column:
    """The Monday that begins an instant's week in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))
    return F.date_sub(day, F.weekday(day))


def imager_drift_by_week(captures: DataFrame, images: DataFrame) -> DataFrame:
    """Mean brightness of each imager's photographs per week, beside that of its last week before with any.

    ``images (path, image)`` are decoded; photographs without an imager or a
    time, and those whose image is missing or broken, do not count.
    """
    taken = captures.where("imager is not null and imaged_at is not null").select("path", "imager", "imaged_at").distinct()
    measured = image_channel_means(images.select("path", "image")).select("path", "brightness")
    weeks = taken.join(measured, "path").groupBy("imager", week_of(F.col("imaged_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("n_images"), F.avg("brightness").alias("brightness")
    )
    return weeks.withColumn("previous_brightness", F.lag("brightness").over(Window.partitionBy("imager").orderBy("week")))
