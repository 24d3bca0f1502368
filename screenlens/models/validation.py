"""Cross-validation of the crystal classifier on one table of features.

Images are dealt into folds by a digest of their bytes, so that copies of a
picture are never in training and in testing at once. Classifiers are fitted
side by side; all of them then score the table in a single pass, as
expressions over its features.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlens.models.classifier import fit_on_features, pipeline_columns

#: Classifiers fitted at a time.
PARALLEL_FITS = 8


def fold_of(content, folds: int) -> Column:
    """The fold of an image, from 0; equal bytes give equal folds."""
    return F.pmod(F.xxhash64(F.sha2(content, 256)), F.lit(folds)).cast("int")


def fit_without_fold(features: DataFrame, folds: int, settings: Sequence[dict]) -> list[list[PipelineModel]]:
    """For each of the settings, one classifier per fold, trained on ``(fold, label, features array)`` outside it."""
    rows = features.select("fold", "label", array_to_vector("features").alias("features"))
    tasks = [(fold, setting) for setting in settings for fold in range(folds)]

    def fit(task: tuple[int, dict]) -> PipelineModel:
        return fit_on_features(rows.where(F.col("fold") != task[0]), **task[1])

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        models = list(pool.map(inheritable_thread_target(features.sparkSession)(fit), tasks))
    return [models[i : i + folds] for i in range(0, len(models), folds)]


def out_of_fold(models: Sequence[PipelineModel]) -> tuple[Column, Column]:
    """Probability and 0/1 prediction of each row by the classifier trained without its fold."""
    probability = prediction = F.lit(None).cast("double")
    for fold, model in enumerate(models):
        own = pipeline_columns(model, "features")
        probability = F.when(F.col("fold") == fold, own[0]).otherwise(probability)
        prediction = F.when(F.col("fold") == fold, own[1]).otherwise(prediction)
    return probability, prediction
