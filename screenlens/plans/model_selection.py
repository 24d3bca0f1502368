"""Jobs that question a classifier or its labels: audit, tuning, thresholds and the comparison of two models.

Each decodes the stored images once, and keeps slim rows of features or
verdicts for everything that follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.functions.labels import CLASS_NAMES, SPLIT_FOLDERS, label_of_class, top_class_verdict
from screenlens.functions.paths import folder, split_folder
from screenlens.models.classifier import (
    DEFAULT_ELASTIC_NET,
    DEFAULT_MAX_ITER,
    DEFAULT_REG_PARAM,
    fit_on_features,
    logistic_columns,
    pipeline_columns,
)
from screenlens.models.featurizer import featurize_images
from screenlens.models.ranking import POOLED_LINEAR, rank_with_models
from screenlens.models.validation import fit_without_fold, fold_of, out_of_fold
from screenlens.operators.images import decode_images
from screenlens.session import cut_lineage, work_dir
from screenlens.tables import read_image_files


def labelled_features(files: DataFrame, folds: int = 1, backbone: str = "channel_means") -> DataFrame:
    """``(path, split_folder, label, fold, features)`` of the images of ``files (path, content)`` in a class folder."""
    known = files.where(folder("path").isin(list(CLASS_NAMES)))
    placed = decode_images(known).select(
        "path", split_folder("path").alias("split_folder"), label_of_class(folder("path")).alias("label"), fold_of("content", folds).alias("fold"), "image"
    )
    return featurize_images(placed, backbone)


def label_audit_job(files: DataFrame, review_folder: str, folds: int = 5, backbone: str = "channel_means") -> DataFrame:
    """Score every labelled image with a classifier that was not trained on it: ``(path, label, probability, suspect)``.

    An image is suspect when the probability of a crystal contradicts its class
    folder. The suspects are written to ``review_folder`` as a review list.
    """
    both_splits = files.where(split_folder("path").isin(list(SPLIT_FOLDERS)))
    features = cut_lineage(labelled_features(both_splits, folds, backbone).hint("rebalance"))
    settings = {"max_iter": DEFAULT_MAX_ITER, "reg_param": DEFAULT_REG_PARAM, "elastic_net_param": DEFAULT_ELASTIC_NET}
    probability, _ = out_of_fold(fit_without_fold(features, folds, [settings])[0])
    scored = features.select("path", "label", probability.alias("probability"))
    scored = scored.withColumn("suspect", (F.col("probability") > 0.5) != (F.col("label") == 1))
    scored.where("suspect").write.mode("overwrite").parquet(review_folder)
    return scored


def tune_classifier_job(
    files: DataFrame, model_path: str, reg_params: Sequence[float], elastic_net_params: Sequence[float], folds: int = 3,
    max_iter: int = DEFAULT_MAX_ITER,
) -> DataFrame:
    """Try all settings by cross-validation on the train split; train, test and save the best one.

    One row per setting: ``(reg_param, elastic_net_param, n_train, cv_accuracy,
    chosen, test_accuracy)``. Of equally good settings the most regular one is
    chosen, and saved at ``model_path`` after training on the whole train split.
    """
    features = cut_lineage(labelled_features(files, folds).hint("rebalance"))
    train, test = (features.where(F.col("split_folder") == name) for name in SPLIT_FOLDERS)
    grid = [(reg, net) for reg in reg_params for net in elastic_net_params]
    settings = [{"max_iter": max_iter, "reg_param": reg, "elastic_net_param": net} for reg, net in grid]
    right = [F.avg((out_of_fold(m)[1] == F.col("label")).cast("double")) for m in fit_without_fold(train, folds, settings)]
    n_train, *accuracies = train.agg(F.count(F.lit(1)), *right).first()  # one number per setting
    best = max(range(len(grid)), key=lambda i: (accuracies[i], grid[i]))
    model = fit_on_features(train.withColumn("features", array_to_vector("features")), **settings[best])
    model.write().overwrite().save(model_path)
    _, prediction = pipeline_columns(model, "features")
    tested = test.agg(F.avg((prediction == F.col("label")).cast("double"))).first()[0]
    rows = [(reg, net, n_train, accuracies[i], i == best, tested if i == best else None) for i, (reg, net) in enumerate(grid)]
    columns = "reg_param double, elastic_net_param double, n_train bigint, cv_accuracy double, chosen boolean, test_accuracy double"
    return files.sparkSession.createDataFrame(rows, columns)


def threshold_tradeoff(scored: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Crystals found, missed and falsely reported at each threshold, per split.

    ``scored`` has ``(split, label, probability)``. Images are counted once, by
    the number of thresholds that they exceed; these few counts serve all
    thresholds.
    """
    exceeded = F.size(F.filter(F.array(*(F.lit(p / 100) for p in sorted(percents))), lambda t: t < F.col("probability")))
    counts = scored.groupBy("split", exceeded.alias("exceeded")).agg(F.count_if(F.col("label") == 1).alias("crystals"), F.count_if(F.col("label") == 0).alias("others"))
    at_each = counts.select("*", F.posexplode(F.array(*map(F.lit, sorted(percents)))).alias("i", "threshold_percent"))
    reported = F.col("exceeded") > F.col("i")
    total = lambda condition, column: F.sum(F.when(condition, F.col(column)).otherwise(0))
    return at_each.groupBy("split", "threshold_percent").agg(
        total(reported, "crystals").alias("found"), total(~reported, "crystals").alias("missed"), total(reported, "others").alias("false_alarms")
    ).withColumns({
        "precision": F.try_divide("found", F.col("found") + F.col("false_alarms")),
        "recall": F.try_divide("found", F.col("found") + F.col("missed")),
    })


def classifier_tradeoff(files: DataFrame, coefficients: Sequence[float], intercept: float, percents: Sequence[int]) -> DataFrame:
    """The trade-off of a fitted logistic classifier over all labelled images; ``split`` is their split folder."""
    probability, _ = logistic_columns("features", coefficients, intercept)
    scored = labelled_features(files).select(F.col("split_folder").alias("split"), "label", probability.alias("probability"))
    return threshold_tradeoff(scored, percents)


def compare_models_job(
    files: DataFrame, current: str, candidate: str, changes_folder: str, current_loader: str = POOLED_LINEAR,
    candidate_loader: str = POOLED_LINEAR, batch_size: int = 64,
) -> DataFrame:
    """Score all images with two ranking models, and count per split and class folder the verdicts that would change.

    Images are decoded once for both. Those whose verdict changes are written to
    ``changes_folder`` as ``(path, current, candidate)``.
    """
    models = {"current": (current, current_loader), "candidate": (candidate, candidate_loader)}
    ranked = rank_with_models(decode_images(files.select("path", "content")).select("path", "image"), models, batch_size)
    verdicts = cut_lineage(ranked.select("path", *(F.coalesce(top_class_verdict(name), F.lit(False)).alias(name) for name in models)))
    verdicts.where("current != candidate").write.mode("overwrite").parquet(changes_folder)
    return verdicts.groupBy(split_folder("path").alias("split"), folder("path").alias("folder")).agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if("current").alias("current_crystals"),
        F.count_if("candidate").alias("candidate_crystals"),
        F.count_if(F.expr("candidate and not current")).alias("gained"),
        F.count_if(F.expr("current and not candidate")).alias("lost"),
    )


def audit_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the labels of the stored images."""
    return label_audit_job(read_image_files(spark, tables_dir).select("path", "content"), work_dir(spark, "label-review"))


def tune_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune the classifier on the stored images over nine settings."""
    files = read_image_files(spark, tables_dir).select("path", "content")
    return tune_classifier_job(files, work_dir(spark, "tuned-model"), (0.01, 0.05, 0.2), (0.0, 0.3, 1.0))
