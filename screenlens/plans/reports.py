"""Reports over the stored tables, each a function ``(spark, tables_dir) -> DataFrame``.

These are the table-level entry points a scheduler or notebook calls; each
reads only the tables (and, through column pruning, only the columns) it needs
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenlens.operators import captures as C
from screenlens.operators import replies as R
from screenlens.operators import tree as TR
from screenlens.operators import uploads as U
from screenlens.operators import verdicts as V
from screenlens.operators.records import label_record_conflicts as _label_record_conflicts
from screenlens.operators.records import export_labels as _export_labels
from screenlens.operators.records import quarantine_by_run as _quarantine_by_run
from screenlens.operators.sync import mirror_orphans as _mirror_orphans
from screenlens.operators.sync import sync_plan, sync_status_by_folder as _sync_status_by_folder
from screenlens.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ----------------------------------------------------------------- result table


def verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard counts of crystal and junk verdict rows, in one scan."""
    return V.verdict_counts(_t(spark, tables_dir, "verdicts"))


def filter_by_verdict(spark: SparkSession, tables_dir: str, flag: bool = True) -> DataFrame:
    """Result rows whose verdict is ``flag``."""
    return V.filter_by_verdict(_t(spark, tables_dir, "verdicts"), flag)


def conform_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result rows under the non-null schema; fails when a NULL is present."""
    return V.conform_verdicts(_t(spark, tables_dir, "verdicts"))


def settle_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One settled verdict per image id."""
    return V.settle_verdicts(_t(spark, tables_dir, "verdicts"))


def conflicting_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids reported both as crystal and as not crystal."""
    return V.conflicting_verdicts(_t(spark, tables_dir, "verdicts"))


def verdict_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun inflation of the keyless result table."""
    return V.verdict_duplicates_report(_t(spark, tables_dir, "verdicts"))


def approx_distinct_verdict_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and estimated number of distinct ids of the result table."""
    return V.approx_distinct_ids(_t(spark, tables_dir, "verdicts"))


def orphan_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict ids that name no current image file."""
    return V.orphan_verdicts(_t(spark, tables_dir, "verdicts"), _t(spark, tables_dir, "image_files"))


def unclassified_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listable image files that have no verdict yet."""
    return V.unclassified_images(_t(spark, tables_dir, "image_files"), _t(spark, tables_dir, "verdicts"))


def verdict_counts_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict counts per bucket, split and class folder of the images."""
    return V.verdict_counts_by_folder(_t(spark, tables_dir, "image_files"), _t(spark, tables_dir, "verdicts"))


def verdict_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of stored verdicts against folder labels, per split."""
    return V.verdict_confusion(_t(spark, tables_dir, "verdicts"), _t(spark, tables_dir, "image_files"))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stored verdicts that agree with the class folder of their image."""
    return V.stored_verdict_accuracy(_t(spark, tables_dir, "verdicts"), _t(spark, tables_dir, "image_files"))


def verdict_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images, scored images and crystal share per day of image modification time."""
    return V.verdict_drift_by_day(_t(spark, tables_dir, "image_files"), _t(spark, tables_dir, "verdicts"))


# ----------------------------------------------------------------- image tree listing


def label_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images in a known class folder, with their label (1 for Crystals)."""
    return TR.label_by_folder(_t(spark, tables_dir, "image_files"))


def assemble_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test rows of the labelled class folders, with split and label."""
    return TR.assemble_splits(_t(spark, tables_dir, "image_files"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: labelled images per class, positive share and majority share."""
    return TR.class_balance(_t(spark, tables_dir, "image_files"))


def classify_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-free verdict of every image: the path contains "Crystal"."""
    return TR.classify_by_path(_t(spark, tables_dir, "image_files"))


def tree_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, empty files and modification-time range per bucket, split and folder."""
    return TR.tree_inventory(_t(spark, tables_dir, "image_files"))


def variant_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight output names and object keys of every image's variants."""
    return TR.variant_paths(_t(spark, tables_dir, "image_files"))


def split_into_waves(spark: SparkSession, tables_dir: str, seed: int = 0, weights=None) -> DataFrame:
    """The seeded wave of every image path."""
    return TR.split_into_waves(_t(spark, tables_dir, "image_files").select("path"), seed, weights)


def duplicate_image_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents stored under two or more paths, with their class folders."""
    return TR.duplicate_image_contents(_t(spark, tables_dir, "image_files"))


def train_test_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents present in both the training and the test split, with their paths."""
    return TR.train_test_leakage(_t(spark, tables_dir, "image_files"))


def approx_distinct_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty files and an estimate of their distinct contents."""
    return TR.approx_distinct_contents(_t(spark, tables_dir, "image_files"))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 file sizes per class folder."""
    return TR.approx_length_quantiles(_t(spark, tables_dir, "image_files"))


# ----------------------------------------------------------------- model replies


def top_class_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every model reply: crystal when the first class is Crystals."""
    return R.top_class_verdicts(_t(spark, tables_dir, "model_replies"))


def reply_top_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies per first-ranked class, malformed replies as one group."""
    return R.reply_top_class_counts(_t(spark, tables_dir, "model_replies"))


def crystal_runner_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review queue: images the model ranked Crystals second."""
    return R.crystal_runner_up(_t(spark, tables_dir, "model_replies"))


def model_vs_path_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-by-two table of model verdict against path verdict."""
    return R.model_vs_path_agreement(_t(spark, tables_dir, "model_replies"))


def model_reply_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: how often the model verdict agrees with the class folder."""
    return R.model_reply_accuracy(_t(spark, tables_dir, "model_replies"))


def reply_rank_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct replies per (first class, second class) pair."""
    return R.reply_rank_matrix(_t(spark, tables_dir, "model_replies"))


def model_verdict_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review queue: ids whose settled stored verdict contradicts the model's top class."""
    return R.model_verdict_disagreements(_t(spark, tables_dir, "model_replies"), _t(spark, tables_dir, "verdicts"))


# ----------------------------------------------------------------- uploads


def decode_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared mime type, decoded size and md5 of every upload."""
    return U.describe_uploads(_t(spark, tables_dir, "uploads"))


def upload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads per first problem that blocks classification."""
    return U.upload_quality_report(_t(spark, tables_dir, "uploads"))


def repeat_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pictures uploaded more than once, with names and time range."""
    return U.repeat_uploads(_t(spark, tables_dir, "uploads"))


def approx_top_upload_names(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Upload file names making up at least the given share of uploads."""
    return U.top_upload_names(_t(spark, tables_dir, "uploads"), support)


# ----------------------------------------------------------------- label records


def label_record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids that carry more than one label."""
    return _label_record_conflicts(_t(spark, tables_dir, "label_records"))


def export_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label records as (id int, crystal) verdict rows."""
    return _export_labels(_t(spark, tables_dir, "label_records"))


# ----------------------------------------------------------------- object-store mirror


def mirror_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror objects without a source file."""
    return _mirror_orphans(_t(spark, tables_dir, "store_objects"), _t(spark, tables_dir, "image_files"))


def sync_status_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and class folder: sources in sync, missing, resized or newer in the mirror."""
    return _sync_status_by_folder(_t(spark, tables_dir, "image_files"), _t(spark, tables_dir, "store_objects"))


def sync_plan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the sync would copy, from the stored listings of both sides."""
    return sync_plan(_t(spark, tables_dir, "image_files"), _t(spark, tables_dir, "store_objects")).select(
        "rel_path", "reason", "length"
    )


__all__ = sorted(
    n for n, v in list(globals().items())
    if not n.startswith("_") and callable(v) and getattr(v, "__module__", None) == __name__
)


def quarantine_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined files and records per job run and reason, to follow data quality over runs."""
    return _quarantine_by_run(_t(spark, tables_dir, "quarantine_entries"))


# ----------------------------------------------------------------- photographed drops


def plate_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each plate's drops that have shown a crystal."""
    return C.plate_hit_rates(_t(spark, tables_dir, "captures"), _t(spark, tables_dir, "verdicts"))
