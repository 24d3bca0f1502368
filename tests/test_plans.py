"""Physical plans: pruning, pushdown and no Python in Column-only operators."""

import os

import pytest

from screenlens.functions.labels import path_verdict
from screenlens.operators.verdicts import verdict_counts
from screenlens.plans import reports as R
from screenlens.sources.files import scan_binary_files, write_files

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["verdict_counts", "settle_verdicts", "verdict_counts_by_folder", "tree_inventory",
                                  "sync_status_by_folder", "decode_uploads", "repeat_uploads", "variant_paths"])
def test_column_reports_have_no_python(spark, data_root, name):
    plan = plan_text(getattr(R, name)(spark, os.path.join(data_root, "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_metadata_reports_never_read_content(spark, data_root):
    for name in ("tree_inventory", "verdict_counts_by_folder", "unclassified_images", "sync_status_by_folder"):
        plan = plan_text(getattr(R, name)(spark, os.path.join(data_root, "sf0.01")))
        assert "content:binary" not in plan, name


def test_filters_reach_the_scan(spark, data_root):
    plan = plan_text(R.unclassified_images(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThan(length,0)" in plan


def test_path_classifier_reads_no_bytes(spark, workdir):
    df = spark.createDataFrame([("s3a://b/train-jpg/Clear/1.jpeg", bytearray(b"x"))], "path string, content binary")
    write_files(df, rebase_to=("s3a://", workdir))
    files = scan_binary_files(spark, f"{workdir}/*/*-jpg/*/*.jpeg", alias=(workdir, "s3a://"))
    counted = verdict_counts(files.select(path_verdict("path").alias("crystal")))
    plan = plan_text(counted)
    assert "struct<path:string>" in plan and "content" not in plan
    assert counted.collect()[0].crystals == 0


def test_hot_id_is_combined_before_the_shuffle(spark):
    from screenlens.operators.verdicts import settle_verdicts

    # Made-up verdicts where one id holds a third of the rows.
    rows = [("hot", i % 2 == 0) for i in range(300)] + [(f"id{i}", True) for i in range(600)]
    df = spark.createDataFrame(rows, "id string, crystal boolean").repartition(8)
    settled = settle_verdicts(df)
    plan = plan_text(settled)
    assert "partial_count" in plan and plan.index("partial_count") > plan.index("Exchange hashpartitioning(id")
    hot = settled.where("id = 'hot'").collect()[0]
    assert (hot.n_rows, hot.n_true, hot.n_false, hot.crystal) == (300, 150, 150, None)


@pytest.mark.parametrize("name", ["normalize_channels", "mirror_images", "rotate_images", "augment_images", "encode_images"])
def test_pixel_reports_never_shuffle_pixels(spark, data_root, name):
    from screenlens.plans import image_reports as IR

    plan = plan_text(getattr(IR, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "Exchange" not in plan, plan
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
