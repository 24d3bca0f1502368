"""Audit, tuning, thresholds and model comparison over small made-up images."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from screenlens.models.ranking import PooledLinearModel
from screenlens.operators import images as I
from screenlens.operators.images import MODE_8UC3
from screenlens.plans import model_selection as MS
from screenlens.session import IMAGE_STRUCT


@pytest.fixture(scope="module")
def files(spark):
    """Bright crystals and dark others; one bright picture lies in both classes, one file is broken."""
    rows = []
    for i in range(120):
        name = ["Crystals", "Clear", "Other"][i % 3]
        level = (180 if name == "Crystals" else 40) + i % 40
        rows.append((f"s3a://b/{'test' if i % 4 == 0 else 'train'}-jpg/{name}/{i}.jpeg", (None, 2, 2, 3, MODE_8UC3, bytearray([level, level, i] * 4))))
    copy = (None, 2, 2, 3, MODE_8UC3, bytearray([250] * 12))
    rows += [("s3a://b/train-jpg/Crystals/copy.jpeg", copy), ("s3a://b/test-jpg/Clear/copy.jpeg", copy), ("s3a://b/test-jpg/Unknown/u.jpeg", copy)]
    images = spark.createDataFrame(rows, f"path string, image {IMAGE_STRUCT.simpleString()}")
    encoded = I.encode_images(images, fmt="png").select("path", F.col("encoded").alias("content"))
    broken = spark.createDataFrame([("s3a://b/train-jpg/Clear/broken.jpeg", bytearray(b"text"))], "path string, content binary")
    return encoded.union(broken).cache()


def test_copies_are_audited_alike(spark, files, workdir):
    found = {r.path: r for r in MS.label_audit_job(files, f"{workdir}/review").collect()}
    assert len(found) == 122 and not any("Unknown" in p or "broken" in p for p in found)
    crystal, clear = found["s3a://b/train-jpg/Crystals/copy.jpeg"], found["s3a://b/test-jpg/Clear/copy.jpeg"]
    assert crystal.probability == clear.probability and (crystal.suspect, clear.suspect) == (False, True)
    assert {r.path for r in spark.read.parquet(f"{workdir}/review").collect()} == {p for p, r in found.items() if r.suspect} == {clear.path}


def test_the_best_setting_is_chosen_and_saved(files, workdir):
    rows = MS.tune_classifier_job(files, f"{workdir}/model", (0.01, 50.0), (0.0, 1.0)).collect()
    assert len(rows) == 4 and {r.n_train for r in rows} == {91}
    chosen, = [r for r in rows if r.chosen]
    assert chosen.cv_accuracy == max(r.cv_accuracy for r in rows) > min(r.cv_accuracy for r in rows)
    assert [r.test_accuracy for r in rows if not r.chosen] == [None] * 3
    test = MS.labelled_features(files).where("split_folder = 'test-jpg'")
    _, prediction = MS.pipeline_columns(PipelineModel.load(f"{workdir}/model"), "features")
    assert test.agg(F.avg((prediction == F.col("label")).cast("double"))).first()[0] == pytest.approx(chosen.test_accuracy)


def test_tradeoff_at_each_threshold(spark):
    rows = [("a", 1, 0.95), ("a", 1, 0.5), ("a", 0, 0.6), ("a", 0, 0.1), ("b", 0, 0.2)]
    found = MS.threshold_tradeoff(spark.createDataFrame(rows, "split string, label int, probability double"), (90, 50, 10))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 10, 2, 0, 1, 2 / 3, 1.0), ("a", 50, 1, 1, 1, 0.5, 0.5), ("a", 90, 1, 1, 0, 1.0, 0.5),
        ("b", 10, 0, 0, 1, 0.0, None), ("b", 50, 0, 0, 0, None, None), ("b", 90, 0, 0, 0, None, None),
    ]


def test_models_are_compared_on_one_decoding(spark, files, workdir):
    classes = ["Clear", "Crystals"]
    bright = PooledLinearModel(classes, [[0] * 4, [0, 0, 0, 1]], [100, 0]).save(f"{workdir}/bright.json")
    red = PooledLinearModel(classes, [[0] * 4, [0, 0, 1, 0]], [60, 0]).save(f"{workdir}/red.json")
    pixels = {r.path: np.frombuffer(r.image.data, np.uint8) for r in I.decode_images(files).where("image.height > 0").select("path", "image").collect()}
    current = {p for p, a in pixels.items() if a.mean() // 1 > 100}
    candidate = {p for p, a in pixels.items() if a[2::3].mean() > 60}
    for batch in (1, 64):
        changes = os.path.join(workdir, f"changes-{batch}")
        rows = MS.compare_models_job(files, bright, red, changes, batch_size=batch).collect()
        assert sum(r.n_images for r in rows) == len(pixels)
        for r in rows:
            own = {p for p in pixels if f"/{r.split}/{r.folder}/" in p}
            want = (own, own & current, own & candidate, own & candidate - current, own & current - candidate)
            assert tuple(r)[2:] == tuple(map(len, want))
        assert {r.path for r in spark.read.parquet(changes).collect()} == current ^ candidate
