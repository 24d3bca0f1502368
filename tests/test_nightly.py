"""Repeated runs add only what is new."""

import base64
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from screenlens.models.ranking import PooledLinearModel
from screenlens.operators import images as I
from screenlens.operators.images import MODE_8UC3
from screenlens.plans import nightly as N
from screenlens.session import IMAGE_STRUCT
from screenlens.sources.files import scan_binary_files, write_files
from screenlens.streaming.jobs import latest_counts


@pytest.fixture()
def pictures(spark):
    rows = [(f"s3a://b/train-jpg/Clear/{level}.jpeg", (None, 2, 2, 3, MODE_8UC3, bytearray([level] * 12))) for level in (10, 90, 150, 240)]
    encoded = I.encode_images(spark.createDataFrame(rows, f"path string, image {IMAGE_STRUCT.simpleString()}"), fmt="png")
    return {r.path: bytes(r.encoded) for r in encoded.select("path", "encoded").collect()}


@pytest.fixture()
def model(workdir):
    return PooledLinearModel(["Clear", "Crystals"], [[0] * 4, [0, 0, 0, 1]], [100, 0]).save(f"{workdir}/model.json")


def test_each_picture_is_filed_once(spark, pictures, model, workdir):
    dark, *_, bright = pictures.values()
    # Made-up uploads.
    encoded = lambda data: base64.b64encode(data).decode()
    rows = [("a", "data:image/gif;base64," + encoded(dark), 1.0), ("b", encoded(dark), None), ("c", "data:," + encoded(bright), 1.0), ("d", None, 1.0), ("e", "data:,!!!", 1.0), ("f", encoded(b"text"), 2.0)]
    uploads = spark.createDataFrame(rows, "filename string, contents string, last_modified double")
    archive = os.path.join(workdir, "archive")
    md5 = lambda data: hashlib.md5(data).hexdigest()
    want = {(md5(d), len(d), n, label, f"uploads-jpg/{label}/{md5(d)}.jpeg") for d, n, label in ((dark, 2, "Clear"), (bright, 1, "Crystals"))}
    for run in range(2):
        quarantine = os.path.join(workdir, f"quarantine-{run}")
        assert {tuple(r) for r in N.archive_uploads_job(uploads, archive, quarantine, model).collect()} == want
        reasons = spark.read.parquet(quarantine).select("filename", "reason").collect()
        assert sorted(map(tuple, reasons)) == [("d", "null_contents"), ("e", "bad_base64"), ("f", "not_image")]
        stored = {os.path.relpath(os.path.join(folder, name), archive) for folder, _, names in os.walk(archive) for name in names if not name.startswith(".")}
        assert stored == {path for *_, path in want}
    assert open(os.path.join(archive, f"uploads-jpg/Clear/{md5(dark)}.jpeg"), "rb").read() == dark
    assert spark.read.parquet(quarantine).where(F.col("last_modified") == 2).count() == 1


def test_local_roots_give_the_same_ids_in_any_spelling(spark, pictures, workdir):
    write_files(spark.createDataFrame([(p, bytearray(c)) for p, c in pictures.items()], "path string, content binary"), rebase_to=("s3a://", workdir))
    for root in (workdir, f"file:{workdir}", f"file://{workdir}"):
        listed = scan_binary_files(spark, f"{root}/*/*-jpg/*/*.jpeg", (root, "s3a://"))
        assert {r.path for r in listed.select("path").collect()} == set(pictures)


def test_counts_start_at_zero_and_failed_reads_raise(spark, workdir):
    assert tuple(latest_counts(spark, f"{workdir}/none").first()) == (0, 0)
    os.makedirs(f"{workdir}/broken/batch=1")
    with open(f"{workdir}/broken/batch=1/part.parquet", "w") as fh:
        fh.write("not Parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        latest_counts(spark, f"{workdir}/broken").collect()
