"""Pixel operators: golden grids, laws, channel handling and the JVM codecs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from screenlens.operators import images as I
from screenlens.plans.image_reports import invalid_images_report
from screenlens.session import DECODE_FN, IMAGE_STRUCT
from screenlens.sources import files
from screenlens.tables import read_image_files

GRID_2x2 = ["1 2 / 3 4", "2 1 / 4 3", "2 4 / 1 3", "1 3 / 2 4", "4 3 / 2 1", "3 4 / 1 2", "3 1 / 4 2", "4 2 / 3 1"]
GRID_4x2 = ["1 2 3 4 / 5 6 7 8", "4 3 2 1 / 8 7 6 5", "0 3 7 0 / 0 2 6 0", "0 2 6 0 / 0 3 7 0",
            "8 7 6 5 / 4 3 2 1", "5 6 7 8 / 1 2 3 4", "0 6 2 0 / 0 7 3 0", "0 7 3 0 / 0 6 2 0"]


def grid(text):
    return np.array([[int(v) for v in row.split()] for row in text.split("/")], dtype=np.uint8)


def image_rows(spark, arrays_by_path):
    rows = []
    for path, a in arrays_by_path.items():
        if a.ndim == 2:
            a = a[:, :, None]
        h, w, c = a.shape
        rows.append((path, (path, h, w, c, 0, a.tobytes())))
    schema = f"path string, image {IMAGE_STRUCT.simpleString()}"
    return spark.createDataFrame(rows, schema)


def test_golden_variants(spark):
    df = image_rows(spark, {"a": grid(GRID_2x2[0]), "b": grid(GRID_4x2[0])})
    out = I.augment_images(df, with_checksum=True).collect()
    for r in out:
        want = grid((GRID_2x2 if r.path == "a" else GRID_4x2)[r.variant])
        got = np.frombuffer(r.image.data, dtype=np.uint8).reshape(r.image.height, r.image.width, 3)
        assert (got[:, :, 0] == want).all(), (r.path, r.variant)
        assert (got[:, :, 0] == got[:, :, 2]).all()
        assert r.checksum == I.pixel_checksum(got)
    assert len(out) == 16


def test_rotation_matches_numpy_on_squares():
    a = np.arange(5 * 5 * 3, dtype=np.uint8).reshape(5, 5, 3)
    assert (I.rotate_array(a, 90) == np.rot90(a, 1)).all()
    assert (I.rotate_array(a, 270) == np.rot90(a, 3)).all()


@settings(max_examples=40, deadline=None)
@given(arrays(np.uint8, st.tuples(st.integers(1, 9), st.integers(1, 9), st.just(3))))
def test_mirror_twice_is_identity(a):
    assert (I.mirror_array(I.mirror_array(a)) == a).all()


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 9).flatmap(lambda n: arrays(np.uint8, (n, n, 3))))
def test_four_quarter_turns_of_a_square(a):
    b = a
    for _ in range(4):
        b = I.rotate_array(b, 90)
    assert (b == a).all()


def test_normalize_grey_and_alpha():
    grey = np.array([[[7], [9]]], dtype=np.uint8)
    assert I.normalize_array(grey).tolist() == [[[7, 7, 7], [9, 9, 9]]]
    bgra = np.array([[[1, 2, 3, 200]]], dtype=np.uint8)
    assert I.normalize_array(bgra).tolist() == [[[1, 2, 3]]]


def test_undecodable_rows_are_left_out_or_kept(spark):
    df = image_rows(spark, {"ok": grid(GRID_2x2[0])}).union(
        spark.createDataFrame([("bad", ("bad", -1, -1, -1, -1, b""))], f"path string, image {IMAGE_STRUCT.simpleString()}")
    )
    assert [r.path for r in I.normalize_channels(df).collect()] == ["ok"]
    kept = I.map_images(df, lambda a: iter([(None, {})]), keep_invalid=True).collect()
    assert sorted((r.path, r.image is None) for r in kept) == [("bad", True), ("ok", False)]


def test_png_round_trip_and_jpeg_keeps_colour(spark):
    red = np.zeros((8, 12, 3), dtype=np.uint8)
    red[:, :, 2] = 250  # channel 2 is red
    df = image_rows(spark, {"red": red})
    png = I.encode_images(df, fmt="png").select("path", "encoded")
    back = I.decode_images(png, content_col="encoded").collect()[0].image
    assert (back.height, back.width, back.nChannels) == (8, 12, 3)
    assert np.frombuffer(back.data, dtype=np.uint8).reshape(8, 12, 3).tolist() == red.tolist()
    jpg = I.encode_images(df).select("path", "encoded")
    head = jpg.select(F.hex(F.substring("encoded", 1, 3))).collect()[0][0]
    assert head == "FFD8FF"
    again = I.image_channel_means(I.decode_images(jpg, content_col="encoded").select("path", "image")).collect()[0]
    assert again.mean_r > 240 and again.mean_b < 10


def test_text_is_not_an_image(spark):
    # Made-up text stored where an image is expected.
    df = spark.createDataFrame([("t", bytearray(b"salt experiment notes"))], "path string, content binary")
    img = I.decode_images(df).collect()[0].image
    assert (img.height, img.width, img.nChannels) == (-1, -1, -1)
    assert I.decode_images(df, drop_invalid=True).count() == 0


def test_expanded_rotation_is_lossless():
    a = np.arange(2 * 4 * 3, dtype=np.uint8).reshape(2, 4, 3)
    r = I.rotate_array(a, 90, expand=True)
    assert r.shape == (4, 2, 3)
    assert (I.rotate_array(r, 270, expand=True) == a).all()


def test_fail_on_invalid_names_the_path(spark):
    import pytest

    df = spark.createDataFrame([("s3a://b/x/notes.jpeg", bytearray(b"text"))], "path string, content binary")
    with pytest.raises(Exception, match="notes.jpeg"):
        I.decode_images(df, fail_invalid=True).collect()


def test_column_decoder_equals_the_image_source(spark, tmp_path):
    from screenlens.functions.paths import normalize_file_uri
    from screenlens.sources.files import scan_images, write_files

    rng = np.random.default_rng(7)
    arrays = {f"s3a://b/train-jpg/Clear/{i} x.jpeg": rng.integers(0, 256, (3 + i, 5, 3), dtype=np.uint8) for i in range(4)}
    encoded = I.encode_images(image_rows(spark, arrays), fmt="png").select("path", F.col("encoded").alias("content"))
    write_files(encoded, rebase_to=("s3a://", str(tmp_path)))
    ours = {r.path: (r.image.height, r.image.width, r.image.nChannels, bytes(r.image.data))
            for r in scan_images(spark, f"{tmp_path}/*/*/*/*.jpeg").collect()}
    builtin = spark.read.format("image").load(f"{tmp_path}/*/*/*/*.jpeg")
    theirs = {r.p: (r.image.height, r.image.width, r.image.nChannels, bytes(r.image.data))
              for r in builtin.select(normalize_file_uri(F.col("image.origin")).alias("p"), "image").collect()}
    assert ours == theirs and len(ours) == 4


def test_codecs_use_no_temporary_files(spark):
    I.decode_images(spark.createDataFrame([("a", bytearray(b"no image"))], "path string, content binary")).collect()
    assert not spark._jvm.javax.imageio.ImageIO.getUseCache()


def test_files_of_one_row_group_are_decoded_by_many_tasks(spark, workdir, monkeypatch):
    monkeypatch.setattr(files, "FILES_PER_TASK", 20)
    pixels = image_rows(spark, {f"s3a://b/train-jpg/Clear/{i}.jpeg": grid(GRID_4x2[0]) for i in range(60)})
    stored = I.encode_images(pixels, fmt="png").select("path", F.length("encoded").cast("bigint").alias("length"), F.col("encoded").alias("content"))
    broken = spark.createDataFrame([("s3a://b/train-jpg/Clear/x.jpeg", 3, b"abc")], stored.schema)
    stored.union(broken).coalesce(1).write.parquet(f"{workdir}/image_files.parquet")
    decoded = I.decode_images(read_image_files(spark, workdir)).select("image.width", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.width for r in decoded) == [-1] + [4] * 60
    assert len({r.task for r in decoded}) > 1
    report = invalid_images_report(spark, workdir)
    assert [tuple(r) for r in report.collect()] == [("s3a://b/train-jpg/Clear/x.jpeg", 3, "undecodable")]
    # The decoder runs where the files were dealt to, not where the one row group is read.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert DECODE_FN not in plan.partition("RepartitionByExpression")[2]
