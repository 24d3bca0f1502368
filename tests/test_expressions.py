"""Column expressions on small, hand-built rows, including odd ones."""

from pyspark.sql import functions as F

from screenlens.functions import labels as L
from screenlens.functions import paths as P
from screenlens.functions.uploads import data_uri_mime, decode_payload


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_path_verdict_is_case_sensitive_substring(spark):
    paths = ["s3a://b/train-jpg/Clear/1.jpeg", "s3a://b/train-jpg/Crystals/1.jpeg",
             "s3a://b/train-jpg/crystals/1.jpeg", "s3a://b/train-jpg/Clear/Crystal7.jpeg"]
    got = one(spark, [(p,) for p in paths], "path string", L.path_verdict("path"))
    assert got == [False, True, False, True]


def test_segments_and_labels(spark):
    rows = [("s3a://xtal.screens.bak/test-jpg/Crystals/a b.v2.JPEG",), ("s3a://b/train-jpg/Unknown/x.jpeg",), ("short",)]
    df = spark.createDataFrame(rows, "path string").select(
        P.bucket("path").alias("bucket"), P.split_folder("path").alias("split"), P.folder("path").alias("folder"),
        L.folder_label("path").alias("label"), P.strip_last_extension("path").alias("stem"),
        P.relative_path("path").alias("rel"), P.is_hidden("path").alias("hidden"),
    )
    r = df.collect()
    assert (r[0].bucket, r[0].split, r[0].folder, r[0].label) == ("xtal.screens.bak", "test-jpg", "Crystals", 1)
    assert r[0].stem == "s3a://xtal.screens.bak/test-jpg/Crystals/a b.v2"
    assert r[0].rel == "test-jpg/Crystals/a b.v2.JPEG"
    assert r[1].label is None
    assert r[2].folder is None and r[2].rel is None and r[2].stem == "short"


def test_stem_ignores_dots_in_folders(spark):
    got = one(spark, [("s3a://b.bak/x.y/name",)], "path string", P.strip_last_extension("path"))
    assert got == ["s3a://b.bak/x.y/name"]


def test_hidden_names(spark):
    got = one(spark, [("s3a://b/s/c/_x.jpeg",), ("s3a://b/s/c/.x.jpeg",), ("s3a://b/s/_c/x.jpeg",)], "path string",
              P.is_hidden("path"))
    assert got == [True, True, False]


def test_top_class_verdict(spark):
    rows = [(["Crystals", "Other"],), (["Other", "Crystals"],), ([" Crystals"],), ([],), (None,), ([None, "Crystals"],)]
    got = one(spark, rows, "classes array<string>", L.top_class_verdict("classes"))
    assert got == [True, False, False, None, None, None]


def test_exported_ids(spark):
    rows = [(" 0070 ",), ("12.0",), ("IMG_12",), ("",), ("99999999999",), ("12.",), ("7",)]
    got = one(spark, rows, "image_id string", L.exported_id("image_id"))
    assert got == [70, 12, None, None, None, None, 7]


def test_exported_verdict_is_never_null(spark):
    got = one(spark, [("Crystals",), ("Crystals ",), ("crystals",), (None,)], "label_text string",
              L.exported_verdict("label_text"))
    assert got == [True, False, False, False]


def test_data_uri_parsing(spark):
    # Made-up uploads for the test, malformed payloads included on purpose.
    rows = [("data:image/png;base64,/9j/",), ("data:image/png;base64,!!!",), ("/9j/",), (None,),
            ("data:x;base64,QUJD",), ("data:x;base64,QUI=",), ("data:x;base64,QQ==",), ("data:x;base64,QQ=",),
            ("data:x;base64,",), ("data:x;base64,Q===",), ("data:x;base64,QUI\n",)]
    df = spark.createDataFrame(rows, "contents string").select(
        data_uri_mime("contents").alias("mime"), F.hex(decode_payload("contents")).alias("hex"))
    r = df.collect()
    assert (r[0].mime, r[0].hex) == ("image/png", "FFD8FF")
    assert r[1].hex is None
    assert (r[2].mime, r[2].hex) == (None, "FFD8FF")
    assert r[3].hex is None
    assert [x.hex for x in r[4:]] == ["414243", "4142", "41", None, "", None, None]
