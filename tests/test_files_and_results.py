"""File tree writing and reading, result folders, archives and the verdict schema."""

import io
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from screenlens.operators.verdicts import conform_verdicts, verdict_counts
from screenlens.sources.files import read_files, scan_binary_files, write_files
from screenlens.sources.results import append_batch, read_results

# Made-up files for the tests: a name with a space, a hidden name, an empty file, a name with an inner dot.
ROWS = [
    ("s3a://b.bak/train-jpg/Clear/a b.jpeg", bytearray(b"one")),
    ("s3a://b.bak/train-jpg/Clear/_hidden.jpeg", bytearray(b"two")),
    ("s3a://b.bak/train-jpg/Clear/empty.jpeg", bytearray(b"")),
    ("s3a://b.bak/test-jpg/Crystals/x.v2.jpeg", bytearray(b"three")),
]


def test_write_read_and_list(spark, workdir):
    df = spark.createDataFrame(ROWS, "path string, content binary")
    write_files(df, rebase_to=("s3a://", workdir))
    write_files(df, rebase_to=("s3a://", workdir))  # a rerun overwrites the same files
    back = {r.path: bytes(r.content) for r in read_files(df.select("path"), rebase_to=("s3a://", workdir)).collect()}
    assert back == {p: bytes(c) for p, c in ROWS}
    leftovers = [n for _, _, files in os.walk(workdir) for n in files if ".tmp-" in n]
    assert leftovers == []
    listed = scan_binary_files(spark, f"{workdir}/*/*/*/*.jpeg", alias=(workdir, "s3a://"))
    assert sorted(r.path for r in listed.collect()) == [
        "s3a://b.bak/test-jpg/Crystals/x.v2.jpeg", "s3a://b.bak/train-jpg/Clear/a b.jpeg"]


def test_relative_targets_are_refused(spark):
    df = spark.createDataFrame([("relative/x.jpeg", bytearray(b"x"))], "path string, content binary")
    with pytest.raises(Exception):
        write_files(df)


def test_append_batch_is_exactly_once(spark, workdir):
    v = spark.createDataFrame([("a", True), ("a", True), (None, None), ("b", False)], "id string, crystal boolean")
    folder = os.path.join(workdir, "results")
    assert append_batch(v, folder, "1") is True
    assert append_batch(v, folder, "1") is False
    assert read_results(spark, folder).count() == 4
    append_batch(v, folder, "2")
    rows = read_results(spark, folder)
    assert rows.count() == 8
    assert verdict_counts(rows).collect()[0].asDict() == {"crystals": 4, "junk": 2}


def test_empty_table_counts_zero(spark):
    empty = spark.createDataFrame([], "id string, crystal boolean")
    assert verdict_counts(empty).collect()[0].asDict() == {"crystals": 0, "junk": 0}


def test_conform_names_the_null_column(spark):
    ok = spark.createDataFrame([("a", True)], "id string, crystal boolean")
    out = conform_verdicts(ok)
    assert [f.nullable for f in out.schema.fields] == [False, False]
    bad = spark.createDataFrame([("a", None)], "id string, crystal boolean")
    with pytest.raises(Exception, match="crystal"):
        conform_verdicts(bad).collect()


def test_md5_of_written_bytes(spark, workdir):
    df = spark.createDataFrame(ROWS[:1], "path string, content binary")
    write_files(df, rebase_to=("s3a://", workdir))
    got = read_files(df.select("path"), rebase_to=("s3a://", workdir)).select(F.md5("content")).collect()[0][0]
    import hashlib

    assert got == hashlib.md5(b"one").hexdigest()


def test_glob_matching_nothing_is_an_error(spark, workdir):
    df = spark.createDataFrame(ROWS[:1], "path string, content binary")
    write_files(df, rebase_to=("s3a://", workdir))
    with pytest.raises(Exception):
        scan_binary_files(spark, f"{workdir}/*/*/*/*.png")
    with pytest.raises(Exception):
        scan_binary_files(spark, f"{workdir}/nothing-here/*/*/*.jpeg")


def test_jdbc_writer_keeps_connections_under_the_limit(spark):
    from screenlens.sources.results import JDBC_CONNECTION_LIMIT, write_results_jdbc

    v = spark.createDataFrame([("a", True)], "id string, crystal boolean")
    with pytest.raises(ValueError, match="below"):
        write_results_jdbc(v, "jdbc:none://nowhere", "marks", connections=JDBC_CONNECTION_LIMIT)


def test_tasks_of_a_scan_do_not_grow_with_small_files(spark, workdir):
    files = spark.range(300).select(
        F.format_string("s3a://b/train-jpg/Clear/%d.jpeg", "id").alias("path"), F.encode(F.col("id").cast("string"), "UTF-8").alias("content")
    )
    write_files(files, rebase_to=("s3a://", workdir))
    listed = scan_binary_files(spark, f"{workdir}/*/*/*/*.jpeg", alias=(workdir, "s3a://"))
    assert listed.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert {(r.path, bytes(r.content)) for r in listed.collect()} == {(r.path, bytes(r.content)) for r in files.collect()}


def test_a_listing_skips_what_file_sources_skip_and_opens_no_file(spark, workdir):
    folder = os.path.join(workdir, "b", "train-jpg", "Clear")
    os.makedirs(os.path.join(folder, "folder.jpeg"))
    for name, content in {"a b%20.jpeg": b"x", "_a.jpeg": b"x", ".a.jpeg": b"x", "_k=1.jpeg": b"x", "empty.jpeg": b"", "a.JPEG": b"x"}.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    listed = scan_binary_files(spark, f"{workdir}/*/*/*/*.jpeg", alias=(workdir, "s3a://"))
    os.remove(os.path.join(folder, "a b%20.jpeg"))
    assert sorted(r.path for r in listed.select("path").collect()) == ["s3a://b/train-jpg/Clear/_k=1.jpeg", "s3a://b/train-jpg/Clear/a b%20.jpeg"]
    with pytest.raises(Exception, match="a b%20.jpeg"):
        listed.collect()
