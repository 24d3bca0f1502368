"""Classification waves and resume, streaming exactly-once, models and training, on trees built here."""

import os

import numpy as np
from pyspark.sql import functions as F
from screenlens.models.ranking import PooledLinearModel, rank_images
from screenlens.operators import images as I
from screenlens.sources.files import write_files
from screenlens.sources.results import append_batch, read_results
from screenlens.streaming import jobs as S

# Made-up tree: paths, classes and pixel bytes invented for these tests.
PATHS = [f"s3a://bucket/{s}-jpg/{c}/{i}.jpeg" for i, (s, c) in enumerate(
    [("train", "Clear"), ("train", "Crystals"), ("test", "Other"), ("test", "Crystals"), ("train", "Precipitate")] * 6)]


def png_tree(spark, root, bright_every=2):
    rows = []
    for i, p in enumerate(PATHS):
        a = np.full((6, 8, 3), 40 + (150 if "Crystals" in p else 0), dtype=np.uint8)
        a[0, 0, 0] = i % 7
        rows.append((p, (p, 6, 8, 3, 16, a.tobytes())))
    df = spark.createDataFrame(rows, "path string, image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>")
    enc = I.encode_images(df, fmt="png").select("path", F.col("encoded").alias("content"))
    write_files(enc, rebase_to=("s3a://", root))
    return enc


def test_ranking_model_ties_and_batches(spark, workdir):
    model = PooledLinearModel(["Other", "Clear"], [[0, 0, 0, 0], [0, 0, 0, 0]], [1, 1])
    assert model.rank(np.array([[1.0, 1.0]])) == [["Clear", "Other"]]
    path = model.save(os.path.join(workdir, "m.json"))
    rows = [(f"p{i}", (f"p{i}", 2, 2, 3, 16, bytes([i] * 12))) for i in range(7)]
    df = spark.createDataFrame(rows, "path string, image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>")
    a = {r.path: r.classes for r in rank_images(df, path, batch_size=1).collect()}
    b = {r.path: r.classes for r in rank_images(df.repartition(16), path, batch_size=5).collect()}  # empty partitions too
    assert a == b and len(a) == 7


def test_stream_counts_equal_batch_and_survive_restart(spark, workdir):
    results, counts, ckpt = (os.path.join(workdir, n) for n in ("results", "counts", "ckpt"))
    v = spark.createDataFrame([("a", True), ("b", False), (None, None), ("a", True)], "id string, crystal boolean")
    append_batch(v, results, "1")
    S.stream_verdict_counts(spark, results, counts, ckpt, available_now=True).awaitTermination()
    assert S.latest_counts(spark, counts).collect()[0].asDict() == {"crystals": 2, "junk": 1}
    append_batch(v, results, "2")
    S.stream_verdict_counts(spark, results, counts, ckpt, available_now=True).awaitTermination()
    S.stream_verdict_counts(spark, results, counts, ckpt, available_now=True).awaitTermination()
    assert S.latest_counts(spark, counts).collect()[0].asDict() == {"crystals": 4, "junk": 2}


def test_stream_new_files_once_each(spark, workdir):
    tree, results, ckpt = (os.path.join(workdir, n) for n in ("tree", "results", "ckpt"))
    enc = png_tree(spark, tree)
    S.stream_classify_new_files(spark, results, ckpt, f"{tree}/*/*-jpg/*/*.jpeg", (tree, "s3a://"),
                                available_now=True, max_files_per_trigger=7).awaitTermination()
    extra = enc.limit(2).withColumn("path", F.regexp_replace("path", r"\.jpeg$", "-late.jpeg"))
    write_files(extra, rebase_to=("s3a://", tree))
    # Late files whose modification time lies years before the files already seen.
    old = 1577836800  # 2020-01-01
    for d, _, names in os.walk(tree):
        for n in names:
            if n.endswith("-late.jpeg"):
                os.utime(os.path.join(d, n), (old, old))
    S.stream_classify_new_files(spark, results, ckpt, f"{tree}/*/*-jpg/*/*.jpeg", (tree, "s3a://"),
                                available_now=True).awaitTermination()
    ids = [r.id for r in read_results(spark, results).collect()]
    assert len(ids) == len(set(ids)) == len(PATHS) + 2


def test_small_triggers_start_one_task_and_keep_the_callers_settings(spark, workdir):
    tree, results, ckpt = (os.path.join(workdir, n) for n in ("tree", "results", "ckpt"))
    png_tree(spark, tree)
    settings = spark.conf.getAll
    S.stream_classify_new_files(spark, results, ckpt, f"{tree}/*/*-jpg/*/*.jpeg", (tree, "s3a://"),
                                available_now=True, max_files_per_trigger=20).awaitTermination()
    batches = [os.listdir(os.path.join(results, b)) for b in os.listdir(results) if b.startswith("batch=")]
    assert [sum(n.endswith(".parquet") and n[0] != "." for n in b) for b in batches] == [1, 1]
    assert sorted(r.id for r in read_results(spark, results).collect()) == sorted(PATHS)
    assert spark.conf.getAll == settings


def test_counts_folder_keeps_recent_epochs(spark, workdir):
    results, counts, ckpt = (os.path.join(workdir, n) for n in ("results", "counts", "ckpt"))
    v = spark.createDataFrame([("a", True)], "id string, crystal boolean").coalesce(1)
    for k in range(3):
        append_batch(v, results, str(k))
    S.stream_verdict_counts(spark, results, counts, ckpt, available_now=True, keep_epochs=1,
                            max_files_per_trigger=1).awaitTermination()
    assert S.latest_counts(spark, counts).collect()[0].asDict() == {"crystals": 3, "junk": 0}
    assert len([d for d in os.listdir(counts) if d.startswith("batch=")]) == 1


def test_command_line_classify_and_report(spark, workdir, data_root, capsys):
    from screenlens.__main__ import main

    tree, results = os.path.join(workdir, "tree"), os.path.join(workdir, "results")
    png_tree(spark, tree)
    assert main(["classify", "--glob", f"{tree}/*/*-jpg/*/*.jpeg", "--results", results]) == 0
    assert f"{len(PATHS)} verdicts" in capsys.readouterr().out
    out = os.path.join(workdir, "report")
    assert main(["report", "verdict_counts", "--tables", os.path.join(data_root, "sf0.01"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_splits_as_one_scan_or_a_union(spark):
    from screenlens.operators.tree import assemble_splits, train_test, union_labelled

    df = spark.createDataFrame([(p,) for p in PATHS] + [("s3a://bucket/train-jpg/Unknown/x.jpeg",)], "path string")
    train, test = train_test(df)
    assert train.count() + test.count() == len(PATHS)
    both = union_labelled([train, test])
    assert sorted(r.path for r in both.collect()) == sorted(r.path for r in assemble_splits(df).collect())


def test_new_checkpoint_never_collides_with_old_epochs(spark, workdir):
    results, counts = os.path.join(workdir, "results"), os.path.join(workdir, "counts")
    v = spark.createDataFrame([("a", True), ("b", False)], "id string, crystal boolean")
    append_batch(v, results, "1")
    S.stream_verdict_counts(spark, results, counts, os.path.join(workdir, "ckpt1"), available_now=True).awaitTermination()
    append_batch(v, results, "2")
    # A fresh checkpoint starts again at epoch 0; its counts must still be committed.
    S.stream_verdict_counts(spark, results, counts, os.path.join(workdir, "ckpt2"), available_now=True).awaitTermination()
    assert S.latest_counts(spark, counts).collect()[0].asDict() == {"crystals": 2, "junk": 2}
