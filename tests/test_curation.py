"""Onsets, groups and consensus on small made-up tables, against every choice tried in turn."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from screenlens.operators.captures import drop_onsets, onset_contradictions
from screenlens.operators.consensus import weigh_answers
from screenlens.operators.splits import group_images, split_groups
from screenlens.plans import curation


def test_onset_is_the_choice_that_the_fewest_photographs_contradict(spark):
    rnd = random.Random(8)
    day = lambda d: dt.datetime(2026, 3, d)
    rows = [(f"P{i}", "A01", f"{i}-{k}", day(rnd.randint(1, 6)), rnd.random() < 0.5) for i in range(60) for k in range(rnd.randint(1, 7))]
    photographs = spark.createDataFrame(rows, "plate string, well string, path string, imaged_at timestamp, crystal boolean")
    onsets = drop_onsets(photographs)
    review = {r.path for r in onset_contradictions(photographs, onsets).collect()}
    for r in onsets.collect():
        own = [x for x in rows if x[0] == r.plate]
        against = lambda t: [x[2] for x in own if x[4] != (t is not None and x[3] >= t)]
        choices = [None, *sorted({x[3] for x in own}, reverse=True)]
        best = min(choices, key=lambda t: len(against(t)))
        assert (r.onset_at, r.n_contradictions, r.n_scored) == (best, len(against(best)), len(own))
        assert review & {x[2] for x in own} == set(against(best))


def test_images_that_others_link_form_one_group(spark):
    images = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "2"), ("d", "2"), ("e", "3"), ("f", "4"), ("g", "5")], "path string, digest string")
    log = [("b", "P", "A"), ("b", "P", "A"), ("c", "P", "A"), ("e", "P", "a"), ("f", None, "A"), ("g", None, "A"), ("gone", "P", "a")]
    groups = group_images(images, spark.createDataFrame(log, "path string, plate string, well string"))
    assert {r.path: r.group_path for r in groups.collect()} == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "g"}


def test_a_very_large_group_leaves_the_test_set_its_size(spark):
    size = F.when(F.col("id") < 3_000, 0).otherwise(F.col("id"))
    dealt = split_groups(spark.range(10_000).select(F.col("id").alias("path"), size.cast("string").alias("group_path")), 0.2)
    assert dealt.groupBy("group_path").agg(F.count_distinct("split").alias("n")).where("n > 1").isEmpty()
    assert dealt.where("split = 'test'").count() == pytest.approx(2_000, rel=0.1)


def test_reliable_sources_count_for_more(spark):
    rnd = random.Random(2)
    truth = [rnd.random() < 0.3 for _ in range(2_000)]
    say = lambda t, right: None if rnd.random() < 0.1 else t == (rnd.random() < right)
    rows = [(i, say(t, 0.95), say(t, 0.9), say(t, 0.6)) for i, t in enumerate(truth)] + [(-1, None, None, None)]
    found, rates = weigh_answers(spark.createDataFrame(rows, "path int, a boolean, b boolean, c boolean"), ["a", "b", "c"])
    answers = {i: own for i, *own in rows}
    p = {i: sum(a is True for a in own) / n for i, own in answers.items() if (n := sum(a is not None for a in own))}
    moved = 1.0
    while moved > 1e-10:  # image by image, as the rule is stated
        s = sum(p.values()) / len(p)
        rate = lambda k, q: (1 + sum(q(i) for i in p if answers[i][k])) / (2 + sum(q(i) for i in p if answers[i][k] is not None))
        h, f = [rate(k, p.get) for k in range(3)], [rate(k, lambda i: 1 - p[i]) for k in range(3)]
        new = {}
        for i in p:
            yes, no = s, 1 - s
            for k, a in enumerate(answers[i]):
                if a is not None:
                    yes, no = yes * (h[k] if a else 1 - h[k]), no * (f[k] if a else 1 - f[k])
            new[i] = yes / (yes + no)
        moved, p = max(abs(new[i] - p[i]) for i in p), new
    got = {r.path: r.probability for r in found.collect()}
    assert got == pytest.approx(p, abs=1e-7)
    assert {r.source: r.hit_rate for r in rates.collect()} == pytest.approx(dict(zip("abc", h)), abs=1e-7)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_split_keeps_pictures_on_one_side(spark, data_root, tables):
    split = curation.split_by_drop_job(spark, f"{data_root}/{tables}").cache()
    files = spark.read.parquet(f"{data_root}/{tables}/image_files.parquet").select("path", F.md5("content").alias("picture"))
    sides = split.join(files, "path").groupBy("picture").agg(F.count_distinct("split").alias("n"))
    assert split.count() == split.select("path").distinct().count() > 0 and sides.where("n > 1").isEmpty()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_consensus_covers_every_image_with_an_answer(spark, data_root, tables):
    images = curation.consensus_labels_job(spark, f"{data_root}/{tables}")
    assert images.where("n_answers not between 1 and 3 or probability not between 0 and 1").isEmpty() and images.count() > 0
