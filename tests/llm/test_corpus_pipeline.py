"""The corpus pipeline keeps the documents' columns and each stage's decisions."""

import os


def test_stages_follow_each_other(spark, data_root):
    import corpus_pipeline

    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = [docs.count()]
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tables).cache()
        assert kept.columns == docs.columns
        counts.append(kept.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] // 2
    assert corpus_pipeline.run(spark, tables).count() == counts[-1]
