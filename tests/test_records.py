"""TFRecord framing, Example parsing and the shard reports, on shards built here."""

import struct


def test_retried_quarantine_rows_count_once(spark):
    from screenlens.operators.records import quarantine_by_run

    rows = [("ingest", "r1", "a", None, "empty", 5), ("ingest", "r1", "a", None, "empty", 3), ("ingest", "r1", "a", 0, "empty", 4), ("ingest", "r1", "b", 1, None, 9)]
    entries = spark.createDataFrame(rows, "job string, run_id string, source string, record_index bigint, reason string, quarantined_at int")
    assert {tuple(r) for r in quarantine_by_run(entries).collect()} == {("ingest", "r1", "empty", 1, 1, 3), ("ingest", "r1", None, 0, 1, 9)}
