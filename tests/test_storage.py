"""Files on shared storage: names, connections, bounded batches, vanished sources and exclusive commits."""

import os

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from screenlens.sources import files
from screenlens.sources.results import commit_staged, read_results, staging_dir


def test_one_connection_and_raw_names(workdir):
    roots = []

    def connect(root):
        roots.append(root)
        return pafs.SubTreeFileSystem(workdir, pafs.LocalFileSystem()), "/store"

    writer = files.FileTreeWriter({"reject_dir": "hdfs://host/rejects"}, lambda: files.FileClient(connect))
    batch = pa.table({
        "path": ["hdfs://host/a b.jpeg", "hdfs://host/50%_x.jpeg", "hdfs://host/a b.jpeg", None, "hdfs://host/gone.jpeg"],
        "content": [b"old", b"", b"new", b"no path", None],
        "reject": ["1", "2", "3", "4", "5"],
        "reject_length": [3, 0, 3, 7, None],
    }).to_batches()[0]
    assert writer.write(iter([batch])).count == 3
    assert roots == ["hdfs://host"]
    store = os.path.join(workdir, "store")
    assert sorted(os.listdir(store)) == ["50%_x.jpeg", "a b.jpeg", "rejects"]
    with open(os.path.join(store, "a b.jpeg"), "rb") as fh:
        assert fh.read() == b"new"
    assert pq.read_table(os.path.join(store, "rejects")).to_pylist() == [{"path": "4", "length": 7}, {"path": "5", "length": None}]


def test_batches_are_cut_by_bytes(monkeypatch):
    monkeypatch.setattr(files, "MAX_BATCH_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"n": [1, 2, 3, 4, 5]})
    pieces = list(files.with_content(batch, iter([b"x" * 6, b"y" * 6, None, b"z" * 20, b""])))
    assert [p["n"].to_pylist() for p in pieces] == [[1, 2], [3, 4], [5]]
    assert [c for p in pieces for c in p["content"].to_pylist()] == [b"x" * 6, b"y" * 6, None, b"z" * 20, b""]


def test_one_of_two_writers_with_a_batch_id_wins(spark, workdir):
    rows = spark.range(3).select(F.col("id").cast("string"), F.lit(True).alias("crystal"))
    staged = [staging_dir(workdir, "b") for _ in range(2)]
    for folder in staged:
        rows.write.parquet(folder)
    assert [commit_staged(spark, folder, workdir, "b") for folder in staged] == [True, False]
    assert read_results(spark, workdir).count() == 3
    assert not [n for n in os.listdir(f"{workdir}/batch=b") if n.startswith("b-")]
