"""Remove passages that already stand earlier in the corpus, by prefix-free parsing.

Content-defined triggers cut every text into phrases: runs of neighbouring
100-byte windows that share a trigger. Equal windows have equal triggers at
equal places, so phrases are only compared with those of the same trigger, and
the distinct ones form a dictionary that is much smaller than a repetitive
corpus. A phrase that occurs before is a repeat as a whole. Only dictionary
phrases with rivals of the same trigger have their windows compared, by hash;
no suffixes are sorted, as only equal windows matter here. Copies of
whole texts are set aside first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.llm.common import join_ids, map_slices, numbered
from screenlens.llm.phrases import SEGMENT, RollingHash, phrases_of
from screenlens.session import cut_lineage, ship_package

#: Bytes that have to occur earlier for a passage to be a repeat.
WINDOW = 100
#: Most numbers in lists that are broadcast to the texts (8 bytes each); longer ones are joined by a shuffle.
MAX_BROADCAST_NUMBERS = 4_000_000


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _phrase_rows(docs: DataFrame) -> DataFrame:
    """``(trigger, content, doc_id, place)`` of every phrase; ``place`` holds its first window and, in the last byte, their number."""

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        parsed = [phrases_of(_bytes_of(t), WINDOW) for t in batch["text"].to_pylist()]
        owner = np.repeat(np.arange(len(parsed)), [len(p.start) for p in parsed])
        trigger, content, start, windows = (np.concatenate(c) for c in zip(*parsed))
        return pa.RecordBatch.from_arrays(
            [pa.array(trigger.view(np.int64)), pa.array(content.view(np.int64)), batch["doc_id"].take(pa.array(owner)), pa.array(start << 8 | windows)],
            ["trigger", "content", "doc_id", "place"],
        )

    return map_slices(docs.select("doc_id", "text"), parse, "trigger bigint, content bigint, doc_id bigint, place bigint")


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Runs of bytes that sorted ranges cover, as starts and ends in turn."""
    if not len(starts):
        return starts
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return np.column_stack([starts[new], reach[np.r_[new[1:] - 1, len(reach) - 1]]]).ravel()


def _covered(places: DataFrame) -> DataFrame:
    """``(doc_id, runs)``: the bytes covered by ``(doc_id, place)``."""

    def merge(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = []
        for places in batch["places"].to_pylist():
            own = np.sort(np.array(places, np.int64))
            runs.append(_runs(own >> 8, (own >> 8) + (own & 255) + WINDOW - 1))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, pa.list_(pa.int64()))], ["doc_id", "runs"])

    return map_slices(places.groupBy("doc_id").agg(F.collect_list("place").alias("places")), merge, "doc_id bigint, runs array<bigint>")


def _with_lists(docs: DataFrame, lists: DataFrame, column: str, how: str) -> DataFrame:
    """Join each document with its list of numbers; short lists are broadcast, so that no text moves."""
    lists = cut_lineage(lists)
    total = lists.agg(F.coalesce(F.sum(F.size(column) + 2), F.lit(0))).first()[0]
    return docs.join(F.broadcast(lists) if total <= MAX_BROADCAST_NUMBERS else lists, "doc_id", how)


def _window_rows(rivals: DataFrame) -> DataFrame:
    """``(window, doc_id, place)``: the hash of each window of the phrases in ``rivals (doc_id, text, places)``."""
    ship_package(rivals.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, places in zip(batch["doc_id"], batch["text"].to_pylist(), batch["places"].to_pylist()):
                data, own = _bytes_of(text), np.sort(np.array(places, np.int64))
                for offset in range(0, len(data), SEGMENT):
                    here = own[(own >> 8 >= offset) & (own >> 8 < offset + SEGMENT)]
                    if len(here):
                        counts = here & 255
                        start = np.repeat((here >> 8) - offset, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                        windows = RollingHash(data[offset : offset + SEGMENT + 2 * WINDOW]).between(start, start + WINDOW)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(windows.view(np.int64)), pa.repeat(doc_id, len(start)), pa.array(start + offset << 8 | 1)], ["window", "doc_id", "place"]
                        )

    return rivals.mapInArrow(hashed, "window bigint, doc_id bigint, place bigint")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for each row of ``docs (doc_id bigint, text)``.

    Every byte goes that lies in a 100-byte string which also starts earlier:
    in a document with a smaller id, or before in the same one. ``removed``
    lists the removed runs as starts and ends in turn, ``kept`` holds the other
    bytes. Texts under 100 bytes, empty and NULL ones lose nothing. Rows that
    share an id are taken in the order of their texts; other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _remove_repeats(docs)
    rows = numbered(docs, ["doc_id", "text"], "row")
    cut = _remove_repeats(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    return rows.select("row", "doc_id").join(cut, "row").drop("row")


def _remove_repeats(docs: DataFrame) -> DataFrame:
    digests = docs.where(F.octet_length("text") >= WINDOW).select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = cut_lineage(digests.join(firsts, "digest").where("doc_id > first").select("doc_id"))

    same = Window.partitionBy("trigger", "content")
    phrases = _phrase_rows(join_ids(docs, copies, "left_anti")).select(
        "*", (F.min("content").over(Window.partitionBy("trigger")) != F.max("content").over(Window.partitionBy("trigger"))).alias("rivals")
    )
    phrases = phrases.withColumn("repeat", F.struct("doc_id", "place") > F.min(F.struct("doc_id", "place")).over(same))
    marked = cut_lineage(phrases.where("repeat or rivals").select("doc_id", "place", "repeat"))

    rivals = marked.where("not repeat").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    windows = _window_rows(_with_lists(docs, rivals, "places", "inner").select("doc_id", "text", "places"))
    later = F.struct("doc_id", "place") > F.min(F.struct("doc_id", "place")).over(Window.partitionBy("window"))
    repeats = windows.withColumn("repeat", later).where("repeat").select("doc_id", "place")

    runs = _covered(marked.where("repeat").select("doc_id", "place").union(repeats))
    whole = copies.distinct().select("doc_id", F.array(F.lit(0), F.lit(1 << 40)).cast("array<bigint>").alias("runs"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, kept = [], [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
            data = (text or "").encode()
            edges = [min(e, len(data)) for e in runs or []]
            sizes.append(len(data))
            removed.append(edges)
            kept.append(b"".join(data[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(data)])))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.int64())), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
        )

    return map_slices(_with_lists(docs, runs.union(whole), "runs", "left").select("doc_id", "text", "runs"), cut, "doc_id bigint, n_bytes bigint, removed array<bigint>, kept binary")


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of what is kept, for each document."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.floor(F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
