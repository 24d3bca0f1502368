"""Helpers the text operators share: Arrow passes over rows, and pairs of rows dealt in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlens.session import cut_lineage, ship_package

#: Rows handed to a batch function at a time, so that outputs stay small however large Spark's batches are.
SLICE_ROWS = 512
#: Longest list of document ids that is broadcast: 8 MB of ids.
MAX_BROADCAST_IDS = 1_000_000


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a batch function to all rows in Python workers, a slice of each Arrow batch at a time."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield function(batch.slice(start, SLICE_ROWS))

    return df.mapInArrow(run, schema)


def ascii_lower(text):
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of documents with ``ids (doc_id)``; columns and their order stay.

    Up to :data:`MAX_BROADCAST_IDS` ids are broadcast, so that no text moves;
    a longer list is joined by a shuffle.
    """
    ids = cut_lineage(ids.distinct())
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", how).select(*docs.columns)


def numbered(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add each row's place in this order, from 0: its place in its sorted partition plus the sizes of those before."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    part, within = F.shiftright(name, 33), F.col(name).bitwiseAND((1 << 33) - 1)
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))  # one row per partition
    starts = F.broadcast(sizes.select("part", F.coalesce(before, F.lit(0)).alias("start")))
    return ordered.join(starts, part == F.col("part")).withColumn(name, within + F.col("start")).drop("part", "start")


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect the same ids as a matrix of links does: each linked id with the smallest it reaches there."""
    rows, columns = left.copy(), right.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns, top).min(axis=1))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], top).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            break
        rows, columns = new_rows, new_columns
    a, b = np.concatenate([left, right]), np.concatenate([rows, columns])
    return a[a != b], b[a != b]


def paired_blocks(members: DataFrame, group: list[str], left: str, size: int) -> DataFrame:
    """Deal each group's rows to tasks so that every row for which ``left`` holds meets every row of its group once.

    A group is cut into blocks of about ``size`` rows by a hash of ``id``; a
    task gets one block of left rows and one of all rows, marked by ``is_left``
    and told apart by ``group``, ``i`` and ``j``, so that no group is gathered.
    """
    counts = members.groupBy(*group).agg(
        F.ceil(F.count_if(F.expr(left)) / size).cast("int").alias("lefts"), F.ceil(F.count(F.lit(1)) / size).cast("int").alias("rights")
    ).where("lefts > 0")
    dealt = members.join(counts, group)
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    lefts = dealt.where(left).withColumn("i", own("lefts")).withColumn("j", every("rights")).withColumn("is_left", F.lit(True))
    rights = dealt.withColumn("i", every("lefts")).withColumn("j", own("rights")).withColumn("is_left", F.lit(False))
    return lefts.union(rights).drop("lefts", "rights")
