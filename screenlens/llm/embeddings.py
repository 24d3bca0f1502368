"""Near-duplicate vectors: an exact metric range join.

A few vectors serve as pivots; every vector's home is the cell of its nearest
pivot. It is also copied to each cell that may hold a vector within the radius:
by the triangle inequality those lie no farther from the plane between the two
pivots than the radius. Each cell is then joined on its own, in blocks, by
matrix products. Where vectors do not cluster, cells overlap more, which costs
copies but never links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.common import paired_blocks, spanning_links
from screenlens.operators.components import connected_components
from screenlens.session import cut_lineage, ship_package

#: Vectors per pivot, and the most pivots (they are broadcast); both only set the size of the cells.
CELL = 16_384
MAX_PIVOTS = 1_024
#: Vectors of each side compared in one task at a time.
BLOCK = 1_024


def _unit_vectors(column: pa.Array) -> np.ndarray:
    values = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _in_cells(vectors: DataFrame, pivots: dict[int, np.ndarray], radius: float) -> DataFrame:
    """A row for each cell a vector belongs to; ``home`` marks its own."""
    ship_package(vectors.sparkSession)
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.asarray(batch["dims"])
            for size in np.unique(dims).tolist():
                rows = batch.filter(pa.array(dims == size))
                centres = shared.value.get(size, np.eye(1, size))
                near = _unit_vectors(rows["embedding"]) @ centres.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
                to_plane = (near.max(axis=1, keepdims=True) - near) / apart[home]
                row, cell = np.nonzero(to_plane <= radius + 1e-9)
                yield pa.RecordBatch.from_arrays([*rows.take(pa.array(row)).columns, pa.array(cell), pa.array(cell == home[row])], [*rows.schema.names, "cell", "home"])

    return vectors.mapInArrow(place, "id bigint, embedding array<double>, label string, dims int, cell bigint, home boolean")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors (vec_id bigint, embedding, label)``.

    Vectors of one label link when their cosine, in double precision, is at
    least ``cosine``; a component is named by the smallest id it reaches, and
    that vector is kept. Rows with a NULL label, and vectors that are NULL,
    empty, zero or hold NULL or non-finite numbers, link with nothing, nor do
    vectors of different lengths. Rows that share an id count as one vector
    each for others, but not for each other.
    """
    embedding = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").alias("id"), embedding.alias("embedding"), F.col("label").cast("string").alias("label"), F.size("embedding").alias("dims"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = rows.where(F.col("label").isNotNull() & (F.col("dims") > 0) & finite & F.exists("embedding", lambda x: x != 0))

    every = max(CELL, math.ceil(usable.count() / MAX_PIVOTS))
    chosen = usable.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(every)) == 0).orderBy(F.xxhash64("id")).limit(2 * MAX_PIVOTS).select("dims", "embedding").collect()
    pivots = {d: _unit_vectors(pa.array([r.embedding for r in chosen if r.dims == d])) for d in {r.dims for r in chosen}}
    members = cut_lineage(_in_cells(usable, pivots, math.sqrt(2 - 2 * cosine)))

    def compare(table: pa.Table) -> pa.Table:
        is_left, ids = np.asarray(table["is_left"]), np.asarray(table["id"])
        units = _unit_vectors(table["embedding"].combine_chunks())
        left, right = ids[is_left], ids[~is_left]
        linked = (units[is_left] @ units[~is_left].T >= cosine) & (left[:, None] != right)
        a, b = spanning_links(linked, left, right)
        counts = linked.sum(axis=1)
        return pa.table({"a": np.concatenate([a, left]), "b": np.concatenate([b, left]), "n": np.concatenate([np.zeros(len(a), np.int64), counts])})

    groups = ["label", "dims", "cell"]
    found = cut_lineage(paired_blocks(members, groups, "home", BLOCK).groupBy(*groups, "i", "j").applyInArrow(compare, "a bigint, b bigint, n bigint"))
    copies = usable.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")).join(copies, "id").select("id", (F.col("n") / F.col("copies")).cast("long").alias("n_links"))
    out = rows.select("id").join(links, "id", "left").join(connected_components(found.where("a != b").select("a", "b")), "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
