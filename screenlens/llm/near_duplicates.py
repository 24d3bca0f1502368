"""Near-duplicate documents: a multi-index Hamming join of b-bit MinHash signatures.

A document's signature holds 16 bits of each of its MinHashes. Signatures are
cut into chunks, and each chunk gives one key per place that may differ: the
hash of its other places. By the pigeonhole principle two signatures that
differ in at most ``2 * chunks - 1`` places share a key; the number of chunks
is set so that documents at the threshold miss each other with a chance below
one in ten million. What shares a key is compared by a second signature of one
bit per MinHash, and links are confirmed on the full shingle sets.

Copies are never compared with each other: equal shingle sets are one class. In
a bucket of equal keys every class is first compared with the bucket's smallest
and largest id only, which joins most of a large group. Components that are still
apart but share keys are then compared in blocks that count common shingles by
matrix products and return only links that connect something.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.common import join_ids, map_slices, paired_blocks, spanning_links
from screenlens.llm.shingles import mixed, shingle_set
from screenlens.operators.components import connected_components
from screenlens.session import cut_lineage

#: Places of a chunk; one of them may differ.
CHUNK = 5
#: Chance to miss a pair of documents at the threshold.
MISS = 1e-7
#: MinHashes in the signature of one bit each, and how many standard deviations of its distance are allowed.
BITS = 128
DEVIATIONS = 5.5
#: Shingles hashed at a time.
BLOCK = 512
#: Documents of each side compared in one task at a time, and shingles counted at a time.
PAIR_BLOCK = 256
COLUMNS = 8192

_random = np.random.default_rng(20_240_602)
_FACTORS = _random.integers(1 << 63, size=BITS, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _random.integers(1 << 63, size=BITS, dtype=np.uint64)


def chunk_count(similarity: float) -> int:
    """Chunks needed so that documents of this similarity share a key but for a chance of :data:`MISS`."""
    within_one = similarity**CHUNK + CHUNK * (1 - similarity) * similarity ** (CHUNK - 1)
    chunks = math.ceil(math.log(MISS) / math.log(1 - within_one))
    if chunks * CHUNK > BITS:
        raise ValueError(f"similarity {similarity} is too low for signatures of {BITS} MinHashes")
    return chunks


def _minhashes(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(BITS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), BLOCK):
        np.minimum(lowest, (shingles[start : start + BLOCK, None] * _FACTORS + _OFFSETS).min(axis=0), out=lowest)
    return mixed(lowest)


def _one_bit_each(minhashes: np.ndarray) -> np.ndarray:
    return np.packbits((minhashes >> np.uint64(20)).astype(np.uint8) & 1).view(np.int64)


def _signature(shingles: np.ndarray, chunks: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a set's chunks, and one bit per MinHash."""
    places = _minhashes(shingles)
    low = (places[: chunks * CHUNK] & np.uint64(0xFFFF)).reshape(chunks, CHUNK)
    coded = mixed(low + (np.arange(chunks * CHUNK, dtype=np.uint64).reshape(chunks, CHUNK) << np.uint64(16)))
    keys = mixed(coded.sum(axis=1, keepdims=True) - coded)  # each leaves out one place
    return keys.ravel().view(np.int64), _one_bit_each(places)


def _sketches(docs: DataFrame, words: int, chunks: int) -> DataFrame:
    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, sets, keys, bits = [], [], [], []
        for text in batch["text"].to_pylist():
            shingles = shingle_set(text, words)
            sizes.append(len(shingles))
            if not len(shingles):
                sets.append(None), keys.append(None), bits.append(None)
                continue
            own_keys, own_bits = _signature(shingles, chunks)
            sets.append(np.array([shingles.sum(), mixed(shingles).sum()]).tobytes())
            keys.append(own_keys), bits.append(own_bits)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "same", "keys", "bits"],
        )

    rows = docs.select("doc_id", "text")
    return map_slices(rows, sketch, "doc_id bigint, n_shingles bigint, same binary, keys array<bigint>, bits array<bigint>")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingle_set(t, words).view(np.int64) for t in batch["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return map_slices(docs.select("doc_id", "text"), sets, "id bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def _compared(blocks: DataFrame, percent: int) -> DataFrame:
    """Links between the left and right rows of each block, by exact counts of common shingles."""

    def compare(table: pa.Table) -> pa.Table:
        is_left = np.asarray(table["is_left"])
        ids, shingles = np.asarray(table["id"]), table["shingles"].combine_chunks()
        lengths = np.diff(np.asarray(shingles.offsets))
        owner = np.repeat(np.arange(len(ids)), lengths)
        _, which, times = np.unique(np.asarray(shingles.flatten()), return_inverse=True, return_counts=True)
        place = np.cumsum(times > 1) - 1  # only shingles that occur twice can be common
        owner, which = owner[times[which] > 1], place[which[times[which] > 1]]
        order = np.argsort(which, kind="stable")
        owner, which = owner[order], which[order]
        common = np.zeros((is_left.sum(), (~is_left).sum()), np.float32)
        for start in range(0, int(which[-1]) + 1 if len(which) else 0, COLUMNS):
            low, high = np.searchsorted(which, [start, start + COLUMNS])
            has = np.zeros((len(ids), COLUMNS), np.float32)
            has[owner[low:high], which[low:high] - start] = 1
            common += has[is_left] @ has[~is_left].T
        total = lengths[is_left][:, None] + lengths[~is_left]
        linked = 100 * common.astype(np.int64) >= percent * (total - common.astype(np.int64))
        a, b = spanning_links(linked, ids[is_left], ids[~is_left])
        return pa.table({"a": a, "b": b})

    return blocks.groupBy("cluster", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs (doc_id bigint, text)``.

    Documents link when their sets of ``words``-word shingles have at least
    ``percent`` percent of their union in common; a component is named by the
    smallest id it reaches, and that document is kept. NULL texts and texts
    without words link with nothing and are kept. Repeated rows each give a
    row; other columns are ignored.
    """
    chunks = chunk_count(percent / 100)
    sketches = cut_lineage(_sketches(docs, words, chunks))
    described = sketches.where("n_shingles > 0").groupBy("same", "n_shingles")
    classes = cut_lineage(described.agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("keys", "bits"))))

    keyed = classes.select(F.explode("keys").alias("key"), "id")
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = cut_lineage(keyed.join(shared, "key"))
    facts = classes.select("id", "n_shingles", "bits")
    near = _near_condition(percent)

    hubs = members.groupBy("id").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("low").alias("other"))
    stars = hubs.select(F.col("id").alias("a"), F.explode(F.array_distinct(F.array("low", "high", "other"))).alias("b")).where("a != b")
    stars = stars.join(_named(facts, "a"), "a").join(_named(facts, "b"), "b").where(near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sets = cut_lineage(_shingle_sets(join_ids(docs.select("doc_id", "text"), members.select(F.col("id").alias("doc_id")), "left_semi"), words).dropDuplicates(["id"]))
    links = cut_lineage(_confirmed(stars, sets, percent))

    # Components that share keys, in one step or several, form a cluster. Its largest one is linked already; all
    # others are compared with the whole cluster, as far as documents share a key with another component.
    found = connected_components(links)
    placed = cut_lineage(members.select("key", "id").join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")))
    divided = placed.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last").select("key", "first")
    open_ids = cut_lineage(placed.join(divided, "key").select("id", "component", "first").distinct())
    clusters = connected_components(open_ids.select(F.col("component").alias("a"), F.col("first").alias("b")).where("a != b").distinct())
    gathered = open_ids.select("id", "component").distinct().join(clusters.select(F.col("id").alias("component"), F.col("component").alias("cluster")), "component")
    sizes = gathered.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    gathered = cut_lineage(gathered.join(largest, "cluster"))
    more = _compared(paired_blocks(gathered, ["cluster"], "component != largest", PAIR_BLOCK).join(sets, "id"), percent)

    components = connected_components(links.union(more))
    named = classes.select("same", "n_shingles", "id").join(components, "id", "left").select("same", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles", "same").join(named, ["same", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _named(facts: DataFrame, side: str) -> DataFrame:
    return facts.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}"))


def _near_condition(percent: int) -> Column:
    """Whether sizes and one-bit signatures of ``a`` and ``b`` allow the similarity."""
    differs = (1 - percent / 100) / 2
    most = math.ceil(BITS * differs + DEVIATIONS * math.sqrt(BITS * differs * (1 - differs)))
    distance = sum(F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(BITS // 64))
    return (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (distance <= most)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; columns unchanged.

    Rows that share an id stay or go together.
    """
    return join_ids(docs, near_duplicates(docs, words, percent).where("not kept").select("doc_id"), "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents by their three-word shingles, at 85 percent."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=85)
