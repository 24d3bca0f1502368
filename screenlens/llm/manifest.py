"""Merkle manifest of a table of documents, and the check of received texts against it.

Every row is a leaf. Runs of three nodes are hashed into one, first within each
source, then over the sources, until one root is left. A leaf's proof is the
list of siblings on its way to the root: whoever holds the root can check one
document without the others.

Proofs are made by pointer jumping. A node first knows the siblings beside it
and points to its parent. Then it joins the node it points to, appends that
node's siblings to its own and takes over its pointer, so that the distance
doubles with every join and a tree over billions of rows needs five or six. The
key of a join is shared by no more rows than lie below one node at that
distance, so that a large source is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlens.llm.common import numbered
from screenlens.session import cut_lineage

#: Nodes hashed into one.
RUN = 3
#: Columns that a leaf seals, in this order.
SEALED = ("doc_id", "source", "lang", "n_chars", "text")
#: A node is named by its first leaf and its level; levels over the sources begin at SOURCE_LEVELS.
LEVELS = 64
SOURCE_LEVELS = 40
#: Parts into which the rows of a source are dealt when they look up their source.
SALTS = 64


def leaf_digest(*columns: Column) -> Column:
    """Digest of one row's values: each as its number of bytes, a colon and the value; ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root to which a leaf's digest and its proof lead."""
    text = lambda digests: F.lower(F.hex(digests))
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(text(beside["left"]), digest, text(beside["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.lower(F.hex(F.concat(beside["left"], beside["right"])))), ""), 256)


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """One node for each run of a tree's ``nodes``, with the nodes it was hashed from."""
    child = F.struct("id", "height", "digest", "row")
    runs = nodes.groupBy("tree", "size", F.expr(f"pos div {RUN}").alias("pos")).agg(F.sort_array(F.collect_list(child)).alias("children"))
    digests = F.array_join(F.transform("children", lambda c: F.lower(F.hex(c["digest"]))), "")
    return runs.select(
        "tree",
        F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"),
        "pos",
        (F.expr(f"children[0].id div {LEVELS} * {LEVELS}") + level).alias("id"),
        (F.array_max("children.height") + 1).alias("height"),
        F.unhex(F.sha2(digests, 256)).alias("digest"),
        "children",
    )


def _grown(nodes: DataFrame, largest: int, first_level: int) -> tuple[DataFrame, list[DataFrame]]:
    """Hash trees of at most ``largest`` nodes up to their tops: the tops, and all runs on the way."""
    row = nodes.schema["row"].dataType
    tops, runs = nodes.where("size = 1"), []
    while largest > 1:
        runs.append(cut_lineage(_parents(nodes.where("size > 1"), first_level + len(runs))))
        nodes = runs[-1].drop("children").withColumn("row", F.lit(None).cast(row))
        tops = tops.unionByName(nodes.where("size = 1"))
        largest = -(-largest // RUN)
    return tops, runs


def _beside(runs: DataFrame) -> DataFrame:
    """A pointer from every hashed node to its parent, with the siblings at its left and right."""
    placed = runs.select(F.col("id").alias("up"), "children.digest", F.posexplode("children").alias("i", "child"))
    joined = lambda part: F.unhex(F.array_join(F.transform(part, lambda d: F.hex(d)), ""))
    left, right = F.slice("digest", F.lit(1), F.col("i")), F.slice("digest", F.col("i") + 2, F.lit(RUN))
    return placed.select("child.*", "up", F.array(F.struct(joined(left).alias("left"), joined(right).alias("right"))).alias("proof"))


def build_manifest(docs: DataFrame, *carried: str) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof)`` and the ``carried`` columns for every row of ``docs``.

    ``docs`` has the columns :data:`SEALED`; others are ignored unless carried,
    and may have any name but those of the result. Digests are lower-case hex;
    ``subroot`` is that of the row's source, and ``proof`` lists the siblings of
    each level as ``(left, right)`` in binary. Rows of a source are ordered by
    doc_id, NULL first; rows that share one by their digests. Repeated rows are
    leaves of their own, rows without a source are a source that comes first, and
    an empty table gives no rows.
    """
    depth = F.size(F.filter(F.array(*(F.lit(RUN**k) for k in range(SOURCE_LEVELS - 1))), lambda p: p < F.col("size")))
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")
    leaves = docs.select(name, "doc_id", leaf_digest(*map(F.col, SEALED)).alias("leaf"), F.struct(F.lit(0).alias("_"), *carried).alias("carried"))
    leaves = numbered(leaves.withColumn("leaf", F.unhex("leaf")), ["name", "doc_id", "leaf"], "place")
    sources = numbered(leaves.groupBy("name").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")), ["first"], "tree")
    total, largest = sources.agg(F.count(F.lit(1)), F.max("size")).first()

    salted = sources.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    nodes = leaves.withColumn("salt", F.pmod("place", F.lit(SALTS)).cast("int")).join(salted, ["name", "salt"]).select(
        "tree", "size", (F.col("place") - F.col("first")).alias("pos"), (F.col("place") * LEVELS).alias("id"), F.lit(0).alias("height"),
        F.col("leaf").alias("digest"), F.struct("doc_id", depth.alias("depth"), "carried").alias("row"),
    )
    subroots, inner = _grown(cut_lineage(nodes), largest or 0, 1)
    over_all = subroots.select(F.lit(-1).cast("bigint").alias("tree"), F.lit(total).alias("size"), F.col("tree").alias("pos"), "id", "height", "digest", "row")
    tops, outer = _grown(over_all, total, SOURCE_LEVELS)
    tops = cut_lineage(tops)
    root = tops.select(F.lower(F.hex("digest"))).first()

    no_siblings = F.array().cast("array<struct<left:binary,right:binary>>")
    pointers = tops.select("id", "height", "digest", "row", F.lit(None).cast("bigint").alias("up"), no_siblings.alias("proof"))
    for runs in inner + outer:
        pointers = pointers.unionByName(_beside(runs))
    distance = 1
    while distance <= len(inner) + len(outer):
        pointers = cut_lineage(_jumped(pointers, distance))
        distance *= 2

    leaf = F.lower(F.hex("digest"))
    return pointers.select(
        "row.doc_id",
        leaf.alias("leaf"),
        fold_proof(leaf, F.slice("proof", F.lit(1), F.col("row.depth"))).alias("subroot"),
        F.lit(root and root[0]).alias("root"),
        "proof",
        *(F.col("row.carried")[c].alias(c) for c in carried),
    )


def _jumped(pointers: DataFrame, distance: int) -> DataFrame:
    """Double the distance of all pointers; only leaves and nodes that later jumps can reach stay."""
    above = pointers.where(F.col("height") >= distance).select(F.col("id").alias("at"), F.col("up").alias("next"), F.col("proof").alias("further"))
    moving = pointers.where((F.col("height") == 0) | (F.col("height") >= 2 * distance))
    # A pointer that has passed the root matches nothing; its own negative key keeps such rows apart.
    jumped = moving.join(above, F.coalesce("up", -1 - F.col("id")) == F.col("at"), "left")
    return jumped.select("id", "height", "digest", "row", F.col("next").alias("up"), F.when(F.col("further").isNull(), F.col("proof")).otherwise(F.concat("proof", "further")).alias("proof"))


def verify_texts(docs: DataFrame, received: str) -> DataFrame:
    """Seal the documents and check the texts in the column ``received``, one per document, against the manifest.

    ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``:
    ``folded_root`` is the root to which the received text leads, and
    ``verified`` tells whether it is the sealed one. A NULL text differs from an
    empty one. Odd rows are treated as in :func:`build_manifest`.
    """
    sealed = [F.col(received if c == "text" else c) for c in SEALED]
    checked = docs.select(*SEALED, leaf_digest(*sealed).alias("received_leaf"))
    folded = fold_proof(F.col("received_leaf"), F.col("proof"))
    found = build_manifest(checked, "received_leaf").withColumn("folded_root", folded)
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
