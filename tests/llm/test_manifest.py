"""The Merkle manifest against a tree hashed in plain Python."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from screenlens.llm import manifest

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string, root string, received string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def top_and_proofs(nodes):
    below, proofs = [[i] for i in range(len(nodes))], ["" for _ in nodes]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 3):
            for i in range(start, min(start + 3, len(nodes))):
                for leaf in below[i]:
                    proofs[leaf] += "".join(nodes[start:i] + nodes[i + 1 : start + 3])
        below = [sum(below[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def test_roots_and_proofs_equal_a_plain_tree(spark):
    # Made-up texts; every fourth one was altered on its way.
    sources = ["b"] * 40 + ["B", "é", None, None, ""] + ["a"] * 9
    rows = [(i * 3 % 101, s, "en", i, f"text\n{i}é" if i % 7 else None, "x", f"text\n{i}é" if i % 4 else "other") for i, s in enumerate(sources)]
    rows = [r if r[4] is not None or r[6] == "other" else (*r[:6], None) for r in rows]
    groups = defaultdict(list)
    for row in sorted(rows):
        sealed = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])
        groups[row[1]].append((row[0], digest(sealed)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: top_and_proofs([leaf for _, leaf in groups[s]]) for s in order}
    root, outer = top_and_proofs([tops[s][0] for s in order])
    want = {
        doc_id: (leaf, tops[s][0], root, digest(inner + above))
        for s, above in zip(order, outer) for (doc_id, leaf), inner in zip(groups[s], tops[s][1])
    }
    found = manifest.verify_texts(spark.createDataFrame(rows, COLUMNS).repartition(5), "received").collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == want
    altered = {r[0] for r in rows if r[4] != r[6]}
    assert altered and all(r.verified == (r.doc_id not in altered) == (r.folded_root == root) for r in found)


def test_odd_tables(spark):
    one = [(None, None, None, None, None, "x", None)]
    assert manifest.build_manifest(spark.createDataFrame([], COLUMNS)).count() == 0
    lone = manifest.build_manifest(spark.createDataFrame(one, COLUMNS)).first()
    assert lone.leaf == lone.subroot == lone.root == digest("-----") and lone.proof == []
    repeated = manifest.build_manifest(spark.createDataFrame(one * 5 + [(1, "s", "en", 9, "long " * 100_000, "x", None)], COLUMNS), "received")
    assert repeated.count() == 6 and repeated.columns[-1] == "received"
    assert repeated.where(manifest.fold_proof(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
