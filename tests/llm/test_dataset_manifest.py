"""Trees, proofs and folded roots against a plain recursive version."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from indexlab.llm import dataset_manifest as dm

SCHEMA = "tree string, key long, digest string, item long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf all siblings on the way up, joined."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            start = at - at % 16
            proofs[leaf] += nodes[start:at] + nodes[at + 1:start + 16]
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        place = [at // 16 for at in place]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [[1], [1, 2, 16, 17], [5000, 256, 257, 1, 300], [3] * 40])
def test_proofs_match_a_plain_tree(spark, sizes):
    names = [None, *(f"s{i:03}" for i in range(1, len(sizes)))]
    rows = [(name, 7 * i, sha(f"{name}/{i}"), i) for name, size in zip(names, sizes) for i in range(size)]
    got = {(r.tree, r.item): r for r in
           dm.manifest_proofs(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5))
           .withColumn("folded", dm.folded(F.col("leaf"), F.col("proof")))
           .withColumn("proof", dm.proof_digest(F.col("proof"))).collect()}
    assert len(got) == len(rows)
    trees = [plain_tree([r[2] for r in rows if r[0] == name]) for name in names]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    for name, (subroot, proofs), above in zip(names, trees, upper):
        for i, proof in enumerate(proofs):
            r = got[name, i]
            assert (r.subroot, r.root, r.proof, r.folded) == (subroot, root, sha(*proof, *above), root)


def test_changed_rows_do_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "Text" if i else None, None) for i in range(40)], "id long, text string, lang string")
    leaves = docs.select(F.lit("a").alias("tree"), F.col("id").alias("key"), dm.row_digest("id", "text", "lang").alias("digest"),
                         F.struct("id", F.lower("text").alias("text"), "lang").alias("item"))
    rows = (dm.manifest_proofs(leaves).select("item.*", "leaf", "root", "proof")
            .withColumn("ok", dm.folded(dm.row_digest("id", "text", "lang"), F.col("proof")) == F.col("root")).collect())
    assert {r.id for r in rows if r.ok} == {0}
    assert {r.leaf for r in rows if r.id in (0, 1)} == {sha("1:0", "--"), sha("1:1", "4:Text", "-")}


def test_odd_rows(spark):
    same = [("a", None, sha("x"), 1), ("a", None, sha("x"), 2), ("a", 3, sha("x"), 3)]
    df = spark.createDataFrame(same, SCHEMA)
    rows = dm.manifest_proofs(df).withColumn("folded", dm.folded(F.col("leaf"), F.col("proof"))).collect()
    assert {r.folded for r in rows} == {sha(*[sha("x")] * 3)} and len(rows) == 3
    assert dm.manifest_proofs(df.limit(0)).collect() == []
