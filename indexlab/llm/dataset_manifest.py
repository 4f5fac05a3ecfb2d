"""A hash tree over the rows of a dataset, with a proof of membership for every row.

Every row is a leaf.  The leaves of one source form a tree, and the roots of the
sources form the tree above them.  Only every second level is stored, as one row
per aligned subtree; extracting proofs hashes the level between anew from the stored
one below it, takes the siblings from it and forgets it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexlab.llm.rows import broadcast_if_small
from indexlab.session import fresh_folder

#: Nodes that are hashed into one node of the next level.
FANOUT = 16
#: Leaves of a stored subtree, which spans two levels.
SPAN = FANOUT * FANOUT


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the value's length in bytes, ``:`` and the value."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _hashed(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _runs(nodes: Column) -> Column:
    """Cut an array into runs of ``FANOUT``; the last may be shorter."""
    last = F.floor((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda run: F.slice(nodes, run * FANOUT + 1, FANOUT))


def _siblings(nodes: Column, at: Column) -> Column:
    """The digests left and right of position ``at`` (from 0) in a run."""
    return F.struct(F.array_join(F.slice(nodes, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(nodes, at + 2, F.lit(FANOUT)), "").alias("right"))


def _numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """Append ``at``, the leaf's place in its tree, and ``size``, the leaves of its tree.

    One sort spreads the leaves over tasks, whatever the size of a tree.  Counts per
    tree and task then tell where each task's leaves begin.
    """
    ordered = _stored(leaves.sort(F.asc_nulls_first("tree"), F.asc_nulls_first("key"), "digest")
                      .withColumn("_seq", F.monotonically_increasing_id()), f"{folder}/ordered")
    ordered = ordered.withColumn("_task", F.shiftright("_seq", 33))
    parts = ordered.groupBy("tree", "_task").agg(F.min("_seq").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = _stored(parts.select(F.col("tree").alias("_tree"), F.col("_task").alias("_part"), "_first",
                                  F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                                  F.sum("_rows").over(tree).alias("size")), f"{folder}/starts")
    return (ordered.join(broadcast_if_small(starts), F.col("tree").eqNullSafe(F.col("_tree"))
                         & (F.col("_task") == F.col("_part")))
            .withColumn("at", F.col("_start") + F.col("_seq") - F.col("_first"))
            .select("tree", "size", "at", "digest", "item"))


def grow(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Build a tree per value of ``tree`` and return its stored levels, the lowest first.

    ``leaves`` has tree, key (by which a tree's leaves ascend, nulls first; equal keys
    by digest), digest and item (what proofs carry along).  A level has a row per
    subtree: tree, size (nodes of the tree in this level), branch (place of the
    subtree) and nodes ``(at, digest, item)``.  In the last level every tree has
    one row.  Without leaves, the only level is empty.
    """
    nodes, levels = _numbered(leaves, folder), []
    while True:
        branches = (nodes.groupBy("tree", "size", F.floor(F.col("at") / SPAN).alias("branch"))
                    .agg(F.array_sort(F.collect_list(F.struct("at", "digest", "item"))).alias("nodes")))
        levels.append(_stored(branches, f"{folder}/level-{2 * len(levels)}"))
        if (levels[-1].agg(F.max("size")).first()[0] or 0) <= SPAN:
            return levels
        nodes = levels[-1].select("tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("branch").alias("at"),
                                  _top().alias("digest"), F.lit(None).cast("string").alias("item"))


def _top() -> Column:
    """Digest that stands for a stored subtree: hashed twice, or less if its tree has no more levels."""
    digests = F.col("nodes.digest")
    once = F.transform(_runs(digests), _hashed)
    return F.when(F.col("size") > FANOUT, _hashed(once)).when(F.col("size") > 1, _hashed(digests)).otherwise(digests[0])


def roots(levels: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of every tree."""
    return levels[-1].select("tree", _top().alias("digest"))


def prove(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, item, leaf, above, proof)`` for every leaf.

    ``above`` has for each tree its ``above``, carried along, and the ``proof`` of its root.  A proof
    lists, from the leaf up, the digests left and right of each node on the way.
    """
    paths = above.withColumn("at", F.lit(0).cast("long"))
    for level in reversed(levels):
        paths = paths.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "above", "proof")
        runs = (level.join(paths, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("branch") == F.col("_at")))
                .withColumn("runs", _runs(F.col("nodes")))
                .withColumn("between", F.transform("runs", lambda run: _hashed(run["digest"])))
                .select("tree", "size", "above", "proof", "between", F.posexplode("runs").alias("nth", "run")))
        proof = F.when(F.col("size") > FANOUT, F.concat(F.array(_siblings(F.col("between"), F.col("nth"))), "proof"))
        members = (runs.withColumn("proof", proof.otherwise(F.col("proof")))
                   .select("tree", "size", "above", "proof", F.col("run.digest").alias("digests"),
                           F.posexplode("run").alias("nth", "node")))
        proof = F.when(F.col("size") > 1, F.concat(F.array(_siblings(F.col("digests"), F.col("nth"))), "proof"))
        paths = members.select("tree", F.col("node.at").alias("at"), F.col("node.item").alias("item"),
                               F.col("node.digest").alias("leaf"), "above", proof.otherwise(F.col("proof")).alias("proof"))
    return paths.drop("at")


def manifest_proofs(leaves: DataFrame, folder: str | None = None) -> DataFrame:
    """``(tree, item, leaf, subroot, root, proof)`` of every row of a dataset.

    ``leaves`` is as for :func:`grow`, with the source as tree.  Sources ascend in the
    upper tree, null first.  Repeated rows are leaves of their own, side by side.  The
    levels are written to ``folder`` (default: a new one in the session's shared
    folder).  An empty dataset has no root and gives no rows.
    """
    folder = folder or fresh_folder(leaves.sparkSession, "manifest")
    sources = grow(_stored(leaves, f"{folder}/leaves"), f"{folder}/sources")
    tops = roots(sources).select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("item"))
    upper = grow(tops, f"{folder}/dataset")
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    whole = roots(upper).select("tree", F.col("digest").alias("above"), nothing.alias("proof"))
    subroots = prove(upper, whole).select(F.col("item").alias("tree"), "proof",
                                          F.struct(F.col("leaf").alias("subroot"), F.col("above").alias("root")).alias("above"))
    return prove(sources, subroots).select("tree", "item", "leaf", "above.*", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's siblings up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)

