"""Compare two replicas of web archives by hash trees and locate what differs.

The leaves are the digests of the records in a range of file offsets, and every
node above hashes the nodes of a wider range.  Replicas are compared from the
roots down, and only the branches that differ are followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexlab.llm.rows import saved

#: Bytes of the smallest range, and how many ranges make the next wider one.
RANGE_BYTES = 1 << 20
FANOUT = 32


def _digest(*ordered: str) -> Column:
    """SHA-256 over the group's rows, in the order of the given columns."""
    rows = F.array_sort(F.collect_list(F.struct(*ordered)))
    return F.sha2(F.array_join(F.transform(rows, lambda r: F.concat_ws(":", *[r[c] for c in ordered])), "\n"), 256)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Nodes ``(replica, archive, node, digest)`` by level, ranges first, roots last.

    ``records`` has replica, archive, offset and digest.  All trees are as high as
    the longest archive needs, so equal archives have equal roots.
    """
    ranges = records.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
    levels = [saved(ranges.groupBy("replica", "archive", "node").agg(_digest("offset", "digest").alias("digest")))]
    widest = levels[0].agg(F.max("node")).first()[0] or 0
    while widest > 0:
        below = levels[-1].select("replica", "archive", F.floor(F.col("node") / FANOUT).alias("node"),
                                  F.col("node").alias("child"), "digest")
        levels.append(saved(below.groupBy("replica", "archive", "node").agg(_digest("child", "digest").alias("digest"))))
        widest //= FANOUT
    return levels


def _differing(nodes: DataFrame, key: str, replicas: tuple[str, str]) -> DataFrame:
    """``(archive, <key>, first, second)`` where the two digests are not equal."""
    first, second = (F.max(F.when(F.col("replica") == r, F.col("digest"))) for r in replicas)
    return (nodes.groupBy("archive", key).agg(first.alias("first"), second.alias("second"))
            .where(~F.col("first").eqNullSafe(F.col("second"))))


def record_digest(record: Column) -> Column:
    """SHA-256 of a record's bytes; a null record counts as an empty one."""
    return F.sha2(F.coalesce(record, F.lit(b"")), 256)


def audit(records: DataFrame, replicas: tuple[str, str]) -> DataFrame:
    """:func:`audit_digests` for records that come with their bytes in ``record``."""
    return audit_digests(records.select("replica", "archive", "offset", record_digest(F.col("record")).alias("digest")),
                         replicas)


def audit_digests(records: DataFrame, replicas: tuple[str, str]) -> DataFrame:
    """``(archive, offset, state, first, second)`` for each record that differs.

    ``records`` has a row per record and replica: replica, archive, offset (of the
    record in its archive) and digest (see :func:`record_digest`).  ``state`` is ``changed``, or
    ``missing`` or ``extra`` in the second replica; ``first`` and ``second`` are the
    digests.  Several records at one offset count as one; rows without an archive or
    offset name no place and are left out.
    Equal and empty replicas give no rows.
    """
    hashed = saved(records.where(F.col("replica").isin(*replicas) & F.col("archive").isNotNull()
                                 & F.col("offset").isNotNull())
                   .select("replica", "archive", "offset", "digest"))
    levels = hash_tree(hashed)
    bad = _differing(levels[-1], "node", replicas)
    for nodes in reversed(levels[:-1]):
        above = bad.select("archive", F.col("node").alias("parent"))
        below = nodes.withColumn("parent", F.floor(F.col("node") / FANOUT))
        bad = _differing(below.join(above, ["archive", "parent"], "left_semi"), "node", replicas)
    at = hashed.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
    suspects = (at.join(bad.select("archive", "node"), ["archive", "node"], "left_semi")
                .groupBy("replica", "archive", "offset")
                .agg(F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest")))
    state = (F.when(F.col("second").isNull(), "missing").when(F.col("first").isNull(), "extra")
             .otherwise("changed"))
    return _differing(suspects, "offset", replicas).select("archive", "offset", state.alias("state"), "first", "second")
