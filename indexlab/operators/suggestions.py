"""The nearest known text for every text that a lookup doesn't know.

Distances are edits: characters to insert, delete or replace.  A first join over the
rarest letter groups that two texts share finds a near one, and its distance bounds
the search: only texts whose length differs by no more can be as near.  So the result is exact,
however far the nearest text is, without comparing every text with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexlab.session import shuffle_tasks

#: Letters of a group, and how many of a text's rarest groups look for a near text.
GROUP_LETTERS, RAREST = 3, 3
#: Shares of the known texts; every unknown text meets each share in a task of its own.
SHARES = 64


def _letter_groups(text: str) -> Column:
    """Distinct groups of neighbouring letters; the ends count as spaces."""
    padded = F.concat(F.lit("  "), F.col(text), F.lit("  "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - GROUP_LETTERS + 1),
                                        lambda at: F.substring(padded, at, F.lit(GROUP_LETTERS))))


def _bounds(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``(kind, text, bound)``: no fewer edits than lead from each text to its nearest known one."""
    groups = known.select("kind", "other", F.explode(_letter_groups("other")).alias("group"))
    order = Window.partitionBy("kind", "text").orderBy("count", "group")
    rarest = (unknown.select("kind", "text", F.explode(_letter_groups("text")).alias("group"))
              .join(groups.groupBy("kind", "group").count(), ["kind", "group"])
              .withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= RAREST))
    tasks, group = shuffle_tasks(known.sparkSession), ["kind", "group"]
    near = (rarest.repartition(tasks, *group).join(groups.repartition(tasks, *group), group).groupBy("kind", "text")
            .agg(F.min(F.levenshtein("text", "other")).alias("near")))
    # without a common group: as many edits as the longer of the text and the shortest known one has letters
    shortest = known.groupBy("kind").agg(F.min(F.length("other")).alias("shortest"))
    return (unknown.join(shortest, "kind").join(near, ["kind", "text"], "left")
            .select("kind", "text", F.coalesce("near", F.greatest(F.length("text"), "shortest")).alias("bound")))


def nearest_known(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``(kind, text, suggestion, edits)`` for each text that isn't known, all nearest ones included.

    Both tables have a kind and a text; texts are compared within their kind, exactly as
    they are written.  Repeats and null texts are left out.  Where a kind has no known
    text at all, suggestion and edits are null.
    """
    known = known.where("text is not null").select("kind", F.col("text").alias("other")).distinct()
    unknown = (texts.where("text is not null").select("kind", "text").distinct()
               .join(known.withColumnRenamed("other", "text"), ["kind", "text"], "left_anti"))
    lengths = F.sequence(F.greatest(F.length("text") - F.col("bound"), F.lit(0)), F.length("text") + F.col("bound"))
    # most texts have one of a few lengths, and few rows make very many pairs: deal them out by shares too
    tasks, together = shuffle_tasks(known.sparkSession), ["kind", "_length", "_share"]
    wanted = (_bounds(unknown, known).withColumn("_length", F.explode(lengths))
              .withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    others = known.withColumns({"_length": F.length("other"), "_share": F.pmod(F.hash("other"), F.lit(SHARES))})
    pairs = (wanted.repartition(tasks, *together).join(others.repartition(tasks, *together), together)
             .withColumn("edits", F.expr("levenshtein(text, other, bound)")).where("edits >= 0"))
    nearest = Window.partitionBy("kind", "text").orderBy("edits")
    suggested = (pairs.withColumn("_rank", F.rank().over(nearest)).where("_rank = 1")
                 .select("kind", "text", F.col("other").alias("suggestion"), "edits"))
    return unknown.join(suggested, ["kind", "text"], "left")
