"""What index trees say about shares and values: components compared between
publishers, and indices rebuilt from the prices of their components.

Edge tables carry a ``source`` column (see :func:`hierarchy.tag_edges`); a node
has one row, with its parent and its weight there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexlab.session import checkpoint_dir, shuffle_tasks

_WEIGHT = "weight_within_parent_index"


def _nodes(edges: DataFrame) -> DataFrame:
    """``(source, node, parent, weight)``, one row per node."""
    return edges.dropDuplicates(["source", "item_code"]).select(
        "source", F.col("item_code").alias("node"), F.col("parent_code").alias("parent"),
        F.col(_WEIGHT).alias("weight"))


def _parents(nodes: DataFrame) -> DataFrame:
    return nodes.select("source", F.col("parent").alias("node")).where("node is not null").distinct()


def leaf_ancestors(edges: DataFrame) -> DataFrame:
    """``(source, leaf, node, share, distance)``: every node without children, with
    itself and all its ancestors.

    ``share`` is the product of the shares on the way, a child's share being its
    weight over the sum of its siblings' weights and its own; null when a weight is
    null or a sum is 0.  Every pass doubles the distance covered, so the number of
    joins follows the logarithm of the depth.  A cycle raises.
    """
    checkpoint_dir(edges.sparkSession)
    nodes = _nodes(edges)
    sums = nodes.groupBy("source", "parent").agg(F.sum("weight").alias("total"))
    steps = (nodes.join(sums, ["source", "parent"])
             .select("source", F.col("node").alias("below"), F.col("parent").alias("above"),
                     F.try_divide("weight", "total").alias("step_share")).checkpoint())
    reached = (nodes.join(_parents(nodes), ["source", "node"], "left_anti")
               .select("source", F.col("node").alias("leaf"), "node", F.lit(1.0).alias("share"),
                       F.lit(0).cast("long").alias("distance")))
    limit, length = steps.count(), 1
    while not steps.isEmpty():
        if length > limit:
            raise RuntimeError("a node is its own ancestor: the edges hold a cycle")
        further = (reached.join(steps.withColumnRenamed("below", "node"), ["source", "node"])
                   .select("source", "leaf", F.col("above").alias("node"),
                           (F.col("share") * F.col("step_share")).alias("share"),
                           (F.col("distance") + length).alias("distance")))
        reached = reached.unionByName(further).checkpoint()
        upper = steps.select("source", F.col("below").alias("above"), F.col("above").alias("top"),
                             F.col("step_share").alias("upper_share"))
        steps = (steps.join(upper, ["source", "above"])
                 .select("source", "below", F.col("top").alias("above"),
                         (F.col("step_share") * F.col("upper_share")).alias("step_share")).checkpoint())
        length *= 2
    return reached


def compare_components(edges: DataFrame, names: DataFrame) -> DataFrame:
    """``(index_name, item_name, wb_share, imf_share)`` for indices of both publishers.

    An index is an item whose two codes both have children; its components are
    the items below it, at either publisher, that have none.  A share is null where
    the item is no component or a weight on the way is missing.
    """
    parents = _parents(_nodes(edges))
    codes = {"WB": "wb_item_code", "IMF": "imf_item_code"}
    indices = names
    for source, column in codes.items():
        own = parents.where(F.col("source") == source).select(F.col("node").alias(column))
        indices = indices.join(own, column, "left_semi")
    coded = F.inline(F.array(*[F.struct(F.lit(s).alias("source"), F.col(c).alias("code"))
                               for s, c in codes.items()]))
    index_codes = indices.select(F.col("item_name").alias("index_name"), coded).withColumnRenamed("code", "node")
    item_codes = names.select("item_name", coded).withColumnRenamed("code", "leaf")
    shares = (leaf_ancestors(edges).where("distance > 0").join(index_codes, ["source", "node"])
              .join(item_codes, ["source", "leaf"]))
    return shares.groupBy("index_name", "item_name").agg(*[
        F.max(F.when(F.col("source") == s, F.col("share"))).alias(f"{s.lower()}_share") for s in codes])


#: Values of nodes as :func:`rebuild_indices` writes them, by their own height and that of their parent.
_HANDED_UP = ("source string, node string, time_period string, value double, priced_share double, parent string, "
              "weight double, total double, height int, parent_height int")


def rebuild_indices(edges: DataFrame, published: DataFrame, folder: str) -> DataFrame:
    """``(source, index_code, time_period, rebuilt_index, priced_share, published_index)``.

    ``published`` has one ``index`` per source, code and time_period; it is read twice,
    so pass a saved table.  Nodes without children are worth their published index, all
    others the mean of their children, weighted over those with a value in that period.
    Since a child without a price changes its siblings' weights, nodes are worked out
    from the bottom up, one shuffle for each height of the trees.  Values are written to
    ``folder``, split by the height of the parent, which alone reads them.
    """
    spark = edges.sparkSession
    nodes = _nodes(edges)
    heights = (leaf_ancestors(edges).groupBy("source", "node")
               .agg(F.max("distance").cast("int").alias("height"))
               .join(nodes.select("source", "node"), ["source", "node"], "left_semi"))
    totals = nodes.groupBy("source", "parent").agg(F.sum("weight").alias("total"))
    upwards = (nodes.join(heights, ["source", "node"])
               .join(heights.withColumnsRenamed({"node": "parent", "height": "parent_height"}),
                     ["source", "parent"], "left")
               .join(totals, ["source", "parent"], "left")
               .withColumn("parent_height", F.when(F.col("weight").isNotNull(), F.col("parent_height")))
               .checkpoint())
    tallest = upwards.agg(F.max("height")).first()[0] or 0
    published = published.where("index is not null").select(
        "source", F.col("code").alias("node"), "time_period", "index")

    def hand_up(values: DataFrame, height: int) -> None:
        (values.join(upwards.where(F.col("height") == height).drop("height"), ["source", "node"])
         .write.partitionBy("parent_height").parquet(f"{folder}/height={height}"))

    hand_up(published.withColumnRenamed("index", "value").withColumn("priced_share", F.lit(None).cast("double")), 0)
    for height in range(1, tallest + 1):
        children = spark.read.schema(_HANDED_UP).parquet(folder).where(F.col("parent_height") == height)
        hand_up(children.groupBy("source", F.col("parent").alias("node"), "time_period")
                .agg(F.try_divide(F.sum(F.col("value") * F.col("weight")), F.sum("weight")).alias("value"),
                     F.try_divide(F.sum("weight"), F.first("total")).alias("priced_share"))
                .where("value is not null"), height)
    return (spark.read.schema(_HANDED_UP).parquet(folder).where("height > 0")
            .join(published, ["source", "node", "time_period"], "left")
            .select("source", F.col("node").alias("index_code"), "time_period",
                    F.col("value").alias("rebuilt_index"), "priced_share",
                    F.col("index").alias("published_index")))


def change_drivers(edges: DataFrame, levels: DataFrame, folder: str) -> DataFrame:
    """``(source, index_code, time_period, component_code, share, contribution)``.

    ``levels`` has one ``index`` per source, code and month ``YYYYMmm``.  An index is a node
    with children, its components the nodes below it without any.  A month uses the
    components with a share and a level both then and a year earlier.  Their
    contributions, in percentage points, add up to the change of the index that they
    form; they are null if that index was 0.  One shuffle by component finds the level a
    year earlier and the indices above, what is used
    is written to ``folder``, and a second one by index and month adds it up, so that even
    an index with very many components spreads over tasks.
    """
    tasks = shuffle_tasks(edges.sparkSession)
    month = F.substring("time_period", 1, 4).cast("int") * 12 + F.substring("time_period", 6, 2).cast("int")
    year_earlier = Window.partitionBy("source", "leaf").orderBy("_month").rangeBetween(-12, -12)
    changes = (levels.where("index is not null").withColumnRenamed("code", "leaf").repartition(tasks, "source", "leaf")
               .withColumn("_month", month).withColumn("before", F.first("index").over(year_earlier))
               .where("before is not null"))
    shares = (leaf_ancestors(edges).where("distance > 0 and share is not null")
              .join(_nodes(edges).select("source", "node"), ["source", "node"], "left_semi"))
    key = ["source", "index_code", "time_period"]
    shares.join(changes, ["source", "leaf"]).select(
        "source", F.col("node").alias("index_code"), "time_period", F.col("leaf").alias("component_code"), "share",
        "index", "before").write.parquet(folder)
    used = edges.sparkSession.read.parquet(folder).repartition(tasks, *key)
    base = F.sum(F.col("share") * F.col("before")).over(Window.partitionBy(*key))
    gain = 100 * F.col("share") * (F.col("index") - F.col("before"))
    return used.select(*key, "component_code", "share", F.try_divide(gain, base).alias("contribution"))
