"""Weighted index trees.

Each publisher describes its index as a forest of weighted edges: one row per
node with its parent and its weight within that parent.  Edge tables carry a
``source`` column, which is part of every key, so both publishers' trees are
expanded by one plan.

Downward expansion starts from every node, leaves included, and follows
each path level by level.  The weight at a level is the product of the edge
weights below the start; a node without children repeats through the
remaining levels with its weight unchanged, and a start without children
has weight 1.  Weights are multiplied as given and never normalised.

Each level is one join of the paths with the edge table.  The edge table is
a dimension (one row per node); the planner broadcasts it when its size
estimate is under the broadcast threshold and uses sort-merge joins
otherwise.  Names ride along the edges, so no level needs a separate name
lookup.  A node without children gets itself as its only child, at weight 1, so
every level is a plain inner join, which adaptive execution can split on both
sides when one parent has very many children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexlab.operators.reshape import unpivot_crosswalk
from indexlab.session import checkpoint_dir

#: Parent code of nodes that are attached to no tree; it is not a node.
UNATTACHED_PARENT = "Unknown/None"


def tag_edges(**edges_by_source: DataFrame) -> DataFrame:
    """Stack same-shaped edge tables, tagging each row with its publisher."""
    out = None
    for source, df in edges_by_source.items():
        tagged = df.select(F.lit(source).alias("source"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def name_lookup(names: DataFrame) -> DataFrame:
    """``(source, item_code, item_name)`` with one name per publisher code.

    Codes are unique in a well-formed crosswalk; should one repeat, the
    greatest name is taken so that lookups never multiply rows.
    """
    return (unpivot_crosswalk(names).where(F.col("item_code").isNotNull())
            .groupBy("source", "item_code").agg(F.max("item_name").alias("item_name")))


def named_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Edges with the shared names of item and parent (null where unnamed).

    Keeps every edge row, repeats included.
    """
    lookup = name_lookup(names)
    item = lookup.select(F.col("source").alias("__s1"), F.col("item_code").alias("__c1"),
                         F.col("item_name"))
    parent = lookup.select(F.col("source").alias("__s2"), F.col("item_code").alias("__c2"),
                           F.col("item_name").alias("parent_name"))
    out = (edges.join(item, (edges["source"] == item["__s1"]) & (edges["item_code"] == item["__c1"]),
                      "left")
           .join(parent, (F.col("source") == parent["__s2"]) & (F.col("parent_code") == parent["__c2"]),
                 "left"))
    return out.select("source", "parent_code", "parent_name", "parent_total_weight", "item_code",
                      "item_name", "item_weight", "weight_within_parent_index")


def _children(edges: DataFrame) -> DataFrame:
    name = F.col("item_name") if "item_name" in edges.columns else F.lit(None).cast("string")
    return edges.select(F.col("source").alias("__s"), F.col("parent_code").alias("__p"),
                        F.col("item_code").alias("__c"), name.alias("__cn"),
                        F.col("weight_within_parent_index").alias("__w"))


def _nodes(edges: DataFrame) -> DataFrame:
    name = F.col("item_name") if "item_name" in edges.columns else F.lit(None).cast("string")
    return (edges.select("source", F.col("item_code").alias("item0"), name.alias("item0_name"))
            .groupBy("source", "item0").agg(F.max("item0_name").alias("item0_name")))


def expand_down(edges: DataFrame, max_level: int = 5) -> DataFrame:
    """Every downward path of ``max_level`` levels from every node.

    Output: ``source, item0, item0_name`` and, for k = 1..max_level,
    ``item_dk, name_dk, weight_dk``.  Names are null unless ``edges`` has an
    ``item_name`` column (see :func:`named_edges`).
    """
    kids, cur = _children(edges), _nodes(edges)
    is_parent = (cur["source"] == kids["__s"]) & (cur["item0"] == kids["__p"])
    ends = cur.join(kids, is_parent, "left_anti").select(
        F.col("source").alias("__s"), F.col("item0").alias("__p"), F.col("item0").alias("__c"),
        F.col("item0_name").alias("__cn"), F.lit(1.0).alias("__w"))
    kids = kids.unionByName(ends)
    prev_item, prev_w = F.col("item0"), F.lit(1.0)
    for k in range(1, max_level + 1):
        on = (F.col("source") == F.col("__s")) & (prev_item == F.col("__p"))
        cur = (cur.join(kids, on).withColumn("__w", prev_w * F.col("__w"))
               .withColumnsRenamed({"__c": f"item_d{k}", "__cn": f"name_d{k}", "__w": f"weight_d{k}"})
               .drop("__s", "__p"))
        prev_item, prev_w = F.col(f"item_d{k}"), F.col(f"weight_d{k}")
    return cur


def descendant_levels(paths: DataFrame, max_level: int = 5) -> DataFrame:
    """Distinct ``(source, item0, level, item_x, item_x_name, weight)`` rows.

    A branch node has no row for itself; a start without children is its
    own descendant at every level.
    """
    parts = [F.struct(F.lit(k).alias("level"), F.col(f"item_d{k}").alias("item_x"),
                      F.col(f"name_d{k}").alias("item_x_name"),
                      F.col(f"weight_d{k}").alias("weight")) for k in range(1, max_level + 1)]
    return paths.select("source", "item0", F.inline(F.array(*parts))).distinct()


def attach_paths(paths: DataFrame, max_level: int = 5) -> DataFrame:
    """Descendant rows with their path: ``item_dk, name_dk, weight_dk`` for k <= level.

    Deeper path columns are null.
    """
    def level_row(level: int) -> Column:
        fields = [F.lit(level).alias("level"), F.col(f"item_d{level}").alias("item_x"),
                  F.col(f"name_d{level}").alias("item_x_name"),
                  F.col(f"weight_d{level}").alias("weight")]
        for k in range(1, max_level + 1):
            keep = k <= level
            fields += [
                (F.col(f"name_d{k}") if keep else F.lit(None).cast("string")).alias(f"name_d{k}"),
                (F.col(f"weight_d{k}") if keep else F.lit(None).cast("double")).alias(f"weight_d{k}"),
                (F.col(f"item_d{k}") if keep else F.lit(None).cast("string")).alias(f"item_d{k}"),
            ]
        return F.struct(*fields)

    rows = paths.select("source", "item0", "item0_name",
                        F.inline(F.array(*[level_row(l) for l in range(1, max_level + 1)])))
    return rows.distinct()


def path_shares(levels: DataFrame, max_level: int = 5) -> DataFrame:
    """Replace each ``weight_dk`` by ``weight / weight_dk``.

    That is the descendant's share of the path node at level k: 1 at the
    row's own level, null when either weight is null or the divisor is 0.
    """
    return levels.withColumns({f"weight_d{k}": F.try_divide(F.col("weight"), F.col(f"weight_d{k}"))
                               for k in range(1, max_level + 1)})


COMPOSITION_COLUMNS = (
    ["source", "item0", "item0_name", "degrees_of_separation", "item_x", "item_x_name", "weight"]
    + [c for k in range(1, 6) for c in (f"name_d{k}", f"weight_d{k}", f"item_d{k}")])


def index_composition(edges: DataFrame, names: DataFrame, max_level: int = 5) -> DataFrame:
    """Each node broken down over ``max_level`` levels with path shares.

    ``edges`` carries a ``source`` column (see :func:`tag_edges`).  One row
    per distinct (source, item0, level, item_x).
    """
    paths = expand_down(named_edges(edges, names), max_level)
    out = path_shares(attach_paths(paths, max_level), max_level)
    cols = (["source", "item0", "item0_name", F.col("level").alias("degrees_of_separation"),
             "item_x", "item_x_name", "weight"]
            + [c for k in range(1, max_level + 1)
               for c in (f"name_d{k}", f"weight_d{k}", f"item_d{k}")])
    return out.select(*cols)


def expand_up(edges: DataFrame, levels: int = 6) -> DataFrame:
    """Each node's ancestors and its compounded share in each.

    Exactly ``levels`` rows per distinct (source, item_code):
    ``(source, item0, level, item, weight)``.  The level-1 ancestor is the
    parent with the node's own weight; each further level multiplies by the
    weight of the edge of the ancestor below.  An ancestor without an edge of
    its own (a root's missing parent, or an unattached marker) ends the walk
    with nulls; nothing is carried forward.
    """
    own = edges.dropDuplicates(["source", "item_code"])
    up = own.select(F.col("source").alias("__s"), F.col("item_code").alias("__i"),
                    F.col("parent_code").alias("__p"), F.col("weight_within_parent_index").alias("__w"))
    cur = own.select("source", F.col("item_code").alias("item0"),
                     F.col("parent_code").alias("up_1"),
                     F.col("weight_within_parent_index").alias("w_1"))
    for k in range(2, levels + 1):
        j = cur.join(up, (cur["source"] == up["__s"]) & (F.col(f"up_{k - 1}") == up["__i"]), "left")
        cur = (j.withColumns({f"up_{k}": F.col("__p"), f"w_{k}": F.col(f"w_{k - 1}") * F.col("__w")})
               .drop("__s", "__i", "__p", "__w"))
    parts = [F.struct(F.lit(k).alias("level"), F.col(f"up_{k}").alias("item"),
                      F.col(f"w_{k}").alias("weight")) for k in range(1, levels + 1)]
    return cur.select("source", "item0", F.inline(F.array(*parts)))


def descendants_full_depth(edges: DataFrame) -> DataFrame:
    """Every node's descendants at every level down to its tree's full depth.

    ``(source, item0, level, item_x, weight)``.  The depth ``L`` of a source
    is its longest downward path, at least 1; paths that reach a leaf earlier
    repeat the leaf through level ``L``.  Expansion proceeds two levels per
    iteration from a frontier of open paths; each iteration's frontier is
    checkpointed to the session's shared checkpoint folder, which cuts lineage
    and survives executor loss.  The loop ends when no path can be extended
    A start that comes back as its own descendant is on a cycle, which raises.
    """
    checkpoint_dir(edges.sparkSession)
    kids = edges.select(F.col("source").alias("__s"), F.col("parent_code").alias("__p"),
                        F.col("item_code").alias("__c"),
                        F.col("weight_within_parent_index").alias("__w")).distinct()
    parents = kids.select("__s", "__p").distinct()
    frontier = (edges.select("source", F.col("item_code").alias("item0")).distinct()
                .select("source", "item0", F.col("item0").alias("item_x"),
                        F.lit(1.0).alias("weight"), F.lit(0).alias("level")))
    emitted: list[DataFrame] = []
    closed: list[DataFrame] = []
    def ended(paths: DataFrame) -> DataFrame:
        is_parent = (paths["source"] == parents["__s"]) & (paths["item_x"] == parents["__p"])
        return paths.join(parents, is_parent, "left_anti")

    def step(paths: DataFrame) -> DataFrame:
        return (paths.join(kids, (paths["source"] == kids["__s"])
                           & (paths["item_x"] == kids["__p"]), "inner")
                .select("source", "item0", F.col("__c").alias("item_x"),
                        (F.col("weight") * F.col("__w")).alias("weight"),
                        (F.col("level") + 1).alias("level")))

    # two levels per iteration: only every second frontier is written out;
    # the level between is one join away from the last checkpoint
    while True:
        closed.append(ended(frontier))
        middle = step(frontier)
        closed.append(ended(middle))
        nxt = step(middle).checkpoint()
        if nxt.isEmpty():
            if not middle.isEmpty():
                emitted.append(middle)
            break
        # around a cycle of n nodes a start is back after n levels, and again after 2 n
        if not nxt.where("item_x = item0").isEmpty():
            raise RuntimeError("a node is its own descendant: the edges hold a cycle")
        emitted += [middle, nxt]
        frontier = nxt

    walked = emitted[0] if emitted else None
    for df in emitted[1:]:
        walked = walked.unionByName(df)
    depth_rows = (walked.groupBy("source").agg(F.max("level").alias("__depth"))
                  if walked is not None else None)
    sources = edges.select("source").distinct()
    depth = (sources.join(depth_rows, "source", "left") if depth_rows is not None
             else sources.withColumn("__depth", F.lit(None).cast("int")))
    depth = depth.select(F.col("source").alias("__ds"),
                         F.greatest(F.coalesce(F.col("__depth"), F.lit(1)), F.lit(1)).alias("__depth"))
    ended = closed[0]
    for df in closed[1:]:
        ended = ended.unionByName(df)
    carried = (ended.join(F.broadcast(depth), ended["source"] == depth["__ds"])
               .where(F.col("level") < F.col("__depth"))
               .select("source", "item0", "item_x", "weight",
                       F.explode(F.sequence(F.col("level") + 1, F.col("__depth"))).alias("level")))
    out = carried.select("source", "item0", "level", "item_x", "weight")
    if walked is not None:
        out = walked.select("source", "item0", "level", "item_x", "weight").unionByName(out)
    return out.distinct()


#: Tolerances for classifying the scale of sibling weights.
FRACTION_TOLERANCE, PERCENT_TOLERANCE = 0.01, 1.0


def sibling_weight_sums(edges: DataFrame) -> DataFrame:
    """Sum of the children's weights per (source, parent_code), with its scale.

    Publishers mix fractions (siblings sum to 1) and percentages (sum to 100)
    and some parents miss either; downstream weights are multiplied as given,
    so this check lists each parent's sum.  ``scale`` is ``fraction`` within
    0.01 of 1, ``percent`` within 1 of 100, ``unweighted`` when no child has a
    weight, else ``off``.  Copies of a node count once.
    """
    nodes = edges.dropDuplicates(["source", "item_code"]).where(F.col("parent_code").isNotNull())
    w = F.col("weight_within_parent_index")
    sums = nodes.groupBy("source", "parent_code").agg(
        F.count(F.lit(1)).alias("children"), F.count(w).alias("weighted_children"),
        F.sum(w).alias("weight_sum"))
    s = F.col("weight_sum")
    scale = (F.when(s.isNull(), F.lit("unweighted"))
             .when(F.abs(s - 1) <= FRACTION_TOLERANCE, F.lit("fraction"))
             .when(F.abs(s - 100) <= PERCENT_TOLERANCE, F.lit("percent"))
             .otherwise(F.lit("off")))
    return sums.withColumn("scale", scale)
