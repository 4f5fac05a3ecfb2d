"""Jobs over the item crosswalk and the publishers' weighted index trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlab.operators import hierarchy
from indexlab.operators.reshape import unpivot_crosswalk
from indexlab.session import fresh_folder
from indexlab.sources.csv import read_tagged_sources
from indexlab.sources.publish import publish_table
from indexlab.tables import EDGES, read_table, table_path

#: Edge tables per publisher.
EDGE_TABLES = {"WB": "wb_parent_child", "IMF": "imf_parent_child"}
#: Display names of the published crosswalk.
CROSSWALK_DISPLAY = {"item_name": "Item Name", "source": "source", "item_code": "Item_Code"}
#: Display names of the published composition (columns not listed keep theirs).
COMPOSITION_DISPLAY = {"item0": "Item 0", "item0_name": "Item 0 Name",
                       "degrees_of_separation": "Degrees of Separation", "item_x": "Item X",
                       "item_x_name": "Item X Name", "weight": "Weight"}
#: Depth of the fixed-level expansions, and of the upward walk.
DOWN_LEVELS, UP_LEVELS = 5, 6


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both publishers' edge tables with a ``source`` tag."""
    return read_tagged_sources(spark, {source: table_path(tables_dir, name) for source, name in EDGE_TABLES.items()}, EDGES)


def _published(spark: SparkSession, df: DataFrame, path: str, display: dict[str, str],
               partition_by=None) -> DataFrame:
    """Publish under display names and return the published table, canonically named."""
    publish_table(df, path, display, partition_by)
    back = spark.read.parquet(path)
    return back.withColumnsRenamed({v: k for k, v in display.items()}).select(*df.columns)


def item_crosswalk(spark: SparkSession, tables_dir: str, publish_to: str | None = None) -> DataFrame:
    """One row per item and publisher with that publisher's code; published."""
    crosswalk = unpivot_crosswalk(read_table(spark, tables_dir, "item_names"))
    path = publish_to or fresh_folder(spark, "item-crosswalk")
    return _published(spark, crosswalk, path, CROSSWALK_DISPLAY)


def tagged_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both edge tables stacked, with the shared names of item and parent."""
    return hierarchy.named_edges(edges(spark, tables_dir),
                                 read_table(spark, tables_dir, "item_names"))


def index_composition(spark: SparkSession, tables_dir: str,
                      publish_to: str | None = None) -> DataFrame:
    """Every node broken down over five levels; published split by publisher."""
    comp = hierarchy.index_composition(edges(spark, tables_dir),
                                       read_table(spark, tables_dir, "item_names"), DOWN_LEVELS)
    path = publish_to or fresh_folder(spark, "index-composition")
    return _published(spark, comp, path, COMPOSITION_DISPLAY, partition_by=["source"])


def descendant_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named descendants and compounded weights at levels 1 to 5."""
    named = hierarchy.named_edges(edges(spark, tables_dir),
                                  read_table(spark, tables_dir, "item_names"))
    paths = hierarchy.expand_down(named, DOWN_LEVELS)
    return hierarchy.descendant_levels(paths, DOWN_LEVELS).select(
        "source", "item0", "level", "item_x", "item_x_name", "weight")


def downward_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every five-level downward path from every node, with weights."""
    paths = hierarchy.expand_down(edges(spark, tables_dir), DOWN_LEVELS)
    cols = (["source", "item0"] + [f"item_d{k}" for k in range(1, DOWN_LEVELS + 1)]
            + [f"weight_d{k}" for k in range(1, DOWN_LEVELS + 1)])
    return paths.select(*cols).distinct()


def descendant_levels_full_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descendants at every level down to each tree's full depth."""
    return hierarchy.descendants_full_depth(edges(spark, tables_dir))


def ancestor_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's ancestors up six levels with its compounded share in each."""
    return hierarchy.expand_up(edges(spark, tables_dir), UP_LEVELS)


# Check SQL (DuckDB dialect, input tables registered as views under their
# names).  Each statement restates what its job returns, as an independent check.

_EDGES = """SELECT 'WB' AS source, * FROM wb_parent_child
  UNION ALL SELECT 'IMF' AS source, * FROM imf_parent_child"""
_NAMES = """SELECT 'WB' AS source, wb_item_code AS code, max(item_name) AS name FROM item_names
    WHERE wb_item_code IS NOT NULL GROUP BY wb_item_code
  UNION ALL SELECT 'IMF', imf_item_code, max(item_name) FROM item_names
    WHERE imf_item_code IS NOT NULL GROUP BY imf_item_code"""

CROSSWALK_SQL = """
SELECT item_name, 'WB' AS source, wb_item_code AS item_code FROM item_names
UNION ALL SELECT item_name, 'IMF', imf_item_code FROM item_names
"""

TAGGED_EDGES_SQL = f"""
WITH e AS ({_EDGES}), n AS ({_NAMES})
SELECT e.source, e.parent_code, p.name AS parent_name, e.parent_total_weight, e.item_code,
       i.name AS item_name, e.item_weight, e.weight_within_parent_index
FROM e LEFT JOIN n i ON i.source = e.source AND i.code = e.item_code
       LEFT JOIN n p ON p.source = e.source AND p.code = e.parent_code
"""


def _ancestors_sql(levels: int) -> str:
    joins = "\n".join(
        f"LEFT JOIN e e{k} ON e{k}.source = e1.source AND e{k}.item_code = e{k - 1}.parent_code"
        for k in range(2, levels + 1))
    cols = ",\n  ".join(
        f"e{k}.parent_code AS a{k}, " + " * ".join(f"e{j}.w" for j in range(1, k + 1)) + f" AS w{k}"
        for k in range(1, levels + 1))
    unions = "\nUNION ALL ".join(
        f"SELECT source, item0, {k} AS level, a{k} AS item, w{k} AS weight FROM walk"
        for k in range(1, levels + 1))
    return f"""
WITH e AS (SELECT DISTINCT ON (source, item_code) source, item_code, parent_code,
                  weight_within_parent_index AS w FROM ({_EDGES})),
walk AS (SELECT e1.source, e1.item_code AS item0,
  {cols}
FROM e e1
{joins})
{unions}
"""


ANCESTOR_SHARES_SQL = _ancestors_sql(UP_LEVELS)


def _paths_sql(levels: int) -> str:
    steps = [f"""l1 AS (SELECT n.source, n.item0, coalesce(k.c, n.item0) AS item_d1,
    CASE WHEN k.c IS NULL THEN 1.0 ELSE k.w END AS weight_d1
  FROM nodes n LEFT JOIN kids k ON k.source = n.source AND k.p = n.item0)"""]
    for k in range(2, levels + 1):
        steps.append(f"""l{k} AS (SELECT l.*, coalesce(k.c, l.item_d{k - 1}) AS item_d{k},
    CASE WHEN k.c IS NULL THEN l.weight_d{k - 1} ELSE l.weight_d{k - 1} * k.w END AS weight_d{k}
  FROM l{k - 1} l LEFT JOIN kids k ON k.source = l.source AND k.p = l.item_d{k - 1})""")
    return (f"""e AS ({_EDGES}),
nodes AS (SELECT DISTINCT source, item_code AS item0 FROM e),
kids AS (SELECT source, parent_code AS p, item_code AS c, weight_within_parent_index AS w FROM e),
""" + ",\n".join(steps))


DOWNWARD_PATHS_SQL = f"""
WITH {_paths_sql(DOWN_LEVELS)}
SELECT DISTINCT source, item0, {", ".join(f"item_d{k}" for k in range(1, DOWN_LEVELS + 1))},
       {", ".join(f"weight_d{k}" for k in range(1, DOWN_LEVELS + 1))}
FROM l{DOWN_LEVELS}
"""

DESCENDANT_LEVELS_SQL = f"""
WITH {_paths_sql(DOWN_LEVELS)},
names AS ({_NAMES}),
lv AS ({" UNION ALL ".join(
    f"SELECT source, item0, {k} AS level, item_d{k} AS item_x, weight_d{k} AS weight FROM l{DOWN_LEVELS}"
    for k in range(1, DOWN_LEVELS + 1))})
SELECT DISTINCT lv.source, lv.item0, lv.level, lv.item_x, n.name AS item_x_name, lv.weight
FROM lv LEFT JOIN names n ON n.source = lv.source AND n.code = lv.item_x
"""


def _composition_sql(levels: int) -> str:
    def level_rows(l: int) -> str:
        prefix = ", ".join(
            (f"item_d{k} AS i{k}, weight_d{k} AS w{k}" if k <= l
             else f"CAST(NULL AS VARCHAR) AS i{k}, CAST(NULL AS DOUBLE) AS w{k}")
            for k in range(1, levels + 1))
        return (f"SELECT source, item0, {l} AS level, item_d{l} AS item_x, weight_d{l} AS weight, "
                f"{prefix} FROM l{levels}")

    name_joins = "\n".join(
        [f"LEFT JOIN names n0 ON n0.source = d.source AND n0.code = d.item0",
         f"LEFT JOIN names nx ON nx.source = d.source AND nx.code = d.item_x"]
        + [f"LEFT JOIN names n{k} ON n{k}.source = d.source AND n{k}.code = d.i{k}"
           for k in range(1, levels + 1)])
    path_cols = ",\n  ".join(
        f"n{k}.name AS name_d{k}, d.weight / nullif(d.w{k}, 0) AS weight_d{k}, d.i{k} AS item_d{k}"
        for k in range(1, levels + 1))
    return f"""
WITH {_paths_sql(levels)},
names AS ({_NAMES}),
d AS (SELECT DISTINCT * FROM ({" UNION ALL ".join(level_rows(l) for l in range(1, levels + 1))}))
SELECT d.source, d.item0, n0.name AS item0_name, d.level AS degrees_of_separation, d.item_x,
  nx.name AS item_x_name, d.weight,
  {path_cols}
FROM d
{name_joins}
"""


INDEX_COMPOSITION_SQL = _composition_sql(DOWN_LEVELS)

FULL_DEPTH_DESCENDANTS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
kids AS (SELECT source, parent_code AS p, item_code AS c, weight_within_parent_index AS w FROM e),
walk(source, item0, item_x, weight, level) AS (
  SELECT DISTINCT source, item_code, item_code, CAST(1.0 AS DOUBLE), 0 FROM e
  UNION ALL
  SELECT w.source, w.item0, k.c, w.weight * k.w, w.level + 1
  FROM walk w JOIN kids k ON k.source = w.source AND k.p = w.item_x),
depth AS (SELECT source, greatest(coalesce(max(CASE WHEN level >= 1 THEN level END), 1), 1) AS l
          FROM walk GROUP BY source),
closed AS (SELECT * FROM walk w
           WHERE NOT EXISTS (SELECT 1 FROM kids k WHERE k.source = w.source AND k.p = w.item_x)),
carried AS (SELECT c.source, c.item0, unnest(generate_series(c.level + 1, d.l)) AS level,
                   c.item_x, c.weight
            FROM closed c JOIN depth d ON d.source = c.source WHERE c.level < d.l)
SELECT DISTINCT source, item0, level, item_x, weight FROM walk WHERE level >= 1
UNION SELECT source, item0, level, item_x, weight FROM carried
"""


def sibling_weight_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parent of both trees, the sum of its children's weights and its scale."""
    return hierarchy.sibling_weight_sums(edges(spark, tables_dir))


SIBLING_WEIGHT_SUMS_SQL = f"""
WITH n AS (SELECT DISTINCT ON (source, item_code) * FROM ({_EDGES}) WHERE parent_code IS NOT NULL),
s AS (SELECT source, parent_code, count(*) AS children,
             count(weight_within_parent_index) AS weighted_children,
             sum(weight_within_parent_index) AS weight_sum
      FROM n GROUP BY source, parent_code)
SELECT *, CASE WHEN weight_sum IS NULL THEN 'unweighted'
               WHEN abs(weight_sum - 1) <= 0.01 THEN 'fraction'
               WHEN abs(weight_sum - 100) <= 1.0 THEN 'percent'
               ELSE 'off' END AS scale
FROM s
"""
