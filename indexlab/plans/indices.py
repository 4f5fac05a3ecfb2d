"""Jobs that explain and rebuild the publishers' indices from their trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlab.functions.periods import MONTH_PATTERN
from indexlab.operators import index_trees
from indexlab.plans import composition, outputs
from indexlab.session import fresh_folder
from indexlab.tables import read_table


def composition_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each component's share in every index that both publishers have, side by side."""
    return index_trees.compare_components(composition.edges(spark, tables_dir),
                                          read_table(spark, tables_dir, "item_names"))


def monthly_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, code, time_period, index)``: the mean 2010 index of a code's series in a month, saved."""
    folder = fresh_folder(spark, "monthly-levels")
    (outputs.stacked_prices(spark, tables_dir).where(F.col("time_period").rlike(MONTH_PATTERN))
     .groupBy("source", F.col("commodity_code").alias("code"), "time_period")
     .agg(F.avg("value_2010index").alias("index")).write.parquet(folder))
    return spark.read.parquet(folder)


def rebuilt_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every index by month from its components' prices and weights, next to the published one."""
    return index_trees.rebuild_indices(composition.edges(spark, tables_dir), monthly_levels(spark, tables_dir),
                                       fresh_folder(spark, "rebuilt-indices"))


def index_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every component contributed to each index's change on the year before."""
    return index_trees.change_drivers(composition.edges(spark, tables_dir), monthly_levels(spark, tables_dir),
                                      fresh_folder(spark, "index-changes"))


# Check SQL (DuckDB dialect, input tables registered as views under their names).

_EDGES = """SELECT 'WB' AS source, * FROM wb_parent_child
  UNION ALL SELECT 'IMF' AS source, * FROM imf_parent_child"""

COMPONENT_SHARES_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
s AS (SELECT source, parent_code AS p, item_code AS c, weight_within_parent_index
        / nullif(sum(weight_within_parent_index) OVER (PARTITION BY source, parent_code), 0) AS share
      FROM e WHERE parent_code IS NOT NULL),
names AS (SELECT item_name, 'WB' AS source, wb_item_code AS code FROM item_names
          UNION ALL SELECT item_name, 'IMF', imf_item_code FROM item_names),
indices AS (SELECT item_name FROM item_names
            WHERE wb_item_code IN (SELECT p FROM s WHERE source = 'WB')
              AND imf_item_code IN (SELECT p FROM s WHERE source = 'IMF')),
walk(index_name, source, code, share) AS (
  SELECT item_name, source, code, CAST(1 AS DOUBLE) FROM names JOIN indices USING (item_name)
  UNION ALL
  SELECT w.index_name, w.source, s.c, w.share * s.share
  FROM walk w JOIN s ON s.source = w.source AND s.p = w.code)
SELECT w.index_name, n.item_name, max(CASE WHEN w.source = 'WB' THEN w.share END) AS wb_share,
       max(CASE WHEN w.source = 'IMF' THEN w.share END) AS imf_share
FROM walk w JOIN names n ON n.source = w.source AND n.code = w.code
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.source = w.source AND s.p = w.code)
GROUP BY ALL
"""

INDEX_CHANGE_DRIVERS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
s AS (SELECT source, parent_code AS p, item_code AS c, weight_within_parent_index
        / nullif(sum(weight_within_parent_index) OVER (PARTITION BY source, parent_code), 0) AS share
      FROM e WHERE parent_code IS NOT NULL),
walk(source, top, code, share) AS (
  SELECT s.source, p, c, share FROM s WHERE EXISTS (SELECT 1 FROM e WHERE e.source = s.source AND e.item_code = s.p)
  UNION ALL
  SELECT w.source, w.top, s.c, w.share * s.share FROM walk w JOIN s ON s.source = w.source AND s.p = w.code),
levels AS (SELECT source, commodity_code AS code, CAST(time_period[:4] AS INTEGER) AS y, time_period[5:] AS m,
                  avg(value_2010index) AS level
           FROM ({outputs.COMBINED_PRICES_SQL}) WHERE regexp_full_match(time_period, '[0-9]{{4}}M(0[1-9]|1[0-2])')
             AND value_2010index IS NOT NULL GROUP BY ALL),
used AS (SELECT w.*, now.y || now.m AS time_period, now.level, old.level AS before
         FROM walk w JOIN levels now USING (source, code)
         JOIN levels old ON old.source = w.source AND old.code = w.code AND old.y = now.y - 1 AND old.m = now.m
         WHERE w.share IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s WHERE s.source = w.source AND s.p = w.code))
SELECT source, top AS index_code, time_period, code AS component_code, share, 100 * share * (level - before)
  / nullif(sum(share * before) OVER (PARTITION BY source, top, time_period), 0) AS contribution
FROM used
"""
