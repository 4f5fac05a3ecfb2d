"""Jobs that build and write the final tables: prices, series metadata and the
dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlab.operators import hierarchy, measures
from indexlab.operators import metadata as meta_ops
from indexlab.operators.comparison import compare_publishers
from indexlab.operators.reshape import unpivot_crosswalk
from indexlab.operators.relational import lookup_join
from indexlab.operators.sheets import sheet_series
from indexlab.plans import coded, composition, workbook
from indexlab.session import fresh_folder
from indexlab.sources.csv import read_csv_table, write_csv_table
from indexlab.sources.publish import publish_parts, publish_table, replace_part
from indexlab.tables import DEFINITIONS, read_table

PRICE_COLUMNS = ["source", "source_full", "commodity_code", "unit", "time_period", "value",
                 "pct_change", "value_2010index", "value_2016index"]


DESCRIPTOR_COLUMNS = ["source", "source_full", "commodity_code", "commodity_name",
                      "commodity_definition", "unit"]


def stacked_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both branches stacked (not merged), with descriptors and measures."""
    cols = DESCRIPTOR_COLUMNS + PRICE_COLUMNS[4:]
    return (coded.coded_prices(spark, tables_dir).select(*cols)
            .unionByName(workbook.workbook_prices(spark, tables_dir).select(*cols)))


def _save_prices(spark: SparkSession, tables_dir: str, path: str, columns: list[str]) -> DataFrame:
    """Compute both branches once, save the named columns, return the saved table."""
    stacked_prices(spark, tables_dir).select(*columns).write.mode("overwrite").parquet(f"{path}/panel")
    return spark.read.parquet(f"{path}/panel")


def combined_prices(spark: SparkSession, tables_dir: str, write_to: str | None = None) -> DataFrame:
    """Both publishers' prices stacked (not merged) and written.

    ``source_full`` names the dataset, since several may price one commodity
    in one unit; with it every row leads to its series in the metadata table.

    The branches run once: their result is saved as parquet and the prices
    table, and its CSV copy for the dashboard (nulls empty, gzip), are read from
    the saved files.
    """
    path = write_to or fresh_folder(spark, "commodity-prices")
    prices = _save_prices(spark, tables_dir, path, PRICE_COLUMNS)
    write_csv_table(prices, f"{path}/csv", null_token="", compression="gzip")
    return prices


#: Columns of the prices that are published in one part per publisher, and their order.
PART_COLUMNS = [c for c in PRICE_COLUMNS if c != "source_full"]
PART_ORDER = ["commodity_code", "time_period"]


def refresh_publisher(spark: SparkSession, tables_dir: str, path: str, cells_table: str) -> None:
    """Replace the World Bank's part of the published prices by those of newly delivered workbooks.

    All its earlier rows go, also those of series that the new workbooks lack.
    Repeating it with the same workbooks changes nothing.
    """
    staged = fresh_folder(spark, "delivered-prices")
    workbook.workbook_prices(spark, tables_dir, cells_table=cells_table).select(*PART_COLUMNS).write.parquet(staged)
    replace_part(spark.read.parquet(staged), path, "source", meta_ops.WB_SOURCE, PART_ORDER)


def refresh_publisher_prices(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish both publishers' prices, take in the delivered workbooks, return the published table."""
    path = path or fresh_folder(spark, "published-prices")
    saved = _save_prices(spark, tables_dir, fresh_folder(spark, "all-prices"), PART_COLUMNS)
    publish_parts(saved, path, "source", PART_ORDER)
    refresh_publisher(spark, tables_dir, path, "workbook_deliveries")
    return spark.read.schema(saved.schema).parquet(path).select(*PART_COLUMNS)


def metadata_from_panel(spark: SparkSession, panel: DataFrame, definitions: DataFrame) -> DataFrame:
    """Series metadata from a stacked panel: distinct descriptors, World Bank
    definitions (null where missing) and inferred nodes."""
    info = meta_ops.override_definitions(panel.select(*DESCRIPTOR_COLUMNS).distinct(), definitions)
    return meta_ops.append_inferred(info, meta_ops.inferred_metadata(spark, definitions))


def _descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct series descriptors of both panels, without measures."""
    cols = ["source", "source_full", "commodity_code", "commodity_name",
            "commodity_definition", "unit"]
    obs = read_table(spark, tables_dir, "observations")
    kept = coded.coded_panel(coded.usable_series(obs)).select(
        "dataset_id", "commodity_code", "unit_measure").distinct()
    meta = read_table(spark, tables_dir, "indicator_meta")
    commodity = coded.pivot_attributes(meta, "COMMODITY", ["COMMODITY_SHORT_NAME",
                                                            "COMMODITY_DEFINITION"])
    imf = lookup_join(kept, coded._datasets(spark, tables_dir), ["dataset_id"])
    imf = lookup_join(imf, commodity, {"dataset_id": "ds_code", "commodity_code": "attr_code"})
    imf = lookup_join(imf, coded.unit_names(meta), {"dataset_id": "ds_code",
                                                    "unit_measure": "attr_code"})
    imf = imf.select(F.lit(meta_ops.IMF_SOURCE).alias("source"), "source_full", "commodity_code",
                     F.col("COMMODITY_SHORT_NAME").alias("commodity_name"),
                     F.col("COMMODITY_DEFINITION").alias("commodity_definition"),
                     coded.unit_label("unit_measure", "UNIT_MEASURE_NAME").alias("unit"))
    series = sheet_series(read_table(spark, tables_dir, "workbook_cells"),
                          read_table(spark, tables_dir, "item_names"))
    wb = series.select(F.lit(meta_ops.WB_SOURCE).alias("source"),
                         F.lit(meta_ops.WB_SOURCE_FULL).alias("source_full"), "commodity_code",
                         "commodity_name", F.lit("").alias("commodity_definition"), "unit")
    return imf.unionByName(wb).select(*cols).distinct()


def series_metadata(spark: SparkSession, tables_dir: str, write_to: str | None = None) -> DataFrame:
    """Series metadata: distinct descriptors, World Bank definitions, inferred nodes.

    Written as parquet and, for the dashboard, as CSV with empty nulls.
    """
    path = write_to or fresh_folder(spark, "series-metadata")
    metadata_from_panel(spark, _descriptors(spark, tables_dir), read_table(
        spark, tables_dir, "wb_definitions")).write.mode("overwrite").parquet(f"{path}/table")
    table = spark.read.parquet(f"{path}/table")
    write_csv_table(table, f"{path}/csv", null_token="")
    return table


def inferred_node_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata rows for index nodes without observations."""
    return meta_ops.inferred_metadata(spark, read_table(spark, tables_dir, "wb_definitions"))


def wb_definition_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World Bank definition of every crosswalk item with a World Bank code."""
    names = read_table(spark, tables_dir, "item_names").where(F.col("wb_item_code").isNotNull())
    defs = read_table(spark, tables_dir, "wb_definitions").where(
        F.col("source") == meta_ops.WB_SOURCE).select(
        F.col("commodity_code").alias("__code"), "definition")
    joined = names.join(defs, names["wb_item_code"] == defs["__code"], "left")
    return joined.select(F.col("wb_item_code").alias("commodity_code"),
                         F.col("item_name").alias("commodity_name"),
                         F.col("definition").alias("commodity_definition"))


def csv_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The definitions table written as quoted CSV and read back with its schema."""
    path = path or fresh_folder(spark, "definitions-csv")
    write_csv_table(read_table(spark, tables_dir, "wb_definitions"), path)
    return read_csv_table(spark, path, DEFINITIONS)


def publisher_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both publishers' monthly indices and changes per shared item, side by side.

    Items are those the crosswalk codes at both publishers; each side is the
    mean over that publisher's rows of the item in the month (all its series,
    repeat deliveries included).  Months priced
    by one publisher only keep their row with the other side null.
    """
    panel = stacked_prices(spark, tables_dir).select(*PRICE_COLUMNS)
    return compare_publishers(panel, read_table(spark, tables_dir, "item_names"))


def annual_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year means of both publishers' monthly prices and 2010 indices.

    Series are (source, provenance, code, name, unit) of the stacked prices;
    each year carries the months present and the change of the annual mean.
    """
    keys = ["source", "source_full", "commodity_code", "commodity_name", "unit"]
    panel = stacked_prices(spark, tables_dir).select(*keys, "time_period", "value",
                                                      "value_2010index")
    return measures.annual_means(panel, keys).select(
        *keys, "year", "months", "mean_value", "mean_index", "annual_change")


#: Display names of the dashboard tables.
PRICES_DISPLAY = {c: c for c in PRICE_COLUMNS}
METADATA_DISPLAY = {c: c for c in meta_ops.METADATA_COLUMNS}


def publish_dashboard_tables(spark: SparkSession, tables_dir: str, folder: str | None = None,
                             split_by_publisher: bool = True) -> DataFrame:
    """Write the four dashboard tables under display names.

    Tables: item crosswalk, index composition, prices and series metadata,
    each a parquet folder under ``folder`` (a new folder under the checkpoint
    folder by default), split into one folder per publisher when asked.
    Both price branches run once; prices and metadata are read from their
    saved result.  Returns a manifest ``(table, source, rows)`` counted from
    the written files.
    """
    folder = folder or fresh_folder(spark, "dashboard")
    split = ["source"] if split_by_publisher else None
    crosswalk = unpivot_crosswalk(read_table(spark, tables_dir, "item_names"))
    publish_table(crosswalk, f"{folder}/item_crosswalk", composition.CROSSWALK_DISPLAY, split)
    comp = hierarchy.index_composition(composition.edges(spark, tables_dir),
                                       read_table(spark, tables_dir, "item_names"))
    publish_table(comp, f"{folder}/index_composition", composition.COMPOSITION_DISPLAY, split)
    panel = _save_prices(spark, tables_dir, f"{folder}/staging", DESCRIPTOR_COLUMNS + PRICE_COLUMNS[4:])
    publish_table(panel.select(*PRICE_COLUMNS), f"{folder}/commodity_prices", PRICES_DISPLAY, split)
    metadata = metadata_from_panel(spark, panel, read_table(spark, tables_dir, "wb_definitions"))
    publish_table(metadata, f"{folder}/commodity_metadata", METADATA_DISPLAY, split)
    parts = []
    for table in ("item_crosswalk", "index_composition", "commodity_prices", "commodity_metadata"):
        counts = (spark.read.parquet(f"{folder}/{table}").groupBy("source")
                  .agg(F.count(F.lit(1)).alias("rows")))
        parts.append(counts.select(F.lit(table).alias("table"), "source", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Check SQL (DuckDB dialect, input tables registered as views under their
# names).  Each statement restates what its job returns, as an independent check.

INFERRED_NODES_SQL = f"""
SELECT source, '{meta_ops.WB_SOURCE_FULL}' AS source_full, commodity_code, commodity_name,
       definition AS commodity_definition, CAST(NULL AS VARCHAR) AS unit
FROM wb_definitions WHERE starts_with(commodity_code, 'INFERRED')
UNION ALL
SELECT 'IMF', 'IMF: Primary Commodity Price System', 'INFERRED_OTHERFOOD', 'Other Food, Inferred',
       '{meta_ops.INFERRED_IMF_ROWS[0]["commodity_definition"]}', CAST(NULL AS VARCHAR)
"""

WB_DEFINITIONS_BY_ITEM_SQL = """
SELECT n.wb_item_code AS commodity_code, n.item_name AS commodity_name,
       d.definition AS commodity_definition
FROM item_names n LEFT JOIN wb_definitions d
  ON d.source = 'WB' AND d.commodity_code = n.wb_item_code
WHERE n.wb_item_code IS NOT NULL
"""

DEFINITIONS_SQL = "SELECT * FROM wb_definitions"

#: Both branches stacked, with the descriptor columns.
_STACKED_SQL = f"""
SELECT source, source_full, commodity_code, commodity_name, commodity_definition, unit,
       time_period, value, pct_change, value_2010index, value_2016index
FROM ({coded.CODED_PRICES_SQL})
UNION ALL
SELECT source, source_full, commodity_code, commodity_name, commodity_definition, unit,
       time_period, value, pct_change, value_2010index, value_2016index
FROM ({workbook.WORKBOOK_PRICES_SQL})"""

COMBINED_PRICES_SQL = f"""
SELECT {", ".join(PRICE_COLUMNS)} FROM ({_STACKED_SQL})
"""

#: After the refresh: the coded prices as they were, and those of the delivered workbooks.
REFRESHED_PRICES_SQL = f"""
SELECT {", ".join(PART_COLUMNS)} FROM ({coded.CODED_PRICES_SQL})
UNION ALL
SELECT {", ".join(PART_COLUMNS)} FROM ({workbook.WORKBOOK_PRICES_SQL.replace("workbook_cells", "workbook_deliveries")})
"""

_VALID_MONTH = "regexp_full_match(time_period, '[0-9]{4}M(0[1-9]|1[0-2])')"

ANNUAL_AVERAGES_SQL = f"""
WITH months AS (
  SELECT source, source_full, commodity_code, commodity_name, unit, time_period,
         avg(value) AS v, avg(value_2010index) AS i
  FROM ({_STACKED_SQL}) WHERE {_VALID_MONTH} GROUP BY ALL),
years AS (
  SELECT source, source_full, commodity_code, commodity_name, unit,
         CAST(substr(time_period, 1, 4) AS INTEGER) AS year,
         count(v) AS months, avg(v) AS mean_value, avg(i) AS mean_index
  FROM months GROUP BY ALL)
SELECT *,
  CASE WHEN lag(year) OVER w = year - 1
       THEN (mean_value / nullif(lag(mean_value) OVER w, 0) - 1) * 100 END AS annual_change
FROM years
WINDOW w AS (PARTITION BY source, source_full, commodity_code, commodity_name, unit ORDER BY year)
"""


def _side_sql(source: str) -> str:
    return f"""SELECT commodity_code AS code, time_period, avg(value_2010index) AS i10,
         avg(value_2016index) AS i16, avg(pct_change) AS pc, count(*) AS n
  FROM ({_STACKED_SQL}) WHERE source = '{source}' AND {_VALID_MONTH}
  GROUP BY commodity_code, time_period"""


PUBLISHER_COMPARISON_SQL = f"""
WITH pairs AS (SELECT item_name, wb_item_code, imf_item_code FROM item_names
               WHERE wb_item_code IS NOT NULL AND imf_item_code IS NOT NULL),
l AS (SELECT p.*, s.* FROM pairs p JOIN ({_side_sql("WB")}) s ON s.code = p.wb_item_code),
r AS (SELECT p.*, s.* FROM pairs p JOIN ({_side_sql("IMF")}) s ON s.code = p.imf_item_code)
SELECT coalesce(l.item_name, r.item_name) AS item_name,
       coalesce(l.wb_item_code, r.wb_item_code) AS wb_item_code,
       coalesce(l.imf_item_code, r.imf_item_code) AS imf_item_code,
       coalesce(l.time_period, r.time_period) AS time_period,
       l.i10 AS wb_value_2010index, l.i16 AS wb_value_2016index, l.pc AS wb_pct_change,
       r.i10 AS imf_value_2010index, r.i16 AS imf_value_2016index, r.pc AS imf_pct_change,
       r.i10 - l.i10 AS index_gap_2010, r.i16 - l.i16 AS index_gap_2016,
       l.n AS wb_series, r.n AS imf_series
FROM l FULL OUTER JOIN r
  ON l.item_name = r.item_name AND l.wb_item_code = r.wb_item_code
 AND l.imf_item_code = r.imf_item_code AND l.time_period = r.time_period
"""

SERIES_METADATA_SQL = f"""
WITH {coded.DESCRIPTOR_LOOKUP_CTES},
imf_series AS (SELECT DISTINCT dataset_id, COMMODITY AS commodity_code,
                      UNIT_MEASURE AS unit_measure FROM ({coded.USABLE_SERIES_SQL})),
imf AS (
  SELECT 'IMF' AS source, 'IMF: ' || ds.dataset_name AS source_full, s.commodity_code,
         c.n AS commodity_name, c.d AS commodity_definition,
         CASE WHEN s.unit_measure = 'IX' THEN 'Index (2016 = 100)' ELSE u.n END AS unit
  FROM imf_series s
  LEFT JOIN ds ON s.dataset_id IS NOT DISTINCT FROM ds.dataset_id
  LEFT JOIN c ON s.dataset_id IS NOT DISTINCT FROM c.ds_code
    AND s.commodity_code IS NOT DISTINCT FROM c.attr_code
  LEFT JOIN u ON s.dataset_id IS NOT DISTINCT FROM u.ds_code
    AND s.unit_measure IS NOT DISTINCT FROM u.attr_code),
wb AS (
  SELECT DISTINCT '{meta_ops.WB_SOURCE}' AS source, '{meta_ops.WB_SOURCE_FULL}' AS source_full,
         commodity_code, commodity_name, '' AS commodity_definition, unit
  FROM (SELECT * FROM ({workbook.PRICE_PANEL_SQL})
        UNION ALL SELECT * FROM ({workbook.INDEX_PANEL_SQL}))),
descriptors AS (SELECT DISTINCT * FROM (SELECT * FROM imf UNION ALL SELECT * FROM wb))
SELECT d.source, d.source_full, d.commodity_code, d.commodity_name,
       CASE WHEN d.source = '{meta_ops.WB_SOURCE}' THEN w.definition
            ELSE d.commodity_definition END AS commodity_definition, d.unit
FROM descriptors d
LEFT JOIN (SELECT source, commodity_code, max(definition) AS definition
           FROM wb_definitions GROUP BY ALL) w
  ON w.source IS NOT DISTINCT FROM d.source AND w.commodity_code IS NOT DISTINCT FROM d.commodity_code
UNION ALL
SELECT * FROM ({INFERRED_NODES_SQL})
"""
