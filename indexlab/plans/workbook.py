"""Jobs over decoded workbook cells (the World Bank branch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlab.functions.values import clean_unit as unit_of
from indexlab.operators import checks, measures, sheets
from indexlab.operators.metadata import WB_SOURCE, WB_SOURCE_FULL
from indexlab.operators.suggestions import nearest_known
from indexlab.plans import coded
from indexlab.session import shuffle_tasks
from indexlab.tables import read_table

BASE_YEARS = (2010, 2016)
#: Series key of the workbook panel; only the header tells unmapped series apart.
WB_SERIES = ["header", "commodity_code", "commodity_name", "unit"]


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbook_cells")


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_names")


def clean_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct unit label of the price sheets, normalised."""
    cells = sheets.sheet_cells(_cells(spark, tables_dir), sheets.PRICE_SHEET)
    raw = (cells.where((F.col("row") == sheets.PRICE_UNIT_ROW) & (F.col("col") >= 2)
                       & F.col("text").isNotNull())
           .select(F.col("text").alias("raw")).distinct())
    return raw.withColumn("unit", unit_of("raw"))


def price_sheet_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and unit text of each price-sheet column."""
    return sheets.price_sheet_columns(_cells(spark, tables_dir))


def index_sheet_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header per index-sheet column from its staggered header rows."""
    return sheets.index_sheet_headers(_cells(spark, tables_dir))


def header_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet header, shared name and code for both sheet kinds."""
    return sheets.header_lookup(_names(spark, tables_dir))


def price_header_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's price headers merged with the expected headers."""
    return sheets.reconcile_headers(_cells(spark, tables_dir), _names(spark, tables_dir))


def price_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-sheet headers without a code, per file, with the reason."""
    return checks.check_price_headers(_cells(spark, tables_dir), _names(spark, tables_dir))


def header_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest headers of the crosswalk for every workbook header that it doesn't map."""
    cells = _cells(spark, tables_dir).unionByName(read_table(spark, tables_dir, "workbook_deliveries"))
    headers = sheets.sheet_headers(cells).select(F.col("sheet").alias("kind"), F.col("header").alias("text"))
    known = sheets.header_lookup(_names(spark, tables_dir)).select(F.col("sheet").alias("kind"), F.col("header").alias("text"))
    return nearest_known(headers, known).select(F.col("kind").alias("sheet"), F.col("text").alias("header"), "suggestion", "edits")


def index_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index-sheet headers without a code, per file."""
    return checks.check_index_headers(_cells(spark, tables_dir), _names(spark, tables_dir))


def price_sheet_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price sheets as one row per period and series."""
    return sheets.price_sheet_panel(_cells(spark, tables_dir), _names(spark, tables_dir))


def index_sheet_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index sheets as one row per period and series."""
    return sheets.index_sheet_panel(_cells(spark, tables_dir), _names(spark, tables_dir))


def latest_delivery(panel: DataFrame) -> DataFrame:
    """Keep, per series and period, the value of the latest workbook.

    Workbooks are monthly deliveries whose histories overlap and whose
    recent months are revised; the file of the latest month wins, whatever it is
    called (of several in a month, the greatest name); should one file carry the
    series twice, its greatest value wins, so the choice never depends on row order.
    All rows of a series end up in one partition, as many as its months times the
    workbooks that hold it.
    """
    dealt = panel.repartition(shuffle_tasks(panel.sparkSession), *WB_SERIES)
    return dealt.groupBy(*WB_SERIES, "time_period").agg(F.max_by("value", F.struct(sheets.delivery_month("file"), "file", "value")).alias("value"))


def workbook_panel(cells: DataFrame, names: DataFrame) -> DataFrame:
    """Both sheets as one panel ``(header, commodity_code, commodity_name, unit, time_period, value)``."""
    both = (sheets.price_sheet_panel(cells, names)
            .unionByName(sheets.index_sheet_panel(cells, names)))
    return latest_delivery(both).select(*WB_SERIES, "time_period", "value")


def workbook_prices(spark: SparkSession, tables_dir: str, base_years: tuple[int, ...] = BASE_YEARS,
                    cells_table: str = "workbook_cells") -> DataFrame:
    """World Bank branch of the prices table, with measures.

    Measures are keyed by (header, code, name, unit); the publisher columns are
    constants added afterwards, and the definition is left empty for the
    metadata job to fill in.  ``cells_table`` names the table of workbook cells.
    """
    panel = workbook_panel(read_table(spark, tables_dir, cells_table), _names(spark, tables_dir))
    measured = measures.add_period_measures(panel, base_years, WB_SERIES, together=True)
    return measured.select(
        F.lit(WB_SOURCE).alias("source"), F.lit(WB_SOURCE_FULL).alias("source_full"),
        "commodity_code", "commodity_name", F.lit("").alias("commodity_definition"), "unit",
        "time_period", "value", "pct_change", *[f"value_{y}index" for y in base_years])


# Check SQL (DuckDB dialect, input tables registered as views under their
# names).  Each statement restates what its job returns, as an independent check.

_UNIT_EXPR = """CASE WHEN raw_unit = '(2010=100)' THEN 'Index (2010=100)'
    ELSE replace(replace(raw_unit, '(', ''), ')', '') END"""
_VALUE_EXPR = r"""CASE WHEN d.text IS NULL OR d.text IN ('0', '...') THEN NULL
  WHEN NOT isfinite(TRY_CAST(regexp_extract(d.text,
      '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN NULL
  ELSE TRY_CAST(regexp_extract(d.text,
      '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END"""

SHEET_UNITS_SQL = """
SELECT raw, CASE WHEN raw = '(2010=100)' THEN 'Index (2010=100)'
                 ELSE replace(replace(raw, '(', ''), ')', '') END AS unit
FROM (SELECT DISTINCT text AS raw FROM workbook_cells
      WHERE sheet = 'Monthly Prices' AND row = 6 AND col >= 2 AND text IS NOT NULL)
"""

_PRICE_COLUMNS = """SELECT file, col, max(CASE WHEN row = 5 THEN text END) AS header,
         max(CASE WHEN row = 6 THEN text END) AS raw_unit
  FROM workbook_cells WHERE sheet = 'Monthly Prices' AND row IN (5, 6) AND col >= 2
  GROUP BY file, col"""
_INDEX_HEADERS = """SELECT file, col, arg_min(text, row) AS header FROM workbook_cells
  WHERE sheet = 'Monthly Indices' AND row BETWEEN 6 AND 9 AND col >= 2 AND text IS NOT NULL
  GROUP BY file, col"""

PRICE_COLUMNS_SQL = _PRICE_COLUMNS
INDEX_HEADERS_SQL = _INDEX_HEADERS

HEADER_LOOKUP_SQL = """
SELECT 'Monthly Prices' AS sheet, import_name_wb AS header, item_name, wb_item_code
FROM item_names WHERE import_name_wb IS NOT NULL
UNION ALL
SELECT 'Monthly Indices', import_name_wb_index, item_name, wb_item_code
FROM item_names WHERE import_name_wb_index IS NOT NULL
"""

_SHEET_AND_EXPECTED = f"""sheet AS (SELECT file, header, raw_unit FROM ({_PRICE_COLUMNS})
             WHERE header IS NOT NULL),
expected AS (SELECT import_name_wb AS header, wb_item_code AS code FROM item_names
             WHERE import_name_wb IS NOT NULL),
files AS (SELECT DISTINCT file FROM sheet)"""

HEADER_RECONCILIATION_SQL = f"""
WITH {_SHEET_AND_EXPECTED}
SELECT s.file, s.header, e.code, s.raw_unit FROM sheet s LEFT JOIN expected e ON e.header = s.header
UNION ALL
SELECT f.file, e.header, e.code, CAST(NULL AS VARCHAR) FROM files f CROSS JOIN expected e
WHERE NOT EXISTS (SELECT 1 FROM sheet s WHERE s.file = f.file AND s.header = e.header)
"""

UNCODED_PRICE_HEADERS_SQL = f"""
WITH {_SHEET_AND_EXPECTED}
SELECT DISTINCT file, header, reason FROM (
  SELECT s.file, s.header,
    CASE WHEN NOT EXISTS (SELECT 1 FROM expected e WHERE e.header = s.header) THEN 'unmapped'
         WHEN EXISTS (SELECT 1 FROM expected e WHERE e.header = s.header AND e.code IS NULL)
           THEN 'no_code' END AS reason
  FROM sheet s
  UNION ALL
  SELECT f.file, e.header, 'no_code' FROM files f CROSS JOIN expected e
  WHERE e.code IS NULL
    AND NOT EXISTS (SELECT 1 FROM sheet s WHERE s.file = f.file AND s.header = e.header))
WHERE reason IS NOT NULL
"""

UNCODED_INDEX_HEADERS_SQL = f"""
WITH h AS ({_INDEX_HEADERS}),
l AS (SELECT import_name_wb_index AS header, wb_item_code AS code FROM item_names
      WHERE import_name_wb_index IS NOT NULL)
SELECT DISTINCT h.file, h.header FROM h LEFT JOIN l ON l.header = h.header WHERE l.code IS NULL
"""


def _sheet_panel_sql(sheet: str, series: str, data_row: int, unit: str, header_col: str) -> str:
    return f"""
WITH series AS ({series}),
periods AS (SELECT file, row, text AS time_period FROM workbook_cells
            WHERE sheet = '{sheet}' AND row >= {data_row} AND col = 1
              AND regexp_full_match(substr(text, 1, 4), '[0-9]{{4}}')
              AND TRY_CAST(substr(text, 1, 4) AS INTEGER) >= 1992),
cells AS (SELECT * FROM workbook_cells WHERE sheet = '{sheet}'),
names AS (SELECT {header_col} AS header, item_name, wb_item_code FROM item_names
          WHERE {header_col} IS NOT NULL)
SELECT p.file, s.header, n.item_name AS commodity_name, n.wb_item_code AS commodity_code,
       {unit} AS unit, p.time_period, {_VALUE_EXPR} AS value
FROM periods p JOIN series s ON s.file = p.file
LEFT JOIN cells d ON d.file = p.file AND d.row = p.row AND d.col = s.col
LEFT JOIN names n ON n.header = s.header
"""


PRICE_PANEL_SQL = _sheet_panel_sql(
    "Monthly Prices", f"SELECT * FROM ({_PRICE_COLUMNS}) WHERE header IS NOT NULL", 7,
    _UNIT_EXPR.replace("raw_unit", "s.raw_unit"), "import_name_wb")
INDEX_PANEL_SQL = _sheet_panel_sql(
    "Monthly Indices", _INDEX_HEADERS, 10, "'Index (2010 = 100)'", "import_name_wb_index")

#: The World Bank branch: both sheet panels, the latest delivery per series,
#: header and period (ties in one file: the greater value), then measures
#: keyed by (code, name, unit).
WORKBOOK_PRICES_SQL = f"""
WITH both_sheets AS (SELECT * FROM ({PRICE_PANEL_SQL})
                     UNION ALL SELECT * FROM ({INDEX_PANEL_SQL})),
latest_file AS (
  SELECT header, commodity_name, commodity_code, unit, time_period,
         arg_max(file, {{'month': regexp_extract(file, '([0-9]{{6}})(\\.[^.]*)?$', 1), 'file': file}}) AS file
  FROM both_sheets GROUP BY ALL),
latest AS (
  SELECT b.header, b.commodity_name, b.commodity_code, b.unit, b.time_period,
         max(b.value) AS value
  FROM both_sheets b JOIN latest_file l
    ON b.file = l.file AND b.header IS NOT DISTINCT FROM l.header
   AND b.commodity_name IS NOT DISTINCT FROM l.commodity_name
   AND b.commodity_code IS NOT DISTINCT FROM l.commodity_code
   AND b.unit IS NOT DISTINCT FROM l.unit AND b.time_period IS NOT DISTINCT FROM l.time_period
  GROUP BY ALL),
measured AS ({coded.measures_sql(
    "SELECT {'header': header, 'name': commodity_name} AS dataset_id, commodity_code, unit AS unit_measure, time_period, "
    "value FROM latest")})
SELECT '{WB_SOURCE}' AS source, '{WB_SOURCE_FULL}' AS source_full, commodity_code,
       dataset_id.name AS commodity_name, '' AS commodity_definition, unit_measure AS unit,
       time_period, value, pct_change, value_2010index, value_2016index
FROM measured
"""
