"""The history of successive workbook deliveries: which price was known when.

Every delivery repeats the whole history with a few changes.  Equal values in a row
collapse into one version with the months between which it was the known one, so the
history grows with the revisions and not with the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlab.operators import sheets
from indexlab.tables import read_table

SERIES_PERIOD = ["sheet", "header", "time_period"]


def versions(values: DataFrame) -> DataFrame:
    """``(sheet, header, time_period, value, known_from, known_until)`` of each unbroken run of equal values.

    ``values`` has a row per file, column and month, as :func:`sheets.monthly_values`
    gives them.  Files are ordered by the month that ends their name; files without
    one are left out.  If a month has several values, that of the greatest file name
    counts, then of the uppermost row, then of the leftmost column.  ``known_until``
    is the month of the next version, null for the latest.  A null value is a value
    too.  One shuffle by series and period serves all steps.
    """
    dated = values.withColumn("known_from", sheets.delivery_month("file")).where("known_from is not null")
    monthly = (dated.repartition(*SERIES_PERIOD).groupBy(*SERIES_PERIOD, "known_from")
               .agg(F.max_by("value", F.struct("file", -F.col("row"), -F.col("col"))).alias("value")))
    order = Window.partitionBy(*SERIES_PERIOD).orderBy("known_from")
    starts = (monthly.withColumns({"_nth": F.row_number().over(order), "_before": F.lag("value").over(order)})
              .where((F.col("_nth") == 1) | ~F.col("value").eqNullSafe(F.col("_before"))))
    return starts.withColumn("known_until", F.lead("known_from").over(order)).select(
        *SERIES_PERIOD, "value", "known_from", "known_until")


def known_in(vintages: DataFrame, month: str) -> DataFrame:
    """``(sheet, header, time_period, value)`` as known at the end of a month written ``YYYYMmm``."""
    return vintages.where((F.col("known_from") <= month) & F.coalesce(F.col("known_until") > month, F.lit(True))).select(
        *SERIES_PERIOD, "value")


def price_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of both sheets with the months between which it was the known one."""
    cells = read_table(spark, tables_dir, "workbook_deliveries")
    return versions(sheets.monthly_values(cells, sheets.sheet_headers(cells)))


def price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet, header and delivery month: months revised, and the largest change in percent.

    Shows how much of a delivery corrects what was known the month before.  The first
    value of a period is no revision; a change from or to a missing value or from zero
    counts as one without a size.
    """
    order = Window.partitionBy(*SERIES_PERIOD).orderBy("known_from")
    changes = (price_vintages(spark, tables_dir)
               .withColumns({"_nth": F.row_number().over(order), "_before": F.lag("value").over(order)}).where("_nth > 1"))
    size = F.abs(F.try_divide(F.col("value") - F.col("_before"), F.abs("_before"))) * 100
    return (changes.groupBy("sheet", "header", F.col("known_from").alias("delivered"))
            .agg(F.count("*").alias("revised_months"), F.max(size).alias("largest_change")))


# Check SQL (DuckDB dialect, input tables registered as views under their names).

_VALUE = r"""CASE WHEN text NOT IN ('0', '...') THEN TRY_CAST(nullif(regexp_extract(text,
    '^\s*([+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) END"""

PRICE_VINTAGES_SQL = f"""
WITH headers AS (
  SELECT file, sheet, col, text AS header FROM workbook_deliveries
  WHERE sheet = 'Monthly Prices' AND row = 5 AND col >= 2 AND text IS NOT NULL
  UNION ALL
  SELECT file, sheet, col, arg_min(text, row) FROM workbook_deliveries
  WHERE sheet = 'Monthly Indices' AND row BETWEEN 6 AND 9 AND col >= 2 AND text IS NOT NULL GROUP BY ALL),
months AS (
  SELECT file, sheet, row, text AS time_period FROM workbook_deliveries
  WHERE col = 1 AND row >= if(sheet = 'Monthly Prices', 7, 10)
    AND regexp_full_match(text, '[0-9]{{4}}M(0[1-9]|1[0-2])')),
delivered AS (
  SELECT h.sheet, h.header, m.time_period,
         regexp_extract(h.file, '([0-9]{{6}})\\.[a-z]+$', 1) AS month,
         arg_max({{'value': {_VALUE}}}, {{'file': h.file, 'row': -m.row, 'col': -h.col}}).value AS value
  FROM headers h JOIN months m USING (file, sheet)
  LEFT JOIN workbook_deliveries d ON d.file = h.file AND d.sheet = h.sheet AND d.row = m.row AND d.col = h.col
  GROUP BY ALL),
starts AS (
  SELECT * FROM delivered
  WINDOW w AS (PARTITION BY sheet, header, time_period ORDER BY month)
  QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w)
SELECT sheet, header, time_period, value, month[:4] || 'M' || month[5:] AS known_from,
       lead(month[:4] || 'M' || month[5:]) OVER (PARTITION BY sheet, header, time_period ORDER BY month) AS known_until
FROM starts
"""
