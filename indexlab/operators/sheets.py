"""Spreadsheet layouts as cell tables.

A workbook sheet arrives as cells ``(file, sheet, row, col, text)``, counted
from 1.  Column 1 holds period labels, the other columns are series, and a
few rows above the data hold each column's header and unit.  Cells are
addressed by row and column, never by DataFrame order.

The grid of data rows and series columns is a join of the period cells
(column 1, bounded by the calendar) with the series columns on the file.  A
file is a hot key, since one workbook holds all its cells, so the join key is
the file plus a spread bucket: each series column falls in one bucket by its
number and the period cells are repeated in every bucket.  Absent cells
still give rows: the grid is left-joined to the cells on (file, row, col).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexlab.functions.periods import MONTH_PATTERN, period_year
from indexlab.functions.values import DECIMAL_PATTERN, clean_unit, clean_value
from indexlab.session import shuffle_tasks

PRICE_SHEET = "Monthly Prices"
INDEX_SHEET = "Monthly Indices"
#: Price sheet: header row, unit row, first data row.
PRICE_HEADER_ROW, PRICE_UNIT_ROW, PRICE_DATA_ROW = 5, 6, 7
#: Index sheet: each header sits in one of these rows; first data row.
INDEX_HEADER_ROWS, INDEX_DATA_ROW = (6, 9), 10
#: First data row of each sheet in the current layout.
FIRST_ROWS = {PRICE_SHEET: PRICE_DATA_ROW, INDEX_SHEET: INDEX_DATA_ROW}
#: Unit of every index-sheet series.
INDEX_SHEET_UNIT = "Index (2010 = 100)"
#: First year of data kept from the workbook.
START_YEAR = 1992
#: Buckets that spread the series columns of one file over tasks in the grid
#: join; the period cells (one per data row) are repeated in each bucket.
GRID_BUCKETS = 64


def delivery_month(file: Column | str) -> Column:
    """The month ``YYYYMmm`` that ends a workbook's name, its extension aside; null if none does.

    The publisher may rename its workbook, so names don't sort by month.
    """
    ending = r"([0-9]{4})(0[1-9]|1[0-2])(\.[^.]*)?\z"
    name = F.col(file) if isinstance(file, str) else file
    return F.when(name.rlike(ending), F.concat(F.regexp_extract(name, ending, 1), F.lit("M"),
                                               F.regexp_extract(name, ending, 2)))


def sheet_cells(cells: DataFrame, sheet: str) -> DataFrame:
    return cells.where(F.col("sheet") == sheet)


def column_attributes(cells: DataFrame, rows_by_name: dict[str, int],
                      first_col: int = 2) -> DataFrame:
    """One record per ``(file, col)`` with a cell in any named row.

    Each named column holds the text of its row, null where absent.
    """
    rows = list(rows_by_name.values())
    picked = cells.where(F.col("row").isin(*rows) & (F.col("col") >= first_col))
    return picked.groupBy("file", "col").agg(
        *[F.max(F.when(F.col("row") == r, F.col("text"))).alias(name)
          for name, r in rows_by_name.items()])


def price_sheet_columns(cells: DataFrame, header_row: int = PRICE_HEADER_ROW,
                        unit_row: int = PRICE_UNIT_ROW) -> DataFrame:
    """``(file, col, header, raw_unit)`` of the price sheet."""
    return column_attributes(sheet_cells(cells, PRICE_SHEET),
                             {"header": header_row, "raw_unit": unit_row}).select(
        "file", "col", "header", "raw_unit")


def collapse_staggered_header(cells: DataFrame, first_row: int, last_row: int,
                              first_col: int = 2) -> DataFrame:
    """``(file, col, header)``: the uppermost non-null text of rows first..last."""
    picked = cells.where(F.col("row").between(first_row, last_row) & (F.col("col") >= first_col)
                         & F.col("text").isNotNull())
    return picked.groupBy("file", "col").agg(F.min_by("text", "row").alias("header"))


def index_sheet_headers(cells: DataFrame, rows: tuple[int, int] = INDEX_HEADER_ROWS) -> DataFrame:
    """``(file, col, header)`` of the index sheet."""
    return collapse_staggered_header(sheet_cells(cells, INDEX_SHEET), *rows)


def promote_header_row(cells: DataFrame, headers: DataFrame, data_row: int,
                       start_year: int | None = START_YEAR) -> DataFrame:
    """One row per data row and series column, absent cells included.

    ``headers`` lists the series columns as ``(file, col, ...)``.  Data rows
    start at ``data_row``; column 1 is the period, kept when its first four
    characters are a year at or after ``start_year``.
    Returns ``(file, row, col, time_period, text)`` plus the header columns.
    """
    periods = cells.where((F.col("row") >= data_row) & (F.col("col") == 1)).select(
        "file", "row", F.col("text").alias("time_period"))
    if start_year is not None:
        periods = periods.where(period_year("time_period") >= start_year)
    periods = periods.withColumn("__bucket", F.explode(F.sequence(F.lit(0),
                                                                  F.lit(GRID_BUCKETS - 1))))
    headers = headers.withColumn("__bucket", F.pmod(F.col("col"), F.lit(GRID_BUCKETS)))
    grid = periods.join(headers, ["file", "__bucket"]).drop("__bucket")
    body = cells.where((F.col("row") >= data_row) & (F.col("col") >= 2)).select(
        "file", "row", "col", "text")
    # few periods and headers make very many rows, so both sides are dealt out anew
    tasks, cell = shuffle_tasks(cells.sparkSession), ["file", "row", "col"]
    return grid.repartition(tasks, *cell).join(body.repartition(tasks, *cell), cell, "left")


def header_lookup(names: DataFrame) -> DataFrame:
    """``(sheet, header, item_name, wb_item_code)`` for both sheet kinds."""
    prices = names.where(F.col("import_name_wb").isNotNull()).select(
        F.lit(PRICE_SHEET).alias("sheet"), F.col("import_name_wb").alias("header"),
        "item_name", "wb_item_code")
    indices = names.where(F.col("import_name_wb_index").isNotNull()).select(
        F.lit(INDEX_SHEET).alias("sheet"), F.col("import_name_wb_index").alias("header"),
        "item_name", "wb_item_code")
    return prices.unionByName(indices)


def _with_names(panel: DataFrame, names: DataFrame, sheet: str) -> DataFrame:
    lookup = header_lookup(names).where(F.col("sheet") == sheet).select(
        F.col("header").alias("__h"), F.col("item_name").alias("commodity_name"),
        F.col("wb_item_code").alias("commodity_code"))
    return panel.join(lookup, panel["header"] == lookup["__h"], "left").drop("__h")


PANEL_COLUMNS = ("file", "header", "commodity_name", "commodity_code", "unit", "time_period",
                 "value")


def _with_sheet_codes(panel: DataFrame, cells: DataFrame, code_row: int) -> DataFrame:
    """Older layout: the code sits in a sheet row and the header is also the name."""
    codes = column_attributes(cells, {"commodity_code": code_row}).select(
        F.col("file").alias("__f"), F.col("col").alias("__c"), "commodity_code")
    out = panel.join(codes, (panel["file"] == codes["__f"]) & (panel["col"] == codes["__c"]), "left")
    return out.withColumn("commodity_name", F.col("header"))


def price_sheet_panel(cells: DataFrame, names: DataFrame, start_year: int = START_YEAR,
                      code_row: int | None = None) -> DataFrame:
    """Price sheet as ``(file, header, commodity_name, commodity_code, unit, time_period, value)``.

    Series are the columns with a header text.  Codes and names come from
    the crosswalk by exact header (several matches repeat the row), or, in
    the older layout with ``code_row`` (data then starts below it), from that
    sheet row, with the header as the name.
    """
    prices = sheet_cells(cells, PRICE_SHEET)
    headers = (price_sheet_columns(cells).where(F.col("header").isNotNull())
               .withColumn("unit", clean_unit("raw_unit")).drop("raw_unit"))
    data_row = PRICE_DATA_ROW if code_row is None else code_row + 1
    grid = promote_header_row(prices, headers, data_row, start_year)
    panel = grid.withColumn("value", clean_value("text"))
    if code_row is not None:
        return _with_sheet_codes(panel, prices, code_row).select(*PANEL_COLUMNS)
    return _with_names(panel, names, PRICE_SHEET).select(*PANEL_COLUMNS)


def index_sheet_panel(cells: DataFrame, names: DataFrame, start_year: int = START_YEAR,
                      code_row: int | None = None) -> DataFrame:
    """Index sheet in the same shape, with the fixed unit ``Index (2010 = 100)``.

    ``code_row`` selects the older layout, as for :func:`price_sheet_panel`.
    """
    indices = sheet_cells(cells, INDEX_SHEET)
    headers = index_sheet_headers(cells).withColumn("unit", F.lit(INDEX_SHEET_UNIT))
    data_row = INDEX_DATA_ROW if code_row is None else code_row + 1
    grid = promote_header_row(indices, headers, data_row, start_year)
    panel = grid.withColumn("value", clean_value("text"))
    if code_row is not None:
        return _with_sheet_codes(panel, indices, code_row).select(*PANEL_COLUMNS)
    return _with_names(panel, names, INDEX_SHEET).select(*PANEL_COLUMNS)


def sheet_headers(cells: DataFrame) -> DataFrame:
    """``(file, sheet, col, header, unit)`` of every series column of both sheets."""
    prices = (price_sheet_columns(cells).where(F.col("header").isNotNull())
              .select("file", F.lit(PRICE_SHEET).alias("sheet"), "col", "header", clean_unit("raw_unit").alias("unit")))
    indices = index_sheet_headers(cells).select("file", F.lit(INDEX_SHEET).alias("sheet"), "col", "header",
                                                F.lit(INDEX_SHEET_UNIT).alias("unit"))
    return prices.unionByName(indices)


def monthly_values(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """``headers`` with ``row``, ``time_period`` and ``value`` for every month of their sheets.

    Rows whose first column holds no month (notes, a row of codes) are left out.
    """
    sheets = [promote_header_row(sheet_cells(cells, sheet), headers.where(F.col("sheet") == sheet), first_row, None)
              for sheet, first_row in FIRST_ROWS.items()]
    return (sheets[0].unionByName(sheets[1]).where(F.col("time_period").rlike(MONTH_PATTERN))
            .select(*headers.columns, "row", "time_period", clean_value("text").alias("value")))


def code_rows(cells: DataFrame) -> DataFrame:
    """``(file, sheet, codes)`` of the sheets of the older layout, with the code of each column.

    There a row of item codes comes before the data.  It is told by its cells: the
    first column is empty, and most of the others hold neither a number nor a mark
    for a missing one.
    """
    first = F.lit(False)
    for sheet, row in FIRST_ROWS.items():
        first = first | ((F.col("sheet") == sheet) & (F.col("row") == row))
    number = F.col("text").rlike(DECIMAL_PATTERN) | (F.col("text") == "...")
    filled = F.col("text").isNotNull()
    return (cells.where(first & filled).groupBy("file", "sheet")
            .agg(F.count_if(F.col("col") == 1).alias("_labels"), F.avg(number.cast("int")).alias("_numbers"),
                 F.map_from_entries(F.collect_list(F.struct("col", "text"))).alias("codes"))
            .where("_labels = 0 and _numbers < 0.5").select("file", "sheet", "codes"))


def mixed_layout_panel(cells: DataFrame, names: DataFrame) -> DataFrame:
    """``(file, sheet, header, commodity_code, unit, time_period, value)`` of workbooks of both layouts.

    One row per series column and month, absent cells included.  Codes come from the
    sheet's own row of codes, else from the crosswalk (the greatest of several).
    """
    known = header_lookup(names).groupBy("sheet", "header").agg(F.max("wb_item_code").alias("_known"))
    headers = (sheet_headers(cells).join(code_rows(cells), ["file", "sheet"], "left")
               .join(known, ["sheet", "header"], "left")
               .withColumn("commodity_code", F.when(F.col("codes").isNull(), F.col("_known"))
                           .otherwise(F.try_element_at("codes", F.col("col"))))
               .select("file", "sheet", "col", "header", "unit", "commodity_code"))
    return monthly_values(cells, headers).select("file", "sheet", "header", "commodity_code", "unit",
                                                 "time_period", "value")


def sheet_series(cells: DataFrame, names: DataFrame, start_year: int = START_YEAR) -> DataFrame:
    """``(file, header, commodity_name, commodity_code, unit)`` of both sheets' series.

    The series that the two panels hold, read from the headers alone: a column counts
    when its sheet has any period from ``start_year`` on.
    """
    def of(sheet: str, headers: DataFrame, data_row: int) -> DataFrame:
        filled = sheet_cells(cells, sheet).where(
            (F.col("row") >= data_row) & (F.col("col") == 1) & (period_year("text") >= start_year))
        return _with_names(headers.join(filled.select("file").distinct(), "file", "left_semi"), names, sheet).select(
            "file", "header", "commodity_name", "commodity_code", "unit")

    prices = (price_sheet_columns(cells).where(F.col("header").isNotNull())
              .withColumn("unit", clean_unit("raw_unit")))
    indices = index_sheet_headers(cells).withColumn("unit", F.lit(INDEX_SHEET_UNIT))
    return of(PRICE_SHEET, prices, PRICE_DATA_ROW).unionByName(of(INDEX_SHEET, indices, INDEX_DATA_ROW))


def sheet_price_headers(cells: DataFrame) -> DataFrame:
    """``(file, header, raw_unit)`` of each price-sheet column with a header text."""
    return price_sheet_columns(cells).where(F.col("header").isNotNull()).select(
        "file", "header", "raw_unit")


def expected_price_headers(names: DataFrame) -> DataFrame:
    """``(header, code)`` of crosswalk rows with a price-sheet header, repeats kept."""
    return names.where(F.col("import_name_wb").isNotNull()).select(
        F.col("import_name_wb").alias("header"), F.col("wb_item_code").alias("code"))


def absent_expected(sheet: DataFrame, expected: DataFrame) -> DataFrame:
    """``(file, header, code)``: each expected row once per file whose sheet lacks it.

    Found per file as the expected headers (a scalar subquery over the crosswalk)
    minus those on its sheet.  Both lists are as short as a sheet is wide, however
    many workbooks there are.
    """
    wanted = expected.agg(F.array_sort(F.collect_set("header"))).scalar()
    on_sheet = sheet.groupBy("file").agg(F.collect_set("header").alias("__present"))
    missing = on_sheet.select("file", F.explode(F.array_except(wanted, "__present")).alias("header"))
    return missing.join(expected, "header").select("file", "header", "code")


def reconcile_headers(cells: DataFrame, names: DataFrame) -> DataFrame:
    """Full match of each file's price-sheet headers with the expected headers.

    ``(file, header, code, raw_unit)``: one row per matching pair, one per
    sheet header without a match (null code), and one per expected header
    absent from that file (null unit).  Repeated expected rows repeat rows.
    """
    sheet = sheet_price_headers(cells)
    expected = expected_price_headers(names)
    found = sheet.join(expected, "header", "left").select("file", "header", "code", "raw_unit")
    absent = absent_expected(sheet, expected).withColumn(
        "raw_unit", F.lit(None).cast("string"))
    return found.unionByName(absent)
