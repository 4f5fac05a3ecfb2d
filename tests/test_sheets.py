"""Price-sheet decoding on a small hand-made cell table."""

from __future__ import annotations

import pytest

from indexlab.operators import checks, sheets

CELLS = "file string, sheet string, row int, col int, text string"
NAMES = ("item_name string, wb_item_code string, imf_item_code string, import_name_wb string, "
         "import_name_wb_index string")


@pytest.fixture(scope="module")
def inputs(spark):
    # a sheet and crosswalk made up for the test
    p = "Monthly Prices"
    cells = [("f", p, r, 1, f"banner {r}") for r in range(1, 5)] + [
        ("f", p, 5, 2, "Ore, A.1 **"), ("f", p, 5, 3, "New"),
        ("f", p, 6, 2, "($/mt)"), ("f", p, 6, 3, "(2010=100)"),
        ("f", p, 7, 1, "1991M12"), ("f", p, 7, 2, "5"), ("f", p, 7, 3, "6"),
        ("f", p, 8, 1, "1992M01"), ("f", p, 8, 2, "7.5"), ("f", p, 8, 3, "..."),
        ("f", p, 9, 1, "1992M02"), ("f", p, 9, 3, "0"),
        ("f", "Monthly Indices", 7, 2, "Energy"), ("f", "Monthly Indices", 6, 3, "Metals"),
        ("f", "Monthly Indices", 8, 3, "lower"), ("f", "Monthly Indices", 10, 1, "1992M01"),
        ("f", "Monthly Indices", 10, 2, "50")]
    names = [("Ore", "ORE", None, "Ore, A.1 **", None), ("Gone", "GONE", None, "Gone", None),
             ("Energy", None, None, None, "Energy")]
    return spark.createDataFrame(cells, CELLS), spark.createDataFrame(names, NAMES)


def test_price_panel(inputs):
    cells, names = inputs
    rows = sheets.price_sheet_panel(cells, names).collect()
    assert len(rows) == 4
    assert [r.value for r in rows if r.value is not None] == [7.5]
    new = [r for r in rows if r.header == "New"]
    assert all(r.commodity_code is None and r.unit == "Index (2010=100)" for r in new)
    assert {r.unit for r in rows if r.header != "New"} == {"$/mt"}


def test_reconciliation_and_checks(inputs):
    cells, names = inputs
    rec = sorted((r.header, r.code, r.raw_unit) for r in sheets.reconcile_headers(cells, names).collect())
    assert rec == [("Gone", "GONE", None), ("New", None, "(2010=100)"),
                   ("Ore, A.1 **", "ORE", "($/mt)")]
    assert [tuple(r) for r in checks.check_price_headers(cells, names).collect()] == [
        ("f", "New", "unmapped")]


def test_index_headers(inputs):
    cells, names = inputs
    got = sorted(tuple(r) for r in sheets.index_sheet_headers(cells).collect())
    assert got == [("f", 2, "Energy"), ("f", 3, "Metals")]
    assert sorted(tuple(r) for r in checks.check_index_headers(cells, names).collect()) == [
        ("f", "Energy"), ("f", "Metals")]


def test_older_layout_takes_codes_from_a_sheet_row(spark):
    p = "Monthly Prices"
    cells = spark.createDataFrame([
        ("f", p, 5, 2, "Copper"), ("f", p, 6, 2, "($/mt)"), ("f", p, 7, 2, "COPPER"),
        ("f", p, 7, 1, "code"), ("f", p, 8, 1, "1995M01"), ("f", p, 8, 2, "2.5"),
        ("f", p, 9, 1, "1995M02")], CELLS)
    names = spark.createDataFrame([], NAMES)
    rows = sheets.price_sheet_panel(cells, names, code_row=7).collect()
    assert sorted((r.commodity_name, r.commodity_code, r.time_period, r.value) for r in rows) == [
        ("Copper", "COPPER", "1995M01", 2.5), ("Copper", "COPPER", "1995M02", None)]


def test_wide_sheet_grid_is_whole(spark):
    # a made-up wide sheet: more series columns than grid buckets, two files,
    # some data cells absent; every (file, period row, series column) appears once
    p = "Monthly Prices"
    width = sheets.GRID_BUCKETS * 2 + 5
    cells = []
    for f in ("a", "b"):
        for c in range(2, width + 2):
            cells += [(f, p, 5, c, f"S{c}"), (f, p, 6, c, "($/kg)")]
        for r, label in enumerate(["1992M01", "1992M02", "1993M07"], start=7):
            cells.append((f, p, r, 1, label))
            cells += [(f, p, r, c, str(r * 1000 + c)) for c in range(2, width + 2) if c % 7]
    df = spark.createDataFrame(cells, CELLS)
    got = sorted((r.file, r.header, r.time_period, r.value)
                 for r in sheets.price_sheet_panel(df, spark.createDataFrame([], NAMES)).collect())
    want = sorted((f, f"S{c}", label, float(r * 1000 + c) if c % 7 else None)
                  for f in ("a", "b") for c in range(2, width + 2)
                  for r, label in enumerate(["1992M01", "1992M02", "1993M07"], start=7))
    assert got == want


def test_grid_join_is_keyed_by_file_and_bucket(spark, data_root):
    import os

    from indexlab.plans import workbook

    df = workbook.price_sheet_panel(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "__bucket" in plan


def test_latest_delivery_wins_and_ties_are_stable(spark):
    from indexlab.plans.workbook import latest_delivery

    # made-up panel rows: two deliveries, and one header twice in the later file
    rows = [("prices_202501.xlsx", "H", "N", "C", "u", "2020M01", 1.0),
            ("prices_202502.xlsx", "H", "N", "C", "u", "2020M01", None),
            ("prices_202502.xlsx", "H", "N", "C", "u", "2020M01", 3.0),
            ("prices_202502.xlsx", "H", "N", "C", "u", "2020M01", 2.0),
            ("prices_202501.xlsx", "H", "N", "C", "u", "2020M02", 5.0)]
    panel = spark.createDataFrame(rows, "file string, header string, commodity_name string, "
                                        "commodity_code string, unit string, "
                                        "time_period string, value double")
    got = {r.time_period: r.value for r in latest_delivery(panel).collect()}
    assert got == {"2020M01": 3.0, "2020M02": 5.0}
