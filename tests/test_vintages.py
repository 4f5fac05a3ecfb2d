"""Versions of prices over several deliveries, and layouts told by their cells."""

from __future__ import annotations

import pytest

from indexlab.operators import sheets
from indexlab.plans import vintages, workbook

CELLS = "file string, sheet string, row int, col int, text string"
NAMES = "item_name string, wb_item_code string, imf_item_code string, import_name_wb string, import_name_wb_index string"
P = sheets.PRICE_SHEET


def delivery(file, values, first=7, headers=("Ore", "Tin")):
    """A price sheet with a column per header and a row per month of 2020."""
    rows = [(file, P, 5, c, h) for c, h in enumerate(headers, 2)] + [(file, P, 6, 2, "($/mt)")]
    for i, line in enumerate(values):
        rows += [(file, P, first + i, 1, f"2020M{i + 1:02}")] + [(file, P, first + i, c, v) for c, v in enumerate(line, 2)]
    return rows


@pytest.fixture(scope="module")
def cells(spark):
    rows = (delivery("new_202003.xlsx", [["1", "5"], ["2", "..."]])
            + delivery("zz_202001.xlsx", [["1", "5"]])
            + delivery("zz_202002.xlsx", [["9", "5"], ["2", "6"]])
            + delivery("new_202004.xlsx", [["1"], ["2"]], headers=("Ore",)) + delivery("undated.xlsx", [["7"]]))
    return spark.createDataFrame(rows, CELLS)


def test_versions(cells):
    got = vintages.versions(sheets.monthly_values(cells, sheets.sheet_headers(cells)))
    assert sorted(tuple(r)[1:] for r in got.collect() if r.header == "Ore") == [
        ("Ore", "2020M01", 1.0, "2020M01", "2020M02"), ("Ore", "2020M01", 1.0, "2020M03", None),
        ("Ore", "2020M01", 9.0, "2020M02", "2020M03"), ("Ore", "2020M02", 2.0, "2020M02", None)]
    assert {tuple(r)[2:] for r in got.where("header = 'Tin'").collect()} == {  # still known when a delivery lacks it
        ("2020M01", 5.0, "2020M01", None), ("2020M02", 6.0, "2020M02", "2020M03"), ("2020M02", None, "2020M03", None)}
    known = vintages.known_in(got, "2020M02").where("header = 'Ore'").collect()
    assert {(r.time_period, r.value) for r in known} == {("2020M01", 9.0), ("2020M02", 2.0)}


def test_the_latest_month_wins_whatever_the_file_is_called(spark, cells):
    names = spark.createDataFrame([("Ore", "ORE", None, "Ore", None)], NAMES)
    panel = workbook.workbook_panel(cells.where("file in ('new_202003.xlsx', 'zz_202002.xlsx')"), names)
    assert {(r.time_period, r.value) for r in panel.where("header = 'Ore'").collect()} == {("2020M01", 1.0), ("2020M02", 2.0)}


def test_both_layouts_in_one_panel(spark):
    old = delivery("old.xlsx", [["1", "5"], ["2", "n/a"]], first=8) + [("old.xlsx", P, 7, 2, "OWN")]
    new = delivery("new.xlsx", [["3", "4"]])
    gap = [r for r in delivery("gap.xlsx", [["8", "..."], ["9", "6"]]) if r[2:4] != (7, 1)]  # its first label is lost
    names = spark.createDataFrame([("Ore", "ORE", None, "Ore", None), ("Ore2", "ORE2", None, "Ore", None)], NAMES)
    got = sheets.mixed_layout_panel(spark.createDataFrame(old + new + gap, CELLS), names).collect()
    assert sorted((r.file, r.header, r.commodity_code or "-", r.time_period, r.value or 0) for r in got) == [
        ("gap.xlsx", "Ore", "ORE2", "2020M02", 9), ("gap.xlsx", "Tin", "-", "2020M02", 6),
        ("new.xlsx", "Ore", "ORE2", "2020M01", 3), ("new.xlsx", "Tin", "-", "2020M01", 4),
        ("old.xlsx", "Ore", "OWN", "2020M01", 1), ("old.xlsx", "Ore", "OWN", "2020M02", 2),
        ("old.xlsx", "Tin", "-", "2020M01", 5), ("old.xlsx", "Tin", "-", "2020M02", 0)]
