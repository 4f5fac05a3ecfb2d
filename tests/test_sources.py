"""Readers and writers: CSV round trip, workbook decoding, extracts, publishing."""

from __future__ import annotations

import io
import zipfile

from indexlab.sources.csv import read_csv_table, write_csv_table
from indexlab.sources.extracts import collect_extracts, snapshot_or_load
from indexlab.sources.publish import publish_table
from indexlab.sources.workbook import decode_workbook, read_workbook_cells
from indexlab.tables import DEFINITIONS


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # definitions made up for the test, with awkward text on purpose
    rows = [("WB", "A", "plain", "", None),
            ("WB", "B", "spaces", "  lead and trail \n", "x"),
            ("WB", "C", 'quote " and, comma', "accents é – ü\r\nsecond line", None),
            ("IMF", "D", "long", " ".join(["word"] * 400), "")]
    df = spark.createDataFrame(rows, DEFINITIONS)
    write_csv_table(df, str(tmp_path / "defs"))
    back = read_csv_table(spark, str(tmp_path / "defs"), DEFINITIONS)
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(p.read_text() for p in sorted((tmp_path / "defs").glob("part-*")))
    assert ',NA' in text and '"NA"' not in text


def test_csv_keeps_a_text_equal_to_the_null_token(spark, tmp_path):
    # texts made up to look like the token for null
    rows = [("NA", "\\NA", "\\\\NA", "NA\n", None), ("NAN", "n NA", "", "\\", "na")]
    df = spark.createDataFrame(rows, DEFINITIONS)
    write_csv_table(df, str(tmp_path / "defs"))
    assert sorted(read_csv_table(spark, str(tmp_path / "defs"), DEFINITIONS).collect()) == sorted(df.collect())


def test_csv_of_an_empty_table_has_a_header(spark, tmp_path):
    df = spark.createDataFrame([], DEFINITIONS)
    write_csv_table(df, str(tmp_path / "defs"))
    lines = [x.value for x in spark.read.text(str(tmp_path / "defs")).collect()]
    assert lines == [",".join(f'"{c}"' for c in df.columns)]
    assert read_csv_table(spark, str(tmp_path / "defs"), DEFINITIONS).collect() == []


def _workbook(sheets: dict[str, list[tuple[str, str, str]]]) -> bytes:
    """A workbook whose cells use shared strings, a rich-text run and a number.

    Cells are ``(ref, kind, value)`` with kind ``s`` (shared string) or ``n``.
    """
    strings: list[str] = []
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        parts = []
        for i, (name, cells) in enumerate(sheets.items(), 1):
            xml_cells = []
            for ref, kind, value in cells:
                if kind == "s":
                    strings.append(value)
                    xml_cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    xml_cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            rows = {}
            for ref, c in zip([c[0] for c in cells], xml_cells):
                rows.setdefault(int("".join(ch for ch in ref if ch.isdigit())), []).append(c)
            body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
            zf.writestr(f"xl/worksheets/s{i}.xml",
                        f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
            parts.append((name, i))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for n, i in parts) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i}" Type="{rel}/worksheet" '
                              f'Target="worksheets/s{i}.xml"/>' for _, i in parts)
                    + f'<Relationship Id="rIdS" Type="{rel}/sharedStrings" Target="sharedStrings.xml"/>'
                    + "</Relationships>")
        sis = "".join(
            f"<si><r><t>{v[:2]}</t></r><r><t xml:space=\"preserve\">{v[2:]}</t></r></si>"
            if v.startswith("ri") else f'<si><t xml:space="preserve">{v}</t></si>' for v in strings)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sis}</sst>')
    return buf.getvalue()


def test_decode_workbook_offsets_and_trims():
    data = _workbook({"Monthly Prices": [("B3", "s", "  Header "), ("C4", "n", "1.5"),
                                         ("D4", "s", "rich text"), ("B5", "s", "   ")],
                      "Other": [("A1", "s", "ignored")]})
    assert sorted(decode_workbook("w.xlsx", data)) == [
        ("w.xlsx", "Monthly Prices", 1, 1, "Header"), ("w.xlsx", "Monthly Prices", 2, 2, "1.5"),
        ("w.xlsx", "Monthly Prices", 2, 3, "rich text")]


def test_read_workbook_cells_one_task_per_file(spark, tmp_path):
    for k in range(3):
        (tmp_path / f"book{k}.xlsx").write_bytes(
            _workbook({"Monthly Indices": [("A1", "s", f"b{k}"), ("B2", "n", str(k))]}))
    cells = read_workbook_cells(spark, str(tmp_path))
    assert cells.rdd.getNumPartitions() == 3
    assert sorted(tuple(r) for r in cells.collect()) == sorted(
        [(f"book{k}.xlsx", "Monthly Indices", 1, 1, f"b{k}") for k in range(3)]
        + [(f"book{k}.xlsx", "Monthly Indices", 2, 2, str(k)) for k in range(3)])


def test_workbooks_without_cells_or_files(spark, tmp_path, monkeypatch):
    assert read_workbook_cells(spark, str(tmp_path)).collect() == []
    (tmp_path / "empty.xlsx").write_bytes(_workbook({"Monthly Prices": []}))
    assert read_workbook_cells(spark, str(tmp_path)).collect() == []
    rows = [(f"A{r}", "n", str(r)) for r in range(3, 40)]
    (tmp_path / "long.xlsx").write_bytes(_workbook({"Monthly Prices": rows}))
    monkeypatch.setattr("indexlab.sources.workbook.BATCH_CELLS", 10)
    assert sorted(r.row for r in read_workbook_cells(spark, str(tmp_path)).collect()) == list(range(1, 38))


def test_collect_extracts_and_snapshot(spark, tmp_path):
    obs = spark.createDataFrame(
        [("D", "C", "1991"), ("D", "C", "1992-01"), ("D", "C", "2026"), ("D", "X", "2000"),
         ("D", "C", "abcd"), ("D", "C", "1992-01")],
        "dataset_id string, COMMODITY string, TIME_PERIOD string")
    cat = spark.createDataFrame([("D", "C"), ("D", "C")], "database_id string, indicator_code string")
    got = collect_extracts(obs, cat, 1992, 2025)
    assert sorted(r.TIME_PERIOD for r in got.collect()) == ["1992-01", "1992-01"]
    path = str(tmp_path / "snap")
    first = snapshot_or_load(spark, path, lambda: got, refresh=True)
    again = snapshot_or_load(spark, path, lambda: 1 / 0, refresh=False)
    assert sorted(first.collect()) == sorted(again.collect())


def test_extracts_with_different_columns_read_alike(spark, tmp_path):
    import datetime as dt

    from indexlab.sources.extracts import read_extracts
    from indexlab.tables import OBSERVATIONS

    # two made-up extracts: the older one lacks UNIT_MULT and REF_AREA
    at = dt.datetime(2026, 11, 2)
    old = spark.createDataFrame(
        [("D", 1, "C", "USD", "M", "2010-01", "1.5", "P1M", at)],
        "dataset_id string, rownum bigint, COMMODITY string, UNIT_MEASURE string, FREQ string, "
        "TIME_PERIOD string, OBS_VALUE string, TIME_FORMAT string, extracted_at timestamp")
    new = spark.createDataFrame(
        [("D", 2, "C", "USD", "M", "2010-02", "2.5", "0", "P1M", "W00", at)], OBSERVATIONS)
    old.write.parquet(str(tmp_path / "landed" / "a"))
    new.write.parquet(str(tmp_path / "landed" / "b"))
    got = read_extracts(spark, str(tmp_path / "landed" / "*"))
    assert got.schema == OBSERVATIONS
    rows = {r.rownum: (r.UNIT_MULT, r.REF_AREA, r.OBS_VALUE) for r in got.collect()}
    assert rows == {1: (None, None, "1.5"), 2: ("0", "W00", "2.5")}


def test_publish_split_by_publisher(spark, tmp_path):
    df = spark.createDataFrame([("n", "WB", "c1"), ("n", "IMF", "c2")],
                               "item_name string, source string, item_code string")
    publish_table(df, str(tmp_path / "x"), {"item_name": "Item Name", "item_code": "Item_Code"},
                  partition_by=["source"])
    assert sorted(p.name for p in (tmp_path / "x").glob("source=*")) == ["source=IMF", "source=WB"]
    back = spark.read.parquet(str(tmp_path / "x"))
    assert set(back.columns) == {"Item Name", "Item_Code", "source"}
