"""Spreadsheet workbooks (``.xlsx``) decoded on the cluster into one cell table.

Spark has no spreadsheet source, so workbooks are read as binary files and
decoded by a Python function over Arrow batches, where the scan puts them: files
are never shuffled, and their cells leave in batches while a sheet is read.

The decoder handles the parts of the format that carry cell text: the
workbook's sheet list and its relationships, shared strings (plain and rich
text), inline strings and plain values.  Absent cells give no row.
"""

from __future__ import annotations

import io
import itertools
import math
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

#: Sheets decoded by default.
WORKBOOK_SHEETS = ("Monthly Prices", "Monthly Indices")

CELL_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()), T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

#: Cells that leave a task at a time.
BATCH_CELLS = 50_000

_M = "{%s}" % MAIN_NS


def column_number(letters: str) -> int:
    """``A`` is 1, ``Z`` 26, ``AA`` 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def _split_ref(ref: str) -> tuple[int, int]:
    i = 0
    while i < len(ref) and ref[i].isalpha():
        i += 1
    return int(ref[i:]), column_number(ref[:i])


def _text_of(node) -> str:
    """Text of a string item: its ``t`` children, rich runs included, phonetic runs excluded."""
    parts = []
    for child in node:
        if child.tag == _M + "t":
            parts.append(child.text or "")
        elif child.tag == _M + "r":
            parts.extend(t.text or "" for t in child.iter(_M + "t"))
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in zf.namelist():
        return []
    out = []
    with zf.open(path) as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag == _M + "si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _sheet_paths(zf: zipfile.ZipFile) -> tuple[dict[str, str], str | None]:
    """Sheet name to part path, and the shared-strings part path."""
    workbook = "xl/workbook.xml"
    rels_path = "xl/_rels/workbook.xml.rels"
    targets: dict[str, str] = {}
    shared = None
    if rels_path in zf.namelist():
        for rel in ET.fromstring(zf.read(rels_path)).iter("{%s}Relationship" % PKG_REL_NS):
            target = rel.get("Target", "")
            full = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            targets[rel.get("Id")] = full
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared = full
    sheets = {}
    for sheet in ET.fromstring(zf.read(workbook)).iter(_M + "sheet"):
        rid = sheet.get("{%s}id" % DOC_REL_NS)
        if rid in targets:
            sheets[sheet.get("name")] = targets[rid]
    if shared is None and "xl/sharedStrings.xml" in zf.namelist():
        shared = "xl/sharedStrings.xml"
    return sheets, shared


def _sheet_cells(zf: zipfile.ZipFile, part: str, strings: list[str]):
    """Yield ``(row, col, text)`` of every cell with a value, rows and columns as written."""
    row_no = 0
    with zf.open(part) as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag != _M + "row":
                continue
            row_no = int(elem.get("r")) if elem.get("r") else row_no + 1
            col_no = 0
            for c in elem.iter(_M + "c"):
                ref = c.get("r")
                col_no = _split_ref(ref)[1] if ref else col_no + 1
                kind = c.get("t", "n")
                if kind == "inlineStr":
                    node = c.find(_M + "is")
                    text = _text_of(node) if node is not None else None
                else:
                    v = c.find(_M + "v")
                    raw = v.text if v is not None else None
                    if raw is None:
                        text = None
                    elif kind == "s":
                        text = strings[int(raw)]
                    elif kind == "b":
                        text = "TRUE" if raw.strip() == "1" else "FALSE"
                    else:
                        text = raw
                if text is not None:
                    yield row_no, col_no, text
            elem.clear()


def decode_workbook(name: str, content: bytes,
                    sheets: Sequence[str] = WORKBOOK_SHEETS) -> Iterator[tuple]:
    """Cells ``(file, sheet, row, col, text)`` of the named sheets of one workbook.

    Rows and columns count from 1 at the first used row and column of each
    sheet; text is trimmed at both ends and cells empty after trimming are
    dropped.  A sheet is read twice, first for where it begins, so that its cells
    are never held together.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        parts, shared = _sheet_paths(zf)
        strings = _shared_strings(zf, shared)
        for sheet in sheets:
            part = parts.get(sheet)
            if part is None or part not in zf.namelist():
                continue
            first_row = first_col = math.inf
            for r, c, _ in _sheet_cells(zf, part, strings):
                first_row, first_col = min(first_row, r), min(first_col, c)
            for r, c, text in _sheet_cells(zf, part, strings):
                text = text.strip()
                if text:
                    yield name, sheet, r - first_row + 1, c - first_col + 1, text


def _decoder(sheets: Sequence[str]):
    types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.string()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                cells = decode_workbook(posixpath.basename(path.as_py()), content.as_py(), sheets)
                while rows := list(itertools.islice(cells, BATCH_CELLS)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     names=CELL_SCHEMA.names)
    return decode


def read_workbook_cells(spark: SparkSession, path: str,
                        sheets: Sequence[str] = WORKBOOK_SHEETS,
                        glob: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``path`` into ``(file, sheet, row, col, text)``.

    Each task decodes the files of its scan partition, one after another: many small
    workbooks or a single large one.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path))
    return files.select("path", "content").mapInArrow(_decoder(tuple(sheets)), CELL_SCHEMA)
