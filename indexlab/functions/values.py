"""Value, unit and label cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number: optional sign, digits with an optional point and
#: fraction, and an optional exponent, with white space around it allowed.
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?)([eE][+-]?[0-9]+)?)\s*$"

#: Texts that publishers use for "no value": the exact text ``0`` and ``...``.
VALUE_SENTINELS = ("0", "...")

#: Unit label written under an index column of the price sheet, and its label.
SHEET_INDEX_UNIT = "(2010=100)"
SHEET_INDEX_UNIT_LABEL = "Index (2010=100)"

#: Label of the coded index unit ``IX``, whose base year is 2016.
CODED_INDEX_UNIT = "IX"
CODED_INDEX_UNIT_LABEL = "Index (2016 = 100)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_value(raw: Column | str, numeric: bool = False,
                sentinels: tuple[str, ...] = VALUE_SENTINELS) -> Column:
    """Number of a raw value, with sentinels and unparseable texts as null.

    Text input: null, exactly a sentinel (``0`` or ``...``) or not a decimal
    number (``n/a``, ``1,234.5``, ``NaN``, ``Inf``) gives null.  Only the
    exact text ``0`` means missing, so ``0.0`` stays zero.  Numbers too large
    for a double give null rather than infinity.  Numeric input
    (``numeric=True``): zero and non-finite values give null.
    """
    c = _col(raw)
    if numeric:
        v = c.cast("double")
        return F.when((v != 0) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    # validate with one regex, then let the cast (which trims white space)
    # parse; a valid decimal always casts, and overflow gives infinity
    parsed = F.when(c.isNotNull() & (~c.isin(*sentinels) if sentinels else F.lit(True))
                    & c.rlike(DECIMAL_PATTERN),
                    c.cast("double"))
    return F.when(F.abs(parsed) != F.lit(float("inf")), parsed)


def clean_unit(raw: Column | str) -> Column:
    """Unit label under a price-sheet header.

    ``(2010=100)`` becomes ``Index (2010=100)``; any other label loses every
    parenthesis and keeps everything else, spaces and case included.
    """
    c = _col(raw)
    return (F.when(c == SHEET_INDEX_UNIT, F.lit(SHEET_INDEX_UNIT_LABEL))
            .otherwise(F.regexp_replace(c, r"[()]", "")))


def unit_label(code: Column | str, name: Column | str) -> Column:
    """Display unit: ``Index (2016 = 100)`` for the code ``IX``, else ``name``."""
    return (F.when(_col(code) == CODED_INDEX_UNIT, F.lit(CODED_INDEX_UNIT_LABEL))
            .otherwise(_col(name)))


def recode(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact values by the mapping and pass every other value through."""
    c = _col(col)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == old, F.lit(new)) if out is None
               else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def label_ordinal(label: Column | str) -> Column:
    """The number at the end of a generated label: ``d3`` is 3, ``...12`` is 12."""
    digits = F.regexp_extract(_col(label), r"([0-9]+)$", 1)
    return F.when(digits != "", digits.cast("int"))


def rounded_gap(ours: Column | str, theirs: Column | str, digits: int = 2) -> Column:
    """Signed relative gap after rounding half to even: ``(o - t) / o``.

    Null when either side is null or ``o`` rounds to zero.
    """
    o = F.bround(_col(ours), digits)
    t = F.bround(_col(theirs), digits)
    return F.try_divide(o - t, o)
