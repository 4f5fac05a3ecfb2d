"""Period labels.

A period is a text label ``YYYY`` (annual), ``YYYYQn`` (quarterly) or
``YYYYMmm`` (monthly); all three may share one column.  Coded extracts write
periods as ``2010``, ``2010-Q2``, ``2010-3`` or ``2010-03`` together with a
frequency code, and :func:`normalize_period` turns those into labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Raw period labels by frequency code; other frequencies never fit.
RAW_PERIOD_PATTERNS = {"M": r"^[0-9]{4}-(0?[1-9]|1[0-2])\z", "Q": r"^[0-9]{4}-Q[1-4]\z", "A": r"^[0-9]{4}\z"}
#: A monthly period label.
MONTH_PATTERN = r"^[0-9]{4}M(0[1-9]|1[0-2])\z"


def fits_frequency(freq: Column | str, raw: Column | str) -> Column:
    """Whether a raw period is written as its frequency code demands; false for nulls."""
    fits = F.lit(False)
    for code, pattern in RAW_PERIOD_PATTERNS.items():
        fits = fits | (_col(freq).eqNullSafe(code) & F.coalesce(_col(raw).rlike(pattern), F.lit(False)))
    return fits


def normalize_period(freq: Column | str, raw: Column | str) -> Column:
    """Label of a raw coded period, by its frequency code.

    The first four characters are the year.  Monthly codes add ``M0`` and the
    sixth character when the raw text has six characters, or ``M`` and the
    sixth and seventh when it has seven; quarterly codes add the sixth and
    seventh characters; anything else adds nothing.  So ``2010-3`` becomes
    ``2010M03`` and ``2010-Q2`` becomes ``2010Q2``, while a monthly text of
    another length, such as ``2010-M03``, becomes the annual-looking ``2010``.
    A null frequency or text gives null.
    """
    freq, raw = _col(freq), _col(raw)
    n = F.length(raw)
    suffix = (F.when((freq == "M") & (n == 6), F.concat(F.lit("M0"), F.substring(raw, 6, 1)))
              .when((freq == "M") & (n == 7), F.concat(F.lit("M"), F.substring(raw, 6, 2)))
              .when(freq == "Q", F.substring(raw, 6, 2))
              .otherwise(F.lit("")))
    return (F.when(freq.isNull() | raw.isNull(), F.lit(None).cast("string"))
            .otherwise(F.concat(F.substring(raw, 1, 4), suffix)))


def period_frequency(period: Column | str) -> Column:
    """``M`` if the label contains ``M``, else ``Q`` if it contains ``Q``, else ``A``.

    A null label is annual.
    """
    p = _col(period)
    return (F.when(p.contains("M"), F.lit("M"))
            .when(p.contains("Q"), F.lit("Q"))
            .otherwise(F.lit("A")))


def period_year(period: Column | str) -> Column:
    """The first four characters as an integer; null unless they are four digits."""
    head = F.substring(_col(period), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def period_start(period: Column | str) -> Column:
    """First day of the period, or null for a malformed label.

    Annual labels start on 1 January.  ``YYYYQn`` starts in month ``3n - 2``
    for n from 1 to 4, and ``YYYYMmm`` in month ``mm`` for 01 to 12.
    """
    p = _col(period)
    year = period_year(p)
    quarter = F.regexp_extract(p, r"^[0-9]{4}Q([1-4])$", 1)
    month = F.regexp_extract(p, r"^[0-9]{4}M(0[1-9]|1[0-2])$", 1)
    freq = period_frequency(p)
    month_no = (F.when(freq == "A", F.lit(1))
                .when((freq == "Q") & (quarter != ""), quarter.cast("int") * 3 - 2)
                .when((freq == "M") & (month != ""), month.cast("int")))
    return F.when(year.isNotNull() & month_no.isNotNull(),
                  F.make_date(year, month_no, F.lit(1)))


def period_parts(period: Column | str) -> tuple[Column, Column, Column]:
    """``(frequency, year, period_start)`` of a label."""
    return period_frequency(period), period_year(period), period_start(period)
