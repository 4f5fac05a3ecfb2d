"""Projections, filters, lookups, set operations and sorts.

Equality here is null-safe wherever it joins series keys: an unmapped header
gives a null code, and rows with a null code still belong together.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexlab.functions.periods import period_year


def _cols(df: DataFrame, spec: Sequence[str | int | tuple]) -> list[str]:
    """Resolve names, 1-based positions and inclusive ``(first, last)`` ranges."""
    names: list[str] = []
    for item in spec:
        if isinstance(item, int):
            names.append(df.columns[item - 1])
        elif isinstance(item, tuple):
            lo, hi = (df.columns.index(x) if isinstance(x, str) else x - 1 for x in item)
            names.extend(df.columns[lo:hi + 1])
        else:
            names.append(item)
    return names


def project_columns(df: DataFrame, keep: Sequence | None = None, drop: Sequence | None = None,
                    rename: Mapping[str, str] | None = None,
                    first: Sequence[str] | None = None) -> DataFrame:
    """Keep, drop, rename and reorder columns by name, position or range."""
    if keep is not None:
        df = df.select(*_cols(df, keep))
    if drop:
        df = df.drop(*_cols(df, drop))
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if first:
        df = df.select(*first, *[c for c in df.columns if c not in first])
    return df


def tag_source(df: DataFrame, source: str, label: str | Column | None = None,
               **constants) -> DataFrame:
    """Add provenance: ``source``, ``source_full`` and constant columns."""
    cols = {"source": F.lit(source)}
    if label is not None:
        cols["source_full"] = label if isinstance(label, Column) else F.lit(label)
    for name, value in constants.items():
        cols[name] = value if isinstance(value, Column) else F.lit(value)
    return df.withColumns(cols)


def filter_members(df: DataFrame, **allowed) -> DataFrame:
    """Keep rows that pass every equality or membership test."""
    for name, values in allowed.items():
        if isinstance(values, (list, tuple, set, frozenset)):
            df = df.where(F.col(name).isin(*values))
        else:
            df = df.where(F.col(name) == values)
    return df


#: Coded units that are published changes rather than prices, and the coded
#: income-group aggregate that is not a commodity.
PUBLISHED_CHANGE_UNITS = ("PC_CP_A_PT", "PC_PP_PT")
EXCLUDED_COMMODITIES = ("LMICS",)


def exclude_codes(df: DataFrame, blocked: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Drop rows whose column holds a blocked code; a null also drops the row.

    By default drops the published percent-change units and ``LMICS``.
    """
    if blocked is None:
        blocked = {"UNIT_MEASURE": PUBLISHED_CHANGE_UNITS, "COMMODITY": EXCLUDED_COMMODITIES}
    cond = F.lit(True)
    for name, codes in blocked.items():
        cond = cond & ~F.col(name).isin(*codes)
    # a null test result drops the row, as a filter does
    return df.where(cond)


def filter_pattern(df: DataFrame, col: str, regex: str | None = None,
                   prefix: str | None = None, negate: bool = False) -> DataFrame:
    """Case-sensitive unanchored regex match, or prefix test."""
    c = F.col(col)
    cond = c.rlike(regex) if regex is not None else c.startswith(prefix)
    return df.where(~cond if negate else cond)


def filter_from_year(df: DataFrame, period: str = "time_period", start: int = 1992) -> DataFrame:
    """Keep rows whose first four period characters are a year >= ``start``."""
    return df.where(period_year(period) >= start)


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in the named columns, or in any column."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def null_safe_on(left: DataFrame, right: DataFrame,
                 on: Sequence[str] | Mapping[str, str]) -> Column:
    """Join condition with null-safe equality on each key pair."""
    pairs = on.items() if isinstance(on, Mapping) else [(k, k) for k in on]
    cond = F.lit(True)
    for lk, rk in pairs:
        cond = cond & left[lk].eqNullSafe(right[rk])
    return cond


def lookup_join(left: DataFrame, right: DataFrame, on: Sequence[str] | Mapping[str, str],
                how: str = "left") -> DataFrame:
    """Left join with null-safe keys; the left key columns are kept.

    Several matches multiply the left row.  The physical strategy is left to
    adaptive execution: a right side whose measured size is under the
    broadcast threshold is broadcast, anything larger is a sort-merge join.
    """
    pairs = list(on.items()) if isinstance(on, Mapping) else [(k, k) for k in on]
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in {rk for _, rk in pairs} else F.col(c)
                       for c in right.columns])
    cond = F.lit(True)
    for lk, rk in pairs:
        cond = cond & left[lk].eqNullSafe(r[f"__r_{rk}"])
    out = left.join(r, cond, how)
    return out.drop(*[f"__r_{rk}" for _, rk in pairs])


def natural_join(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Left join on every shared column, null-safe."""
    shared = [c for c in left.columns if c in right.columns]
    return lookup_join(left, right, shared, how)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct whole rows, or distinct values of the named columns."""
    return (df.select(*cols) if cols else df).distinct()


def sort_rows(df: DataFrame, cols: Sequence[str], within: Sequence[str] | None = None) -> DataFrame:
    """Ascending sort with nulls last, optionally by group keys first."""
    keys = list(within or []) + list(cols)
    return df.orderBy(*[F.asc_nulls_last(c) for c in keys])


def union_strict(*dfs: DataFrame) -> DataFrame:
    """Stack tables with the same columns, matched by name, keeping repeats."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def union_fill(*dfs: DataFrame) -> DataFrame:
    """Stack by name, filling absent columns with null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
