"""Multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("item_names", "wb_parent_child", "imf_parent_child", "datasets", "observations",
          "indicator_meta", "indicator_catalogue", "wb_definitions", "workbook_cells",
          "workbook_deliveries")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _by_rounded(rows) -> dict[tuple, list[tuple]]:
    out: dict[tuple, list[tuple]] = {}
    for row in rows:
        out.setdefault(tuple(map(_norm, row)), []).append(tuple(row))
    return out


def _equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return _norm(a) == _norm(b)


def assert_same(df, con, sql: str) -> None:
    """Same column count and the same rows as a multiset, numbers to nine digits.

    A number may lie where rounding to nine digits turns on its last bit, which
    follows the order of summation.  Rows left over are therefore matched again
    on their unrounded numbers, to twelve digits.
    """
    ours, theirs = _by_rounded(df.collect()), _by_rounded(con.execute(sql).fetchall())
    ncols = len(con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description)
    assert len(df.columns) == ncols
    only_ours = [r for k, rows in ours.items() for r in rows[len(theirs.get(k, ())):]]
    only_theirs = [r for k, rows in theirs.items() for r in rows[len(ours.get(k, ())):]]
    if 0 < len(only_ours) == len(only_theirs) < 100:
        for row in list(only_ours):
            twin = next((t for t in only_theirs if all(map(_equal, row, t))), None)
            if twin is not None:
                only_ours.remove(row)
                only_theirs.remove(twin)
    assert not only_ours and not only_theirs, (
        f"{len(only_ours)} rows only in Spark, e.g. {only_ours[:3]}; "
        f"{len(only_theirs)} only in SQL, e.g. {only_theirs[:3]}")


def assert_close_by_key(df, con, sql: str, nkeys: int, rel: float = 1e-9) -> None:
    """Rows matched on their first ``nkeys`` columns (a unique key), other values
    equal, numbers within ``rel`` relative difference.

    For results averaged in stages, where summation order differs between
    engines in the last bits.
    """
    ours = [tuple(r) for r in df.collect()]
    theirs = con.execute(sql).fetchall()
    assert len(df.columns) == len(con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description)
    mine = {r[:nkeys]: r[nkeys:] for r in ours}
    other = {tuple(r[:nkeys]): tuple(r[nkeys:]) for r in theirs}
    assert len(mine) == len(ours) and len(other) == len(theirs), "key is not unique"
    assert mine.keys() == other.keys()
    for key, values in mine.items():
        for a, b in zip(values, other[key]):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), (key, a, b)
            else:
                assert a == b, (key, a, b)
