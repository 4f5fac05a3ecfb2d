"""Year-over-year change and rebasing: worked examples and properties."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from indexlab.operators.measures import (add_measures, add_period_measures, base_year_mean, rebase_index,
                                         yoy_annual, yoy_change, yoy_monthly, yoy_quarterly)

SCHEMA = "code string, time_period string, value double"


def _monthly(code, skip=None, null=None):
    rows = []
    for i in range(24):
        p = f"{2010 + i // 12}M{i % 12 + 1:02d}"
        if p == skip:
            continue
        rows.append((code, p, None if p == null else float(100 + i)))
    return rows


def _pct(df):
    return {(r.code, r.time_period): r.pct_change for r in df.collect()}


def test_annual(spark):
    rows = [("a", "2010", 100.0), ("a", "2011", 110.0), ("a", "2013", 121.0), ("a", "2014", None),
            ("a", "2015", 150.0), ("a", "2016", 120.0)]
    got = _pct(yoy_annual(spark.createDataFrame(rows, SCHEMA)))
    assert got[("a", "2010")] is None and got[("a", "2013")] is None
    assert got[("a", "2011")] == pytest.approx(10.0)
    assert got[("a", "2014")] is None and got[("a", "2015")] is None
    assert got[("a", "2016")] == pytest.approx(-20.0)


def test_quarterly_counts_rows(spark):
    labels = ["2010Q1", "2010Q2", "2010Q3", "2010Q4", "2011Q1", "2011Q2"]
    rows = [("q", p, v) for p, v in zip(labels, [10.0, 20.0, 30.0, 40.0, 15.0, 10.0])]
    got = _pct(yoy_quarterly(spark.createDataFrame(rows, SCHEMA)))
    assert [got[("q", p)] for p in labels[:4]] == [None] * 4
    assert got[("q", "2011Q1")] == pytest.approx(50.0)
    assert got[("q", "2011Q2")] == pytest.approx(-50.0)


def test_monthly_absent_row_shifts_the_lag(spark):
    df = spark.createDataFrame(_monthly("m") + _monthly("g", skip="2010M06")
                               + _monthly("n", null="2010M06"), SCHEMA)
    got = _pct(yoy_monthly(df))
    full = [v for (c, _), v in got.items() if c == "m" and v is not None]
    assert len(full) == 12 and got[("m", "2011M01")] == pytest.approx(12.0)
    gap = {p: v for (c, p), v in got.items() if c == "g" and v is not None}
    assert len(gap) == 6 and min(gap) == "2011M07"
    assert gap["2011M07"] == pytest.approx(11.320755, rel=1e-6)
    with_null = {p: v for (c, p), v in got.items() if c == "n" and v is not None}
    assert len(with_null) == 11 and "2011M06" not in with_null


def test_mixed_frequencies_compare_within_their_own(spark):
    rows = [("x", "2010", 10.0), ("x", "2011", 20.0)] + [
        ("x", p, v) for _, p, v in _monthly("x")]
    got = _pct(yoy_change(spark.createDataFrame(rows, SCHEMA)))
    assert got[("x", "2011")] == pytest.approx(100.0)
    assert got[("x", "2011M01")] == pytest.approx(12.0)


def test_copies_rank_as_rows(spark):
    rows = [("c", "2010M01", 5.0)] * 20 + [("c", "2011M01", 10.0)] * 3
    out = yoy_change(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 23
    first = sorted((r.pct_change for r in out if r.time_period == "2010M01"),
                   key=lambda v: (v is not None, v))
    assert first[:12] == [None] * 12 and first[12:] == [0.0] * 8
    assert [r.pct_change for r in out if r.time_period == "2011M01"] == [100.0] * 3


def test_rebase_examples(spark):
    rows = [("p", "2010M01", 40.0), ("p", "2010M02", 60.0), ("p", "2011M01", 75.0),
            (None, "2010M01", 40.0), (None, "2010M02", 60.0), (None, "2011M01", 75.0),
            ("n", "2010M01", 40.0), ("n", "2010M02", None), ("n", "2011M01", 75.0),
            ("b", "2011M01", 75.0),
            ("f", "2010", 90.0), ("f", "2010M01", 30.0), ("f", "2010M02", 60.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    for out in (rebase_index(df, 2010), add_measures(df, (2010,))):
        got = {(r.code, r.time_period): r.value_2010index for r in out.collect()}
        assert [got[("p", p)] for p in ("2010M01", "2010M02", "2011M01")] == [80.0, 120.0, 150.0]
        assert [got[(None, p)] for p in ("2010M01", "2010M02", "2011M01")] == [80.0, 120.0, 150.0]
        assert all(v is None for (c, _), v in got.items() if c in ("n", "b"))
        assert [got[("f", p)] for p in ("2010", "2010M01", "2010M02")] == [150.0, 50.0, 100.0]
    base = {r.code: r.base for r in base_year_mean(df, 2010).collect()}
    assert base["p"] == 50.0 and base["n"] is None and "b" not in base


values = st.lists(st.one_of(st.none(), st.integers(1, 1000).map(float)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=values, scale=st.integers(1, 9), drop=st.sets(st.integers(0, 29), max_size=4))
def test_properties(spark, values, scale, drop):
    """Row count is kept; positive scaling leaves changes alone; the base
    year of a complete series averages 100; order does not matter."""
    rows = [("s", f"{2009 + i // 12}M{i % 12 + 1:02d}", v) for i, v in enumerate(values)
            if i not in drop]
    if not rows:
        return
    df = spark.createDataFrame(rows, SCHEMA)
    out = add_measures(df, (2010,)).collect()
    assert len(out) == len(rows)
    scaled = spark.createDataFrame([(c, p, None if v is None else v * scale)
                                    for c, p, v in reversed(rows)], SCHEMA)
    again = {r.time_period: r.pct_change for r in add_measures(scaled, (2010,)).collect()}
    for r in out:
        a, b = r.pct_change, again[r.time_period]
        assert (a is None) == (b is None)
        if a is not None:
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    in_base = [r.value_2010index for r in out if r.time_period.startswith("2010")]
    if in_base and all(v is not None for v in in_base):
        assert math.isclose(sum(in_base) / len(in_base), 100.0, rel_tol=1e-9)


def test_many_copies_rebuild_in_chunks(spark):
    """A heavily copied row is rebuilt from counts in many small chunks."""
    rows = [("h", "2010M01", 8.0)] * 50 + [("h", "2011M01", 10.0)] * 30 + [("h", "2011M02", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = add_measures(df, (2010,), copy_chunk=4).collect()
    assert len(out) == len(rows)
    jan10 = [r.pct_change for r in out if r.time_period == "2010M01"]
    assert jan10.count(None) == 12 and jan10.count(0.0) == 38
    jan11 = [r.pct_change for r in out if r.time_period == "2011M01"]
    # the first twelve look back twelve ranks into the 2010 copies, the rest
    # into earlier copies of their own period
    assert jan11.count(25.0) == 12 and jan11.count(0.0) == 18
    assert all(r.value_2010index == 100.0 for r in out if r.time_period == "2010M01")
    assert all(r.value_2010index == 125.0 for r in out if r.time_period == "2011M01")


def test_annual_means_match_brute_force(spark):
    from collections import defaultdict

    from indexlab.operators.measures import annual_means

    # made-up monthly prices: a gap year, a null value, a zero mean year, a
    # month delivered three times, a quarterly row that must be ignored and a
    # malformed label
    rows = [("S", f"{y}M{m:02d}", v, i) for y, m, v, i in [
        (2000, 1, 10.0, 100.0), (2000, 2, 20.0, 200.0), (2000, 2, 26.0, 260.0),
        (2000, 2, 26.0, 260.0), (2001, 1, 30.0, None),
        (2001, 2, None, 50.0), (2003, 5, 8.0, 80.0), (2004, 1, 0.0, 0.0),
        (2005, 1, 4.0, 40.0)]] + [("S", "2001Q1", 99.0, 99.0), ("S", "2002M13", 5.0, 5.0),
                                  ("T", "2000M01", 1.0, None)]
    df = spark.createDataFrame(rows, "code string, time_period string, value double, "
                                     "value_2010index double")
    got = {(r.code, r.year): (r.months, r.mean_value, r.mean_index, r.annual_change)
           for r in annual_means(df, ["code"]).collect()}

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    per_month = defaultdict(list)
    for code, tp, v, i in rows:
        if "M" in tp and 1 <= int(tp[5:]) <= 12:
            per_month[(code, tp)].append((v, i))
    by = defaultdict(list)
    for (code, tp), vs in per_month.items():
        by[(code, int(tp[:4]))].append((mean([v for v, _ in vs]), mean([i for _, i in vs])))

    want = {}
    for (code, year), vs in by.items():
        mv = mean([v for v, _ in vs])
        prev = by.get((code, year - 1))
        pm = mean([v for v, _ in prev]) if prev else None
        change = (mv / pm - 1) * 100 if mv is not None and pm not in (None, 0) else None
        want[(code, year)] = (sum(v is not None for v, _ in vs), mv, mean([i for _, i in vs]),
                              change)
    assert got.keys() == want.keys()
    for k, expected in want.items():
        for g, w in zip(got[k], expected):
            assert g is None if w is None else g == pytest.approx(w)


def test_one_hot_group_is_rebuilt_by_several_tasks(spark):
    # a made-up series whose one period was delivered 2,000 times
    rows = [("S", "2011M01", 5.0)] * 2000 + [("S", "2010M01", 4.0)]
    df = spark.createDataFrame(rows, "k string, time_period string, value double")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = add_measures(df, (2010,), keys=["k"], copy_chunk=100)
        sizes = out.rdd.glom().map(len).collect()
    finally:
        spark.conf.set(key, before)
    assert sum(sizes) == len(rows)
    # twenty chunks of 100 copies, hashed over the shuffle partitions
    assert sum(1 for s in sizes if s) > 1 and max(sizes) < 2000


def test_panels_without_copies_need_no_collapsing(spark):
    labels = ([f"{y}M{m:02d}" for y in range(2009, 2013) for m in range(1, 13)] + ["2010M13", "20x0"]
              + [f"{y}Q{q}" for y in (2010, 2011, 2013) for q in range(1, 5)] + ["2009", "2010", "2012", "2016"])
    rows = [(code, p, None if (i + n) % 11 == 0 else float((i * 7 + n) % 23))
            for n, code in enumerate(["a", "b", None]) for i, p in enumerate(labels) if (i * n) % 13 != 5]
    rows += [("whole", f"{y}M{m:02d}", float(y - 2000 + m)) for y in (2010, 2011) for m in range(1, 13)]
    df = spark.createDataFrame(rows, SCHEMA)

    def measured(out):
        return {(r.code, r.time_period): tuple(x if x is None else round(x, 9) for x in r[2:]) for r in out.collect()}

    got = add_period_measures(df)
    assert got.columns == add_measures(df).columns and got.count() == len(rows)
    assert measured(got) == measured(add_measures(df))
    whole = measured(got)["whole", "2011M02"]  # 13 after 12, over a 2010 mean of 16.5
    assert whole == (13.0, round(100 / 12, 9), round(1300 / 16.5, 9), None)
