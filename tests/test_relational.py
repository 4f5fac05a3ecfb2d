"""Generic table operators on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from indexlab.operators import relational as r
from indexlab.operators import reshape


def test_projection_by_name_position_and_range(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert r.project_columns(df, keep=[("b", "d")]).columns == ["b", "c", "d"]
    assert r.project_columns(df, keep=[1, "c"]).columns == ["a", "c"]
    out = r.project_columns(df, drop=["a"], rename={"d": "dd"}, first=["dd"])
    assert out.columns == ["dd", "b", "c"]


def test_filters(spark):
    df = spark.createDataFrame([("x1", "1995M01", "U"), ("INFERRED_A", "1991", None),
                                ("y", "note", "U"), ("z", "2001", "V")],
                               "code string, p string, u string")
    assert r.filter_members(df, u=["U"]).count() == 2
    assert [x.code for x in r.filter_pattern(df, "code", prefix="INFERRED").collect()] == ["INFERRED_A"]
    assert r.filter_pattern(df, "code", regex="[0-9]", negate=True).count() == 3
    assert sorted(x.code for x in r.filter_from_year(df, "p", 1992).collect()) == ["x1", "z"]
    assert r.drop_missing(df).count() == 3 and r.drop_missing(df, ["code"]).count() == 4
    tagged = r.tag_source(df, "WB", F.concat(F.lit("WB: "), F.col("code")), note="n")
    assert tagged.select("source", "source_full", "note").first() == ("WB", "WB: x1", "n")


def test_null_safe_lookups_multiply_matches(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, "n"), ("a", "x"), ("a", "y")], "k string, w string")
    out = sorted((x.v, x.w) for x in r.lookup_join(left, right, ["k"]).collect())
    assert out == [(1, "n"), (2, "x"), (2, "y")]
    assert r.natural_join(left, right).count() == 3


def test_sets_and_sorts(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    c = spark.createDataFrame([(3,)], "n int")
    assert r.union_strict(a, b).count() == 2
    assert r.union_fill(a, c).where(F.col("s").isNull()).count() == 1
    sorted_rows = r.sort_rows(spark.createDataFrame([(None,), (2,), (1,)], "n int"), ["n"]).collect()
    assert [x.n for x in sorted_rows] == [1, 2, None]
    assert r.distinct_rows(spark.createDataFrame([(1, 1), (1, 2)], "a int, b int"), ["a"]).count() == 1


def test_reshape(spark):
    wide = spark.createDataFrame([("1992M01", "5", None)], "p string, A string, B string")
    long = reshape.unpivot_series(wide, ["p"], "header", "text")
    assert sorted((x.header, x.text) for x in long.collect()) == [("A", "5"), ("B", None)]
    names = spark.createDataFrame([("n", "W", None)], "item_name string, wb_item_code string, "
                                  "imf_item_code string")
    assert sorted(tuple(x) for x in reshape.unpivot_crosswalk(names).collect()) == [
        ("n", "IMF", None), ("n", "WB", "W")]
    lv = spark.createDataFrame([("s", "a", 0.5, "b", 0.25)],
                               "src string, item_d1 string, w_d1 double, item_d2 string, w_d2 double")
    out = reshape.unpivot_levels(lv, ["src"], ["item", "w"], [1, 2])
    assert [tuple(x) for x in out.collect()] == [("s", 1, "a", 0.5), ("s", 2, "b", 0.25)]
