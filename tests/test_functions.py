"""Column functions on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from indexlab.functions import (clean_unit, clean_value, label_ordinal, normalize_period,
                                period_frequency, period_start, period_year, recode,
                                rounded_gap, unit_label)


def test_normalize_period(spark):
    rows = [("M", "2010-3"), ("M", "2010-11"), ("Q", "2010-Q2"), ("A", "2010"),
            ("M", "2010-M03"), (None, "2010"), ("M", None), ("Q", "2010")]
    df = spark.createDataFrame(rows, "f string, p string")
    got = [r[0] for r in df.select(normalize_period("f", "p")).collect()]
    assert got == ["2010M03", "2010M11", "2010Q2", "2010", "2010", None, None, "2010"]


def test_period_parts(spark):
    labels = ["2010", "2010Q2", "2010M03", "2010M13", "2010Q5", "abcd", None, "2010MM3"]
    df = spark.createDataFrame([(l,) for l in labels], "p string")
    got = df.select(period_frequency("p"), period_year("p"), period_start("p")).collect()
    assert [tuple(r) for r in got] == [
        ("A", 2010, dt.date(2010, 1, 1)), ("Q", 2010, dt.date(2010, 4, 1)),
        ("M", 2010, dt.date(2010, 3, 1)), ("M", 2010, None), ("Q", 2010, None),
        ("A", None, None), ("A", None, None), ("M", 2010, None)]


def test_clean_value_text(spark):
    raw = ["0", "...", "n/a", "1,200", "NaN", "Infinity", None, "0.0", "1e3", "-2.5", " 0",
           "+.5", "1e400", "5."]
    df = spark.createDataFrame([(r,) for r in raw], "r string")
    got = [r[0] for r in df.select(clean_value("r")).collect()]
    assert got == [None, None, None, None, None, None, None, 0.0, 1000.0, -2.5, 0.0, None,
                   None, 5.0]


def test_clean_value_numeric(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(clean_value("v", numeric=True)).collect()]
    assert got == [None, 2.5, None, None]


def test_clean_unit_and_label(spark):
    df = spark.createDataFrame([("($/kg)",), ("(2010=100)",), ("(2016=100)",), ("($/mt) ",),
                                (None,)], "u string")
    got = [r[0] for r in df.select(clean_unit("u")).collect()]
    assert got == ["$/kg", "Index (2010=100)", "2016=100", "$/mt ", None]
    df = spark.createDataFrame([("IX", "Index"), ("USD", "US dollars"), (None, "x")],
                               "c string, n string")
    got = [r[0] for r in df.select(unit_label("c", "n")).collect()]
    assert got == ["Index (2016 = 100)", "US dollars", "x"]


def test_recode_ordinal_gap(spark):
    df = spark.createDataFrame([("INDICATOR_UINT", "d3", 10.0, 9.0),
                                ("OTHER", "...12", 0.0, -1.0)], "a string, l string, o double, t double")
    got = df.select(recode("a", {"INDICATOR_UINT": "INDICATOR_UNIT"}), label_ordinal("l"),
                    rounded_gap("o", "t")).collect()
    assert [tuple(r) for r in got] == [("INDICATOR_UNIT", 3, 0.1), ("OTHER", 12, None)]
