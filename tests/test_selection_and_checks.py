"""Series selection, the YoY check and definitions on hand-made rows."""

from __future__ import annotations

from indexlab.operators import selection
from indexlab.operators.checks import check_yoy

OBS = "dataset_id string, COMMODITY string, UNIT_MEASURE string, FREQ string, TIME_PERIOD string"


def _kept(spark, rows):
    df = spark.createDataFrame(rows, OBS)
    return sorted((r.COMMODITY, r.UNIT_MEASURE, r.FREQ)
                  for r in selection.select_coded_series(df).collect())


def test_series_selection(spark):
    def case(code, pairs):
        return [("D", code, u, f, "2010") for u, f in pairs]
    rows = (case("ALL", [("USD", "M"), ("USD", "Q"), ("USD", "A")])
            + case("MQ", [("USD", "M"), ("USD", "Q")])
            + case("AIX", [("USD", "A"), ("IX", "M")])
            + case("IXALL", [("IX", "M"), ("IX", "Q"), ("IX", "A")])
            + case("PC", [("USD", "M"), ("PC_CP_A_PT", "M")])
            + case("LMICS", [("USD", "M")]))
    assert _kept(spark, rows) == [
        ("AIX", "USD", "A"), ("ALL", "USD", "M"), ("IXALL", "IX", "M"),
        ("MQ", "USD", "M"), ("MQ", "USD", "Q"), ("PC", "USD", "M")]


def test_prefer_keeps_null_groups_together(spark):
    rows = [(None, "C", "USD", f, "2010") for f in ("M", "Q", "A")] + [(None, "C", "USD", None, "x")]
    out = selection.prefer_monthly(spark.createDataFrame(rows, OBS)).collect()
    assert sorted(str(r.FREQ) for r in out) == ["M", "None"]


def test_yoy_check(spark):
    pairs = [(1, 10.0, 9.0), (2, 10.0, 9.95), (3, 10.0, 20.0), (4, -10.0, -9.0),
             (5, 0.0, -1.0), (6, 0.0, 0.0), (7, 0.0, 1.0), (8, 10.0, None)]
    ours = spark.createDataFrame([(k, o) for k, o, _ in pairs], "k int, pct_change double")
    published = spark.createDataFrame([(k, p) for k, _, p in pairs if k != 8] + [(9, 1.0)],
                                      "k int, published double")
    assert sorted(r.k for r in check_yoy(ours, published, ["k"]).collect()) == [1, 4, 5]
