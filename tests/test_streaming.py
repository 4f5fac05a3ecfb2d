"""Latest-row ingestion: increments, restarts, late rows and ties."""

from __future__ import annotations

import datetime as dt

from indexlab.streaming.ingest import (ingest_stream, merge_latest, read_observation_stream,
                                       read_target)
from indexlab.tables import OBSERVATIONS


def _rows(items):
    """Observation rows made up for the test."""
    out = []
    for i, (key, value, hour) in enumerate(items):
        out.append(("D", i, key, "USD", "M", "2010-01", value, None, None, None,
                    dt.datetime(2026, 11, 1, hour)))
    return out


def _run(spark, landing, target, progress):
    q = ingest_stream(read_observation_stream(spark, landing), target, progress)
    q.awaitTermination()
    assert q.exception() is None
    return {r.COMMODITY: (r.OBS_VALUE, r.extracted_at.hour)
            for r in read_target(spark, target).collect()}


def test_increments_restart_and_late_rows(spark, tmp_path):
    landing, target, progress = (str(tmp_path / n) for n in ("landing", "table", "progress"))
    first = _rows([("A", "1", 5), ("B", "2", 5), ("C", "3", 5), ("C", "4", 5), ("E", "9", 5)])
    spark.createDataFrame(first, OBSERVATIONS).write.mode("append").parquet(landing)
    assert _run(spark, landing, target, progress) == {
        "A": ("1", 5), "B": ("2", 5), "C": ("4", 5), "E": ("9", 5)}
    # a later delivery wins even with a null value; a late, older row loses
    second = _rows([("A", None, 7), ("B", "0", 3), ("D", "5", 6), ("E", None, 5)])
    spark.createDataFrame(second, OBSERVATIONS).write.mode("append").parquet(landing)
    result = _run(spark, landing, target, progress)
    assert result == {"A": (None, 7), "B": ("2", 5), "C": ("4", 5), "D": ("5", 6), "E": ("9", 5)}
    # a restart with nothing new changes nothing and repeats nothing
    assert _run(spark, landing, target, progress) == result
    assert read_target(spark, target).count() == 5


def test_replayed_batches_change_nothing_and_files_are_plain(spark, tmp_path):
    target = str(tmp_path / "table")
    first = spark.createDataFrame(_rows([("A", "1", 5), ("B", "2", 5)]), OBSERVATIONS)
    second = spark.createDataFrame(_rows([("A", "3", 6), ("C", "4", 6)]), OBSERVATIONS)
    assert read_target(spark, target).collect() == []
    for batch, after in ((first, [("A", "1"), ("B", "2")]),
                         (second, [("A", "3"), ("B", "2"), ("C", "4")]),
                         (first, [("A", "3"), ("B", "2"), ("C", "4")])):
        for _ in range(2):  # replayed once more after it was complete
            merge_latest(batch, target)
            assert sorted((r.COMMODITY, r.OBS_VALUE) for r in read_target(spark, target).collect()) == after
    assert spark.read.parquet(target).columns == read_target(spark, target).columns


def test_periods_without_a_year_are_kept(spark, tmp_path):
    target = str(tmp_path / "table")
    rows = spark.createDataFrame(_rows([("A", "1", 5)]), OBSERVATIONS)
    odd = rows.drop("TIME_PERIOD").selectExpr("*", "explode(array(null, '', 'a/b', '2010')) AS TIME_PERIOD")
    merge_latest(odd, target)
    merge_latest(odd, target)
    assert {r.TIME_PERIOD for r in read_target(spark, target).collect()} == {None, "", "a/b", "2010"}
    assert read_target(spark, target).count() == 4
