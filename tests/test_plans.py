"""Plan shape: one exchange per measure step, no Cartesian products, no
row-at-a-time Python in any job."""

from __future__ import annotations

import os

import pytest

from indexlab.plans import coded, composition, outputs, workbook


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measures_exchanges(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(coded.add_measures(spark, tables))
    # collapse of copies, the series key, and spreading the rebuilt rows
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Window" in plan


JOBS = [coded.normalize_period_job, coded.period_calendar, coded.unit_label_job,
        coded.select_coded_series, coded.decoded_observations, coded.add_measures,
        coded.yoy_reconciliation, coded.coded_prices, composition.tagged_edges,
        composition.downward_paths, composition.descendant_levels, composition.ancestor_shares,
        workbook.price_sheet_panel, workbook.index_sheet_panel, workbook.workbook_prices,
        workbook.price_header_reconciliation, workbook.price_header_check,
        outputs.wb_definition_lookup, outputs.series_metadata, outputs.publisher_comparison,
        outputs.annual_averages]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_row_udf(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_scans_prune_columns(spark, data_root):
    plan = _plan(coded.frequency_presence(spark, os.path.join(data_root, "sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("OBS_VALUE" not in line for line in read)


def test_price_branch_reads_only_the_columns_it_uses(spark, data_root):
    import re

    plan = _plan(coded.coded_prices(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines()
             if "FileScan" in line and "observations.parquet" in line]
    assert scans
    for line in scans:
        cols = re.search(r"FileScan \w+ \[([^\]]*)\]", line).group(1)
        names = {c.split("#")[0] for c in cols.split(",")}
        assert not names & {"rownum", "UNIT_MULT", "TIME_FORMAT", "REF_AREA"}


def test_one_shuffle_serves_all_measures_of_a_panel_without_copies(spark):
    from indexlab.operators.measures import add_period_measures

    panel = spark.createDataFrame([("a", "2010M01", 1.0)], "code string, time_period string, value double")
    assert _plan(add_period_measures(panel)).count("Exchange") == 1


def _reading_stage(df) -> str:
    """The part of a plan below its lowest shuffle."""
    return _plan(df).rpartition("Exchange")[2]


@pytest.mark.parametrize("job", [coded.yoy_change, coded.series_coverage], ids=["yoy_change", "series_coverage"])
def test_observations_are_dealt_out_before_they_are_counted(spark, data_root, job):
    assert "Aggregate" not in _reading_stage(job(spark, os.path.join(data_root, "sf0.001")))


def test_observations_are_dealt_out_before_the_latest_is_found(spark, data_root):
    from indexlab.streaming.ingest import latest_rows

    obs = coded._obs(spark, os.path.join(data_root, "sf0.001"))
    assert "Aggregate" not in _reading_stage(latest_rows(obs))


def test_one_shuffle_serves_the_latest_delivery_and_its_measures(spark, data_root):
    from indexlab.operators.measures import add_period_measures

    obs = coded._obs(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(add_period_measures(coded.coded_panel(coded.latest_periods(obs)), keys=coded.SERIES, together=True))
    assert plan.count("Exchange") == 1


def test_one_shuffle_serves_the_latest_workbook_and_its_measures(spark):
    from indexlab.operators.measures import add_period_measures

    panel = spark.createDataFrame([], "file string, header string, commodity_name string, commodity_code string, "
                                      "unit string, time_period string, value double")
    plan = _plan(add_period_measures(workbook.latest_delivery(panel), keys=workbook.WB_SERIES, together=True))
    assert plan.count("Exchange") == 1
