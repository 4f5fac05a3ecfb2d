"""Component shares, rebuilt indices and rejected observations on small made-up tables."""

from __future__ import annotations

import pytest

from indexlab.operators.index_trees import change_drivers, compare_components, leaf_ancestors, rebuild_indices
from indexlab.plans.quarantine import observation_quarantine, with_faults
from indexlab.tables import read_table

EDGES = "source string, parent_code string, item_code string, weight_within_parent_index double"
NAMES = "item_name string, wb_item_code string, imf_item_code string"

TREES = [
    ("WB", None, "ALL", None), ("WB", "ALL", "FOOD", 60.0), ("WB", "ALL", "CU", 20.0), ("WB", "ALL", "X", None),
    ("WB", "FOOD", "RICE", 1.0), ("WB", "FOOD", "CORN", 3.0),
    ("IMF", None, "PALL", 1.0), ("IMF", "PALL", "PRICE", 0.5), ("IMF", "PALL", "PCU", 0.5),
]


def test_components_side_by_side(spark):
    names = [("All", "ALL", "PALL"), ("Food", "FOOD", None), ("Rice", "RICE", "PRICE"), ("Corn", "CORN", None),
             ("Copper", "CU", "PCU"), ("Odd", "X", None)]
    out = compare_components(spark.createDataFrame(TREES, EDGES), spark.createDataFrame(names, NAMES))
    assert {tuple(r) for r in out.collect()} == {
        ("All", "Rice", 0.1875, 0.5), ("All", "Corn", 0.5625, None), ("All", "Copper", 0.25, 0.5),
        ("All", "Odd", None, None)}


def test_deep_chain_and_cycle(spark):
    chain = [("WB", f"n{i}", f"n{i + 1}", 2.0) for i in range(21)]
    rows = leaf_ancestors(spark.createDataFrame(chain, EDGES)).collect()
    assert {(r.node, r.distance, r.share) for r in rows} == {(f"n{21 - d}", d, 1.0) for d in range(22)}
    assert len(rows) == 22
    cycle = [("WB", "a", "b", 1.0), ("WB", "b", "c", 1.0), ("WB", "c", "a", 1.0)]
    with pytest.raises(RuntimeError, match="cycle"):
        leaf_ancestors(spark.createDataFrame(cycle, EDGES))


def test_rebuilt_over_priced_children(spark, tmp_path):
    prices = [("WB", "RICE", "2020M01", 100.0), ("WB", "CORN", "2020M01", 200.0), ("WB", "CU", "2020M01", 95.0),
              ("WB", "FOOD", "2020M01", 170.0), ("WB", "CORN", "2020M02", 120.0), ("WB", "X", "2020M03", 50.0),
              ("WB", "ALL", "2020M03", 51.0), ("WB", "RICE", "2020M04", None)]
    out = rebuild_indices(spark.createDataFrame(TREES, EDGES), spark.createDataFrame(
        prices, "source string, code string, time_period string, index double"), str(tmp_path / "values"))
    assert {tuple(r) for r in out.collect()} == {
        ("WB", "FOOD", "2020M01", 175.0, 1.0, 170.0), ("WB", "ALL", "2020M01", 155.0, 1.0, None),
        ("WB", "FOOD", "2020M02", 120.0, 0.75, None), ("WB", "ALL", "2020M02", 120.0, 0.75, None)}


def test_nothing_to_rebuild_without_prices(spark, tmp_path):
    prices = spark.createDataFrame([], "source string, code string, time_period string, index double")
    for name, trees in (("trees", TREES), ("none", [])):
        assert rebuild_indices(spark.createDataFrame(trees, EDGES), prices, str(tmp_path / name)).collect() == []


def test_contributions_add_up_to_the_change(spark, tmp_path):
    levels = [("WB", "RICE", "2019M01", 100.0), ("WB", "RICE", "2020M01", 110.0), ("WB", "CORN", "2019M01", 200.0),
              ("WB", "CORN", "2020M01", 180.0), ("WB", "CU", "2020M01", 95.0), ("WB", "CU", "2018M01", 90.0),
              ("WB", "CORN", "2020M02", 7.0), ("WB", "FOOD", "2019M01", 1.0), ("WB", "FOOD", "2020M01", 2.0)]
    got = change_drivers(spark.createDataFrame(TREES, EDGES), spark.createDataFrame(
        levels, "source string, code string, time_period string, index double"), str(tmp_path / "used")).collect()
    food = {r.component_code: r for r in got if r.index_code == "FOOD"}
    assert {r.time_period for r in got} == {"2020M01"} and set(food) == {"RICE", "CORN"}
    before = food["RICE"].share * 100 + food["CORN"].share * 200
    assert food["RICE"].contribution == pytest.approx(100 * food["RICE"].share * 10 / before)
    after = food["RICE"].share * 110 + food["CORN"].share * 180
    assert sum(r.contribution for r in food.values()) == pytest.approx(100 * (after / before - 1))
    assert {r.component_code for r in got if r.index_code == "ALL"} == {"RICE", "CORN"}


def test_faults_of_observations(spark):
    rows = [("d", "C", "M", "2020-1", "1.5"), ("d", "C", "M", "2020-13", "n/a"), ("d", "C", "Q", "2020-Q4", " 2e3 "),
            ("d", "C", "A", "2020\n", "..."), ("e", "C", "W", "2020", None), ("d", None, None, "2020", "0")]
    obs = spark.createDataFrame(rows, "dataset_id string, COMMODITY string, FREQ string, TIME_PERIOD string, "
                                      "OBS_VALUE string")
    sets = spark.createDataFrame([("d",)], "dataset_id string")
    meta = spark.createDataFrame([("d", "COMMODITY", "C"), ("d", "COMMODITY", "C")],
                                 "ds_code string, metadata_type string, attr_code string")
    found = with_faults(obs, sets, meta).collect()
    assert sorted((r.TIME_PERIOD, r.FREQ or "", r.faults) for r in found) == sorted([
        ("2020-1", "M", []), ("2020-13", "M", ["value", "period"]), ("2020-Q4", "Q", []), ("2020\n", "A", ["period"]),
        ("2020", "W", ["period", "dataset", "item"]), ("2020", "", ["period", "item"])])


def test_every_observation_is_usable_or_rejected(spark, tables, tmp_path):
    rejected = observation_quarantine(spark, tables, str(tmp_path))
    usable = spark.read.parquet(f"{tmp_path}/usable")
    obs = read_table(spark, tables, "observations")
    assert usable.columns == obs.columns
    both = usable.select("dataset_id", "rownum").unionAll(rejected.select("dataset_id", "rownum").distinct())
    assert both.exceptAll(obs.select("dataset_id", "rownum")).isEmpty()
    assert both.count() == obs.count()


def test_one_shuffle_adds_up_what_drives_an_index(spark, tmp_path):
    levels = [("WB", "RICE", "2019M01", 100.0), ("WB", "RICE", "2020M01", 110.0)]
    out = change_drivers(spark.createDataFrame(TREES, EDGES), spark.createDataFrame(
        levels, "source string, code string, time_period string, index double"), str(tmp_path / "used"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
