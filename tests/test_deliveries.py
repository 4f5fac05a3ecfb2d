"""Extracts of several versions, hand-kept files, published parts and metadata of any dimension."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from indexlab.plans import coded
from indexlab.plans.definitions import import_definitions
from indexlab.sources.csv import read_tagged_sources
from indexlab.sources.extracts import merge_versions
from indexlab.sources.publish import publish_parts, replace_part
from indexlab.tables import OBSERVATIONS


def test_versions_merge_by_name_and_widen(spark):
    a = spark.createDataFrame([("x", "1.5", 1), ("y", "n/a", 2)], "code string, value string, n int")
    b = spark.createDataFrame([(2.5, "7", "new")], "value double, n string, extra string")
    out = merge_versions(a, b)
    assert dict(out.dtypes) == {"code": "string", "value": "double", "n": "bigint", "extra": "string"}
    assert {tuple(r) for r in out.collect()} == {("x", 1.5, 1, None), ("y", None, 2, None), (None, 2.5, 7, "new")}


def test_broken_records_are_set_aside_whole(spark, tmp_path):
    good = '"WB","a","A, ""x""","line 1\r\nline 2"\n"WB","b","",""\n'
    broken = ['"WB","c","C"', '"WB","d","D\nd","e","f ""f"""']
    (tmp_path / "file.csv").write_text("source,commodity_code,commodity_name,definition\n" + broken[0] + "\n" + good + broken[1] + "\n",
                                       newline="")
    rows = {tuple(r) for r in import_definitions(spark, str(tmp_path / "file.csv"), str(tmp_path / "out")).collect()}
    assert rows == {("WB", "a", 'A, "x"', "line 1\r\nline 2", None), ("WB", "b", "", "", None),
                    *((None, None, None, None, text) for text in broken)}
    assert sorted(os.path.basename(p) for p in (tmp_path / "out").glob("table=*")) == ["table=broken", "table=definitions"]


def test_one_part_is_replaced_and_the_other_untouched(spark, tmp_path):
    path = str(tmp_path / "prices")
    rows = spark.range(2000).select(F.when(F.col("id") % 2 == 0, "WB").otherwise("IMF").alias("source"),
                                    F.format_string("c%02d", F.col("id") % 50).alias("code"), F.col("id").alias("value"))
    publish_parts(rows, path, "source", ["code"])

    def files(part):
        return {p.name: p.stat().st_mtime_ns for p in (tmp_path / "prices" / f"source={part}").glob("*.parquet")}

    before = files("IMF")
    assert before and files("WB")
    new = spark.createDataFrame([("WB", "n", -1)], "source string, code string, value long")
    for part, count in ((new, 1), (new, 1), (new.limit(0), 0)):
        replace_part(part, path, "source", "WB", ["code"])
        table = spark.read.parquet(path)
        assert table.where("source = 'WB'").count() == count and table.where("source = 'IMF'").count() == 1000
    assert files("IMF") == before


def test_publishers_are_told_by_path_in_one_scan(spark, tmp_path):
    paths = {s: str(tmp_path / f"edges {s}+1.parquet") for s in ("a", "b")}
    for source, path in paths.items():
        spark.createDataFrame([(source * 2,)], "code string").write.parquet(path)
    out = read_tagged_sources(spark, paths, spark.read.parquet(paths["a"]).schema)
    assert {tuple(r) for r in out.collect()} == {("a", "aa"), ("b", "bb")}
    assert out._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def observations(spark, tmp_path, rows):
    full = [("d", i, code, unit, freq, period, value, None, None, None, None) for i, (code, unit, freq, period, value) in enumerate(rows)]
    spark.createDataFrame(full, OBSERVATIONS).write.parquet(f"{tmp_path}/observations.parquet")
    spark.createDataFrame([], "dataset_id string, dataset_name string").write.parquet(f"{tmp_path}/datasets.parquet")
    spark.createDataFrame([], "ds_code string, metadata_type string, attr_code string, metadata_attribute string, metadata_value string"
                          ).write.parquet(f"{tmp_path}/indicator_meta.parquet")
    return str(tmp_path)


def test_an_annual_dollar_row_rules_out_the_index(spark, tmp_path):
    rows = [(code, "IX", "M", f"{y}-01", "100") for code in ("A", "B") for y in range(2000, 2013)]
    rows += [(code, "IX", "M", f"2013-{m:02}", str(100 + m)) for code in ("A", "B") for m in range(1, 13)]
    rows += [(code, "IX", "M", "2014-01", "202") for code in ("A", "B")]
    rows += [(code, "PC_CP_A_PT", "M", "2014-01", "50") for code in ("A", "B")] + [("A", "USD", "A", "2010", "1")]
    got = coded.yoy_reconciliation(spark, observations(spark, tmp_path, rows)).collect()
    assert [(r.commodity_code, r.time_period, r.pct_change) for r in got] == [("B", "2014M01", 100.0)]


def test_a_month_that_reads_as_a_year_is_left_out(spark, tmp_path):
    rows = [("A", "USD", "M", "2010-M03", "999"), ("A", "USD", "M", "2010-3", "10"), ("A", "USD", "M", "2010-04", "30")]
    got = coded.coded_prices(spark, observations(spark, tmp_path, rows)).collect()
    assert {(r.source, r.time_period, r.value_2010index) for r in got} == {("IMF", "2010M03", 50.0), ("IMF", "2010M04", 150.0)}


def test_period_labels_can_be_saved(spark, tables, tmp_path):
    """Two of the columns differ only in case."""
    import pyarrow.parquet as pq

    from indexlab.plans.coded import normalize_period_job

    normalize_period_job(spark, tables).write.parquet(str(tmp_path / "labels"))
    saved = pq.read_table(tmp_path / "labels")
    assert saved.column_names == ["FREQ", "TIME_PERIOD", "time_period"] and saved.num_rows > 0
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_csv_copy_of_the_prices_is_compressed_and_whole(spark, data_root, tmp_path):
    from indexlab.plans.outputs import combined_prices

    prices = combined_prices(spark, f"{data_root}/sf0.001", str(tmp_path))
    parts = list((tmp_path / "csv").glob("part-*"))
    assert parts and all(p.suffix == ".gz" for p in parts)
    assert spark.read.option("header", True).csv(str(tmp_path / "csv")).count() == prices.count()
    assert spark.read.parquet(str(tmp_path / "panel")).columns == prices.columns
