"""Data-quality checks.  Each returns the offending rows; empty means pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexlab.functions.values import rounded_gap
from indexlab.operators.sheets import (absent_expected, expected_price_headers,
                                      index_sheet_headers, sheet_price_headers)

#: Smallest relative gap between our and the published change that is reported.
YOY_TOLERANCE = 0.01


def check_price_headers(cells: DataFrame, names: DataFrame) -> DataFrame:
    """Price-sheet headers the crosswalk does not map to a code: ``(file, header, reason)``.

    ``unmapped``: a sheet header that no expected header equals exactly.
    ``no_code``: a sheet header matched by an expected row with a null code,
    or an expected header with a null code that is absent from the sheet.
    Expected headers with a code that vanished from a sheet are not reported.
    """
    sheet = sheet_price_headers(cells).select("file", "header")
    expected = expected_price_headers(names)
    has_null = expected.groupBy("header").agg(
        F.max(F.col("code").isNull().cast("int")).alias("__some_null"))
    on_sheet = sheet.join(has_null, "header", "left").select(
        "file", "header",
        F.when(F.col("__some_null").isNull(), F.lit("unmapped"))
        .when(F.col("__some_null") == 1, F.lit("no_code")).alias("reason"))
    vanished = (absent_expected(sheet, expected).where(F.col("code").isNull())
                .select("file", "header", F.lit("no_code").alias("reason")))
    return on_sheet.where(F.col("reason").isNotNull()).unionByName(vanished).distinct()


def check_index_headers(cells: DataFrame, names: DataFrame) -> DataFrame:
    """Index-sheet headers, per file, with no code in the crosswalk: ``(file, header)``."""
    headers = index_sheet_headers(cells).select("file", "header")
    lookup = names.where(F.col("import_name_wb_index").isNotNull()).select(
        F.col("import_name_wb_index").alias("header"), F.col("wb_item_code").alias("code"))
    joined = headers.join(lookup, "header", "left")
    return joined.where(F.col("code").isNull()).select("file", "header").distinct()


def check_yoy(ours: DataFrame, published: DataFrame, keys: list[str],
              tolerance: float = YOY_TOLERANCE) -> DataFrame:
    """Rows where our change exceeds the publisher's by ``tolerance`` or more.

    ``ours`` has ``pct_change``, ``published`` has ``published``, both keyed
    by ``keys``.  One-sided, after rounding both to 2 decimals half to even:
    reported when ours is not 0 and ``(o - p) / o >= tolerance``, or when
    ours is 0 and ``p < 0``.  Pairs with a null are never reported.
    """
    pairs = ours.join(published, keys)
    o = F.bround("pct_change", 2)
    p = F.bround("published", 2)
    report = (F.when(o != 0, rounded_gap("pct_change", "published") >= tolerance)
              .otherwise(p < 0))
    return pairs.where(o.isNotNull() & p.isNotNull() & report)


def revised_observations(obs: DataFrame,
                         keys: tuple[str, ...] = ("dataset_id", "COMMODITY", "UNIT_MEASURE",
                                                  "FREQ", "TIME_PERIOD")) -> DataFrame:
    """Series periods delivered with more than one value (null counted as a value).

    One row per revised key: deliveries, distinct values, and the first and
    latest delivered value with their times.  First is the earliest delivery
    (ties: lowest value, null lowest); latest the last delivery (ties:
    greatest value).  All aggregates combine map-side, so a hot key costs one
    row per task before the shuffle.
    """
    v = F.col("OBS_VALUE")
    first = F.min(F.struct("extracted_at", "OBS_VALUE")).alias("__first")
    latest = F.max(F.struct("extracted_at", "OBS_VALUE")).alias("__latest")
    grouped = obs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.count_distinct(v) + F.max(v.isNull().cast("int"))).alias("distinct_values"),
        first, latest)
    return grouped.where(F.col("distinct_values") > 1).select(
        *keys, "deliveries", "distinct_values",
        F.col("__first.OBS_VALUE").alias("first_value"),
        F.col("__first.extracted_at").alias("first_extracted_at"),
        F.col("__latest.OBS_VALUE").alias("latest_value"),
        F.col("__latest.extracted_at").alias("latest_extracted_at"))
