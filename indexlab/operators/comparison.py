"""Side-by-side comparison of two publishers' prices for the same items.

The crosswalk names the items both publishers price.  Prices themselves are
in different units (dollars per tonne against dollars per pound, say), so
the comparison is made on the unit-free base-year indices and on the
year-over-year change.  A publisher may price one item in several series
(several datasets, or headers that share a code); those are averaged per
code and month before the join, so each side has one row per item and month
and the join never pairs rows within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexlab.functions.periods import period_frequency, period_start

#: Measures compared, as named in a prices panel.
COMPARED = ("value_2010index", "value_2016index", "pct_change")


def monthly_by_code(panel: DataFrame, source: str, measures: Sequence[str] = COMPARED,
                    prefix: str | None = None) -> DataFrame:
    """One row per (code, month) of one publisher: mean of each measure over its rows.

    Only valid monthly labels (``YYYYMmm``) are kept.  ``series`` counts the
    rows averaged.  The aggregation is partial on the map side.
    """
    prefix = prefix or source.lower()
    tp = F.col("time_period")
    rows = panel.where((F.col("source") == source) & (period_frequency("time_period") == "M")
                       & period_start("time_period").isNotNull())
    return rows.groupBy(F.col("commodity_code").alias("code"), tp).agg(
        *[F.avg(m).alias(f"{prefix}_{m}") for m in measures],
        F.count(F.lit(1)).alias(f"{prefix}_series"))


def compare_publishers(panel: DataFrame, crosswalk: DataFrame, left: str = "WB",
                       right: str = "IMF", left_code: str = "wb_item_code",
                       right_code: str = "imf_item_code",
                       measures: Sequence[str] = COMPARED) -> DataFrame:
    """Both publishers' monthly measures per shared item, with the index gaps.

    ``crosswalk`` lists items with a name and each publisher's code; items
    with both codes are compared.  Full outer join on (item, month): a month
    priced by one publisher only keeps its row with the other side null.
    ``index_gap_<Y>`` is right minus left for each base-year index.
    """
    lp, rp = left.lower(), right.lower()
    pairs = (crosswalk.where(F.col(left_code).isNotNull() & F.col(right_code).isNotNull())
             .select("item_name", left_code, right_code))
    lside = monthly_by_code(panel, left, measures, lp)
    rside = monthly_by_code(panel, right, measures, rp)
    keys = ["item_name", left_code, right_code, "time_period"]
    lj = pairs.join(lside, pairs[left_code] == lside["code"]).drop("code")
    rj = pairs.join(rside, pairs[right_code] == rside["code"]).drop("code")
    both = lj.join(rj, keys, "full")
    gaps = {f"index_gap_{m[len('value_'):-len('index')]}": F.col(f"{rp}_{m}") - F.col(f"{lp}_{m}")
            for m in measures if m.startswith("value_") and m.endswith("index")}
    return both.withColumns(gaps).select(
        *keys, *[f"{lp}_{m}" for m in measures], *[f"{rp}_{m}" for m in measures],
        *gaps, f"{lp}_series", f"{rp}_series")
