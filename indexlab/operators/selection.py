"""Choice of non-redundant coded series.

A publisher often sends one commodity at several frequencies and in both
US dollars and as an index.  Presence is judged over the whole history,
before anything is dropped, and only by codes: values and periods do not
matter.

Each selection is one partial aggregation of the observations to one row
per group, followed by one null-safe join of the observations against that
small table.  Adaptive execution broadcasts it when its measured size
allows; otherwise a hot commodity is split by skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexlab.operators.relational import exclude_codes, null_safe_on
from indexlab.operators.reshape import presence_matrix

FREQUENCIES = ("M", "Q", "A")
PRICE_UNIT, INDEX_UNIT = "USD", "IX"
SERIES_KEYS = ("dataset_id", "COMMODITY", "UNIT_MEASURE")
COMMODITY_KEYS = ("dataset_id", "COMMODITY")


def frequency_presence(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                       freq: str = "FREQ") -> DataFrame:
    """Per series, 1 or null under ``M``, ``Q`` and ``A``."""
    return presence_matrix(df, keys, freq, FREQUENCIES)


def unit_presence(df: DataFrame, keys: Sequence[str] = COMMODITY_KEYS,
                  unit: str = "UNIT_MEASURE") -> DataFrame:
    """Per commodity, 1 or null under ``USD`` and ``IX``."""
    return presence_matrix(df, keys, unit, (PRICE_UNIT, INDEX_UNIT))


def _drop_matching(df: DataFrame, groups: DataFrame, keys: Sequence[str], extra) -> DataFrame:
    right = groups.select(*[F.col(k).alias(f"__g_{k}") for k in keys])
    cond = null_safe_on(df, right, {k: f"__g_{k}" for k in keys}) & extra
    return df.join(right, cond, "left_anti")


def prefer_monthly(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                   freq: str = "FREQ") -> DataFrame:
    """Drop ``Q`` and ``A`` rows of series that have ``M``, ``Q`` and ``A`` rows.

    A series with only two of the three keeps both.  Rows with another or a
    null frequency are kept.
    """
    full = (frequency_presence(df, keys, freq)
            .where(F.col("M").isNotNull() & F.col("Q").isNotNull() & F.col("A").isNotNull()))
    return _drop_matching(df, full, keys, F.col(freq).isin("Q", "A"))


def prefer_price_unit(df: DataFrame, keys: Sequence[str] = COMMODITY_KEYS,
                      unit: str = "UNIT_MEASURE") -> DataFrame:
    """Drop ``IX`` rows of commodities that also have ``USD`` rows."""
    both = (unit_presence(df, keys, unit)
            .where(F.col(PRICE_UNIT).isNotNull() & F.col(INDEX_UNIT).isNotNull()))
    return _drop_matching(df, both, keys, F.col(unit) == INDEX_UNIT)


def select_coded_series(df: DataFrame, freq: str = "FREQ",
                        unit: str = "UNIT_MEASURE") -> DataFrame:
    """Keep the non-redundant series of coded observations.

    Drops (a) ``Q`` and ``A`` rows of a (dataset, commodity, unit) with all
    three frequencies, (b) ``IX`` rows of a (dataset, commodity) with both
    ``USD`` and ``IX``, and (c) published changes, ``LMICS`` and null codes.
    Both presence tests read the whole input.  One scan aggregates to one
    row per series; a second, tiny aggregation folds that to one row per
    commodity carrying the units to thin; one join applies both tests.
    """
    per_series = frequency_presence(df, SERIES_KEYS, freq).withColumn(
        "__full", F.col("M").isNotNull() & F.col("Q").isNotNull() & F.col("A").isNotNull())
    per_commodity = per_series.groupBy(*COMMODITY_KEYS).agg(
        F.collect_set(F.when(F.col("__full"), F.col(unit))).alias("__thin_units"),
        (F.max((F.col(unit) == PRICE_UNIT).cast("int")).eqNullSafe(1)
         & F.max((F.col(unit) == INDEX_UNIT).cast("int")).eqNullSafe(1)).alias("__drop_ix"))
    right = per_commodity.select(*[F.col(k).alias(f"__g_{k}") for k in COMMODITY_KEYS],
                                 "__thin_units", "__drop_ix")
    joined = df.join(right, null_safe_on(df, right, {k: f"__g_{k}" for k in COMMODITY_KEYS}),
                     "left")
    thin = F.col(freq).isin("Q", "A") & F.coalesce(
        F.array_contains(F.col("__thin_units"), F.col(unit)), F.lit(False))
    drop_ix = (F.col(unit) == INDEX_UNIT) & F.coalesce(F.col("__drop_ix"), F.lit(False))
    kept = joined.where(~F.coalesce(thin | drop_ix, F.lit(False)))
    return exclude_codes(kept.select(*df.columns))
