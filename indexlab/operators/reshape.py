"""Melting and pivoting.

Melts are generators over one row (``inline`` of an array of structs) and
never shuffle.  Pivots take their output values from the caller, so no
discovery job runs and every expected column exists even when a value does
not occur; each pivoted column is a conditional aggregate that Spark
combines map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_series(df: DataFrame, id_cols: Sequence[str], name_col: str = "series",
                   value_col: str = "value", series_cols: Sequence[str] | None = None) -> DataFrame:
    """Melt one column per series into one row per id and series.

    Null cells stay as rows.
    """
    series_cols = list(series_cols or [c for c in df.columns if c not in id_cols])
    return df.unpivot(list(id_cols), series_cols, name_col, value_col)


#: Crosswalk code columns and the publisher each belongs to.
CROSSWALK_CODES = {"WB": "wb_item_code", "IMF": "imf_item_code"}


def unpivot_crosswalk(names: DataFrame, code_cols: Mapping[str, str] | None = None) -> DataFrame:
    """One row per item and publisher, ``(item_name, source, item_code)``.

    Null codes stay as rows, so every item gives one row per publisher.
    """
    code_cols = dict(code_cols or CROSSWALK_CODES)
    parts = [F.struct(F.lit(src).alias("source"), F.col(c).alias("item_code"))
             for src, c in code_cols.items()]
    return names.select("item_name", F.inline(F.array(*parts)))


def unpivot_levels(df: DataFrame, id_cols: Sequence[str], stems: Sequence[str],
                   levels: Sequence[int], sep: str = "_d", level_col: str = "level") -> DataFrame:
    """Melt column families ``<stem><sep><k>`` into one row per level k."""
    parts = [F.struct(F.lit(k).alias(level_col),
                      *[F.col(f"{s}{sep}{k}").alias(s) for s in stems]) for k in levels]
    return df.select(*id_cols, F.inline(F.array(*parts)))


def pivot_attributes(meta: DataFrame, dimension: str, attributes: Sequence[str],
                     keys: Sequence[str] = ("ds_code", "attr_code"),
                     type_col: str = "metadata_type", attr_col: str = "metadata_attribute",
                     value_col: str = "metadata_value") -> DataFrame:
    """One row per ``(dataset, code)`` of a dimension, one column per attribute.

    Each column holds the greatest value among rows whose attribute equals
    its name exactly; repeated attributes therefore never multiply rows.
    """
    rows = meta.where(F.col(type_col) == dimension)
    return rows.groupBy(*keys).agg(
        *[F.max(F.when(F.col(attr_col) == a, F.col(value_col))).alias(a) for a in attributes])


def presence_matrix(df: DataFrame, keys: Sequence[str], col: str,
                    values: Sequence[str]) -> DataFrame:
    """One row per key, with 1 under each listed value that occurs, else null.

    A row counts whatever its other columns hold; groups without any listed
    value still appear with nulls.
    """
    return df.groupBy(*keys).agg(
        *[F.max(F.when(F.col(col) == v, F.lit(1))).alias(v) for v in values])
