"""Landed observation extracts and saved snapshots."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexlab.functions.periods import period_year
from indexlab.functions.values import clean_value
from indexlab.tables import OBSERVATIONS

#: First year of history collected by default.
START_YEAR = 1992


def read_extracts(spark: SparkSession, path: str,
                  schema: T.StructType = OBSERVATIONS) -> DataFrame:
    """Read landed extracts (parquet files or folders) with a declared schema.

    Extracts may differ in columns; a column missing from an extract reads
    as null.
    """
    return spark.read.schema(schema).parquet(path)


def _common_type(kinds: Sequence[T.DataType]) -> T.DataType:
    """The type that holds a column's values in all versions: a number if any version has numbers."""
    if len(set(kinds)) == 1:
        return kinds[0]
    numbers = [k for k in kinds if isinstance(k, T.NumericType)]
    if not numbers or not all(isinstance(k, (T.NumericType, T.StringType)) for k in kinds):
        return T.StringType()
    return T.LongType() if all(isinstance(k, T.IntegralType) for k in numbers) else T.DoubleType()


def merge_versions(*extracts: DataFrame) -> DataFrame:
    """Stack extracts that lack, add or retype columns into one table, by column name.

    A column that only some extracts have is null in the rows of the others.  Where
    one has numbers and another texts, the texts are read as numbers, null where they
    are none.  Columns come in the order in which the extracts bring them.  Nothing
    has to be listed in advance, and every row stays.
    """
    kinds: dict[str, list[T.DataType]] = {}
    for field in (f for extract in extracts for f in extract.schema):
        kinds.setdefault(field.name, []).append(field.dataType)

    def column(extract: DataFrame, name: str) -> Column:
        kind = _common_type(kinds[name])
        if name not in extract.columns:
            return F.lit(None).cast(kind).alias(name)
        value = F.col(name)
        if isinstance(extract.schema[name].dataType, T.StringType) and isinstance(kind, T.DoubleType):
            return clean_value(value, sentinels=()).alias(name)
        return (value if extract.schema[name].dataType == kind else value.try_cast(kind)).alias(name)

    return reduce(DataFrame.unionByName, [e.select(*[column(e, name) for name in kinds]) for e in extracts])


def collect_extracts(extracts: DataFrame, catalogue: DataFrame, start: int = START_YEAR,
                     end: int | None = None) -> DataFrame:
    """Observations of every catalogued indicator within a year range.

    A row is kept when its (dataset_id, COMMODITY) equals a catalogue
    (database_id, indicator_code) exactly and its first four period
    characters are a year from ``start`` to ``end`` inclusive (``end``
    defaults to the current calendar year).  The catalogue is applied as a
    semi join, so repeated catalogue rows never multiply observations.
    """
    year = period_year("TIME_PERIOD")
    last = F.lit(end) if end is not None else F.year(F.current_date())
    in_range = extracts.where((year >= start) & (year <= last))
    cat = catalogue.select(F.col("database_id").alias("__db"),
                           F.col("indicator_code").alias("__code"))
    cond = (in_range["dataset_id"] == cat["__db"]) & (in_range["COMMODITY"] == cat["__code"])
    return in_range.join(cat, cond, "left_semi")


def snapshot_or_load(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                     refresh: bool) -> DataFrame:
    """With ``refresh``, build the table and overwrite the saved snapshot.

    Either way the saved snapshot is returned, so later steps read the
    written files rather than recomputing the build.
    """
    if refresh:
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
