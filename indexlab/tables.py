"""Declared schemas of the input tables and a reader for a folder of them.

Inputs are read with a declared schema rather than an inferred one, so a
missing optional column comes back as nulls and a type change in an extract
fails loudly instead of silently changing a series key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ITEM_NAMES = _schema(("item_name", _S), ("wb_item_code", _S), ("imf_item_code", _S),
                     ("import_name_wb", _S), ("import_name_wb_index", _S))

EDGES = _schema(("parent_code", _S), ("parent_total_weight", _D), ("item_code", _S),
                ("item_weight", _D), ("weight_within_parent_index", _D))

DATASETS = _schema(("dataset_id", _S), ("dataset_name", _S))

OBSERVATIONS = _schema(("dataset_id", _S), ("rownum", T.LongType()), ("COMMODITY", _S),
                       ("UNIT_MEASURE", _S), ("FREQ", _S), ("TIME_PERIOD", _S),
                       ("OBS_VALUE", _S), ("UNIT_MULT", _S), ("TIME_FORMAT", _S),
                       ("REF_AREA", _S), ("extracted_at", T.TimestampType()))

INDICATOR_META = _schema(("ds_code", _S), ("metadata_type", _S), ("attr_code", _S),
                         ("metadata_attribute", _S), ("metadata_value", _S))

INDICATOR_CATALOGUE = _schema(("database_id", _S), ("indicator_code", _S))

DEFINITIONS = _schema(("source", _S), ("commodity_code", _S), ("commodity_name", _S),
                      ("definition", _S), ("methodological_notes", _S))

WORKBOOK_CELLS = _schema(("file", _S), ("sheet", _S), ("row", T.IntegerType()),
                         ("col", T.IntegerType()), ("text", _S))

SCHEMAS: dict[str, T.StructType] = {
    "item_names": ITEM_NAMES,
    "wb_parent_child": EDGES,
    "imf_parent_child": EDGES,
    "datasets": DATASETS,
    "observations": OBSERVATIONS,
    "indicator_meta": INDICATOR_META,
    "indicator_catalogue": INDICATOR_CATALOGUE,
    "wb_definitions": DEFINITIONS,
    "workbook_cells": WORKBOOK_CELLS,
    "workbook_deliveries": WORKBOOK_CELLS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
