"""Helpers shared by the text operators: reading, row-wise columns, size-checked joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexlab.session import checkpoint_dir
from indexlab.tables import table_path

#: A table of at most this many short rows (keys and a few numbers) is broadcast.
BROADCAST_ROWS = 100_000


def read_rows(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of the folder as it is."""
    return spark.read.parquet(table_path(tables_dir, name))


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns whose names equal one of ``names``, letter case aside."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def add_arrays(docs: DataFrame, column: str, fields: T.StructType,
               compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Append columns that ``compute`` derives from one column of each Arrow batch.

    ``compute`` returns one array per field.  An existing column with the name of a
    new one is replaced.
    """
    taken = {f.name.lower() for f in fields}
    kept = [c for c in docs.columns if c.lower() not in taken]
    schema = T.StructType([docs.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + compute(batch.column(column)),
                                             names=kept + fields.names)

    return docs.mapInArrow(run, schema)


def add_columns(docs: DataFrame, text_col: str, fields: T.StructType,
                compute: Callable[[list[str | None]], list[pa.Array]]) -> DataFrame:
    """:func:`add_arrays` for a function that takes the batch's texts as a list."""
    return add_arrays(docs, text_col, fields, lambda texts: compute(texts.to_pylist()))


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage with a checkpoint in the session's shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(saved_rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a saved table whose counted rows are few, else leave it."""
    return F.broadcast(saved_rows) if saved_rows.count() <= max_rows else saved_rows
