"""Publishing dashboard tables under display column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def publish_table(df: DataFrame, path: str, display_names: Mapping[str, str] | None = None,
                  partition_by: Sequence[str] | None = None, fmt: str = "parquet",
                  mode: str = "overwrite") -> None:
    """Write ``df`` with columns renamed for display, optionally split by columns.

    ``partition_by`` names columns after renaming (for example ``source``);
    each value becomes its own folder, so a reader can prune to one
    publisher.
    """
    out = df.withColumnsRenamed(dict(display_names)) if display_names else df
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("quoteAll", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish_parts(df: DataFrame, path: str, part_col: str, sort_by: Sequence[str]) -> None:
    """Publish a table in one folder per value of ``part_col``, each with sorted files.

    Rows are dealt to files by ranges of ``sort_by``, so the files' own minima and
    maxima let a reader of one key skip most of them, and a key with very many rows
    spreads over several.  ``df`` is read twice, to find the ranges: pass a saved table.
    """
    (df.repartitionByRange(part_col, *sort_by).sortWithinPartitions(part_col, *sort_by)
     .write.mode("overwrite").partitionBy(part_col).parquet(path))


def replace_part(df: DataFrame, path: str, part_col: str, part: str, sort_by: Sequence[str]) -> None:
    """Replace one part of a table written by :func:`publish_parts`, also by no rows at all.

    The files of the other parts aren't touched.  ``df`` holds the rows of this part
    only and is a saved table, so that a failure in making them leaves the old part.
    """
    (df.drop(part_col).repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
     .write.mode("overwrite").parquet(f"{path}/{part_col}={part}"))
