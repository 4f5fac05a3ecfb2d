"""Ingest a stream of observation extracts and read the latest row of each key.

Reading the target gives one row per (dataset, commodity, unit, frequency, period):
the row with the greatest delivery time, ties broken by the greatest value
text (binary order, null lowest).  A later delivery replaces an earlier one
even when its value is null, and late rows count whatever their delay.

The target is a folder of plain Parquet files.  Each batch appends its own latest
rows, and reading takes the latest over all batches.  That is a maximum, so a batch
that is appended again after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexlab.session import fresh_folder, shuffle_tasks
from indexlab.tables import OBSERVATIONS, table_path

SERIES_PERIOD_KEYS = ("dataset_id", "COMMODITY", "UNIT_MEASURE", "FREQ", "TIME_PERIOD")
LATEST_COLUMNS = (*SERIES_PERIOD_KEYS, "OBS_VALUE", "extracted_at")


def latest_rows(df: DataFrame, keys: Sequence[str] = SERIES_PERIOD_KEYS,
                together: Sequence[str] | None = None) -> DataFrame:
    """The latest delivered row per key (greatest time, then greatest value, null lowest).

    Few rows share a key, so they are dealt out before they are sorted: a task may read
    far more than it could sort in memory.  Rows that agree in ``together``, some of the
    keys, end up in one partition; by default those that agree in all keys.
    """
    df = (df.select(*keys, "OBS_VALUE", "extracted_at")
          .repartition(shuffle_tasks(df.sparkSession), *(together or keys)))
    best = F.max(F.struct("extracted_at", "OBS_VALUE")).alias("__best")
    return df.groupBy(*keys).agg(best).select(
        *keys, F.col("__best.OBS_VALUE").alias("OBS_VALUE"),
        F.col("__best.extracted_at").alias("extracted_at"))


def _path_status(spark: SparkSession, path: str) -> tuple[bool, bool]:
    """``(exists, is_directory)`` of a path on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False, False
    return True, fs.getFileStatus(hpath).isDirectory()


def read_target(spark: SparkSession, target: str,
                keys: Sequence[str] = SERIES_PERIOD_KEYS) -> DataFrame:
    """The latest row per key over all batches; none before the first batch."""
    schema = T.StructType([OBSERVATIONS[c] for c in LATEST_COLUMNS])
    if not _path_status(spark, target)[0]:
        return spark.createDataFrame([], schema)
    return latest_rows(spark.read.schema(schema).parquet(target), keys)


def merge_latest(batch: DataFrame, target: str, keys: Sequence[str] = SERIES_PERIOD_KEYS) -> None:
    """Append the latest rows of one batch to the target."""
    latest_rows(batch, keys).write.mode("append").parquet(target)


def read_observation_stream(spark: SparkSession, path: str,
                            schema: T.StructType = OBSERVATIONS,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Observation extracts landing under ``path`` as a stream, with a declared schema.

    ``path`` is a folder that extracts land in, or a single extract file, in
    which case its folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    exists, is_dir = _path_status(spark, path)
    if exists and not is_dir:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def ingest_stream(stream: DataFrame, target: str, progress: str,
                  available_now: bool = True):
    """Start ingesting ``stream`` into ``target``; progress is kept at ``progress``.

    Returns the started query; with ``available_now`` it stops once every
    available extract is processed.
    """
    writer = (stream.writeStream.foreachBatch(
        lambda df, epoch: merge_latest(df, target))
        .option("checkpointLocation", progress))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def observation_stream_ingest(spark: SparkSession, tables_dir: str,
                              folder: str | None = None) -> DataFrame:
    """Ingest the observations as a stream and return the latest-row table."""
    folder = folder or fresh_folder(spark, "observation-latest")
    stream = read_observation_stream(spark, table_path(tables_dir, "observations"))
    query = ingest_stream(stream, f"{folder}/table", f"{folder}/progress")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_target(spark, f"{folder}/table")


# Check SQL (DuckDB dialect): the latest-row table after every extract is in.
LATEST_ROWS_SQL = """
SELECT dataset_id, COMMODITY, UNIT_MEASURE, FREQ, TIME_PERIOD, OBS_VALUE, extracted_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY dataset_id, COMMODITY, UNIT_MEASURE, FREQ, TIME_PERIOD
        ORDER BY extracted_at DESC, OBS_VALUE DESC NULLS LAST) AS rn
      FROM observations)
WHERE rn = 1
"""
