"""Split delivered observations into usable rows and rejected rows with reasons.

The price job turns a text that is no number into a missing value, and a label that
doesn't fit its frequency into a wrong period.  Here such rows are set apart first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlab.functions.periods import fits_frequency
from indexlab.functions.values import DECIMAL_PATTERN
from indexlab.session import fresh_folder
from indexlab.tables import read_table

#: The text that stands for a missing value.
MISSING = "..."
REJECTED_COLUMNS = ["dataset_id", "rownum", "COMMODITY", "UNIT_MEASURE", "FREQ", "TIME_PERIOD",
                    "OBS_VALUE", "extracted_at", "reason"]


def with_faults(obs: DataFrame, datasets: DataFrame, meta: DataFrame) -> DataFrame:
    """Append ``faults``, the reasons against each row; an empty array for usable ones.

    ``value``: neither missing nor a decimal number; ``period``: the label doesn't fit
    the frequency; ``dataset`` and ``item``: unknown to the lookups.  Every row stays once.
    """
    known_sets = datasets.select("dataset_id", F.lit(True).alias("_set")).distinct()
    known_items = (meta.where("metadata_type = 'COMMODITY'")
                   .select(F.col("ds_code").alias("dataset_id"), F.col("attr_code").alias("COMMODITY"),
                           F.lit(True).alias("_item")).distinct())
    value = F.col("OBS_VALUE")
    faults = {"value": value.isNotNull() & (value != MISSING) & ~value.rlike(DECIMAL_PATTERN),
              "period": ~fits_frequency("FREQ", "TIME_PERIOD"), "dataset": F.col("_set").isNull(), "item": F.col("_item").isNull()}
    return (obs.join(known_sets, "dataset_id", "left").join(known_items, ["dataset_id", "COMMODITY"], "left")
            .select(*[obs[c] for c in obs.columns],
                    F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in faults.items()]))
                    .alias("faults")))


def observation_quarantine(spark: SparkSession, tables_dir: str, write_to: str | None = None) -> DataFrame:
    """Write usable and rejected observations to two tables; return the rejected ones.

    ``usable`` has the columns of the input.  ``rejected`` has a row for each
    observation and reason.
    """
    path = write_to or fresh_folder(spark, "observations")
    obs = read_table(spark, tables_dir, "observations")
    checked = with_faults(obs, read_table(spark, tables_dir, "datasets"),
                          read_table(spark, tables_dir, "indicator_meta"))
    checked.where("size(faults) = 0").select(*obs.columns).write.parquet(f"{path}/usable")
    (checked.withColumn("reason", F.explode("faults")).select(*REJECTED_COLUMNS)
     .write.parquet(f"{path}/rejected"))
    return spark.read.parquet(f"{path}/rejected")


# Check SQL (DuckDB dialect, input tables registered as views under their names).

REJECTED_OBSERVATIONS_SQL = r"""
WITH o AS (SELECT dataset_id, rownum, COMMODITY, UNIT_MEASURE, FREQ, TIME_PERIOD, OBS_VALUE, extracted_at
           FROM observations)
SELECT *, 'value' AS reason FROM o WHERE OBS_VALUE <> '...'
  AND NOT regexp_full_match(OBS_VALUE, '\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*')
UNION ALL
SELECT *, 'period' FROM o WHERE NOT coalesce(CASE FREQ
  WHEN 'M' THEN regexp_full_match(TIME_PERIOD, '[0-9]{4}-[0-9]{1,2}')
                AND TRY_CAST(substr(TIME_PERIOD, 6) AS INTEGER) BETWEEN 1 AND 12
  WHEN 'Q' THEN regexp_full_match(TIME_PERIOD, '[0-9]{4}-Q[1-4]')
  WHEN 'A' THEN regexp_full_match(TIME_PERIOD, '[0-9]{4}') END, false)
UNION ALL
SELECT *, 'dataset' FROM o WHERE NOT EXISTS (SELECT 1 FROM datasets d WHERE d.dataset_id = o.dataset_id)
UNION ALL
SELECT *, 'item' FROM o WHERE NOT EXISTS (SELECT 1 FROM indicator_meta m
  WHERE m.metadata_type = 'COMMODITY' AND m.ds_code = o.dataset_id AND m.attr_code = o.COMMODITY)
"""
