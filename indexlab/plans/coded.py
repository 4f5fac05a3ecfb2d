"""Jobs over coded observations (the IMF branch).

Coded observations are facts keyed by dataset, commodity, unit, frequency
and a raw period text, with their value as text.  The jobs normalise periods
and values, decode codes through the attribute metadata, choose the
non-redundant series and add year-over-year change and base-year indices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlab.functions.periods import (fits_frequency, normalize_period, period_frequency, period_start,
                                        period_year)
from indexlab.functions.values import clean_value, unit_label
from indexlab.operators import measures, selection
from indexlab.operators import metadata as meta_ops
from indexlab.operators.checks import check_yoy
from indexlab.operators.relational import exclude_codes as drop_excluded_codes
from indexlab.operators.relational import lookup_join
from indexlab.operators.reshape import pivot_attributes
from indexlab.session import case_sensitive, fresh_folder
from indexlab.sources.extracts import collect_extracts, read_extracts, snapshot_or_load
from indexlab.streaming.ingest import latest_rows
from indexlab.tables import read_table, table_path

#: Base years of the published indices.
BASE_YEARS = (2010, 2016)
SERIES = ["dataset_id", "commodity_code", "unit_measure"]


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def coded_panel(obs: DataFrame) -> DataFrame:
    """``(dataset_id, commodity_code, unit_measure, time_period, value)`` of each row."""
    return obs.select("dataset_id", F.col("COMMODITY").alias("commodity_code"),
                      F.col("UNIT_MEASURE").alias("unit_measure"),
                      normalize_period("FREQ", "TIME_PERIOD").alias("time_period"),
                      clean_value("OBS_VALUE").alias("value"))


def normalize_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised label of every distinct (FREQ, TIME_PERIOD).

    TIME_PERIOD and time_period differ only in case, which Spark by default refuses to
    write.  So the result belongs to a session of its own that tells them apart; reading
    a saved copy needs ``spark.sql.caseSensitive`` too.
    """
    pairs = _obs(case_sensitive(spark), tables_dir).select("FREQ", "TIME_PERIOD").distinct()
    # a select, not withColumn: names resolve case-insensitively, and the
    # label must sit beside TIME_PERIOD rather than replace it
    return pairs.select("FREQ", "TIME_PERIOD",
                        normalize_period("FREQ", "TIME_PERIOD").alias("time_period"))


def period_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency, year and first day of every normalised label that occurs."""
    labels = (_obs(spark, tables_dir)
              .select(normalize_period("FREQ", "TIME_PERIOD").alias("time_period")).distinct())
    return labels.select("time_period", period_frequency("time_period").alias("frequency"),
                         period_year("time_period").alias("year"),
                         period_start("time_period").alias("period_start"))


def clean_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of every distinct raw value text."""
    raw = _obs(spark, tables_dir).select(F.col("OBS_VALUE").alias("raw")).distinct()
    return raw.withColumn("value", clean_value("raw"))


def unit_names(meta: DataFrame) -> DataFrame:
    """``(ds_code, attr_code, UNIT_MEASURE_NAME)``: greatest unit name per dataset and unit."""
    return pivot_attributes(meta, "UNIT_MEASURE", ["UNIT_MEASURE_NAME"])


def unit_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display unit of each (dataset, unit code) that occurs in the observations."""
    units = _obs(spark, tables_dir).select("dataset_id", "UNIT_MEASURE").distinct()
    names = unit_names(read_table(spark, tables_dir, "indicator_meta"))
    joined = lookup_join(units, names, {"dataset_id": "ds_code", "UNIT_MEASURE": "attr_code"})
    return joined.select("dataset_id", F.col("UNIT_MEASURE").alias("unit_measure"),
                         unit_label("UNIT_MEASURE", "UNIT_MEASURE_NAME").alias("unit"))


def exclude_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations without published changes and the excluded aggregate."""
    return drop_excluded_codes(_obs(spark, tables_dir))


def frequency_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of M, Q and A occur per (dataset, commodity, unit)."""
    return selection.frequency_presence(_obs(spark, tables_dir))


def unit_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether USD and IX occur per (dataset, commodity)."""
    return selection.unit_presence(_obs(spark, tables_dir))


def prefer_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations without Q and A rows of series that have all three frequencies."""
    return selection.prefer_monthly(_obs(spark, tables_dir))


def prefer_price_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations without IX rows of commodities that have USD rows."""
    return selection.prefer_price_unit(_obs(spark, tables_dir))


def select_coded_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the non-redundant series only."""
    return selection.select_coded_series(_obs(spark, tables_dir))


def indicator_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct commodity indicators of each dataset, from the metadata."""
    return meta_ops.indicator_catalogue(read_table(spark, tables_dir, "indicator_meta"))


def commodity_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and definition per (dataset, commodity code)."""
    out = meta_ops.commodity_attributes(read_table(spark, tables_dir, "indicator_meta"))
    return out.select("ds_code", "attr_code", *meta_ops.COMMODITY_ATTRIBUTES)


def unit_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit names per (dataset, unit code)."""
    out = meta_ops.unit_attributes(read_table(spark, tables_dir, "indicator_meta"))
    return out.select("ds_code", "attr_code", *meta_ops.UNIT_ATTRIBUTES)


def dataset_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher code and provenance text of each dataset."""
    return meta_ops.dataset_provenance(read_table(spark, tables_dir, "datasets"))


def _datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One provenance row per dataset id."""
    ds = read_table(spark, tables_dir, "datasets")
    ds = ds.groupBy("dataset_id").agg(F.max("dataset_name").alias("dataset_name"))
    return meta_ops.dataset_provenance(ds)


def decode(obs: DataFrame, datasets: DataFrame, meta: DataFrame) -> DataFrame:
    """Attach provenance, commodity name and definition and unit name to observations.

    Each lookup side has one row per key, so observations are never
    multiplied; codes match null-safely.
    """
    commodity = pivot_attributes(meta, "COMMODITY", ["COMMODITY_SHORT_NAME",
                                                      "COMMODITY_DEFINITION"])
    units = unit_names(meta)
    out = lookup_join(obs, datasets, ["dataset_id"])
    out = lookup_join(out, commodity, {"dataset_id": "ds_code", "COMMODITY": "attr_code"})
    out = lookup_join(out, units, {"dataset_id": "ds_code", "UNIT_MEASURE": "attr_code"})
    out = out.withColumn("source", F.lit(meta_ops.IMF_SOURCE))  # also for datasets not listed
    return out.withColumnsRenamed({"COMMODITY_SHORT_NAME": "commodity_name",
                                   "COMMODITY_DEFINITION": "commodity_definition",
                                   "UNIT_MEASURE_NAME": "unit_measure_name"})


def decoded_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation with provenance, commodity and unit names."""
    obs = _obs(spark, tables_dir).select("dataset_id", "COMMODITY", "UNIT_MEASURE", "FREQ",
                                         "TIME_PERIOD", "OBS_VALUE")
    out = decode(obs, _datasets(spark, tables_dir), read_table(spark, tables_dir, "indicator_meta"))
    return out.select("dataset_id", "COMMODITY", "UNIT_MEASURE", "FREQ", "TIME_PERIOD",
                      "OBS_VALUE", "source", "source_full", "commodity_name",
                      "commodity_definition", "unit_measure_name")


def observation_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation with the metadata of all its dimensions, whichever there are."""
    out = meta_ops.attach_attributes(_obs(spark, tables_dir), read_table(spark, tables_dir, "indicator_meta"))
    return out.select("dataset_id", "rownum", "COMMODITY", "UNIT_MEASURE", "FREQ", "TIME_PERIOD", "OBS_VALUE", "attributes")


def base_year_mean(spark: SparkSession, tables_dir: str, year: int = 2010) -> DataFrame:
    """Each coded series' mean value over the base year, all frequencies pooled."""
    return measures.base_year_mean(coded_panel(_obs(spark, tables_dir)), year, SERIES)


def rebase_index(spark: SparkSession, tables_dir: str, year: int = 2010) -> DataFrame:
    """Every coded observation with its value as an index, base-year mean = 100."""
    return measures.rebase_index(coded_panel(_obs(spark, tables_dir)), year, SERIES)


def yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coded observation with its change on a year earlier."""
    return measures.yoy_change(coded_panel(_obs(spark, tables_dir)), SERIES)


def add_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coded observation with year-over-year change and 2010 and 2016 indices."""
    return measures.add_measures(coded_panel(_obs(spark, tables_dir)), BASE_YEARS, SERIES)


def monthly_periods(obs: DataFrame) -> DataFrame:
    """Monthly rows with a six- or seven-character period, labelled ``YYYYMmm``."""
    tp = F.col("TIME_PERIOD")
    rows = obs.where((F.col("FREQ") == "M") & F.length(tp).isin(6, 7)
                     & (F.col("COMMODITY") != "LMICS"))
    label = F.concat(F.substring(tp, 1, 4), F.lit("M"), F.lpad(F.substring(tp, 6, 2), 2, "0"))
    return rows.select("dataset_id", "COMMODITY", "UNIT_MEASURE", label.alias("time_period"),
                       clean_value("OBS_VALUE").alias("value"))


def yoy_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly changes of USD prices (IX where a commodity has no USD at any frequency) that
    exceed the publisher's own change by 1% or more."""
    obs = _obs(spark, tables_dir)
    rows = monthly_periods(obs)
    usd = rows.where(F.col("UNIT_MEASURE") == "USD")
    usd_groups = obs.where(F.col("UNIT_MEASURE") == "USD").select("dataset_id", "COMMODITY").distinct()
    ix = rows.where(F.col("UNIT_MEASURE") == "IX").join(usd_groups, ["dataset_id", "COMMODITY"],
                                                        "left_anti")
    ours = measures.yoy_change(usd.unionByName(ix).drop("UNIT_MEASURE"),
                               ["dataset_id", "COMMODITY"])
    ours = ours.withColumn("pct_change", F.when(F.col("value") != 0, F.col("pct_change")))
    published = (rows.where(F.col("UNIT_MEASURE") == "PC_CP_A_PT")
                 .select("dataset_id", "COMMODITY", "time_period",
                         F.col("value").alias("published")))
    report = check_yoy(ours.select("dataset_id", "COMMODITY", "time_period", "pct_change"),
                       published, ["dataset_id", "COMMODITY", "time_period"])
    return report.select("dataset_id", F.col("COMMODITY").alias("commodity_code"),
                         "time_period", "pct_change", "published")


def usable_series(obs: DataFrame) -> DataFrame:
    """Rows of the non-redundant series whose period fits its frequency."""
    return selection.select_coded_series(obs).where(fits_frequency("FREQ", "TIME_PERIOD"))


def latest_periods(obs: DataFrame) -> DataFrame:
    """The latest delivered row of every series and period, all of a series in one partition.

    Months written with one digit and with two are the same period.
    """
    month = F.regexp_replace("TIME_PERIOD", "^([0-9]{4})-([0-9])$", "$1-0$2")
    return latest_rows(obs.withColumn("TIME_PERIOD", F.when(F.col("FREQ") == "M", month)
                                      .otherwise(F.col("TIME_PERIOD"))), together=selection.SERIES_KEYS)


def coded_prices(spark: SparkSession, tables_dir: str,
                 base_years: tuple[int, ...] = BASE_YEARS) -> DataFrame:
    """IMF branch of the prices table.

    Chooses the non-redundant series, leaves out periods that don't fit their frequency
    (a month such as ``2010-M03`` would count as a year), keeps the latest delivery of every period
    (a superseded row would shift the comparison with a year earlier), labels periods and units, cleans
    values and adds measures over the narrow series key (dataset, commodity,
    unit).  Names, definitions and unit labels are looked up afterwards on
    the small per-series dimension tables, so the long descriptor texts are
    never shuffled with the observations.
    """
    obs = _obs(spark, tables_dir)
    panel = coded_panel(latest_periods(usable_series(obs)))
    measured = measures.add_period_measures(panel, base_years, SERIES, together=True)
    meta = read_table(spark, tables_dir, "indicator_meta")
    commodity = pivot_attributes(meta, "COMMODITY", ["COMMODITY_SHORT_NAME",
                                                      "COMMODITY_DEFINITION"])
    out = lookup_join(measured, _datasets(spark, tables_dir), ["dataset_id"])
    out = lookup_join(out, commodity, {"dataset_id": "ds_code", "commodity_code": "attr_code"})
    out = lookup_join(out, unit_names(meta), {"dataset_id": "ds_code",
                                              "unit_measure": "attr_code"})
    return out.select(F.lit(meta_ops.IMF_SOURCE).alias("source"), "source_full", "dataset_id", "commodity_code",
                      F.col("COMMODITY_SHORT_NAME").alias("commodity_name"),
                      F.col("COMMODITY_DEFINITION").alias("commodity_definition"),
                      unit_label("unit_measure", "UNIT_MEASURE_NAME").alias("unit"),
                      "time_period", "value", "pct_change",
                      *[f"value_{y}index" for y in base_years])


def observation_snapshot(spark: SparkSession, tables_dir: str, path: str | None = None,
                         refresh: bool = True, start: int = 1992,
                         end: int | None = None) -> DataFrame:
    """Observations of every catalogued indicator from ``start`` to ``end``, saved.

    With ``refresh`` the extracts are read with the declared schema,
    filtered and written over the snapshot at ``path`` (a new folder under
    the checkpoint folder by default); without it the saved snapshot is
    returned as it is.
    """
    path = path or fresh_folder(spark, "observation-snapshot")

    def build() -> DataFrame:
        extracts = read_extracts(spark, table_path(tables_dir, "observations"))
        return collect_extracts(extracts, read_table(spark, tables_dir, "indicator_catalogue"),
                                start, end)

    return snapshot_or_load(spark, path, build, refresh)


# Check SQL (DuckDB dialect, input tables registered as views under their
# names).  Each statement restates what its job returns, as an independent check.

#: Normalised label of a raw period, as a SQL expression over FREQ and TIME_PERIOD.
PERIOD_LABEL_EXPR = """CASE WHEN FREQ IS NULL OR TIME_PERIOD IS NULL THEN NULL
  ELSE substr(TIME_PERIOD, 1, 4) ||
    CASE WHEN FREQ = 'M' AND length(TIME_PERIOD) = 6 THEN 'M0' || substr(TIME_PERIOD, 6, 1)
         WHEN FREQ = 'M' AND length(TIME_PERIOD) = 7 THEN 'M' || substr(TIME_PERIOD, 6, 2)
         WHEN FREQ = 'Q' THEN substr(TIME_PERIOD, 6, 2)
         ELSE '' END END"""

#: Number of a raw value text, as a SQL expression over a column ``{raw}``.
CLEAN_VALUE_EXPR = r"""CASE WHEN {raw} IS NULL OR {raw} IN ('0', '...') THEN NULL
  WHEN NOT isfinite(TRY_CAST(regexp_extract({raw},
      '^\s*([+-]?([0-9]+(\.[0-9]*)?)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN NULL
  ELSE TRY_CAST(regexp_extract({raw},
      '^\s*([+-]?([0-9]+(\.[0-9]*)?)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END"""

NORMALIZED_PERIODS_SQL = f"""
SELECT FREQ, TIME_PERIOD, {PERIOD_LABEL_EXPR} AS time_period
FROM (SELECT DISTINCT FREQ, TIME_PERIOD FROM observations)
"""

PERIOD_CALENDAR_SQL = f"""
WITH labels AS (SELECT DISTINCT {PERIOD_LABEL_EXPR} AS time_period FROM observations),
parts AS (
  SELECT time_period,
         CASE WHEN time_period LIKE '%M%' THEN 'M' WHEN time_period LIKE '%Q%' THEN 'Q'
              ELSE 'A' END AS frequency,
         CASE WHEN regexp_full_match(substr(time_period, 1, 4), '[0-9]{{4}}')
              THEN CAST(substr(time_period, 1, 4) AS INTEGER) END AS year
  FROM labels)
SELECT time_period, frequency, year,
  CASE WHEN year IS NULL THEN NULL
       WHEN frequency = 'A' THEN make_date(year, 1, 1)
       WHEN frequency = 'Q' AND regexp_full_match(time_period, '[0-9]{{4}}Q[1-4]')
         THEN make_date(year, CAST(substr(time_period, 6, 1) AS INTEGER) * 3 - 2, 1)
       WHEN frequency = 'M' AND regexp_full_match(time_period, '[0-9]{{4}}M(0[1-9]|1[0-2])')
         THEN make_date(year, CAST(substr(time_period, 6, 2) AS INTEGER), 1)
  END AS period_start
FROM parts
"""

CLEAN_VALUES_SQL = f"""
SELECT raw, {CLEAN_VALUE_EXPR.format(raw="raw")} AS value
FROM (SELECT DISTINCT OBS_VALUE AS raw FROM observations)
"""

UNIT_LABELS_SQL = """
WITH units AS (SELECT DISTINCT dataset_id, UNIT_MEASURE FROM observations),
names AS (
  SELECT ds_code, attr_code, max(metadata_value) AS name FROM indicator_meta
  WHERE metadata_type = 'UNIT_MEASURE' AND metadata_attribute = 'UNIT_MEASURE_NAME'
  GROUP BY ds_code, attr_code)
SELECT u.dataset_id, u.UNIT_MEASURE AS unit_measure,
       CASE WHEN u.UNIT_MEASURE = 'IX' THEN 'Index (2016 = 100)' ELSE n.name END AS unit
FROM units u LEFT JOIN names n
  ON u.dataset_id IS NOT DISTINCT FROM n.ds_code AND u.UNIT_MEASURE IS NOT DISTINCT FROM n.attr_code
"""

WITHOUT_EXCLUDED_CODES_SQL = """
SELECT * FROM observations
WHERE UNIT_MEASURE NOT IN ('PC_CP_A_PT', 'PC_PP_PT') AND COMMODITY <> 'LMICS'
"""

FREQUENCY_PRESENCE_SQL = """
SELECT dataset_id, COMMODITY, UNIT_MEASURE,
       max(CASE WHEN FREQ = 'M' THEN 1 END) AS M, max(CASE WHEN FREQ = 'Q' THEN 1 END) AS Q,
       max(CASE WHEN FREQ = 'A' THEN 1 END) AS A
FROM observations GROUP BY dataset_id, COMMODITY, UNIT_MEASURE
"""

UNIT_PRESENCE_SQL = """
SELECT dataset_id, COMMODITY,
       max(CASE WHEN UNIT_MEASURE = 'USD' THEN 1 END) AS USD,
       max(CASE WHEN UNIT_MEASURE = 'IX' THEN 1 END) AS IX
FROM observations GROUP BY dataset_id, COMMODITY
"""

_ALL_FREQUENCIES = """SELECT dataset_id, COMMODITY, UNIT_MEASURE FROM observations
  GROUP BY dataset_id, COMMODITY, UNIT_MEASURE
  HAVING count(CASE WHEN FREQ = 'M' THEN 1 END) > 0 AND count(CASE WHEN FREQ = 'Q' THEN 1 END) > 0
     AND count(CASE WHEN FREQ = 'A' THEN 1 END) > 0"""
_BOTH_UNITS = """SELECT dataset_id, COMMODITY FROM observations GROUP BY dataset_id, COMMODITY
  HAVING count(CASE WHEN UNIT_MEASURE = 'USD' THEN 1 END) > 0
     AND count(CASE WHEN UNIT_MEASURE = 'IX' THEN 1 END) > 0"""

MONTHLY_PREFERRED_SQL = f"""
WITH full_series AS ({_ALL_FREQUENCIES})
SELECT o.* FROM observations o
WHERE coalesce(o.FREQ NOT IN ('Q', 'A'), true)
   OR NOT EXISTS (SELECT 1 FROM full_series f
                  WHERE f.dataset_id IS NOT DISTINCT FROM o.dataset_id
                    AND f.COMMODITY IS NOT DISTINCT FROM o.COMMODITY
                    AND f.UNIT_MEASURE IS NOT DISTINCT FROM o.UNIT_MEASURE)
"""

PRICE_UNIT_PREFERRED_SQL = f"""
WITH both_units AS ({_BOTH_UNITS})
SELECT o.* FROM observations o
WHERE coalesce(o.UNIT_MEASURE <> 'IX', true)
   OR NOT EXISTS (SELECT 1 FROM both_units b
                  WHERE b.dataset_id IS NOT DISTINCT FROM o.dataset_id
                    AND b.COMMODITY IS NOT DISTINCT FROM o.COMMODITY)
"""

SELECTED_SERIES_SQL = f"""
WITH full_series AS ({_ALL_FREQUENCIES}), both_units AS ({_BOTH_UNITS})
SELECT o.* FROM observations o
WHERE (coalesce(o.FREQ NOT IN ('Q', 'A'), true)
       OR NOT EXISTS (SELECT 1 FROM full_series f
                      WHERE f.dataset_id IS NOT DISTINCT FROM o.dataset_id
                        AND f.COMMODITY IS NOT DISTINCT FROM o.COMMODITY
                        AND f.UNIT_MEASURE IS NOT DISTINCT FROM o.UNIT_MEASURE))
  AND (coalesce(o.UNIT_MEASURE <> 'IX', true)
       OR NOT EXISTS (SELECT 1 FROM both_units b
                      WHERE b.dataset_id IS NOT DISTINCT FROM o.dataset_id
                        AND b.COMMODITY IS NOT DISTINCT FROM o.COMMODITY))
  AND o.UNIT_MEASURE NOT IN ('PC_CP_A_PT', 'PC_PP_PT') AND o.COMMODITY <> 'LMICS'
"""

INDICATOR_CATALOGUE_SQL = """
SELECT DISTINCT ds_code AS database_id, attr_code AS indicator_code
FROM indicator_meta WHERE metadata_type = 'COMMODITY'
"""

_REPAIRED_META = """SELECT ds_code, metadata_type, attr_code, metadata_value,
    CASE WHEN metadata_attribute = 'INDICATOR_UINT' THEN 'INDICATOR_UNIT'
         ELSE metadata_attribute END AS attr
  FROM indicator_meta"""

COMMODITY_ATTRIBUTES_SQL = f"""
WITH m AS ({_REPAIRED_META})
SELECT ds_code, attr_code,
       max(CASE WHEN attr = 'COMMODITY_SHORT_NAME' THEN metadata_value END) AS COMMODITY_SHORT_NAME,
       max(CASE WHEN attr = 'COMMODITY_FULL_NAME' THEN metadata_value END) AS COMMODITY_FULL_NAME,
       max(CASE WHEN attr = 'COMMODITY_DEFINITION' THEN metadata_value END) AS COMMODITY_DEFINITION
FROM m
WHERE metadata_type = 'COMMODITY'
  AND regexp_matches(attr, 'COMMODITY_FULL_NAME|COMMODITY_SHORT_NAME|COMMODITY_DEFINITION|INDICATOR_FULL_NAME|INDICATOR_SHORT_NAME|INDICATOR_UNIT|TYPE_FULL_NAME|TYPE_NAME|UNIT_MEASURE_NAME')
GROUP BY ds_code, attr_code
"""

UNIT_ATTRIBUTES_SQL = f"""
WITH m AS ({_REPAIRED_META})
SELECT ds_code, attr_code,
       max(CASE WHEN attr = 'UNIT_MEASURE_NAME' THEN metadata_value END) AS UNIT_MEASURE_NAME,
       max(CASE WHEN attr = 'INDICATOR_UNIT' THEN metadata_value END) AS INDICATOR_UNIT
FROM m
WHERE metadata_type = 'UNIT_MEASURE'
  AND (contains(attr, 'UNIT_MEASURE_NAME') OR contains(attr, 'INDICATOR_UNIT'))
GROUP BY ds_code, attr_code
"""

DATASET_PROVENANCE_SQL = """
SELECT dataset_id, 'IMF' AS source, 'IMF: ' || dataset_name AS source_full FROM datasets
"""

DECODED_OBSERVATIONS_SQL = """
WITH ds AS (SELECT dataset_id, max(dataset_name) AS dataset_name FROM datasets GROUP BY dataset_id),
c AS (SELECT ds_code, attr_code,
             max(CASE WHEN metadata_attribute = 'COMMODITY_SHORT_NAME' THEN metadata_value END) AS n,
             max(CASE WHEN metadata_attribute = 'COMMODITY_DEFINITION' THEN metadata_value END) AS d
      FROM indicator_meta WHERE metadata_type = 'COMMODITY' GROUP BY ds_code, attr_code),
u AS (SELECT ds_code, attr_code,
             max(CASE WHEN metadata_attribute = 'UNIT_MEASURE_NAME' THEN metadata_value END) AS n
      FROM indicator_meta WHERE metadata_type = 'UNIT_MEASURE' GROUP BY ds_code, attr_code)
SELECT o.dataset_id, o.COMMODITY, o.UNIT_MEASURE, o.FREQ, o.TIME_PERIOD, o.OBS_VALUE,
       'IMF' AS source, 'IMF: ' || ds.dataset_name AS source_full,
       c.n AS commodity_name, c.d AS commodity_definition, u.n AS unit_measure_name
FROM observations o
LEFT JOIN ds ON o.dataset_id IS NOT DISTINCT FROM ds.dataset_id
LEFT JOIN c ON o.dataset_id IS NOT DISTINCT FROM c.ds_code AND o.COMMODITY IS NOT DISTINCT FROM c.attr_code
LEFT JOIN u ON o.dataset_id IS NOT DISTINCT FROM u.ds_code AND o.UNIT_MEASURE IS NOT DISTINCT FROM u.attr_code
"""

_PANEL = f"""SELECT dataset_id, COMMODITY AS commodity_code, UNIT_MEASURE AS unit_measure,
    {PERIOD_LABEL_EXPR} AS time_period, {CLEAN_VALUE_EXPR.format(raw="OBS_VALUE")} AS value
  FROM observations"""


def _base_sql(year: int) -> str:
    return f"""SELECT dataset_id, commodity_code, unit_measure,
      CASE WHEN count(*) = count(value) THEN avg(value) END AS base
    FROM panel WHERE substr(time_period, 1, 4) = '{year}'
    GROUP BY dataset_id, commodity_code, unit_measure"""


_SAME_SERIES = """{a}.dataset_id IS NOT DISTINCT FROM {b}.dataset_id
    AND {a}.commodity_code IS NOT DISTINCT FROM {b}.commodity_code
    AND {a}.unit_measure IS NOT DISTINCT FROM {b}.unit_measure"""

BASE_YEAR_MEANS_SQL = f"""
WITH panel AS ({_PANEL})
{_base_sql(2010)}
"""

INDEX_2010_SQL = f"""
WITH panel AS ({_PANEL}), base AS ({_base_sql(2010)})
SELECT p.dataset_id, p.commodity_code, p.unit_measure, p.time_period, p.value,
       p.value / nullif(b.base, 0) * 100 AS value_2010index
FROM panel p LEFT JOIN base b ON {_SAME_SERIES.format(a="p", b="b")}
"""

_STARTED = """dated AS (
  SELECT *,
    CASE WHEN time_period LIKE '%M%' THEN 'M' WHEN time_period LIKE '%Q%' THEN 'Q' ELSE 'A' END AS freq,
    CASE WHEN regexp_full_match(substr(time_period, 1, 4), '[0-9]{4}')
         THEN CAST(substr(time_period, 1, 4) AS INTEGER) END AS yr
  FROM panel),
started AS (
  SELECT *,
    CASE WHEN yr IS NULL THEN NULL
         WHEN freq = 'A' THEN make_date(yr, 1, 1)
         WHEN freq = 'Q' AND regexp_full_match(time_period, '[0-9]{4}Q[1-4]')
           THEN make_date(yr, CAST(substr(time_period, 6, 1) AS INTEGER) * 3 - 2, 1)
         WHEN freq = 'M' AND regexp_full_match(time_period, '[0-9]{4}M(0[1-9]|1[0-2])')
           THEN make_date(yr, CAST(substr(time_period, 6, 2) AS INTEGER), 1)
    END AS start
  FROM dated)"""

_YOY = "WITH " + _STARTED + """,
yoy AS (
  SELECT *,
    CASE WHEN start IS NULL THEN NULL
         WHEN freq = 'A' THEN CASE WHEN yr - lag(yr, 1) OVER w <= 1
                                   THEN (value / nullif(lag(value, 1) OVER w, 0) - 1) * 100 END
         WHEN freq = 'Q' THEN CASE WHEN date_diff('day', lag(start, 4) OVER w, start) <= 367
                                   THEN (value / nullif(lag(value, 4) OVER w, 0) - 1) * 100 END
         ELSE CASE WHEN date_diff('day', lag(start, 12) OVER w, start) <= 367
                   THEN (value / nullif(lag(value, 12) OVER w, 0) - 1) * 100 END
    END AS pct_change
  FROM started
  WINDOW w AS (PARTITION BY dataset_id, commodity_code, unit_measure, freq, start IS NULL
               ORDER BY start, value NULLS LAST, time_period))"""

YEAR_ON_YEAR_SQL = f"""
WITH panel AS ({_PANEL}),
{_YOY[len("WITH "):]}
SELECT dataset_id, commodity_code, unit_measure, time_period, value, pct_change FROM yoy
"""

def measures_sql(panel: str) -> str:
    """SQL adding ``pct_change`` and the 2010 and 2016 indices to a panel query.

    ``panel`` returns ``(dataset_id, commodity_code, unit_measure,
    time_period, value)``; the first three columns are the series key.
    """
    return f"""
WITH panel AS ({panel}),
b10 AS ({_base_sql(2010)}), b16 AS ({_base_sql(2016)}),
{_YOY[len("WITH "):]}
SELECT y.dataset_id, y.commodity_code, y.unit_measure, y.time_period, y.value, y.pct_change,
       y.value / nullif(b10.base, 0) * 100 AS value_2010index,
       y.value / nullif(b16.base, 0) * 100 AS value_2016index
FROM yoy y
LEFT JOIN b10 ON {_SAME_SERIES.format(a="y", b="b10")}
LEFT JOIN b16 ON {_SAME_SERIES.format(a="y", b="b16")}
"""


MEASURES_SQL = measures_sql(_PANEL)

#: Common table expressions ``ds`` (dataset name), ``c`` (commodity name ``n``
#: and definition ``d``) and ``u`` (unit name ``n``) for decoding IMF series.
DESCRIPTOR_LOOKUP_CTES = """ds AS (SELECT dataset_id, max(dataset_name) AS dataset_name FROM datasets
       GROUP BY dataset_id),
c AS (SELECT ds_code, attr_code,
             max(CASE WHEN metadata_attribute = 'COMMODITY_SHORT_NAME' THEN metadata_value END) AS n,
             max(CASE WHEN metadata_attribute = 'COMMODITY_DEFINITION' THEN metadata_value END) AS d
      FROM indicator_meta WHERE metadata_type = 'COMMODITY' GROUP BY ds_code, attr_code),
u AS (SELECT ds_code, attr_code,
             max(CASE WHEN metadata_attribute = 'UNIT_MEASURE_NAME' THEN metadata_value END) AS n
      FROM indicator_meta WHERE metadata_type = 'UNIT_MEASURE' GROUP BY ds_code, attr_code)"""

OBSERVATION_ATTRIBUTES_SQL = """
WITH lists AS (
  SELECT ds_code, metadata_type, attr_code, list({'dimension': metadata_type, 'attribute': attribute, 'value': metadata_value}) AS l
  FROM (SELECT DISTINCT ds_code, metadata_type, attr_code, metadata_value,
               replace(metadata_attribute, 'INDICATOR_UINT', 'INDICATOR_UNIT') AS attribute
        FROM indicator_meta WHERE metadata_value IS NOT NULL)
  WHERE regexp_matches(attribute, 'COMMODITY_(FULL_NAME|SHORT_NAME|DEFINITION)|INDICATOR_(FULL_NAME|SHORT_NAME|UNIT)|TYPE_(FULL_)?NAME|UNIT_MEASURE_NAME')
  GROUP BY ALL)
SELECT o.dataset_id, rownum, COMMODITY, UNIT_MEASURE, FREQ, TIME_PERIOD, OBS_VALUE,
       list_sort(coalesce(c.l, []) || coalesce(f.l, []) || coalesce(u.l, [])) AS attributes
FROM observations o
LEFT JOIN lists c ON c.metadata_type = 'COMMODITY' AND c.ds_code = o.dataset_id AND c.attr_code = o.COMMODITY
LEFT JOIN lists f ON f.metadata_type = 'FREQ' AND f.ds_code = o.dataset_id AND f.attr_code = o.FREQ
LEFT JOIN lists u ON u.metadata_type = 'UNIT_MEASURE' AND u.ds_code = o.dataset_id AND u.attr_code = o.UNIT_MEASURE
"""

#: Rows of the selected series whose period fits its frequency.
USABLE_SERIES_SQL = f"""SELECT * FROM ({SELECTED_SERIES_SQL}) WHERE coalesce(CASE FREQ
  WHEN 'M' THEN regexp_full_match(TIME_PERIOD, '[0-9]{{4}}-(0?[1-9]|1[0-2])')
  WHEN 'Q' THEN regexp_full_match(TIME_PERIOD, '[0-9]{{4}}-Q[1-4]')
  WHEN 'A' THEN regexp_full_match(TIME_PERIOD, '[0-9]{{4}}') END, false)"""

#: The IMF branch: selected series, measures, then provenance, names and units.
_LATEST_SELECTED = f"""SELECT * REPLACE (
    CASE WHEN FREQ = 'M' THEN regexp_replace(TIME_PERIOD, '^([0-9]{{4}})-([0-9])$', '\\1-0\\2')
         ELSE TIME_PERIOD END AS TIME_PERIOD)
  FROM ({USABLE_SERIES_SQL})
  QUALIFY row_number() OVER (
    PARTITION BY dataset_id, COMMODITY, UNIT_MEASURE, FREQ,
      CASE WHEN FREQ = 'M' THEN regexp_replace(TIME_PERIOD, '^([0-9]{{4}})-([0-9])$', '\\1-0\\2')
           ELSE TIME_PERIOD END
    ORDER BY extracted_at DESC, OBS_VALUE DESC NULLS LAST) = 1"""

CODED_PRICES_SQL = f"""
WITH measured AS ({measures_sql(
    _PANEL.replace("FROM observations", f"FROM ({_LATEST_SELECTED})"))}),
{DESCRIPTOR_LOOKUP_CTES}
SELECT 'IMF' AS source, 'IMF: ' || ds.dataset_name AS source_full, m.dataset_id,
       m.commodity_code, c.n AS commodity_name, c.d AS commodity_definition,
       CASE WHEN m.unit_measure = 'IX' THEN 'Index (2016 = 100)' ELSE u.n END AS unit,
       m.time_period, m.value, m.pct_change, m.value_2010index, m.value_2016index
FROM measured m
LEFT JOIN ds ON m.dataset_id IS NOT DISTINCT FROM ds.dataset_id
LEFT JOIN c ON m.dataset_id IS NOT DISTINCT FROM c.ds_code
  AND m.commodity_code IS NOT DISTINCT FROM c.attr_code
LEFT JOIN u ON m.dataset_id IS NOT DISTINCT FROM u.ds_code
  AND m.unit_measure IS NOT DISTINCT FROM u.attr_code
"""

YOY_MISMATCHES_SQL = f"""
WITH m AS (
  SELECT dataset_id, COMMODITY, UNIT_MEASURE,
         substr(TIME_PERIOD, 1, 4) || 'M' || lpad(substr(TIME_PERIOD, 6, 2), 2, '0') AS period,
         {CLEAN_VALUE_EXPR.format(raw="OBS_VALUE")} AS value
  FROM observations
  WHERE FREQ = 'M' AND length(TIME_PERIOD) IN (6, 7) AND COMMODITY <> 'LMICS'),
usd AS (SELECT DISTINCT dataset_id, COMMODITY FROM observations WHERE UNIT_MEASURE = 'USD'),
chosen AS (
  SELECT m.*,
    CASE WHEN regexp_full_match(period, '[0-9]{{4}}M(0[1-9]|1[0-2])')
         THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER), 1)
    END AS start
  FROM m
  WHERE UNIT_MEASURE = 'USD'
     OR (UNIT_MEASURE = 'IX' AND NOT EXISTS (
           SELECT 1 FROM usd WHERE usd.dataset_id = m.dataset_id AND usd.COMMODITY = m.COMMODITY))),
ours AS (
  SELECT dataset_id, COMMODITY, period,
    CASE WHEN date_diff('day', lag(start, 12) OVER w, start) <= 367 AND value <> 0
         THEN (value / nullif(lag(value, 12) OVER w, 0) - 1) * 100 END AS pct_change
  FROM chosen
  WINDOW w AS (PARTITION BY dataset_id, COMMODITY ORDER BY period, value NULLS LAST)),
published AS (SELECT dataset_id, COMMODITY, period, value AS published FROM m
              WHERE UNIT_MEASURE = 'PC_CP_A_PT')
SELECT o.dataset_id, o.COMMODITY AS commodity_code, o.period AS time_period, o.pct_change,
       p.published
FROM ours o JOIN published p
  ON o.dataset_id = p.dataset_id AND o.COMMODITY = p.COMMODITY AND o.period = p.period
WHERE o.pct_change IS NOT NULL AND p.published IS NOT NULL
  AND ((round_even(o.pct_change, 2) <> 0
        AND (round_even(o.pct_change, 2) - round_even(p.published, 2)) / round_even(o.pct_change, 2) >= 0.01)
    OR (round_even(o.pct_change, 2) = 0 AND round_even(p.published, 2) < 0))
"""

CATALOGUED_SNAPSHOT_SQL = """
SELECT o.* FROM observations o
WHERE EXISTS (SELECT 1 FROM indicator_catalogue c
              WHERE c.database_id = o.dataset_id AND c.indicator_code = o.COMMODITY)
  AND regexp_full_match(substr(o.TIME_PERIOD, 1, 4), '[0-9]{4}')
  AND TRY_CAST(substr(o.TIME_PERIOD, 1, 4) AS INTEGER) BETWEEN 1992 AND year(current_date)
"""


def observation_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series periods that were delivered with different values over time."""
    from indexlab.operators.checks import revised_observations

    return revised_observations(_obs(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, periods present and gaps of every coded series and frequency."""
    return measures.series_coverage(coded_panel(_obs(spark, tables_dir)), SERIES)


REVISIONS_SQL = """
WITH g AS (
  SELECT dataset_id, COMMODITY, UNIT_MEASURE, FREQ, TIME_PERIOD, count(*) AS deliveries,
         count(DISTINCT OBS_VALUE) + max(CASE WHEN OBS_VALUE IS NULL THEN 1 ELSE 0 END)
           AS distinct_values
  FROM observations GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, COMMODITY, UNIT_MEASURE, FREQ, TIME_PERIOD
                               ORDER BY extracted_at, OBS_VALUE NULLS FIRST) AS first_rank,
            row_number() OVER (PARTITION BY dataset_id, COMMODITY, UNIT_MEASURE, FREQ, TIME_PERIOD
                               ORDER BY extracted_at DESC, OBS_VALUE DESC NULLS LAST) AS last_rank
  FROM observations)
SELECT g.dataset_id, g.COMMODITY, g.UNIT_MEASURE, g.FREQ, g.TIME_PERIOD, g.deliveries,
       g.distinct_values, f.OBS_VALUE AS first_value, f.extracted_at AS first_extracted_at,
       l.OBS_VALUE AS latest_value, l.extracted_at AS latest_extracted_at
FROM g
JOIN ranked f ON f.first_rank = 1 AND f.dataset_id IS NOT DISTINCT FROM g.dataset_id
  AND f.COMMODITY IS NOT DISTINCT FROM g.COMMODITY AND f.UNIT_MEASURE IS NOT DISTINCT FROM g.UNIT_MEASURE
  AND f.FREQ IS NOT DISTINCT FROM g.FREQ AND f.TIME_PERIOD IS NOT DISTINCT FROM g.TIME_PERIOD
JOIN ranked l ON l.last_rank = 1 AND l.dataset_id IS NOT DISTINCT FROM g.dataset_id
  AND l.COMMODITY IS NOT DISTINCT FROM g.COMMODITY AND l.UNIT_MEASURE IS NOT DISTINCT FROM g.UNIT_MEASURE
  AND l.FREQ IS NOT DISTINCT FROM g.FREQ AND l.TIME_PERIOD IS NOT DISTINCT FROM g.TIME_PERIOD
WHERE g.distinct_values > 1
"""

SERIES_COVERAGE_SQL = f"""
WITH panel AS ({_PANEL}),
{_STARTED}
SELECT dataset_id, commodity_code, unit_measure, freq AS frequency, count(*) AS rows,
       count(DISTINCT start) AS periods, min(start) AS first_start, max(start) AS last_start,
       CAST(CASE WHEN freq = 'M' THEN date_diff('month', min(start), max(start)) + 1
                 WHEN freq = 'Q' THEN floor(date_diff('month', min(start), max(start)) / 3) + 1
                 ELSE year(max(start)) - year(min(start)) + 1 END
            - count(DISTINCT start) AS BIGINT) AS missing_periods
FROM started GROUP BY dataset_id, commodity_code, unit_measure, freq
"""
