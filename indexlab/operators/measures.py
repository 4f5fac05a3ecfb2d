"""Year-over-year change and base-year indices of a price panel.

A panel has one row per series and period: a period label column
(``time_period``), a numeric ``value`` and key columns that identify the
series.  By default every other column is a key, so descriptors that vary
within what looks like one series split it.

Semantics
---------
* ``pct_change = (value / earlier - 1) * 100`` where *earlier* is the row 1
  (annual), 4 (quarterly) or 12 (monthly) **rows** back within the series and
  frequency, ordered by period start, then value (nulls last).  A missing
  period therefore shifts the lag; a row with a null value does not.  Null if
  either value is null, the earlier value is 0 or absent, or the earlier row
  is more than one year (annual) or 367 days (quarterly, monthly) earlier.
  Rows whose label has no valid start get null and are nobody's earlier row.
* ``value_<Y>index = value / base * 100`` with *base* the mean of all the
  series' rows whose label starts with year Y, every frequency pooled and
  every row counted once; a single null value in the base year makes the
  base null.  Rows are never dropped.

Scale
-----
A series holds at most a few rows per period, but copies of a row (repeat
deliveries) can be arbitrarily many, so nothing here puts all rows of a
series in one task.  Rows are first dealt out by series, period and the task
that read them, and identical ones collapsed into counts there: a task may read
far more rows than it could count in memory.  The counted groups are shuffled once by
the series key; one sort serves both the base-year window and the ranking
window.  Row ranks are intervals of the running count, so the row ``L``
ranks back is found among the ``L`` preceding groups whatever the counts.
Rows are then rebuilt from their counts in chunks that are spread over
tasks by a hash of the chunk, so a hot group is rebuilt in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexlab.functions.periods import period_frequency, period_start, period_year
from indexlab.session import shuffle_tasks

#: Rows back to the same period a year earlier, by frequency.
LAG_ROWS = {"A": 1, "Q": 4, "M": 12}
#: Largest allowed gap, in days, between a quarterly or monthly row and its
#: year-earlier row; an annual row's earlier row must be at most 1 year back.
MAX_GAP_DAYS = 367
MAX_GAP_YEARS = 1
#: Copies of one row rebuilt by one generated chunk.
COPY_CHUNK = 4096

_N, _FREQ, _START, _YEAR, _VALID = "__n", "__freq", "__start", "__year", "__valid"


def _keys(df: DataFrame, keys: Sequence[str] | None, period: str, value: str) -> list[str]:
    if keys is None:
        return [c for c in df.columns if c not in (period, value)]
    return list(keys)


def _base_year(period: str, year: int) -> Column:
    return F.substring(F.col(period), 1, 4) == F.lit(str(year))


def _change(value: Column, earlier: Column) -> Column:
    """Percent change on an earlier ``(start, year, value)``, null if that lies too far back."""
    gap_ok = F.when(F.col(_FREQ) == "A",
                    F.col(_YEAR) - earlier["year"] <= MAX_GAP_YEARS).otherwise(
        F.datediff(F.col(_START), earlier["start"]) <= MAX_GAP_DAYS)
    return F.when(gap_ok, (F.try_divide(value, earlier["value"]) - 1) * 100)


def _counted(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of ``columns`` (series keys, period, ...) with their number, each series in one task.

    Copies that one task read are collapsed; those of different tasks still have a row each.
    """
    tasks = shuffle_tasks(df.sparkSession)
    labels = [c for c in columns if c in keys or df.schema[c].dataType.typeName() == "string"]
    dealt = (df.select(*columns, F.spark_partition_id().alias("__read_by"))
             .repartition(tasks, *labels, "__read_by"))
    parts = dealt.groupBy(*columns, "__read_by").agg(F.count(F.lit(1)).alias(_N))
    return parts.drop("__read_by").repartition(tasks, *keys)


def base_year_mean(df: DataFrame, year: int, keys: Sequence[str] | None = None,
                   period: str = "time_period", value: str = "value") -> DataFrame:
    """Mean value of each series over one base year, as column ``base``.

    One row per series with at least one row whose label starts with
    ``year``.  All frequencies are pooled and each row weighs one; any null
    value in the year makes the mean null.  The aggregation is partial on
    the map side, so a hot series costs one row per task before the shuffle.
    """
    keys = _keys(df, keys, period, value)
    v = F.col(value)
    return (df.where(_base_year(period, year))
            .groupBy(*keys)
            .agg(F.when(F.count(F.lit(1)) == F.count(v), F.avg(v)).alias("base")))


def rebase_index(df: DataFrame, year: int, keys: Sequence[str] | None = None,
                 period: str = "time_period", value: str = "value") -> DataFrame:
    """Add ``value_<year>index``: the value relative to the series' base-year mean.

    The base is aggregated per series and joined back with a null-safe left
    join, so every row is kept.  Adaptive execution broadcasts the base table
    when its measured size allows; otherwise the join is sort-merge and a hot
    series is split by skew-join handling.
    """
    keys = _keys(df, keys, period, value)
    base = base_year_mean(df, year, keys, period, value).withColumnRenamed("base", "__base")
    base = base.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__base")
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(base[f"__k_{k}"])
    out = df.join(base, cond, "left")
    name = f"value_{year}index"
    return (out.withColumn(name, F.try_divide(F.col(value), F.col("__base")) * 100)
            .drop("__base", *[f"__k_{k}" for k in keys]))


def add_measures(df: DataFrame, base_years: Sequence[int] = (2010, 2016),
                 keys: Sequence[str] | None = None, period: str = "time_period",
                 value: str = "value", yoy: bool = True,
                 copy_chunk: int = COPY_CHUNK) -> DataFrame:
    """Add ``pct_change`` (if ``yoy``) and ``value_<Y>index`` for each base year.

    Keys are fixed before any measure is added.  Returns the input columns
    followed by the measures, one output row per input row.
    """
    keys = _keys(df, keys, period, value)
    v = F.col(value)
    columns = [*keys, period, value]
    g = _counted(df, keys, columns).groupBy(*columns).agg(F.sum(_N).alias(_N))

    # base-year means over the whole series (every frequency), as windows
    series = Window.partitionBy(*keys)
    measures: dict[str, Column] = {}
    for y in base_years:
        in_year = _base_year(period, y)
        rows = F.sum(F.when(in_year, F.col(_N))).over(series)
        nulls = F.sum(F.when(in_year & v.isNull(), F.col(_N)).otherwise(0)).over(series)
        total = F.sum(F.when(in_year, v * F.col(_N))).over(series)
        base = F.when((rows > 0) & (nulls == 0), total / rows)
        measures[f"__base_{y}"] = base
    g = g.withColumns(measures) if measures else g

    if yoy:
        g = g.withColumns({_FREQ: period_frequency(period), _START: period_start(period),
                           _YEAR: period_year(period)})
        g = g.withColumn(_VALID, F.col(_START).isNotNull())
        ranked = (Window.partitionBy(*keys, _FREQ, _VALID)
                  .orderBy(F.col(_START).asc(), v.asc_nulls_last(), F.col(period).asc()))
        max_lag = max(LAG_ROWS.values())
        g = g.withColumn("__cum", F.coalesce(
            F.sum(_N).over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        g = g.withColumn("__prev", F.collect_list(
            F.struct(F.col("__cum").alias("cum"), F.col(_N).alias("n"),
                     F.col(_START).alias("start"), F.col(_YEAR).alias("year"),
                     v.alias("value"))).over(ranked.rowsBetween(-max_lag, -1)))
        lag = (F.when(F.col(_FREQ) == "A", F.lit(LAG_ROWS["A"]))
               .when(F.col(_FREQ) == "Q", F.lit(LAG_ROWS["Q"]))
               .otherwise(F.lit(LAG_ROWS["M"])))
        specials = F.when(F.col(_VALID), F.least(F.col(_N), lag)).otherwise(F.lit(0))

        def earlier_row(k: Column) -> Column:
            target = F.col("__cum") + k - lag
            return F.get(F.filter(F.col("__prev"),
                                  lambda e: (e["cum"] <= target) & (target < e["cum"] + e["n"])), 0)

        ks = F.filter(F.sequence(F.lit(0), F.lit(max_lag - 1)), lambda k: k < specials)
        # look each earlier row up once, then derive its change
        g = g.withColumn("__hits", F.transform(ks, earlier_row))
        special_parts = F.transform(F.col("__hits"), lambda h: F.struct(
            _change(v, h).alias("pct"), F.lit(1).cast("long").alias("copies")))
        rest = F.col(_N) - specials
        same = F.struct(F.col(_START).alias("start"), F.col(_YEAR).alias("year"), v.alias("value"))
        rest_pct = F.when(F.col(_VALID), _change(v, same))
    else:
        special_parts = F.array().cast("array<struct<pct:double,copies:bigint>>")
        rest = F.col(_N)
        rest_pct = F.lit(None).cast("double")

    chunks = F.filter(F.sequence(F.lit(0), F.floor((rest - 1) / copy_chunk)), lambda c: rest > 0)
    rest_parts = F.transform(chunks, lambda c: F.struct(
        rest_pct.cast("double").alias("pct"),
        F.least(F.lit(copy_chunk).cast("long"), rest - c * copy_chunk).cast("long").alias("copies")))
    parts = F.concat(special_parts.cast("array<struct<pct:double,copies:bigint>>"),
                     rest_parts.cast("array<struct<pct:double,copies:bigint>>"))
    index_cols = [F.try_divide(v, F.col(f"__base_{y}")).__mul__(100).alias(f"value_{y}index")
                  for y in base_years]
    desc = g.select(*keys, period, value, *index_cols,
                    F.posexplode(parts).alias("__part", "__d"))
    # spread the rebuild of large groups over tasks by a hash of the chunk
    desc = desc.repartition(F.xxhash64(*[F.col(k) for k in keys], F.col(period), v,
                                       F.col("__part")))
    out = desc.select(*keys, period, value,
                      *([F.col("__d.pct").alias("pct_change")] if yoy else []),
                      *[f"value_{y}index" for y in base_years],
                      F.explode(F.sequence(F.lit(1), F.col("__d.copies"))).alias("__copy"))
    return out.drop("__copy")


def add_period_measures(df: DataFrame, base_years: Sequence[int] = (2010, 2016),
                        keys: Sequence[str] | None = None, period: str = "time_period",
                        value: str = "value", together: bool = False) -> DataFrame:
    """The measures of :func:`add_measures` for a panel with one row per series and period.

    Without copies the calendar bounds a series, so one shuffle by series serves all
    windows; none is needed if ``df`` already has the rows of each series ``together``
    in one partition.  Use it after repeat deliveries have been reduced to one row.
    """
    keys = _keys(df, keys, period, value)
    v = F.col(value)
    rows = df.select(*keys, period, value)
    if not together:
        rows = rows.repartition(shuffle_tasks(df.sparkSession), *keys)
    rows = rows.withColumns({
        _FREQ: period_frequency(period), _START: period_start(period), _YEAR: period_year(period)})
    rows = rows.withColumn(_VALID, F.col(_START).isNotNull())
    ranked = (Window.partitionBy(*keys, _FREQ, _VALID)
              .orderBy(F.col(_START).asc(), v.asc_nulls_last(), F.col(period).asc()))
    this = F.struct(F.col(_START).alias("start"), F.col(_YEAR).alias("year"), v.alias("value"))
    earlier = F.coalesce(*[F.when(F.col(_FREQ) == freq, F.lag(this, back).over(ranked))
                           for freq, back in LAG_ROWS.items()])
    rows = rows.withColumn("__earlier", F.when(F.col(_VALID), earlier))
    series = Window.partitionBy(*keys)
    bases = {}
    for y in base_years:
        in_year = _base_year(period, y)
        complete = F.count(F.when(in_year, 1)).over(series) == F.count(F.when(in_year, v)).over(series)
        bases[f"__base_{y}"] = F.when(complete, F.avg(F.when(in_year, v)).over(series))
    return rows.withColumns(bases).select(
        *keys, period, value, _change(v, F.col("__earlier")).alias("pct_change"),
        *[(F.try_divide(v, F.col(f"__base_{y}")) * 100).alias(f"value_{y}index") for y in base_years])


def yoy_change(df: DataFrame, keys: Sequence[str] | None = None,
               period: str = "time_period", value: str = "value") -> DataFrame:
    """Add ``pct_change`` to a panel of mixed frequencies."""
    return add_measures(df, base_years=(), keys=keys, period=period, value=value)


def _one_frequency(df: DataFrame, freq: str, keys, period, value) -> DataFrame:
    keys = _keys(df, keys, period, value)
    return yoy_change(df.where(period_frequency(period) == freq), keys, period, value)


def yoy_annual(df: DataFrame, keys: Sequence[str] | None = None,
               period: str = "time_period", value: str = "value") -> DataFrame:
    """Annual rows of the panel with ``pct_change`` on the previous row."""
    return _one_frequency(df, "A", keys, period, value)


def yoy_quarterly(df: DataFrame, keys: Sequence[str] | None = None,
                  period: str = "time_period", value: str = "value") -> DataFrame:
    """Quarterly rows with ``pct_change`` on the row four rows back."""
    return _one_frequency(df, "Q", keys, period, value)


def yoy_monthly(df: DataFrame, keys: Sequence[str] | None = None,
                period: str = "time_period", value: str = "value") -> DataFrame:
    """Monthly rows with ``pct_change`` on the row twelve rows back."""
    return _one_frequency(df, "M", keys, period, value)


def series_coverage(df: DataFrame, keys: Sequence[str] | None = None,
                    period: str = "time_period", value: str = "value") -> DataFrame:
    """Coverage of each series and frequency: span, periods present and gaps.

    ``rows`` counts every row; ``periods`` the distinct valid periods;
    ``first_start`` and ``last_start`` bound them; ``missing_periods`` is the
    number of periods of that frequency inside the span with no row.  Gaps
    matter because the year-over-year change counts rows, not periods.
    """
    keys = _keys(df, keys, period, value)
    start = period_start(period)
    freq = period_frequency(period)
    g = _counted(df, keys, [*keys, period]).withColumns({_FREQ: freq, _START: start}).groupBy(*keys, _FREQ).agg(
        F.sum(_N).alias("rows"), F.count_distinct(_START).alias("periods"),
        F.min(_START).alias("first_start"), F.max(_START).alias("last_start"))
    months = (F.year("last_start") - F.year("first_start")) * 12 + (
        F.month("last_start") - F.month("first_start"))
    span = (F.when(F.col(_FREQ) == "M", months + 1)
            .when(F.col(_FREQ) == "Q", F.floor(months / 3) + 1)
            .otherwise(F.year("last_start") - F.year("first_start") + 1))
    return g.select(*keys, F.col(_FREQ).alias("frequency"), "rows", "periods", "first_start",
                    "last_start", (span - F.col("periods")).cast("long").alias("missing_periods"))


def annual_means(df: DataFrame, keys: Sequence[str] | None = None,
                 period: str = "time_period", value: str = "value",
                 index: str | None = "value_2010index") -> DataFrame:
    """Calendar-year means of the monthly rows of each series.

    Rows of one month (repeat deliveries and revisions) are averaged first,
    so each month weighs one.  One row per series and year with at least one
    valid monthly label (``YYYYMmm``): ``months`` counts the months with a
    value, ``mean_value`` (and ``mean_index`` when ``index`` is given)
    average the monthly means, and ``annual_change`` is the percent change of
    ``mean_value`` on the series' mean of the year before; null when that
    year has no row, either mean is null, or the earlier mean is 0.  Both
    aggregations combine map-side; the window then sees one row per year.
    """
    if keys is None:
        keys = [c for c in df.columns if c not in (period, value, index)]
    keys = list(keys)
    monthly = df.where((period_frequency(period) == "M") & period_start(period).isNotNull())
    month_aggs = [F.avg(value).alias("__v")]
    if index is not None:
        month_aggs.append(F.avg(index).alias("__i"))
    months = monthly.groupBy(*keys, F.col(period).alias("__p")).agg(*month_aggs)
    aggs = [F.count("__v").alias("months"), F.avg("__v").alias("mean_value")]
    if index is not None:
        aggs.append(F.avg("__i").alias("mean_index"))
    years = months.groupBy(*keys, period_year("__p").alias("year")).agg(*aggs)
    w = Window.partitionBy(*keys).orderBy("year")
    before = F.lag(F.struct("year", "mean_value"), 1).over(w)
    change = F.when(before["year"] == F.col("year") - 1,
                    (F.try_divide(F.col("mean_value"), before["mean_value"]) - 1) * 100)
    return years.withColumn("annual_change", change)
