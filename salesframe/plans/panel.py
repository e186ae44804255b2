"""The daily store x item sales panel and its derived forms.

A *series* is a (store_nbr, item_nbr) pair with a sales row in
``[start, PANEL_END]``. The panel stays long and sparse: one row per series
and day that has a sale. Absent days mean 0 and are only materialised where a
result asks for every day (``dense_sales_panel``, ``promo_calendar``,
rollups), by generating the calendar per key rather than joining a calendar
table.

Most forms derive from :func:`series_days`: one row per series that holds its days
of sales and promotions. It takes one scan and one shuffle of the sales; the
calendar, the dense panel, slices and features then need no join with them. No
group is larger than one series' days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.scalars import log_sales
from salesframe.operators.joins import broadcast_if_small, spread
from salesframe.operators.ranking import global_row_number
from salesframe.sources.tables import Tables

SERIES = ["store_nbr", "item_nbr"]
DEFAULT_START = "2017-01-01"
# Last day with sales, first and last day of the forecast horizon.
PANEL_END = "2017-08-15"
TEST_START = "2017-08-16"
HORIZON_END = "2017-08-31"


def d(value) -> Column:
    """A date literal."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(str(value)).cast("date")


def days_in(start, end) -> int:
    a = dt.date.fromisoformat(str(start))
    b = dt.date.fromisoformat(str(end))
    return (b - a).days + 1


def sales_rows(daily_sales: DataFrame, start=DEFAULT_START, end=PANEL_END) -> DataFrame:
    """Sales rows in ``[start, end]``, each exact repeat counted once, with
    the log value ``x``; partitioned by series."""
    rows = daily_sales.where(F.col("date").between(d(start), d(end))).select("store_nbr", "item_nbr", "date", "unit_sales", "onpromotion")
    return (spread(rows, SERIES, daily_sales)
            .dropDuplicates(["store_nbr", "item_nbr", "date"])
            .withColumn("x", log_sales("unit_sales")))


def series_of(rows: DataFrame) -> DataFrame:
    """The series of a set of sales rows (reuses the rows' partitioning)."""
    return rows.select(*SERIES).distinct()


def series_days(daily_sales: DataFrame, forecast_requests: DataFrame | None = None, start=DEFAULT_START) -> DataFrame:
    """One row per series with ``days``: its date, log sales ``x`` and promotion ``p`` (0 or
    1) on each day with a sales row in ``[start, PANEL_END]``, and on each later
    day with a planned promotion, where ``x`` is NULL. Exact repeats count once."""
    promoted = F.coalesce(F.col("onpromotion"), F.lit(False)).cast("int").alias("p")
    facts = daily_sales.where(F.col("date").between(d(start), d(PANEL_END))).select(*SERIES, "date", log_sales("unit_sales").alias("x"), promoted)
    if forecast_requests is not None:
        planned = forecast_requests.where(F.col("date").between(d(TEST_START), d(HORIZON_END)) & F.col("onpromotion"))
        facts = facts.unionByName(planned.select(*SERIES, "date", F.lit(None).cast("double").alias("x"), F.lit(1).alias("p")))
    return (spread(facts, SERIES, daily_sales).groupBy(*SERIES).agg(F.collect_set(F.struct("date", "x", "p")).alias("days"))
                 .where(F.exists("days", lambda day: day["x"].isNotNull())))


def rolled_days(series: DataFrame, keys: list[str], item_catalog: DataFrame | None = None) -> DataFrame:
    """:func:`series_days` summed to a coarser level (item, or class and store). Sums
    are partial per task, so a group's width costs nothing."""
    rows = series.select(*SERIES, F.inline("days"))
    if "class" in keys:
        rows = with_class(rows, item_catalog)
    return (rows.groupBy(*keys, "date").agg(F.sum("x").alias("x"), F.sum("p").cast("int").alias("p"))
                .groupBy(*keys).agg(F.collect_list(F.struct("date", "x", "p")).alias("days")))


def every_day(groups: DataFrame, keys: list[str], start, end) -> DataFrame:
    """A row per key and day of ``[start, end]``; ``x`` and ``p`` are NULL on days that ``days`` lacks."""
    absent = F.array_except(F.sequence(d(start), d(end)), F.transform("days", lambda day: day["date"]))
    empty = F.transform(absent, lambda date: F.struct(date.alias("date"), F.lit(None).cast("double").alias("x"), F.lit(None).cast("int").alias("p")))
    return groups.select(*keys, F.inline(F.concat("days", empty))).where(F.col("date").between(d(start), d(end)))


# --------------------------------------------------------------------------- queries

def sales_panel(daily_sales: DataFrame, start=DEFAULT_START) -> DataFrame:
    rows = sales_rows(daily_sales, start)
    return rows.select(*SERIES, "date", F.col("x").alias("log_sales"))


def dense_sales_panel(daily_sales: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Every series and every day of ``[start, PANEL_END]``, absent days 0."""
    days = every_day(series_days(daily_sales, start=start), SERIES, start, PANEL_END)
    return days.select(*SERIES, "date", F.coalesce("x", F.lit(0.0)).alias("log_sales"))


def promo_calendar(daily_sales: DataFrame, forecast_requests: DataFrame,
                   start=DEFAULT_START) -> DataFrame:
    """Past and planned promotion flags of every series, every day through
    the horizon end; absent or NULL is false."""
    days = every_day(series_days(daily_sales, forecast_requests, start), SERIES, start, HORIZON_END)
    return days.select(*SERIES, "date", F.coalesce(F.col("p") > 0, F.lit(False)).alias("onpromotion"))


def series_daily_vectors(daily_sales: DataFrame, forecast_requests: DataFrame,
                         start=DEFAULT_START) -> DataFrame:
    """Per series, the dense array of daily log sales and of promotion flags."""
    absent = F.array_except(F.sequence(d(start), d(HORIZON_END)), F.transform("days", lambda day: day["date"]))
    empty = F.transform(absent, lambda date: F.struct(date.alias("date"), F.lit(None).cast("double").alias("x"), F.lit(0).alias("p")))
    dense = series_days(daily_sales, forecast_requests, start).select(*SERIES, F.array_sort(F.concat("days", empty)).alias("days"))
    return dense.select(
        *SERIES,
        F.transform(F.slice("days", 1, days_in(start, PANEL_END)), lambda day: F.coalesce(day["x"], F.lit(0.0))).alias("sales"),
        F.transform("days", lambda day: day["p"] > 0).alias("promo"))


def _rollup(groups: DataFrame, keys: list[str], start) -> DataFrame:
    """Per group and day the sum of log sales (absent 0, NULL after the last sales
    day) and the count of promoted series."""
    return every_day(groups, keys, start, HORIZON_END).select(
        *keys, "date", F.when(F.col("date") <= d(PANEL_END), F.coalesce("x", F.lit(0.0))).alias("log_sales_sum"),
        F.coalesce("p", F.lit(0)).alias("promo_count"))


def item_daily_rollup(daily_sales: DataFrame, forecast_requests: DataFrame,
                      start=DEFAULT_START) -> DataFrame:
    return _rollup(rolled_days(series_days(daily_sales, forecast_requests, start), ["item_nbr"]), ["item_nbr"], start)


def store_class_daily_rollup(daily_sales: DataFrame, forecast_requests: DataFrame,
                             item_catalog: DataFrame, start=DEFAULT_START) -> DataFrame:
    keys = ["class", "store_nbr"]
    return _rollup(rolled_days(series_days(daily_sales, forecast_requests, start), keys, item_catalog), keys, start)


def with_class(df: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Attach each item's class (the catalog is small and broadcast)."""
    cat = broadcast_if_small(item_catalog.select("item_nbr", "class"))
    return df.join(cat, "item_nbr", "inner")


def panel_time_slice(daily_sales: DataFrame, t="2017-05-31", minus: int = 140, periods: int = 20,
                     step: int = 7, start=DEFAULT_START) -> DataFrame:
    """Log sales of every series on days ``t - minus + j*step``, j < periods."""
    first = F.date_sub(d(t), minus)
    wanted = F.transform(F.sequence(F.lit(0), F.lit(periods - 1)), lambda j: F.struct(j.alias("j"), F.date_add(first, j * step).alias("date")))
    sold = F.map_from_entries(F.transform("days", lambda day: F.struct(day["date"], day["x"])))
    return (series_days(daily_sales, start=start).select(*SERIES, sold.alias("sold"), F.inline(wanted))
            .select(*SERIES, "j", "date", F.coalesce(F.element_at("sold", F.col("date")), F.lit(0.0)).alias("log_sales")))


def sample_series(daily_sales: DataFrame, n: int = 100, seed: str = "42",
                  start=DEFAULT_START) -> DataFrame:
    """A repeatable sample of n series: the smallest MD5 digests of
    ``seed:store:item``. Each task keeps only its n best before the merge."""
    series = series_of(sales_rows(daily_sales, start))
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.col("store_nbr").cast("string"),
                               F.col("item_nbr").cast("string")))
    return (series.withColumn("_h", digest)
                  .orderBy("_h", "store_nbr", "item_nbr").limit(n)
                  .select(*SERIES))


def sales_row_range(daily_sales: DataFrame, skip: int = 1000, n: int | None = 5000) -> DataFrame:
    """Rows whose id ranks in ``(skip, skip + n]`` among the distinct ids.

    Ranks come from an exact distributed row number over the sorted ids, so
    no step gathers the rows in one task, and 'all' (n = None) keeps every
    row after the skipped block.
    """
    once = daily_sales.dropDuplicates(["id"])
    ranked = global_row_number(once, ["id"], "_rank")
    hi = F.lit(True) if n is None else (F.col("_rank") <= skip + n)
    return ranked.where((F.col("_rank") > skip) & hi).select(
        "id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion")


# --------------------------------------------------------------------------- jobs

def run_sales_panel(spark: SparkSession, folder: str, start=DEFAULT_START) -> DataFrame:
    return sales_panel(Tables(spark, folder).daily_sales, start)


def run_dense_sales_panel(spark: SparkSession, folder: str, start=DEFAULT_START) -> DataFrame:
    return dense_sales_panel(Tables(spark, folder).daily_sales, start)


def run_promo_calendar(spark: SparkSession, folder: str, start=DEFAULT_START) -> DataFrame:
    t = Tables(spark, folder)
    return promo_calendar(t.daily_sales, t.forecast_requests, start)


def run_series_daily_vectors(spark: SparkSession, folder: str, start=DEFAULT_START) -> DataFrame:
    t = Tables(spark, folder)
    return series_daily_vectors(t.daily_sales, t.forecast_requests, start)


def run_item_daily_rollup(spark: SparkSession, folder: str, start=DEFAULT_START) -> DataFrame:
    t = Tables(spark, folder)
    return item_daily_rollup(t.daily_sales, t.forecast_requests, start)


def run_store_class_daily_rollup(spark: SparkSession, folder: str, start=DEFAULT_START) -> DataFrame:
    t = Tables(spark, folder)
    return store_class_daily_rollup(t.daily_sales, t.forecast_requests, t.item_catalog, start)


def run_panel_time_slice(spark: SparkSession, folder: str, t="2017-05-31", minus: int = 140, periods: int = 20,
                         step: int = 7) -> DataFrame:
    return panel_time_slice(Tables(spark, folder).daily_sales, t, minus, periods, step)


def run_sample_series(spark: SparkSession, folder: str, n: int = 100, seed: str = "42") -> DataFrame:
    return sample_series(Tables(spark, folder).daily_sales, n, seed)


def run_sales_row_range(spark: SparkSession, folder: str, skip: int = 1000, n: int | None = 5000) -> DataFrame:
    return sales_row_range(Tables(spark, folder).daily_sales, skip, n)
