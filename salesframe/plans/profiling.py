"""Profiles and distributions of the forecast input tables.

What a notebook would draw as charts is returned here as the tables behind
them: counts, histograms, box statistics, densities, trends. Every query is
an aggregation over the whole table; anything sent to the driver is a
handful of scalars (a minimum and maximum, a few quantiles, a fit's two
coefficients) or a list bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.operators.ranking import global_row_number
from salesframe.operators.stats import (
    equal_width_histogram, exact_quantiles, gaussian_kde, scalar_quantiles,
)
from salesframe.sources.tables import Tables

# The seven forecast inputs, in the order they are profiled.
FORECAST_TABLES = ["daily_sales", "forecast_requests", "item_catalog", "stores", "store_traffic",
                   "oil_prices", "holiday_events"]
NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def _text(col: str, dtype) -> F.Column:
    """A value as text: dates yyyy-MM-dd, booleans true/false, numbers in decimal."""
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(col), "yyyy-MM-dd")
    return F.col(col).cast("string")


STAT_COLUMNS = ["mean", "std", "min", "q1", "median", "q3", "max"]


def _long_values(name: str, df: DataFrame, fields, as_text: bool) -> DataFrame:
    """(table_name, column_name, v) for the given columns of one table."""
    cast = (lambda f: _text(f.name, f.dataType)) if as_text else (lambda f: F.col(f.name).cast("double"))
    whole = lambda f: F.col(f.name).cast("decimal(20,0)") if isinstance(f.dataType, T.IntegralType) else F.lit(None).cast("decimal(20,0)")
    return df.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), cast(f).alias("v"), whole(f).alias("whole"))
                                         for f in fields])).alias("e")) \
             .select(F.lit(name).alias("table_name"), "e.*")


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_tables(t: Tables, names=FORECAST_TABLES) -> DataFrame:
    """Shape, missing counts and summary statistics of every column of the
    given tables. Numeric columns of all tables are summarised together
    (one sort for all exact quartiles), as are the other columns."""
    spark = t.spark
    shapes, numeric, other = [], [], []
    for name in names:
        df = getattr(t, name)
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count(F.col(f.name)).alias(f"nn_{i}") for i, f in enumerate(fields)]).collect()[0]
        shapes += [(name, f.name, counts["rows"], len(fields), counts[f"nn_{i}"],
                    counts["rows"] - counts[f"nn_{i}"], isinstance(f.dataType, NUMERIC)) for i, f in enumerate(fields)]
        num = [f for f in fields if isinstance(f.dataType, NUMERIC)]
        oth = [f for f in fields if not isinstance(f.dataType, NUMERIC)]
        if num:
            numeric.append(_long_values(name, df, num, False))
        if oth:
            other.append(_long_values(name, df, oth, True))
    base = spark.createDataFrame([s[:-1] for s in shapes], "table_name string, column_name string, rows long, n_columns int, "
                                         "non_null long, nulls long")
    keys = ["table_name", "column_name"]
    stats = []
    if numeric:
        long = _union(numeric)
        moments = long.groupBy(*keys).agg((F.coalesce(F.sum("whole").cast("double"), F.sum("v")) / F.count("v")).alias("mean"), F.stddev_samp("v").alias("std"),
                                          F.min("v").alias("min"), F.max("v").alias("max"))
        qs = exact_quantiles(long, keys, "v", [0.25, 0.5, 0.75]).select(
            *keys, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
        stats.append(moments.join(qs, keys, "left").select(
            *keys, *STAT_COLUMNS, F.lit(None).cast("long").alias("unique"),
            F.lit(None).cast("string").alias("top"), F.lit(None).cast("long").alias("freq")))
    if other:
        freq = (_union(other).where(F.col("v").isNotNull())
                .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c")))
        # Most frequent value, ties by the smallest text: the minimum of (-count, text).
        top = freq.groupBy(*keys).agg(F.min(F.struct((-F.col("c")).alias("nc"), F.col("v").alias("v"))).alias("t"),
                                      F.count(F.lit(1)).alias("unique"))
        stats.append(top.select(*keys, *[F.lit(None).cast("double").alias(c) for c in STAT_COLUMNS],
                                "unique", F.col("t.v").alias("top"), (-F.col("t.nc")).alias("freq")))
    out = base.join(_union(stats), keys, "left") if stats else base
    described = F.concat_ws(".", "table_name", "column_name").isin(*[f"{s[0]}.{s[1]}" for s in shapes if not s[-1]])
    return out.select("table_name", "column_name", "rows", "n_columns", "non_null", "nulls", *STAT_COLUMNS,
                      F.when(described, F.coalesce("unique", F.lit(0))).alias("unique"), "top", "freq")


DIMENSION_COLUMNS = {
    "item_catalog": ["family", "class", "perishable"],
    "stores": ["city", "state", "type", "cluster"],
    "holiday_events": ["type", "locale", "locale_name", "description", "transferred"],
    "forecast_requests": ["onpromotion"],
}


def dimension_value_counts(t: Tables, columns=DIMENSION_COLUMNS) -> DataFrame:
    parts = []
    for table, cols in columns.items():
        df = getattr(t, table)
        types = {f.name: f.dataType for f in df.schema.fields}
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                      _text(c, types[c]).alias("value")) for c in cols]))
                         .alias("e")).select(F.lit(table).alias("table_name"), "e.*")
        parts.append(long)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.where(F.col("value").isNotNull())
               .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def catalog_distinct_counts(item_catalog: DataFrame) -> DataFrame:
    return item_catalog.agg(F.count(F.lit(1)).alias("items"),
                            F.count_distinct("family").alias("families"),
                            F.count_distinct("class").alias("classes"),
                            F.count_if(F.col("perishable") == 1).alias("perishable_items"))


def series_key_row_counts(daily_sales: DataFrame) -> DataFrame:
    by = [daily_sales.groupBy(F.col(k).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
          .select(F.lit(k).alias("key_name"), "key_value", "rows") for k in ("store_nbr", "item_nbr")]
    return by[0].unionByName(by[1]).orderBy("key_name", "key_value")


def daily_row_counts(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).orderBy("date")


def positive_sales_value_counts(daily_sales: DataFrame) -> DataFrame:
    return (daily_sales.where(F.col("unit_sales") > 0)
                       .groupBy("unit_sales").agg(F.count(F.lit(1)).alias("count")))


def sales_histogram(daily_sales: DataFrame, below: float = 50.0, bins: int = 50) -> DataFrame:
    """Histogram of unit sales below ``below`` (returns included)."""
    return equal_width_histogram(daily_sales.where(F.col("unit_sales") < below), "unit_sales", bins)


def returns_histogram(daily_sales: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of ln(returned quantity) over the negative sales rows."""
    ret = daily_sales.where(F.col("unit_sales") < 0).select(F.ln(-F.col("unit_sales")).alias("v"))
    return equal_width_histogram(ret, "v", bins)


def box_stats(df: DataFrame, value: str) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outliers."""
    q1, med, q3 = scalar_quantiles(df, value, [0.25, 0.5, 0.75])
    v = F.col(value).cast("double")
    if q1 is None:
        lo_f = hi_f = None
    else:
        iqr = q3 - q1
        lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    lo, hi = F.lit(lo_f).cast("double"), F.lit(hi_f).cast("double")
    return df.agg(F.count(v).alias("n"),
                  F.lit(q1).cast("double").alias("q1"), F.lit(med).cast("double").alias("median"),
                  F.lit(q3).cast("double").alias("q3"),
                  (F.lit(q3).cast("double") - F.lit(q1).cast("double")).alias("iqr"),
                  F.min(F.when(v >= lo, v)).alias("lower_whisker"),
                  F.max(F.when(v <= hi, v)).alias("upper_whisker"),
                  F.count_if((v < lo) | (v > hi)).alias("outliers"))


def group_size_weights(stores: DataFrame, item_catalog: DataFrame) -> DataFrame:
    parts = [(stores, "city"), (stores, "state"), (item_catalog, "family")]
    frames = [df.groupBy(F.col(c).alias("group_value")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(c).alias("grouping"), "group_value", "rows",
                      F.log1p(F.col("rows").cast("double")).alias("weight")) for df, c in parts]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def oil_linear_trend(oil_prices: DataFrame) -> DataFrame:
    """Least-squares line of price on day number, fitted value on every row."""
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")).cast("double")
    fit = oil_prices.agg(F.regr_slope(F.col("dcoilwtico"), day).alias("b"),
                         F.regr_intercept(F.col("dcoilwtico"), day).alias("a")).collect()[0]
    a, b = fit["a"], fit["b"]
    return oil_prices.select("date", "dcoilwtico",
                             (F.lit(a) + F.lit(b) * day).cast("double").alias("trend"),
                             F.lit(b).cast("double").alias("slope"))


def lag_change(df: DataFrame, order_col: str, value: str, rows_back: int = 7) -> DataFrame:
    """value minus the value ``rows_back`` rows earlier in ``order_col``
    order, by joining row numbers (a window without a key would run in one
    task)."""
    ranked = global_row_number(df.select(order_col, value), [order_col], "_r")
    prev = ranked.select((F.col("_r") + rows_back).alias("_r"), F.col(value).alias("_prev"))
    return (ranked.join(prev, "_r", "left")
                  .select(order_col, (F.col(value) - F.col("_prev")).alias("change")))


def daily_median_traffic(store_traffic: DataFrame) -> DataFrame:
    q = exact_quantiles(store_traffic, ["date"], "transactions", [0.5])
    return q.select("date", F.col("q0").alias("median_transactions"), F.col("n").alias("stores"))


def traffic_date_store_grid(store_traffic: DataFrame) -> DataFrame:
    """Every present date x every present store, with the pair's total or
    NULL. The dates (bounded by the calendar) are spread over the stores by
    a generator."""
    dates = [r["date"] for r in store_traffic.select("date").distinct().collect()]
    stores = store_traffic.select("store_nbr").distinct()
    grid = stores.select("store_nbr", F.explode(F.array(*[F.lit(x) for x in dates])).alias("date")) \
        if dates else stores.select("store_nbr", F.lit(None).cast("date").alias("date")).where(F.lit(False))
    sums = store_traffic.groupBy("date", "store_nbr").agg(F.sum("transactions").cast("long").alias("transactions"))
    return grid.join(sums, ["date", "store_nbr"], "left").select("date", "store_nbr", "transactions")


def top_k(df: DataFrame, col: str, k: int, count_name: str) -> DataFrame:
    """The k most frequent values, ties by the smaller value, with rank 1..k."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(col)).limit(k)
    # Numbering the k kept rows needs no key: the window sees at most k rows.
    w = Window.orderBy(F.desc(count_name), F.asc(col))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def numeric_summary_approx(t: Tables, accuracy: int = 10000) -> DataFrame:
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    names = ["q01", "q05", "q25", "q50", "q75", "q95", "q99"]
    parts = []
    for table, col in (("daily_sales", "unit_sales"), ("store_traffic", "transactions")):
        v = F.col(col).cast("double")
        agg = getattr(t, table).agg(F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
                                    F.percentile_approx(v, probs, accuracy).alias("qs"))
        parts.append(agg.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                "n", "min", "max", *[F.col("qs")[i].alias(nm) for i, nm in enumerate(names)]))
    return parts[0].unionByName(parts[1])


def series_count_approx(daily_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    return daily_sales.groupBy("store_nbr").agg(
        F.approx_count_distinct("item_nbr", rsd).alias("items_approx"), F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- jobs

def run_profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    return profile_tables(Tables(spark, folder))


def run_dimension_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_value_counts(Tables(spark, folder))


def run_catalog_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_distinct_counts(Tables(spark, folder).item_catalog)


def run_series_key_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return series_key_row_counts(Tables(spark, folder).daily_sales)


def run_daily_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return daily_row_counts(Tables(spark, folder).daily_sales)


def run_positive_sales_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return positive_sales_value_counts(Tables(spark, folder).daily_sales)


def run_sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return sales_histogram(Tables(spark, folder).daily_sales)


def run_returns_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return returns_histogram(Tables(spark, folder).daily_sales)


def run_sales_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return box_stats(Tables(spark, folder).daily_sales, "unit_sales")


def run_traffic_density(spark: SparkSession, folder: str) -> DataFrame:
    return gaussian_kde(Tables(spark, folder).store_traffic, "transactions", 200)


def run_group_size_weights(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return group_size_weights(t.stores, t.item_catalog)


def run_oil_linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    return oil_linear_trend(Tables(spark, folder).oil_prices)


def run_oil_weekly_change(spark: SparkSession, folder: str) -> DataFrame:
    return lag_change(Tables(spark, folder).oil_prices, "date", "dcoilwtico", 7)


def run_daily_median_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return daily_median_traffic(Tables(spark, folder).store_traffic)


def run_traffic_date_store_grid(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_date_store_grid(Tables(spark, folder).store_traffic)


def run_top_item_classes(spark: SparkSession, folder: str) -> DataFrame:
    top = top_k(Tables(spark, folder).item_catalog, "class", 5, "items")
    return top.select("class", "items", "rank")


def run_top_holiday_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    top = top_k(Tables(spark, folder).holiday_events, "description", 12, "events")
    return top.select("description", "events", "rank").orderBy("description")


def run_numeric_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_summary_approx(Tables(spark, folder))


def run_series_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    return series_count_approx(Tables(spark, folder).daily_sales)
