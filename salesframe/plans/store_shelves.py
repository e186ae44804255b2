"""What promotions bring, and where shelves were probably empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.scalars import log_sales
from salesframe.operators.joins import spread
from salesframe.plans.panel import SERIES
from salesframe.sources.tables import Tables


def promotion_uplift(daily_sales: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """How many times as much each family sells under promotion.

    Each series is compared with itself on the same weekday, in log sales, and counts by its
    promoted days. Days without a row are left out: whether they had a promotion is
    unknown. Items that the catalog lacks share a row without a family.
    """
    # Partitioned by series, rows are told apart and grouped without another shuffle.
    rows = spread(daily_sales.where("onpromotion is not null"), SERIES, daily_sales).distinct()
    value = log_sales("unit_sales")
    promoted, other = F.when(F.col("onpromotion"), value), F.when(~F.col("onpromotion"), value)
    weekdays = rows.groupBy(*SERIES, F.weekday("date")).agg(
        F.count(promoted).alias("promo_rows"), (F.avg(promoted) - F.avg(other)).alias("effect")).where("effect is not null")
    series = weekdays.groupBy(*SERIES).agg(F.sum("promo_rows").alias("promo_rows"), F.sum(F.col("promo_rows") * F.col("effect")).alias("effects"))
    return (series.join(item_catalog.select("item_nbr", "family"), "item_nbr", "left")
                  .groupBy("family").agg(F.exp(F.sum("effects") / F.sum("promo_rows")).alias("uplift"),
                                         F.count(F.lit(1)).alias("series"), F.sum("promo_rows").alias("promo_rows")))


def suspected_stockouts(daily_sales: DataFrame, expected: float = 7) -> DataFrame:
    """Runs of a store's open days on which an item, by its usual rate of sale days, should have
    sold on ``expected`` days or more but did not, with the units missed at its usual rate.

    A store is open on the days on which it sold anything. These are numbered per store, so
    that a gap is a jump between two sales' numbers and no day without a sale needs a row.
    """
    sold = (spread(daily_sales.where("unit_sales > 0"), SERIES, daily_sales).distinct()
            .groupBy(*SERIES, "date").agg(F.sum("unit_sales").alias("units")))
    store = Window.partitionBy("store_nbr")
    in_order = store.orderBy("date")
    open_days = daily_sales.where("unit_sales > 0").select("store_nbr", "date").distinct().select(
        "store_nbr", "date", F.row_number().over(in_order).alias("day"), F.lag("date").over(in_order).alias("day_before"),
        F.lead("date").over(in_order).alias("day_after"), F.count(F.lit(1)).over(store).alias("last"), F.max("date").over(store).alias("last_date"))
    item = Window.partitionBy(*SERIES)
    following = item.orderBy("day")
    days = spread(sold.join(open_days, ["store_nbr", "date"]), SERIES, daily_sales).select(
        *SERIES, "day_after", "last_date", (F.col("last") - F.min("day").over(item) + 1).alias("n"), F.count(F.lit(1)).over(item).alias("s"),
        F.sum("units").over(item).alias("units"), (F.coalesce(F.lead("day").over(following), F.col("last") + 1) - F.col("day") - 1).cast("int").alias("open_days"),
        F.lead("day_before").over(following).alias("until"))
    return (days.where((F.col("open_days") > 0) & (F.col("s") * F.col("open_days") >= F.lit(expected) * F.col("n")))
                .select(*SERIES, F.col("day_after").alias("first_day"), F.coalesce("until", "last_date").alias("last_day"), "open_days",
                        F.col("until").isNull().alias("ongoing"), (F.col("open_days") / F.col("n") * F.col("units")).alias("missed_units")))


def run_promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """How much promotions raise the sales of each product family."""
    t = Tables(spark, folder)
    return promotion_uplift(t.daily_sales, t.item_catalog)


def run_suspected_stockouts(spark: SparkSession, folder: str, expected: float = 7) -> DataFrame:
    """Gaps in the sales of items that normally sell."""
    return suspected_stockouts(Tables(spark, folder).daily_sales, expected)


PROMOTION_UPLIFT_SQL = """
WITH days AS (
  SELECT store_nbr, item_nbr, isodow(date) AS weekday, onpromotion AS promoted, CASE WHEN unit_sales > 0 THEN ln(1 + unit_sales) ELSE 0 END AS x
  FROM (SELECT DISTINCT * FROM daily_sales) WHERE onpromotion IS NOT NULL),
weekdays AS (
  SELECT store_nbr, item_nbr, count(*) FILTER (WHERE promoted) AS promo_rows,
         avg(x) FILTER (WHERE promoted) - avg(x) FILTER (WHERE NOT promoted) AS effect
  FROM days GROUP BY store_nbr, item_nbr, weekday HAVING count(DISTINCT promoted) = 2)
SELECT family, exp(sum(promo_rows * effect) / sum(promo_rows)) AS uplift, count(DISTINCT (store_nbr, item_nbr)) AS series, sum(promo_rows)::BIGINT AS promo_rows
FROM weekdays LEFT JOIN item_catalog USING (item_nbr) GROUP BY family
"""

SUSPECTED_STOCKOUTS_SQL = """
WITH sales AS (SELECT DISTINCT * FROM daily_sales WHERE unit_sales > 0),
items AS (SELECT store_nbr, item_nbr, min(date) AS first_sale, sum(unit_sales) AS units FROM sales GROUP BY ALL),
grid AS (
  SELECT o.store_nbr, i.item_nbr, o.date, i.units, EXISTS (SELECT 1 FROM sales s WHERE s.store_nbr = o.store_nbr AND s.item_nbr = i.item_nbr AND s.date = o.date) AS sold
  FROM (SELECT DISTINCT store_nbr, date FROM sales) o JOIN items i ON i.store_nbr = o.store_nbr AND o.date >= i.first_sale),
runs AS (
  SELECT *, count(*) FILTER (WHERE sold) OVER (PARTITION BY store_nbr, item_nbr ORDER BY date) AS run,
         count(*) OVER (PARTITION BY store_nbr, item_nbr) AS n, count(*) FILTER (WHERE sold) OVER (PARTITION BY store_nbr, item_nbr) AS s
  FROM grid)
SELECT store_nbr, item_nbr, min(date) AS first_day, max(date) AS last_day, count(*)::INT AS open_days, run = s AS ongoing, count(*) / n * units AS missed_units
FROM runs WHERE NOT sold GROUP BY store_nbr, item_nbr, run, n, s, units HAVING s * count(*) >= 7 * n
"""
