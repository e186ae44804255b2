"""One daily table per store: sales, customer traffic, the oil price and holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.ranking import global_row_number
from salesframe.sources.tables import Tables

STORE_DAY = ["store_nbr", "date"]


def price_of_day(prices: DataFrame, last: DataFrame, value: str) -> DataFrame:
    """``value`` for each day from the first price on: the latest one known by then.

    ``prices`` has at most one row per ``date``; ``last`` is one row with the last
    day asked for. Each price is repeated up to the day before the next, so
    that days find theirs by an ordinary join.
    """
    ranked = global_row_number(prices.where(F.col(value).isNotNull()).select("date", value), ["date"])
    following = ranked.select((F.col("_rank") - 1).alias("_rank"), F.date_sub("date", 1).alias("until"))
    held = ranked.join(following, "_rank", "left").crossJoin(F.broadcast(last.toDF("last")))
    until = F.coalesce("until", F.greatest("date", "last"))
    return held.select(F.explode(F.sequence("date", until)).alias("date"), value)


def holidays_of_day(stores: DataFrame, events: DataFrame) -> DataFrame:
    """Holidays that apply to each store by day: its own state's and city's. Nationwide
    ones have no store."""
    held = events.distinct().where(~F.col("transferred"))
    local = held.join(stores, ((F.col("locale") == "Provincial") & (F.col("locale_name") == F.col("state")))
                      | ((F.col("locale") == "Municipal") & (F.col("locale_name") == F.col("city"))))
    everywhere = held.where(F.col("locale") == "Nationwide").select(F.lit(None).cast("long").alias("store_nbr"), "date")
    return local.select(*STORE_DAY).unionByName(everywhere).groupBy(*STORE_DAY).count()


def store_day_context(t: Tables) -> DataFrame:
    """A row per store and day with sales or traffic. Days without sales have zeros,
    days without traffic or before the first oil price have NULL there. A store
    that is not in the list of stores has the nationwide holidays only."""
    item = F.when(F.col("onpromotion"), F.col("item_nbr"))
    sales = (t.daily_sales.select(*STORE_DAY, "item_nbr", "unit_sales", "onpromotion").dropDuplicates([*STORE_DAY, "item_nbr"])
             .groupBy(*STORE_DAY).agg(F.sum("unit_sales").alias("units"), F.count("item_nbr").alias("items"), F.count(item).alias("promo_items")))
    traffic = t.store_traffic.groupBy(*STORE_DAY).agg(F.max("transactions").alias("transactions"))
    days = sales.join(traffic, STORE_DAY, "full")
    last = t.daily_sales.select("date").unionByName(t.store_traffic.select("date")).agg(F.max("date"))
    holidays = holidays_of_day(t.stores, t.holiday_events)
    own = holidays.where("store_nbr is not null").withColumnRenamed("count", "own")
    everywhere = holidays.where("store_nbr is null").select("date", F.col("count").alias("everywhere"))
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return (days.join(price_of_day(t.oil_prices, last, "dcoilwtico"), "date", "left").join(own, STORE_DAY, "left").join(everywhere, "date", "left")
                .select(*STORE_DAY, F.year("date").alias("year"), F.month("date").alias("month"), zero("units", "double"), zero("items", "long"),
                        zero("promo_items", "long"), "transactions", F.col("dcoilwtico").alias("oil_price"),
                        (F.coalesce("own", F.lit(0)) + F.coalesce("everywhere", F.lit(0))).cast("long").alias("holidays")))


def run_store_day_context(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, traffic, oil price and holidays per store and day."""
    return store_day_context(Tables(spark, folder))


STORE_DAY_CONTEXT_SQL = """
WITH sales AS (
  SELECT store_nbr, date, sum(unit_sales) AS units, count(DISTINCT item_nbr) AS items,
         count(DISTINCT item_nbr) FILTER (WHERE onpromotion) AS promo_items
  FROM (SELECT DISTINCT * FROM daily_sales) GROUP BY ALL),
days AS (SELECT * FROM sales FULL JOIN store_traffic USING (store_nbr, date))
SELECT store_nbr, date, year(date)::INT AS year, month(date)::INT AS month, coalesce(units, 0)::DOUBLE AS units,
       coalesce(items, 0) AS items, coalesce(promo_items, 0) AS promo_items, transactions,
       (SELECT arg_max(dcoilwtico, o.date) FROM oil_prices o WHERE o.date <= days.date AND dcoilwtico IS NOT NULL) AS oil_price,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM holiday_events) h
        WHERE h.date = days.date AND NOT transferred
          AND (locale = 'Nationwide' OR (locale = 'Provincial' AND locale_name = s.state) OR (locale = 'Municipal' AND locale_name = s.city))) AS holidays
FROM days LEFT JOIN stores s USING (store_nbr)
"""
