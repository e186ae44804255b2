"""Reference SQL (DuckDB dialect) for the panel queries at their default
parameters. Written over a dense calendar so that it does not share the
sparse shortcuts of the Spark plans."""

from __future__ import annotations

_BASE = """
rows AS (
  SELECT DISTINCT store_nbr, item_nbr, date, unit_sales, onpromotion,
         CASE WHEN unit_sales > 0 THEN ln(1 + unit_sales) ELSE 0 END AS x
  FROM daily_sales WHERE date BETWEEN DATE '{start}' AND DATE '2017-08-15'),
series AS (SELECT DISTINCT store_nbr, item_nbr FROM rows),
days AS (SELECT CAST(g AS DATE) AS date
         FROM generate_series(DATE '{start}', DATE '2017-08-31', INTERVAL 1 DAY) t(g)),
req AS (
  SELECT store_nbr, item_nbr, date, bool_or(onpromotion) AS onpromotion
  FROM forecast_requests WHERE date BETWEEN DATE '2017-08-16' AND DATE '2017-08-31'
  GROUP BY ALL),
dense AS (
  SELECT s.store_nbr, s.item_nbr, days.date,
         CASE WHEN days.date <= DATE '2017-08-15' THEN coalesce(r.x, 0) END AS x,
         CASE WHEN days.date <= DATE '2017-08-15' THEN coalesce(r.onpromotion, false)
              ELSE coalesce(q.onpromotion, false) END AS onpromotion
  FROM series s CROSS JOIN days
  LEFT JOIN rows r ON r.store_nbr = s.store_nbr AND r.item_nbr = s.item_nbr AND r.date = days.date
  LEFT JOIN req q ON q.store_nbr = s.store_nbr AND q.item_nbr = s.item_nbr AND q.date = days.date)"""


def with_base(start: str = "2017-01-01") -> str:
    return "WITH " + _BASE.format(start=start)


SALES_PANEL_SQL = with_base() + "\nSELECT store_nbr, item_nbr, date, x AS log_sales FROM rows"

DENSE_SALES_PANEL_SQL = with_base() + """
SELECT store_nbr, item_nbr, date, x AS log_sales FROM dense WHERE date <= DATE '2017-08-15'"""

PROMO_CALENDAR_SQL = with_base() + "\nSELECT store_nbr, item_nbr, date, onpromotion FROM dense"

SERIES_DAILY_VECTORS_SQL = with_base() + """
SELECT store_nbr, item_nbr,
       list(x ORDER BY date) FILTER (WHERE date <= DATE '2017-08-15') AS sales,
       list(onpromotion ORDER BY date) AS promo
FROM dense GROUP BY store_nbr, item_nbr"""

ITEM_DAILY_ROLLUP_SQL = with_base() + """
SELECT item_nbr, date, sum(x) AS log_sales_sum, CAST(count_if(onpromotion) AS INTEGER) AS promo_count
FROM dense GROUP BY item_nbr, date"""

STORE_CLASS_DAILY_ROLLUP_SQL = with_base() + """
SELECT i.class, d.store_nbr, d.date, sum(d.x) AS log_sales_sum,
       CAST(count_if(d.onpromotion) AS INTEGER) AS promo_count
FROM dense d JOIN item_catalog i ON i.item_nbr = d.item_nbr
GROUP BY i.class, d.store_nbr, d.date"""

PANEL_TIME_SLICE_SQL = with_base() + """
, picks AS (SELECT CAST(j AS INTEGER) AS j, CAST(DATE '2017-05-31' - 140 + CAST(7 * j AS INTEGER) AS DATE) AS date
            FROM range(20) t(j))
SELECT d.store_nbr, d.item_nbr, p.j, p.date, d.x AS log_sales
FROM dense d JOIN picks p ON p.date = d.date"""

SAMPLE_SERIES_SQL = with_base() + """
SELECT store_nbr, item_nbr FROM series
ORDER BY md5('42:' || CAST(store_nbr AS VARCHAR) || ':' || CAST(item_nbr AS VARCHAR)), store_nbr, item_nbr
LIMIT 100"""

SALES_ROW_RANGE_SQL = """
WITH once AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_sales),
ranked AS (SELECT *, row_number() OVER (ORDER BY id) AS rk FROM once)
SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM ranked WHERE rk > 1000 AND rk <= 6000"""
