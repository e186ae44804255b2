"""Reference SQL (DuckDB dialect) for the profiling queries."""

from __future__ import annotations

DIMENSION_VALUE_COUNTS_SQL = """
SELECT table_name, column_name, value, count(*) AS count FROM (
  SELECT 'item_catalog' AS table_name, 'family' AS column_name, family AS value FROM item_catalog
  UNION ALL SELECT 'item_catalog', 'class', CAST(class AS VARCHAR) FROM item_catalog
  UNION ALL SELECT 'item_catalog', 'perishable', CAST(perishable AS VARCHAR) FROM item_catalog
  UNION ALL SELECT 'stores', 'city', city FROM stores
  UNION ALL SELECT 'stores', 'state', state FROM stores
  UNION ALL SELECT 'stores', 'type', type FROM stores
  UNION ALL SELECT 'stores', 'cluster', CAST(cluster AS VARCHAR) FROM stores
  UNION ALL SELECT 'holiday_events', 'type', type FROM holiday_events
  UNION ALL SELECT 'holiday_events', 'locale', locale FROM holiday_events
  UNION ALL SELECT 'holiday_events', 'locale_name', locale_name FROM holiday_events
  UNION ALL SELECT 'holiday_events', 'description', description FROM holiday_events
  UNION ALL SELECT 'holiday_events', 'transferred', CAST(transferred AS VARCHAR) FROM holiday_events
  UNION ALL SELECT 'forecast_requests', 'onpromotion', CAST(onpromotion AS VARCHAR) FROM forecast_requests)
WHERE value IS NOT NULL GROUP BY ALL"""

CATALOG_DISTINCT_COUNTS_SQL = """
SELECT count(*) AS items, count(DISTINCT family) AS families, count(DISTINCT class) AS classes,
       count(*) FILTER (WHERE perishable = 1) AS perishable_items FROM item_catalog"""

SERIES_KEY_ROW_COUNTS_SQL = """
SELECT 'store_nbr' AS key_name, store_nbr AS key_value, count(*) AS rows FROM daily_sales GROUP BY 2
UNION ALL
SELECT 'item_nbr', item_nbr, count(*) FROM daily_sales GROUP BY 2
ORDER BY key_name, key_value"""

DAILY_ROW_COUNTS_SQL = "SELECT date, count(*) AS rows FROM daily_sales GROUP BY date ORDER BY date"

POSITIVE_SALES_VALUE_COUNTS_SQL = """
SELECT unit_sales, count(*) AS count FROM daily_sales WHERE unit_sales > 0 GROUP BY unit_sales"""


def _histogram(values: str) -> str:
    return f"""
WITH v AS ({values}),
b AS (SELECT min(x) AS m, max(x) AS mx, (max(x) - min(x)) / 50 AS w FROM v),
c AS (SELECT g.bin, count(*) AS n
      FROM v, b, range(1, 51) g(bin)
      WHERE CASE WHEN b.w = 0 THEN g.bin = 1
                 ELSE v.x >= b.m + (g.bin - 1) * b.w AND (v.x < b.m + g.bin * b.w OR g.bin = 50) END GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.m + (g.bin - 1) * b.w AS lower, b.m + g.bin * b.w AS upper,
       coalesce(c.n, 0) AS count
FROM range(1, 51) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin"""


SALES_HISTOGRAM_SQL = _histogram("SELECT unit_sales AS x FROM daily_sales WHERE unit_sales < 50")
RETURNS_HISTOGRAM_SQL = _histogram("SELECT ln(-unit_sales) AS x FROM daily_sales WHERE unit_sales < 0")

SALES_BOX_STATS_SQL = """
WITH q AS (SELECT count(*) AS n,
                  quantile_cont(unit_sales, 0.25) AS q1, quantile_cont(unit_sales, 0.5) AS median,
                  quantile_cont(unit_sales, 0.75) AS q3 FROM daily_sales)
SELECT q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       (SELECT min(unit_sales) FROM daily_sales WHERE unit_sales >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT max(unit_sales) FROM daily_sales WHERE unit_sales <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       (SELECT count(*) FROM daily_sales
        WHERE unit_sales < q.q1 - 1.5 * (q.q3 - q.q1) OR unit_sales > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q"""

TRAFFIC_DENSITY_SQL = """
WITH s AS (SELECT count(*) AS n, stddev_samp(transactions) AS sd, min(transactions) AS lo,
                  max(transactions) AS hi FROM store_traffic),
g AS (SELECT CAST(i AS INTEGER) AS i, s.lo + i * (s.hi - s.lo) / 199 AS x, s.n, s.sd * pow(s.n, -0.2) AS h
      FROM range(200) t(i), s)
SELECT g.i, g.x, sum(exp(-0.5 * pow((g.x - t.transactions) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g, store_traffic t GROUP BY g.i, g.x, g.n, g.h"""

GROUP_SIZE_WEIGHTS_SQL = """
SELECT 'city' AS grouping, city AS group_value, count(*) AS rows, ln(1 + count(*)) AS weight FROM stores GROUP BY city
UNION ALL SELECT 'state', state, count(*), ln(1 + count(*)) FROM stores GROUP BY state
UNION ALL SELECT 'family', family, count(*), ln(1 + count(*)) FROM item_catalog GROUP BY family"""

OIL_LINEAR_TREND_SQL = """
WITH f AS (SELECT regr_slope(dcoilwtico, CAST(date - DATE '1970-01-01' AS DOUBLE)) AS b,
                  regr_intercept(dcoilwtico, CAST(date - DATE '1970-01-01' AS DOUBLE)) AS a FROM oil_prices)
SELECT o.date, o.dcoilwtico, f.a + f.b * CAST(o.date - DATE '1970-01-01' AS DOUBLE) AS trend, f.b AS slope
FROM oil_prices o, f"""

OIL_WEEKLY_CHANGE_SQL = """
SELECT date, dcoilwtico - lag(dcoilwtico, 7) OVER (ORDER BY date) AS change FROM oil_prices"""

DAILY_MEDIAN_TRAFFIC_SQL = """
SELECT date, median(CAST(transactions AS DOUBLE)) AS median_transactions, count(*) AS stores
FROM store_traffic GROUP BY date"""

TRAFFIC_DATE_STORE_GRID_SQL = """
WITH d AS (SELECT DISTINCT date FROM store_traffic), s AS (SELECT DISTINCT store_nbr FROM store_traffic),
t AS (SELECT date, store_nbr, sum(transactions) AS transactions FROM store_traffic GROUP BY ALL)
SELECT d.date, s.store_nbr, CAST(t.transactions AS BIGINT) AS transactions
FROM d CROSS JOIN s LEFT JOIN t ON t.date = d.date AND t.store_nbr = s.store_nbr"""

TOP_ITEM_CLASSES_SQL = """
SELECT class, items, CAST(row_number() OVER (ORDER BY items DESC, class) AS INTEGER) AS rank
FROM (SELECT class, count(*) AS items FROM item_catalog GROUP BY class)
ORDER BY items DESC, class LIMIT 5"""

TOP_HOLIDAY_DESCRIPTIONS_SQL = """
SELECT * FROM (
  SELECT description, events, CAST(row_number() OVER (ORDER BY events DESC, description) AS INTEGER) AS rank
  FROM (SELECT description, count(*) AS events FROM holiday_events GROUP BY description)
  ORDER BY events DESC, description LIMIT 12)
ORDER BY description"""



# Columns of the seven profiled tables: (name, numeric?, text form).
_PROFILED = {
    "daily_sales": [("id", 1), ("date", 0), ("store_nbr", 1), ("item_nbr", 1), ("unit_sales", 1),
                    ("onpromotion", 0)],
    "forecast_requests": [("id", 1), ("date", 0), ("store_nbr", 1), ("item_nbr", 1), ("onpromotion", 0)],
    "item_catalog": [("item_nbr", 1), ("family", 0), ("class", 1), ("perishable", 1)],
    "stores": [("store_nbr", 1), ("city", 0), ("state", 0), ("type", 0), ("cluster", 1)],
    "store_traffic": [("date", 0), ("store_nbr", 1), ("transactions", 1)],
    "oil_prices": [("date", 0), ("dcoilwtico", 1)],
    "holiday_events": [("date", 0), ("type", 0), ("locale", 0), ("locale_name", 0), ("description", 0),
                       ("transferred", 0)],
}


def _profile_sql() -> str:
    parts = []
    for table, cols in _PROFILED.items():
        for col, num in cols:
            shape = (f"'{table}' AS table_name, '{col}' AS column_name, (SELECT count(*) FROM {table}) AS rows, "
                     f"CAST({len(cols)} AS INTEGER) AS n_columns, count({col}) AS non_null, "
                     f"count(*) - count({col}) AS nulls")
            if num:
                x = f"CAST({col} AS DOUBLE)"
                parts.append(f"SELECT {shape}, avg({col}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, "
                             f"quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS median, "
                             f"quantile_cont({x}, 0.75) AS q3, max({x}) AS max, CAST(NULL AS BIGINT) AS unique, "
                             f"CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM {table}")
            else:
                txt = (f"strftime({col}, '%Y-%m-%d')" if col == "date" else
                       f"lower(CAST({col} AS VARCHAR))" if col in ("onpromotion", "transferred") else col)
                top = (f"(SELECT v FROM (SELECT {txt} AS v, count(*) AS c FROM {table} WHERE {col} IS NOT NULL "
                       f"GROUP BY 1) ORDER BY c DESC, v LIMIT 1)")
                freq = (f"(SELECT max(c) FROM (SELECT count(*) AS c FROM {table} WHERE {col} IS NOT NULL "
                        f"GROUP BY {txt}))")
                nulls = ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in
                                  ["mean", "std", "min", "q1", "median", "q3", "max"])
                parts.append(f"SELECT {shape}, {nulls}, count(DISTINCT {txt}) AS unique, {top} AS top, "
                             f"{freq} AS freq FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLES_SQL = _profile_sql()
