"""Reference SQL (DuckDB dialect) for the evaluation queries at their
default parameters, over a dense series x day calendar."""

from __future__ import annotations

import datetime as dt

from salesframe.plans.features_sql import _cuts
from salesframe.plans.panel_sql import with_base


def _mean14_targets(start: str, cutoffs) -> str:
    ys = ",\n  ".join(
        f"CASE WHEN c.cutoff + {h} <= DATE '2017-08-15' THEN "
        f"coalesce(sum(d.x) FILTER (WHERE d.date = c.cutoff + {h}), 0) END AS y_{h}" for h in range(16))
    return (with_base(start) + ",\n" + _cuts(cutoffs) + f""",
f AS (
  SELECT s.store_nbr, s.item_nbr, c.cutoff,
         coalesce(sum(d.x) FILTER (WHERE d.date BETWEEN c.cutoff - 14 AND c.cutoff - 1), 0) / 14 AS mean_14,
  {ys}
  FROM series s CROSS JOIN cuts c
  LEFT JOIN dense d ON d.store_nbr = s.store_nbr AND d.item_nbr = s.item_nbr
                   AND d.date BETWEEN c.cutoff - 14 AND c.cutoff + 15
  GROUP BY s.store_nbr, s.item_nbr, c.cutoff),
l AS (SELECT f.*, h, CASE h {' '.join(f'WHEN {h} THEN y_{h}' for h in range(16))} END AS y
      FROM f CROSS JOIN range(16) t(h))""")


HOLDOUT_MSE_BASELINE_SQL = _mean14_targets("2017-01-02", ["2017-07-26"]) + """
SELECT avg((y - mean_14) * (y - mean_14)) AS mse, count(*) AS pairs FROM l"""

HOLDOUT_NWRMSLE_BASELINE_SQL = _mean14_targets("2017-01-01", ["2017-07-26"]) + """
SELECT sqrt(sum(w * (y - mean_14) * (y - mean_14)) / (16 * sum(w) / 16)) AS nwrmsle
FROM (SELECT l.*, 1 + 0.25 * i.perishable AS w FROM l JOIN item_catalog i USING (item_nbr))"""

def _backtest_sql() -> str:
    first = dt.date(2017, 3, 1)
    cuts = [(first + dt.timedelta(days=7 * i)).isoformat() for i in range(22)]
    return _mean14_targets("2017-01-01", cuts) + """
SELECT cutoff, CAST(h AS INTEGER) AS horizon, avg((y - mean_14) * (y - mean_14)) AS mse,
       count(*) AS series
FROM l GROUP BY cutoff, h"""


BASELINE_BACKTEST_ERRORS_SQL = _backtest_sql()

HORIZON_TARGET_MEANS_SQL = _mean14_targets(
    "2017-01-01", ["2017-05-31", "2017-06-07", "2017-06-14", "2017-06-21", "2017-06-28", "2017-07-05",
                   "2017-07-12", "2017-07-19"]) + """
SELECT CAST(h AS INTEGER) AS horizon, avg(y) AS target_mean, count(*) AS rows FROM l GROUP BY h"""

SUBMISSION_EXPORT_SQL = with_base("2017-01-02") + """,
f AS (
  SELECT s.store_nbr, s.item_nbr,
         coalesce(sum(d.x) FILTER (WHERE d.date BETWEEN DATE '2017-08-02' AND DATE '2017-08-15'), 0) / 14 AS a,
         coalesce(sum(d.x) FILTER (WHERE d.date IN (DATE '2017-08-16' + -7, DATE '2017-08-16' + -14, DATE '2017-08-16' + -21, DATE '2017-08-16' + -28)), 0) / 4 AS b0,
         coalesce(sum(d.x) FILTER (WHERE d.date IN (DATE '2017-08-16' + -6, DATE '2017-08-16' + -13, DATE '2017-08-16' + -20, DATE '2017-08-16' + -27)), 0) / 4 AS b1,
         coalesce(sum(d.x) FILTER (WHERE d.date IN (DATE '2017-08-16' + -5, DATE '2017-08-16' + -12, DATE '2017-08-16' + -19, DATE '2017-08-16' + -26)), 0) / 4 AS b2,
         coalesce(sum(d.x) FILTER (WHERE d.date IN (DATE '2017-08-16' + -4, DATE '2017-08-16' + -11, DATE '2017-08-16' + -18, DATE '2017-08-16' + -25)), 0) / 4 AS b3,
         coalesce(sum(d.x) FILTER (WHERE d.date IN (DATE '2017-08-16' + -3, DATE '2017-08-16' + -10, DATE '2017-08-16' + -17, DATE '2017-08-16' + -24)), 0) / 4 AS b4,
         coalesce(sum(d.x) FILTER (WHERE d.date IN (DATE '2017-08-16' + -2, DATE '2017-08-16' + -9, DATE '2017-08-16' + -16, DATE '2017-08-16' + -23)), 0) / 4 AS b5,
         coalesce(sum(d.x) FILTER (WHERE d.date IN (DATE '2017-08-16' + -1, DATE '2017-08-16' + -8, DATE '2017-08-16' + -15, DATE '2017-08-16' + -22)), 0) / 4 AS b6
  FROM series s LEFT JOIN dense d USING (store_nbr, item_nbr) GROUP BY s.store_nbr, s.item_nbr)
SELECT r.id,
       CASE WHEN f.a IS NULL THEN 0.0
            ELSE least(greatest(exp(0.5 * f.a + 0.5 * (CASE CAST(r.date - DATE '2017-08-16' AS INTEGER) % 7
                                                       WHEN 0 THEN f.b0 WHEN 1 THEN f.b1 WHEN 2 THEN f.b2 WHEN 3 THEN f.b3 WHEN 4 THEN f.b4 WHEN 5 THEN f.b5 WHEN 6 THEN f.b6 END)) - 1, 0), 900) END AS unit_sales
FROM forecast_requests r LEFT JOIN f USING (store_nbr, item_nbr)"""

VALIDATION_EXPORT_SQL = with_base("2017-01-01") + """,
f AS (
  SELECT s.store_nbr, s.item_nbr,
         coalesce(sum(d.x) FILTER (WHERE d.date BETWEEN DATE '2017-07-12' AND DATE '2017-07-25'), 0) / 14 AS m
  FROM series s LEFT JOIN dense d USING (store_nbr, item_nbr) GROUP BY s.store_nbr, s.item_nbr)
SELECT store_nbr, item_nbr, CAST(DATE '2017-07-26' + CAST(h AS INTEGER) AS DATE) AS date,
       least(greatest(exp(m) - 1, 0), 1000) AS unit_sales
FROM f CROSS JOIN range(16) t(h)"""

STORE_ITEM_LABEL_CODES_SQL = """
SELECT table_name, column_name, value,
       CAST(dense_rank() OVER (PARTITION BY table_name, column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT 'item_catalog' AS table_name, 'family' AS column_name, family AS value FROM item_catalog
      UNION SELECT DISTINCT 'stores', 'city', city FROM stores
      UNION SELECT DISTINCT 'stores', 'state', state FROM stores
      UNION SELECT DISTINCT 'stores', 'type', type FROM stores)
WHERE value IS NOT NULL"""
