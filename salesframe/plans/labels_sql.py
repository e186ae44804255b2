"""Reference SQL (DuckDB dialect) for the label queries at their default
parameters, over the input tables registered as views under their own names.

The texts are written independently of the Spark plans, row by row and
without the cutoff generator, so a match checks the plan's shortcuts.
"""

from __future__ import annotations

from salesframe.plans.labels import DEFAULT_BACKFILL, FUTURE_MONTHS, PAST_MONTHS

_COHORT = """
cohort AS (
  SELECT a.account_id AS doctor_id
  FROM accounts a
  WHERE a.account_closed = 0 AND a.is_test_account = 0 AND a.in_house_account = 0
    AND a.cod_only = 0
    AND EXISTS (SELECT 1 FROM order_headers o
                WHERE o.doctor_id = a.account_id
                  AND o.date_invoiced_local_dts BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND {c}
                  AND o.origin_facility_id = 10 AND o.order_type = 'New'))"""

_ITEMS = """
items AS (
  SELECT l.order_id, o.doctor_id, o.date_invoiced_local_dts AS date_invoiced, l.total_charge,
         p.pf_product_group, p.pf_product_line, l.quantity, l.transaction_type,
         l.remake_discount, l.discount, l.product_id, l.discount_id,
         o.due_date_local_dts AS due_date, l.order_product_id, p.pf_department_id
  FROM order_lines l
  JOIN order_headers o ON l.order_id = o.order_id
  JOIN product_catalog p ON l.product_id = p.product_id
  WHERE o.doctor_id IN (SELECT doctor_id FROM cohort)
    AND o.date_invoiced_local_dts BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND {upto}
    AND upper(p.pf_product_line) IN (SELECT product_line FROM product_line_lists
                                     WHERE list_name = 'allow')
    AND p.pf_department_id IS NOT NULL AND p.pf_department_id <> 'DIRECT CLINIC'
    AND p.pf_is_actual_unit = 1
    AND upper(l.transaction_type) = 'NEW')"""


def _label_select(c: str, future_op: str) -> str:
    def s(cond):
        return f"CAST(SUM(CASE WHEN {cond} THEN coalesce(total_charge, 0) ELSE 0 END) AS DECIMAL(24,2))"
    cols = [f"{s(f'date_invoiced BETWEEN {c} - INTERVAL {n} MONTH AND {c}')} AS month{n}_net_sales"
            for n in PAST_MONTHS]
    cols += [f"{s(f'date_invoiced {future_op} {c} AND date_invoiced <= {c} + INTERVAL {n} MONTH')}"
             f" AS month{n}_future_net_sales" for n in FUTURE_MONTHS]
    cols.append(f"{s(f'date_invoiced <= {c}')} AS total_historical_sales")
    return (f"SELECT doctor_id, {c} AS month0, " + ",\n  ".join(cols)
            + f"\nFROM items GROUP BY doctor_id HAVING count(CASE WHEN date_invoiced <= {c} THEN 1 END) > 0")


def _labels(cutoff: str, future_op: str = ">=", history_only: bool = False) -> str:
    c = f"TIMESTAMP '{cutoff}'"
    upto = c if history_only else f"({c} + INTERVAL 12 MONTH)"
    return ("WITH " + _COHORT.format(c=c) + "," + _ITEMS.format(upto=upto) + "\n"
            + _label_select(c, future_op))


DEFAULT_CUTOFF_TEXT = "2018-03-31 00:00:00"

ACTIVE_COHORT_SQL = "WITH " + _COHORT.format(c=f"TIMESTAMP '{DEFAULT_CUTOFF_TEXT}'") + \
    "\nSELECT doctor_id FROM cohort"

CUSTOMER_SALES_LABELS_SQL = _labels(DEFAULT_CUTOFF_TEXT) + "\nORDER BY doctor_id, month0"

CUSTOMER_LABELS_HISTORY_ONLY_SQL = _labels(DEFAULT_CUTOFF_TEXT, history_only=True) + \
    "\nORDER BY doctor_id, month0"

CUSTOMER_LABELS_FUTURE_EXCLUSIVE_SQL = _labels(DEFAULT_CUTOFF_TEXT, future_op=">")

CUSTOMER_LABELS_MANY_CUTOFFS_SQL = "\nUNION ALL\n".join(
    f"SELECT strftime(month0, '%Y-%m-%d') || ' ' || doctor_id AS row_id, * FROM ({_labels(c)})"
    for c in DEFAULT_BACKFILL)

STAGE_ORDER_ITEMS_SQL = ("WITH " + _COHORT.format(c=f"TIMESTAMP '{DEFAULT_CUTOFF_TEXT}'") + ","
                         + _ITEMS.format(upto=f"TIMESTAMP '{DEFAULT_CUTOFF_TEXT}'")
                         + "\nSELECT * FROM items")


def _spine_sql(cutoff: str) -> str:
    c = f"TIMESTAMP '{cutoff}'"
    past = ", ".join(f"{c} - INTERVAL {n} MONTH AS month{n}" for n in (1, 2, 3, 4, 5, 6, 12, 18, 24))
    future = ", ".join(f"{c} + INTERVAL {n} MONTH AS month{n}_future" for n in FUTURE_MONTHS)
    return ("WITH " + _COHORT.format(c=c)
            + f"\nSELECT doctor_id, strftime({c}, '%Y-%m-%d') || ' ' || doctor_id AS row_id,"
            + f" {c} AS month0, {past}, {future} FROM cohort")


ACCOUNT_SPINE_SQL = _spine_sql(DEFAULT_CUTOFF_TEXT)

ORDER_PRODUCT_TOTALS_SQL = f"""
WITH {_COHORT.format(c=f"TIMESTAMP '{DEFAULT_CUTOFF_TEXT}'")},
lines AS (
  SELECT o.doctor_id, l.order_id, o.date_invoiced_local_dts AS date_invoiced,
         p.pf_product_group, p.pf_product_line, l.total_charge, l.quantity
  FROM order_lines l
  JOIN order_headers o ON l.order_id = o.order_id
  JOIN product_catalog p ON l.product_id = p.product_id
  WHERE o.doctor_id IN (SELECT doctor_id FROM cohort)
    AND o.date_invoiced_local_dts BETWEEN TIMESTAMP '2010-01-01 00:00:00'
                                      AND TIMESTAMP '{DEFAULT_CUTOFF_TEXT}'
    AND upper(p.pf_product_line) NOT IN (SELECT upper(product_line) FROM product_line_lists
                                         WHERE list_name = 'deny')
    AND p.pf_department_id <> 'DIRECT CLINIC' AND p.pf_is_actual_unit = 1
    AND upper(l.transaction_type) = 'NEW')
SELECT doctor_id, order_id, date_invoiced,
       'pg_' || pf_product_group AS product_group, 'pl_' || pf_product_line AS product_line,
       CAST(sum(total_charge) AS DECIMAL(24,2)) AS total_charge,
       CAST(sum(quantity) AS DECIMAL(21,5)) AS total_quantity
FROM lines
GROUP BY doctor_id, order_id, date_invoiced, pf_product_group, pf_product_line
"""
