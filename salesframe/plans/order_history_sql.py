"""Reference SQL (DuckDB dialect) for the order histories at the default cutoff."""

from __future__ import annotations

from salesframe.plans.labels_sql import ORDER_PRODUCT_TOTALS_SQL

CUSTOMER_PRODUCT_HISTORY_SQL = f"""
WITH totals AS ({ORDER_PRODUCT_TOTALS_SQL}),
named AS (SELECT *, product_group AS feature FROM totals UNION ALL SELECT *, product_line FROM totals)
SELECT doctor_id, TIMESTAMP '2018-03-31' AS month0, feature,
       coalesce(sum(total_charge) FILTER (WHERE date_invoiced >= TIMESTAMP '2017-12-31'), 0) AS month3_net_sales,
       coalesce(sum(total_charge) FILTER (WHERE date_invoiced >= TIMESTAMP '2017-03-31'), 0) AS month12_net_sales,
       coalesce(sum(total_charge) FILTER (WHERE date_invoiced >= TIMESTAMP '2016-03-31'), 0) AS month24_net_sales,
       coalesce(sum(total_charge), 0) AS total_net_sales, coalesce(sum(total_quantity), 0) AS total_quantity,
       count(DISTINCT order_id) AS orders, max(date_invoiced) AS last_invoiced
FROM named WHERE feature IS NOT NULL GROUP BY doctor_id, feature
"""

LABEL_LINE_AUDIT_SQL = """
WITH active AS (
  SELECT account_id FROM accounts
  WHERE account_closed = 0 AND is_test_account = 0 AND in_house_account = 0 AND cod_only = 0
    AND account_id IN (SELECT doctor_id FROM order_headers WHERE origin_facility_id = 10 AND order_type = 'New'
                       AND date_invoiced_local_dts BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2018-03-31')),
judged AS (
  SELECT o.doctor_id, l.total_charge, CASE
    WHEN o.order_id IS NULL THEN 1
    WHEN NOT EXISTS (SELECT 1 FROM active a WHERE a.account_id = o.doctor_id) THEN 2
    WHEN o.date_invoiced_local_dts IS NULL THEN 3
    WHEN o.date_invoiced_local_dts NOT BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2018-03-31' THEN 4
    WHEN p.product_id IS NULL THEN 5
    WHEN NOT EXISTS (SELECT 1 FROM product_line_lists x WHERE x.list_name = 'allow' AND x.product_line = upper(p.pf_product_line)) THEN 6
    WHEN p.pf_department_id IS NULL OR p.pf_department_id = 'DIRECT CLINIC' THEN 7
    WHEN p.pf_is_actual_unit IS DISTINCT FROM 1 THEN 8
    WHEN upper(l.transaction_type) IS DISTINCT FROM 'NEW' THEN 9
    ELSE 10 END AS step
  FROM order_lines l LEFT JOIN order_headers o USING (order_id) LEFT JOIN product_catalog p USING (product_id)),
outcomes AS (
  SELECT unnest(range(1, 11))::INT AS step,
         unnest(['no_order', 'customer', 'not_invoiced', 'period', 'no_product', 'product_line', 'department', 'unit', 'transaction_type', 'used']) AS outcome)
SELECT step, outcome, count(j.step) AS lines, coalesce(sum(total_charge), 0) AS total_charge, count(DISTINCT doctor_id) AS customers
FROM outcomes LEFT JOIN judged j USING (step) GROUP BY step, outcome
"""
