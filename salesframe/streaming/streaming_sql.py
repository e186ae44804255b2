"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

MONTHLY_NET_SALES_STREAM_SQL = """
WITH once AS (SELECT DISTINCT * FROM order_lines)
SELECT o.doctor_id, CAST(date_trunc('month', o.date_invoiced_local_dts) AS DATE) AS invoice_month,
       CAST(sum(coalesce(l.total_charge, 0)) AS DECIMAL(24,2)) AS net_sales, count(*) AS line_count
FROM once l
JOIN order_headers o ON o.order_id = l.order_id
JOIN product_catalog p ON p.product_id = l.product_id
WHERE o.doctor_id IS NOT NULL AND o.date_invoiced_local_dts IS NOT NULL
  AND upper(l.transaction_type) = 'NEW'
  AND upper(p.pf_product_line) IN (SELECT product_line FROM product_line_lists WHERE list_name = 'allow')
  AND p.pf_department_id IS NOT NULL AND p.pf_department_id <> 'DIRECT CLINIC' AND p.pf_is_actual_unit = 1
GROUP BY 1, 2"""

SALES_STREAM_DAILY_TOTALS_SQL = """
WITH once AS (SELECT DISTINCT * FROM daily_sales)
SELECT store_nbr, date, sum(unit_sales) AS units, count(DISTINCT item_nbr) AS items,
       count(DISTINCT item_nbr) FILTER (WHERE onpromotion) AS promo_items
FROM once GROUP BY store_nbr, date"""
