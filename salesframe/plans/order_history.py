"""What customers bought by a cutoff, and what became of every order line.

Both look behind the sales labels: the product history gives a model inputs to
set beside them, the line audit explains their sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.scalars import shift_months
from salesframe.operators.joins import spread
from salesframe.plans.labels import (
    DEFAULT_CUTOFF, ELIGIBLE_TRANSACTION, EXCLUDED_DEPARTMENT, HISTORY_FLOOR, active_cohort, order_product_totals, ts_lit,
)
from salesframe.sources.tables import Tables

HISTORY_MONTHS = (3, 12, 24)
USED = "used"


def customer_product_history(t: Tables, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """One row per active customer and product group (``pg_...``) or line (``pl_...``) bought
    by ``cutoff``, with net sales of the last 3, 12 and 24 months and in all. Unnamed
    groups and lines give no row; missing amounts count as 0."""
    now = ts_lit(cutoff)
    names = F.array_compact(F.array("product_group", "product_line"))
    bought = order_product_totals(t, cutoff).withColumn("feature", F.explode(names))
    total = lambda value, kind: F.sum(F.coalesce(value, F.lit(0))).cast(kind)
    recent = lambda n: F.when(F.col("date_invoiced") >= shift_months(now, -n), F.col("total_charge"))
    return (spread(bought, ["doctor_id", "feature"], t.order_lines).groupBy("doctor_id", "feature").agg(
        *[total(recent(n), "decimal(24,2)").alias(f"month{n}_net_sales") for n in HISTORY_MONTHS],
        total(F.col("total_charge"), "decimal(24,2)").alias("total_net_sales"),
        total(F.col("total_quantity"), "decimal(24,5)").alias("total_quantity"),
        F.count_distinct("order_id").alias("orders"), F.max("date_invoiced").alias("last_invoiced"))
        .select("doctor_id", now.alias("month0"), "feature", *[f"month{n}_net_sales" for n in HISTORY_MONTHS],
                "total_net_sales", "total_quantity", "orders", "last_invoiced"))


def label_line_audit(t: Tables, cutoff=DEFAULT_CUTOFF, floor=HISTORY_FLOOR) -> DataFrame:
    """Lines, charge and customers by the first rule that keeps an order line out of the
    labels' history at ``cutoff``, or ``used``. Outcomes without lines have zeros.

    Each order is matched with the active customers once, before its lines are.
    """
    active = active_cohort(t.accounts, t.order_headers, cutoff, floor).withColumn("active", F.lit(True))
    orders = (t.order_headers.select("order_id", "doctor_id", F.col("date_invoiced_local_dts").alias("invoiced"), F.lit(True).alias("ordered"))
               .join(active, "doctor_id", "left"))
    allowed = t.product_line_lists.where("list_name = 'allow'").select(F.col("product_line").alias("allowed")).distinct()
    products = t.product_catalog.withColumn("known", F.lit(True)).join(allowed, F.upper("pf_product_line") == F.col("allowed"), "left")
    lines = (t.order_lines.select("order_id", "product_id", "transaction_type", "total_charge")
              .join(products, "product_id", "left").join(orders, "order_id", "left"))
    holds = lambda condition: F.coalesce(condition, F.lit(False))
    kept_by = {
        "no_order": F.col("ordered").isNotNull(),
        "customer": F.col("active").isNotNull(),
        "not_invoiced": F.col("invoiced").isNotNull(),
        "period": F.col("invoiced").between(ts_lit(floor), ts_lit(cutoff)),
        "no_product": F.col("known").isNotNull(),
        "product_line": F.col("allowed").isNotNull(),
        "department": holds(F.col("pf_department_id") != EXCLUDED_DEPARTMENT),
        "unit": holds(F.col("pf_is_actual_unit") == 1),
        "transaction_type": holds(F.upper("transaction_type") == ELIGIBLE_TRANSACTION),
    }
    outcomes = [*kept_by, USED]
    step = F.coalesce(*[F.when(~kept, F.lit(i)) for i, kept in enumerate(kept_by.values(), 1)], F.lit(len(outcomes)))
    # Summed by customer first, so that counting them needs no second copy of the lines.
    found = (lines.groupBy(step.alias("step"), "doctor_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_charge").alias("total_charge"))
                  .groupBy("step").agg(F.sum("lines").alias("lines"), F.sum("total_charge").alias("total_charge"), F.count("doctor_id").alias("customers")))
    every = t.spark.createDataFrame(list(enumerate(outcomes, 1)), "step int, outcome string")
    zero = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return every.join(found, "step", "left").select("step", "outcome", zero("lines", "long"), zero("total_charge", "decimal(24,2)"), zero("customers", "long"))


def run_customer_product_history(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """What each active customer bought of each product group and line."""
    return customer_product_history(Tables(spark, folder), cutoff)


def run_label_line_audit(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """How many order lines each rule keeps out of the labels."""
    return label_line_audit(Tables(spark, folder), cutoff)
