"""Product histories and the line audit against reference SQL and the labels' own lines."""

import os

import pytest

from salesframe.plans.labels import run_stage_order_items
from salesframe.plans.order_history import run_customer_product_history, run_label_line_audit
from salesframe.plans.order_history_sql import CUSTOMER_PRODUCT_HISTORY_SQL, LABEL_LINE_AUDIT_SQL
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables_match_reference_sql(spark, sf001, folder):
    path = os.path.join(os.path.dirname(sf001), folder)
    assert_same_rows(run_customer_product_history(spark, path), path, CUSTOMER_PRODUCT_HISTORY_SQL)
    assert_same_rows(run_label_line_audit(spark, path), path, LABEL_LINE_AUDIT_SQL)


def test_used_lines_are_the_staged_ones(spark, sf001):
    cutoff = "2016-02-29 12:00:00"
    audit = {r.outcome: r.lines for r in run_label_line_audit(spark, sf001, cutoff).collect()}
    assert audit["used"] == run_stage_order_items(spark, sf001, cutoff).count() > 0
    assert sum(audit.values()) == spark.read.parquet(sf001 + "/order_lines.parquet").count()
