"""Plan shape: no Python UDFs or cartesian products, one scan per table
whatever the number of cutoffs, filters pushed into the scans, tasks of bounded size."""

import re

import pytest
from pyspark.sql import functions as F

from salesframe.operators.joins import spread
from salesframe.plans import features as feat
from salesframe.plans import labels, order_history, store_shelves
from salesframe.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_label_plan_scans_once_for_many_cutoffs(spark, sf0001):
    t = Tables(spark, sf0001)
    one = plan_text(labels.customer_labels(t, ["2018-03-31 00:00:00"]))
    many = plan_text(labels.customer_labels(t, labels.DEFAULT_BACKFILL))
    for text in (one, many):
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text
    assert one.count("order_lines") == many.count("order_lines")
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date_invoiced_local_dts", many)


def test_feature_plan_scans_once_for_many_cutoffs(spark, sf0001):
    t = Tables(spark, sf0001)
    one = plan_text(feat.basic_features(t.daily_sales, t.forecast_requests, ["2017-06-14"]))
    many = plan_text(feat.basic_features(t.daily_sales, t.forecast_requests, feat.BASIC_CUTOFFS))
    assert one.count("FileScan parquet") == many.count("FileScan parquet")
    assert "CartesianProduct" not in many and "EvalPython" not in many


def test_a_task_groups_a_bounded_number_of_rows(spark):
    rows = spark.range(1000).withColumn("key", F.col("id") % 100)
    assert spread(rows, ["key"], rows, task_rows=20).rdd.getNumPartitions() == 50
    assert spread(rows, ["key"], rows).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("job", [
    feat.run_training_matrix_boosted,
    labels.run_order_product_totals,
    order_history.run_customer_product_history,
    store_shelves.run_suspected_stockouts,
])
def test_grouping_tasks_are_sized_by_rows(spark, sf0001, job):
    # Otherwise they are sized by compressed bytes, and a task's memory grows with the table.
    assert "REPARTITION_BY_NUM" in plan_text(job(spark, sf0001))
