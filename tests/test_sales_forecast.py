"""Customer sales forecast: better than guessing the mean, and blind to later orders."""

import math
import statistics

from pyspark.sql import functions as F

from salesframe.plans.labels import ts_lit
from salesframe.plans.sales_forecast import customer_sales_forecast
from salesframe.sources.tables import Tables


def z(v):
    return math.log1p(max(float(v), 0))


def test_forecast_beats_the_variance_of_the_actual_sales(spark, sf001):
    rows = customer_sales_forecast(Tables(spark, sf001)).collect()
    assert len(rows) > 500 and all(math.isfinite(r.predicted_sales) for r in rows)
    error = statistics.fmean((z(r.predicted_sales) - z(r.actual_sales)) ** 2 for r in rows)
    assert error < 0.9 * statistics.pvariance([z(r.actual_sales) for r in rows])


def test_later_orders_change_no_prediction(spark, sf0001):
    t = Tables(spark, sf0001)
    whole = {r.doctor_id: r.predicted_sales for r in customer_sales_forecast(t).collect()}
    t.order_headers = t.order_headers.where(F.col("date_invoiced_local_dts") <= ts_lit("2018-03-31 00:00:00"))
    cut = customer_sales_forecast(t).collect()
    assert {r.doctor_id for r in cut} == set(whole)
    assert all(abs(r.predicted_sales - whole[r.doctor_id]) < 1e-6 * (1 + r.predicted_sales) and r.actual_sales == 0 for r in cut)


def test_no_earlier_labels(spark, sf0001):
    rows = customer_sales_forecast(Tables(spark, sf0001), "2010-02-28 00:00:00").collect()
    assert all(r.predicted_sales == 0 for r in rows)
