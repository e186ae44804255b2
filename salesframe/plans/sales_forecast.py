"""Forecast of each active customer's sales in the three months after a cutoff.

The model learns from the sales labels of earlier cutoffs, and only of those whose
three future months have ended by the cutoff: no order invoiced after it can
change a prediction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.least_squares import fit_least_squares, matrix
from salesframe.plans.labels import DEFAULT_CUTOFF, PAST_MONTHS, _shift_text, customer_labels, ts_lit
from salesframe.session import scratch_path
from salesframe.sources.tables import Tables

AHEAD = 3  # months forecast
EARLIER_CUTOFFS = 12  # monthly cutoffs learnt from
PAST = [f"month{n}_net_sales" for n in PAST_MONTHS] + ["total_historical_sales"]


def log_amount(amount: Column) -> Column:
    """ln(1 + amount), with negative amounts as 0."""
    return F.log1p(F.greatest(amount.cast("double"), F.lit(0.0)))


def customer_sales_forecast(t: Tables, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """``predicted_sales`` of every customer with a label row at ``cutoff``, beside
    the ``actual_sales``. Inputs are the logs of the customer's trailing sales and
    whether there were any; without earlier labels, 0 is predicted."""
    earlier = [_shift_text(str(cutoff), -AHEAD - i) for i in range(EARLIER_CUTOFFS)]
    labels = customer_labels(t, [cutoff, *earlier], future_inclusive=False)
    known = [log_amount(F.col(c)) for c in PAST] + [(F.col(c) > 0).cast("double") for c in PAST]
    path, actual = scratch_path(t.spark, "customer-labels"), F.col(f"month{AHEAD}_future_net_sales")
    (labels.select("doctor_id", "month0", F.array(*known).alias("features"), F.array(log_amount(actual)).alias("targets"),
                   actual.alias("actual_sales"), F.lit(1.0).alias("weight")).write.parquet(path))
    rows = t.spark.read.parquet(path)
    now = F.col("month0") == ts_lit(cutoff)
    learnt = rows.where(~now)
    model = None if learnt.isEmpty() else fit_least_squares(learnt, np.zeros(2 * len(PAST)), np.ones(2 * len(PAST)))

    @F.arrow_udf("double")
    def predicted(features: pa.Array) -> pa.Array:
        return pa.array(np.expm1(np.maximum(model.predict(matrix(features))[:, 0], 0)) if model else np.zeros(len(features)))

    return rows.where(now).select("doctor_id", "month0", predicted("features").alias("predicted_sales"), "actual_sales")


def run_customer_sales_forecast(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Three-month sales forecast of the active customers."""
    return customer_sales_forecast(Tables(spark, folder), cutoff)
