"""Scalar rules, encoders, metrics and evaluation queries."""

import math

import pytest
from pyspark.sql import functions as F

from salesframe.functions.scalars import log_sales, restore_sales
from salesframe.operators.stats import exact_quantiles


def test_log_and_restore(spark):
    df = spark.createDataFrame([(-3.0,), (0.0,), (None,), (1.0,)], "x double")
    assert [round(r[0], 6) for r in df.select(log_sales("x")).collect()] == [0, 0, 0, 0.693147]
    blended = spark.range(1).select(restore_sales(0.5 * F.lit(math.log(4)) + 0.5 * F.lit(math.log(9)), 900))
    assert blended.collect()[0][0] == pytest.approx(5.0)


def test_exact_quartiles(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (2, 7.0)], "g int, v double")
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert (q[1]["q0"], q[1]["q1"], q[1]["q2"]) == (1.75, 2.5, 4.75)
    assert (q[2]["q0"], q[2]["n"]) == (7.0, 1)
