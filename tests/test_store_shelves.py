"""Promotion effects and gaps in sales: cases worked by hand, and reference SQL."""

import datetime as dt
import math
import os

import pytest

from salesframe.plans.store_shelves import (
    PROMOTION_UPLIFT_SQL, SUSPECTED_STOCKOUTS_SQL, promotion_uplift, run_promotion_uplift, run_suspected_stockouts, suspected_stockouts,
)
from tests.oracle import assert_same_rows

SALES = "id long, date date, store_nbr long, item_nbr long, unit_sales double, onpromotion boolean"


def day(i):
    return dt.date(2017, 1, i)


def test_uplift_by_hand(spark):
    units = lambda x: math.exp(x) - 1
    monday = [(1, day(2), 1, 5, units(2), True), (2, day(9), 1, 5, units(1), False), (3, day(16), 1, 5, units(2), False)]
    ignored = [(4, day(3), 1, 5, 90.0, True), (5, day(23), 1, 5, 90.0, None), (6, day(2), 1, 7, 3.0, True)]
    items = spark.createDataFrame([(5, "A"), (7, "B")], "item_nbr long, family string")
    found = promotion_uplift(spark.createDataFrame(monday + ignored + monday[:1], SALES), items).collect()
    assert [(r.family, round(r.uplift, 6), r.series, r.promo_rows) for r in found] == [("A", 1.648721, 1, 1)]


def test_gaps_by_hand(spark):
    # Item 9 keeps the store open on days 1 to 10 but for day 4; item 5 sells on 1, 2 and 7.
    rows = [(i, day(i), 1, 9, 1.0, None) for i in range(1, 11) if i != 4]
    rows += [(20 + i, day(i), 1, 5, 3.0, None) for i in (1, 2, 7)] + [(30, day(5), 1, 5, -1.0, None), (21, day(1), 1, 5, 3.0, None)]
    found = suspected_stockouts(spark.createDataFrame(rows, SALES), expected=1).orderBy("first_day").collect()
    assert [tuple(r) for r in found] == [(1, 5, day(3), day(6), 3, False, 3.0), (1, 5, day(8), day(10), 3, True, 3.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables_match_reference_sql(spark, sf001, folder):
    path = os.path.join(os.path.dirname(sf001), folder)
    assert_same_rows(run_promotion_uplift(spark, path), path, PROMOTION_UPLIFT_SQL)
    assert_same_rows(run_suspected_stockouts(spark, path), path, SUSPECTED_STOCKOUTS_SQL)
