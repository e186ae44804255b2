"""Store days: oil prices over gaps, local holidays, repeated rows, and reference SQL."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from salesframe.plans.store_days import STORE_DAY_CONTEXT_SQL, run_store_day_context, store_day_context
from tests.oracle import assert_same_rows


def day(i):
    return dt.date(2017, 1, i)


def test_gaps_holidays_and_repeated_rows(spark):
    # All rows are made up for the test.
    make = spark.createDataFrame
    t = SimpleNamespace(
        daily_sales=make([(1, day(1), 1, 5, 2.0, True), (1, day(1), 1, 5, 2.0, True), (2, day(1), 1, 6, -0.5, None), (3, day(6), 9, 5, 1.0, False)],
                         "id long, date date, store_nbr long, item_nbr long, unit_sales double, onpromotion boolean"),
        store_traffic=make([(day(1), 1, 70), (day(3), 1, 80), (day(5), 2, 90)], "date date, store_nbr long, transactions int"),
        oil_prices=make([(day(1), None), (day(2), 50.0), (day(3), None), (day(5), 55.0)], "date date, dcoilwtico double"),
        stores=make([(1, "Quito", "Pichincha"), (2, "Loja", "Loja")], "store_nbr long, city string, state string"),
        holiday_events=make([(day(6), "Nationwide", "Ecuador", "a", False), (day(1), "Municipal", "Quito", "b", False), (day(1), "Municipal", "Quito", "b", False),
                             (day(1), "Provincial", "Pichincha", "c", False), (day(1), "Nationwide", "Ecuador", "d", True), (day(5), "Municipal", "loja", "e", False),
                             (day(5), "Provincial", "Loja", "f", False)], "date date, locale string, locale_name string, description string, transferred boolean"))
    found = {(r.store_nbr, r.date.day): tuple(r)[4:] for r in store_day_context(t).collect()}
    assert found == {(1, 1): (1.5, 2, 1, 70, None, 2), (1, 3): (0, 0, 0, 80, 50.0, 0), (2, 5): (0, 0, 0, 90, 55.0, 1), (9, 6): (1.0, 1, 0, None, 55.0, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables_match_reference_sql(spark, sf001, folder):
    path = os.path.join(os.path.dirname(sf001), folder)
    assert_same_rows(run_store_day_context(spark, path), path, STORE_DAY_CONTEXT_SQL)
