"""Sales panel forms against reference SQL, and sampling repeatability."""

import pytest

from salesframe.plans import panel, panel_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["sales_panel", "promo_calendar", "series_daily_vectors", "item_daily_rollup",
                                  "store_class_daily_rollup", "panel_time_slice", "sales_row_range"])
def test_panel_queries_match_reference_sql(spark, sf0001, name):
    run = getattr(panel, f"run_{name}")
    assert_same_rows(run(spark, sf0001), sf0001, getattr(panel_sql, f"{name.upper()}_SQL"))


def test_sample_is_repeatable_and_seeded(spark, sf0001):
    a = [tuple(r) for r in panel.run_sample_series(spark, sf0001, 20, "42").collect()]
    b = [tuple(r) for r in panel.run_sample_series(spark, sf0001, 20, "42").collect()]
    c = [tuple(r) for r in panel.run_sample_series(spark, sf0001, 20, "7").collect()]
    assert sorted(a) == sorted(b) and len(a) == 20 and sorted(a) != sorted(c)


def test_row_range_all_keeps_the_rest(spark, sf0001):
    rest = panel.run_sales_row_range(spark, sf0001, skip=1000, n=None)
    total = panel.Tables(spark, sf0001).daily_sales.select("id").distinct().count()
    assert rest.count() == total - 1000
