"""Window features: worked examples, leakage, widths and reference SQL."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from salesframe.plans import features as feat
from salesframe.plans import features_sql, panel
from tests.oracle import assert_same_rows

CUT = dt.date(2017, 5, 31)


def rich_for(spark, series_values, promo_days=()):
    """Rich features at CUT for series given as values x[-7..-1] (zeros left
    out of the rows, as the panel stores them). Made-up rows."""
    rows, groups = [], []
    for s, vals in enumerate(series_values):
        groups.append((s, 1))
        for i, v in enumerate(vals):
            if v:
                rows.append((s, 1, CUT + dt.timedelta(days=i - 7), float(v)))
    panel = spark.createDataFrame(rows, "store_nbr long, item_nbr long, date date, x double")
    promo = spark.createDataFrame([(0, 1, CUT + dt.timedelta(days=k), 1.0) for k in promo_days],
                                  "store_nbr long, item_nbr long, date date, p double")
    keys = ["store_nbr", "item_nbr"]
    day = F.when(F.col("date").isNotNull(), F.struct("date", "x", "p"))
    g = (spark.createDataFrame(groups, "store_nbr long, item_nbr long").join(panel.join(promo, [*keys, "date"], "full"), keys, "left")
         .groupBy(*keys).agg(F.collect_list(day).alias("days")))
    out = feat.window_features(g, keys, [CUT.isoformat()], "rich")
    return {r["store_nbr"]: r for r in out.collect()}


def test_trailing_window_worked_example(spark):
    got = rich_for(spark, [[2, 0, 0, 3, 0, 1, 0], [5, 0, 0, 0, 0, 0, 0], [1, 2, 3, 4, 5, 6, 7], [0] * 7])
    want = {0: (0.857143, 0, 0, 3, 1.214986, -0.333333, 4.149882, 3, 2, 7),
            1: (0.714286, 0, 0, 5, 1.889822, -0.833333, 2.657205, 1, 7, 7),
            2: (4, 4, 1, 7, 2.160247, 1, 23.046721, 7, 1, 7),
            3: (0, 0, 0, 0, 0, 0, 0, 0, 7, 0)}
    cols = ["mean_7", "median_7", "min_7", "max_7", "std_7", "diff_7_mean", "mean_7_decay",
            "has_sales_days_in_last_7", "last_has_sales_day_in_last_7", "first_has_sales_day_in_last_7"]
    for s, expected in want.items():
        assert [round(got[s][c], 6) for c in cols] == pytest.approx(list(expected), abs=1e-6)


def test_forward_promotion_example(spark):
    got = rich_for(spark, [[1] * 7], promo_days=(0, 2, 9))[0]
    assert (got["promo_3_2017_aft"], got["promo_7_2017_aft"], got["promo_14_2017_aft"]) == (1, 1, 2)
    assert got["has_promo_days_in_after_15_days"] == 2
    assert got["first_has_promo_day_in_after_15_days"] == 14
    assert got["last_has_promo_day_in_after_15_days"] == 7


def test_basic_features_match_reference_sql(spark, sf0001):
    assert_same_rows(feat.run_basic_features(spark, sf0001), sf0001, features_sql.BASIC_FEATURES_SQL)


def test_no_leakage_from_cutoff_on(spark, sf0001):
    t = feat.Tables(spark, sf0001)
    cut = "2017-06-14"
    base = feat.basic_features(t.daily_sales, t.forecast_requests, [cut])
    changed_sales = t.daily_sales.withColumn(
        "unit_sales", F.when(F.col("date") >= F.lit(cut).cast("date"), F.col("unit_sales") * 3 + 7)
        .otherwise(F.col("unit_sales")))
    moved = feat.basic_features(changed_sales, t.forecast_requests, [cut])
    a = sorted(tuple(r) for r in base.collect())
    b = sorted(tuple(r) for r in moved.collect())
    assert a == b


def test_feature_widths(spark, sf0001):
    t = feat.Tables(spark, sf0001)
    assert len(feat.basic_features(t.daily_sales, t.forecast_requests, ["2017-06-14"]).columns) == 3 + 40
    h = feat.hierarchical_features(t.daily_sales, t.forecast_requests, t.item_catalog, t.stores, ["2017-06-14"])
    assert len(feat.hierarchical_feature_names(h.columns)) == 561
    assert len([c for c in h.columns if c.startswith("item_")]) == 184 + 1


def test_sales_are_scanned_once(spark, sf0001):
    t = feat.Tables(spark, sf0001)
    features = feat.basic_features(t.daily_sales, t.forecast_requests, feat.BASIC_CUTOFFS)
    derived = [panel.dense_sales_panel(t.daily_sales), panel.promo_calendar(t.daily_sales, t.forecast_requests), panel.panel_time_slice(t.daily_sales),
               panel.item_daily_rollup(t.daily_sales, t.forecast_requests), panel.series_daily_vectors(t.daily_sales, t.forecast_requests)]
    for frame in [features, *derived]:
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("unit_sales") and len(re.findall(r"Relation \[id#\d+L,date#\d+,store_nbr#\d+L,item_nbr#\d+L,unit_sales", plan)) == 1


def test_shifted_and_item_values_worked_by_hand(spark):
    """Windows that end a week earlier, and sums over an item's stores."""
    days = lambda values: [(CUT - dt.timedelta(days=k), float(x), 0) for k, x in values.items()]
    series = spark.createDataFrame([(1, 5, days({8: 3, 9: 1, 10: 2, 1: 9})), (2, 5, days({8: 1, 2: 4}))],
                                   "store_nbr long, item_nbr long, days array<struct<date:date,x:double,p:int>>")
    own = {r.store_nbr: r for r in feat.window_features(series, ["store_nbr", "item_nbr"], [CUT.isoformat()], "rich").collect()}
    names = ["mean_3_2", "median_3_2", "min_3_2", "max_3_2", "diff_3_mean_2", "mean_3_decay_2", "mean_3"]
    assert [own[1][n] for n in names] == pytest.approx([2, 2, 1, 3, 0.5, 3 + 0.9 + 2 * 0.81, 3])
    item = feat.window_features(panel.rolled_days(series, ["item_nbr"]), ["item_nbr"], [CUT.isoformat()], "rich").first()
    assert [item[n] for n in names] == pytest.approx([7 / 3, 2, 1, 4, 1, 4 + 0.9 + 2 * 0.81, 13 / 3])


def test_features_are_measured_after_the_last_move(spark, sf0001):
    """Days of sales move between tasks, never the hundreds of features made from them."""
    t = feat.Tables(spark, sf0001)
    wide = feat.hierarchical_features(t.daily_sales, t.forecast_requests, t.item_catalog, t.stores, ["2017-06-14"], targets=True)
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.find("MapInArrow") < plan.index("Exchange")
