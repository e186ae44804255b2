"""Boosted trees and least squares: early stopping, importance, spreading over tasks, odd inputs."""

import datetime as dt

import numpy as np
import pytest
from salesframe.plans import features as feat

SCHEMA = "features array<double>, targets array<double>, weight double, validation boolean"


def made_up_rows(n=900, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 3))
    y = np.column_stack([3 * (x[:, 0] > 0.4) + x[:, 0], np.sin(6 * x[:, 1]) + 0.3 * rng.random(n)])
    return x, y, [(a.tolist(), b.tolist(), 1.0 + (i % 4 == 0) / 4, i % 3 == 0) for i, (a, b) in enumerate(zip(x, y))]


# Sales made up for the test: item 7 is in no catalog, store 9 in no list of stores.
SALES = [(i, dt.date(2017, 5, 1) + dt.timedelta(days=i), store, item, float(i % 5 + 1), False)
         for i in range(40) for store, item in ((1, 5), (1, 7), (9, 5))]


def test_series_of_unknown_items_and_stores_keep_their_rows(spark):
    sales = spark.createDataFrame(SALES, "id long, date date, store_nbr long, item_nbr long, unit_sales double, onpromotion boolean")
    requests = sales.limit(0)
    items = spark.createDataFrame([(5, "BREAD", 50, 1)], "item_nbr long, family string, class long, perishable long")
    stores = spark.createDataFrame([(1, "Quito", "Pichincha", "A", 3)], "store_nbr long, city string, state string, type string, cluster long")
    rows = feat.hierarchical_features(sales, requests, items, stores, ["2017-06-07"]).collect()
    found = {(r.store_nbr, r.item_nbr): r for r in rows}
    assert sorted(found) == [(1, 5), (1, 7), (9, 5)]
    assert found[1, 7].family is None and found[1, 7].store_class_mean_3 is None and found[1, 7].city == 0
    assert found[9, 5].city is None and found[9, 5].cluster is None and found[9, 5].store_class_mean_3 == found[9, 5].mean_3
    assert found[1, 5].item_mean_3 == pytest.approx(2 * found[1, 5].mean_3)


def test_split_counts_shared_target_days_and_series(spark):
    sales = spark.createDataFrame([(1, 1, dt.date(2017, 1, 1)), (1, 2, dt.date(2017, 1, 2)), (1, 2, dt.date(2017, 1, 5)), (2, 1, dt.date(2016, 12, 31))],
                                  "store_nbr long, item_nbr long, date date")
    rows = {(r.preset, str(r.cutoff)): r for r in feat.rolling_origin_split(sales).collect()}
    assert len(rows) == 8 + 9 + 10
    assert rows["hierarchical", "2017-07-19"].overlap_days == 9 and rows["hierarchical", "2017-07-12"].overlap_days == 2
    assert rows["boosted_b", "2017-07-05"].overlap_days == 2 and rows["boosted_a", "2017-07-26"].overlap_days == 0
    assert rows["hierarchical", "2017-08-16"].series == 2 and rows["boosted_a", "2017-08-16"].series == 1
    assert str(rows["boosted_a", "2017-05-31"].last_target) == "2017-06-15"
