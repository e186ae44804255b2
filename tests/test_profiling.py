"""Profiling queries against reference SQL; approximate ones by their bounds."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesframe.operators.stats import equal_width_histogram, exact_quantiles
from salesframe.plans import profiling, profiling_sql
from tests.oracle import assert_same_rows, duckdb_frame

EXACT = ["profile_tables", "dimension_value_counts", "catalog_distinct_counts", "series_key_row_counts",
         "daily_row_counts", "positive_sales_value_counts", "sales_histogram", "returns_histogram",
         "sales_box_stats", "traffic_density", "group_size_weights", "oil_linear_trend", "oil_weekly_change",
         "daily_median_traffic", "traffic_date_store_grid", "top_item_classes", "top_holiday_descriptions"]


@pytest.mark.parametrize("name", EXACT)
def test_profiling_queries_match_reference_sql(spark, sf0001, name):
    run = getattr(profiling, f"run_{name}")
    assert_same_rows(run(spark, sf0001), sf0001, getattr(profiling_sql, f"{name.upper()}_SQL"))


def test_approximate_percentiles_within_rank_bound(spark, sf0001):
    out = profiling.run_numeric_summary_approx(spark, sf0001).collect()
    for r in out:
        vals = duckdb_frame(sf0001, f"SELECT CAST({r['column_name']} AS DOUBLE) AS v FROM {r['table_name']} "
                                    f"WHERE {r['column_name']} IS NOT NULL ORDER BY v")["v"].tolist()
        n = len(vals)
        assert r["n"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        for p, name in [(1, "q01"), (5, "q05"), (25, "q25"), (50, "q50"), (75, "q75"), (95, "q95"), (99, "q99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - p / 100 * n) for k in ranks) <= 0.001 * n + 1


def test_approximate_item_counts_within_five_percent(spark, sf0001):
    exact = duckdb_frame(sf0001, "SELECT store_nbr, count(DISTINCT item_nbr) AS c, count(*) AS rows "
                                 "FROM daily_sales GROUP BY 1")
    want = {int(r.store_nbr): (int(r.c), int(r.rows)) for r in exact.itertuples()}
    for r in profiling.run_series_count_approx(spark, sf0001).collect():
        c, rows = want[r["store_nbr"]]
        assert abs(r["items_approx"] - c) <= 0.05 * c and r["rows"] == rows


@pytest.mark.parametrize("n", [1, 2, 7, 2000])
def test_quantiles_with_one_dominant_value(spark, n):
    rng = np.random.default_rng(n)
    values = np.where(rng.random(n) < 0.7, 5.0, rng.integers(-3, 40, n) / 4)
    groups = rng.integers(0, 3, n)
    rows = [(int(g), float(v)) for g, v in zip(groups, values)] + [(0, None), (9, None)]
    probs = [0, 0.25, 0.5, 0.9, 1]
    found = {r.g: (r.n, *r[2:]) for r in exact_quantiles(spark.createDataFrame(rows, "g int, v double").repartition(6), ["g"], "v", probs).collect()}
    assert found == {g: (sum(groups == g), *[pytest.approx(q) for q in np.quantile(values[groups == g], probs)]) for g in set(groups.tolist())}


def test_profile_of_large_ids_and_empty_columns(spark):
    ids = [10 ** 14 + i for i in range(4000)]
    frame = spark.createDataFrame([(i, None, 0.5) for i in ids], "id long, note string, share double")
    rows = {r.column_name: r for r in profiling.profile_tables(SimpleNamespace(spark=spark, made_up=frame), ["made_up"]).collect()}
    assert rows["id"].mean == sum(ids) / len(ids) and rows["id"].median == 10 ** 14 + 1999.5 and rows["id"].unique is None
    assert (rows["note"].unique, rows["note"].top, rows["note"].nulls) == (0, None, 4000) and rows["share"].mean == 0.5


def test_histogram_bins_hold_what_their_bounds_say(spark):
    values = [i / 100 for i in range(-700, 1300)]
    rows = equal_width_histogram(spark.createDataFrame([(v,) for v in values], "v double"), "v", 50).collect()
    for r in rows:
        assert r["count"] == sum(r.lower <= v and (v < r.upper or r.bin == 50) for v in values)


def test_quantiles_of_a_large_group_are_not_left_to_one_task(spark):
    values = spark.range(3000).select(F.when(F.col("id") % 100 == 0, "small").otherwise("large").alias("g"), F.col("id").cast("double").alias("v"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_quantiles(values, ["g"], "v", [0.5])
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert {r.g: r.q0 for r in found.collect()} == {"small": 1450.0, "large": 1500.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
