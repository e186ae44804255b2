"""Label job: worked examples on small built tables and reference SQL on the
shared test tables."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from salesframe.plans import labels, labels_sql
from salesframe.sources.tables import Tables
from tests.oracle import assert_same_rows

ACC = "account_id string, account_closed int, is_test_account int, in_house_account int, cod_only int"
HDR = ("order_id long, doctor_id string, date_invoiced_local_dts timestamp_ntz, due_date_local_dts timestamp_ntz, "
       "origin_facility_id int, order_type string")
LIN = ("order_id long, order_product_id long, product_id string, total_charge decimal(14,2), "
       "quantity decimal(11,5), transaction_type string, discount decimal(14,2), remake_discount decimal(14,2), "
       "discount_id string")
PRD = "product_id string, pf_product_group string, pf_product_line string, pf_department_id string, pf_is_actual_unit int"
LST = "list_name string, product_line string"


class Built:
    """Tables built in the test (all rows are made up for the test)."""

    def __init__(self, spark, accounts, headers, lines, products, lists):
        self.accounts = spark.createDataFrame(accounts, ACC)
        self.order_headers = spark.createDataFrame(headers, HDR)
        self.order_lines = spark.createDataFrame(lines, LIN)
        self.product_catalog = spark.createDataFrame(products, PRD)
        self.product_line_lists = spark.createDataFrame(lists, LST)


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


@pytest.fixture(scope="module")
def example(spark):
    # One customer whose eligible items straddle the month boundaries around
    # a 2017-03-31 cutoff, plus accounts that must stay out of the result.
    items = [("2009-12-31 00:00", "640"), ("2017-02-27 00:00", "10"), ("2017-02-28 00:00", "20"),
             ("2017-03-15 00:00", None), ("2017-03-31 00:00", "40"), ("2017-03-31 09:00", "80"),
             ("2017-04-30 00:00", "160"), ("2017-05-01 00:00", "320")]
    accounts = [("A", 0, 0, 0, 0), ("CLOSED", 1, 0, 0, 0), ("TEST", 0, 1, 0, 0), ("HOUSE", 0, 0, 1, 0),
                ("COD", 0, 0, 0, 1), ("NULLFLAG", None, 0, 0, 0), ("F20", 0, 0, 0, 0), ("LATE", 0, 0, 0, 0)]
    headers = [(100, "A", ts("2015-01-01 00:00"), None, 10, "New")]
    lines = []
    for i, (when, charge) in enumerate(items):
        headers.append((i + 1, "A", ts(when), None, 20, "Remake"))
        lines.append((i + 1, i + 1, "P1", None if charge is None else Decimal(charge), Decimal(1), "new",
                      None, None, None))
    for j, acc in enumerate(["CLOSED", "TEST", "HOUSE", "COD", "NULLFLAG"]):
        headers.append((200 + j, acc, ts("2015-01-01 00:00"), None, 10, "New"))
        lines.append((200 + j, 200 + j, "P1", Decimal(5), Decimal(1), "New", None, None, None))
    headers.append((300, "F20", ts("2015-01-01 00:00"), None, 20, "New"))
    lines.append((300, 300, "P1", Decimal(5), Decimal(1), "New", None, None, None))
    headers.append((400, "LATE", ts("2015-01-01 00:00"), None, 10, "New"))
    headers.append((401, "LATE", ts("2017-04-02 00:00"), None, 10, "New"))
    lines.append((401, 401, "P1", Decimal(5), Decimal(1), "New", None, None, None))
    products = [("P1", "G", "Crown", "LAB", 1)]
    lists = [("allow", "CROWN")]
    return Built(spark, accounts, headers, lines, products, lists)


def test_worked_label_example(example):
    out = labels.customer_labels(example, ["2017-03-31 00:00:00"]).collect()
    assert [r["doctor_id"] for r in out] == ["A"]
    r = out[0]
    assert r["month1_net_sales"] == Decimal("60.00")
    assert r["month2_net_sales"] == Decimal("70.00")
    assert r["total_historical_sales"] == Decimal("70.00")
    assert r["month1_future_net_sales"] == Decimal("280.00")
    assert r["month3_future_net_sales"] == Decimal("600.00")


def test_history_only_and_future_exclusive(example):
    hist = labels.customer_labels(example, ["2017-03-31 00:00:00"], history_only=True).collect()[0]
    for n in labels.FUTURE_MONTHS:
        assert hist[f"month{n}_future_net_sales"] == Decimal("40.00")
    excl = labels.customer_labels(example, ["2017-03-31 00:00:00"], future_inclusive=False).collect()[0]
    assert excl["month1_future_net_sales"] == Decimal("240.00")
    assert excl["month1_net_sales"] == Decimal("60.00")


def test_many_cutoffs_equal_single_runs(example):
    cuts = ["2017-03-31 00:00:00", "2017-04-30 00:00:00"]
    many = {(r["doctor_id"], str(r["month0"])): r for r in labels.customer_labels(example, cuts).collect()}
    for c in cuts:
        for r in labels.customer_labels(example, [c]).collect():
            assert many[(r["doctor_id"], str(r["month0"]))] == r
    # LATE's only eligible item follows the first cutoff.
    assert ("LATE", "2017-03-31 00:00:00") not in many
    assert ("LATE", "2017-04-30 00:00:00") in many


def test_deny_list_drops_null_lines(spark):
    products = spark.createDataFrame([("p1", "g", "a", "LAB", 1), ("p2", "g", "b", "LAB", 1),
                                      ("p3", "g", None, "LAB", 1)], PRD)
    lists = spark.createDataFrame([("deny", "B")], LST)
    kept = labels.eligible_products(products, lists, "deny").select("product_id").collect()
    assert [r[0] for r in kept] == ["p1"]


def test_month_anchor_clamps_and_keeps_time(spark):
    row = labels.cutoff_month_anchors(spark, ["2018-03-31 07:30:00"]).collect()[0]
    assert str(row["month1"]) == "2018-02-28 07:30:00"
    assert str(row["month1_future"]) == "2018-04-30 07:30:00"


@pytest.mark.parametrize("name", ["active_cohort", "customer_sales_labels", "order_product_totals",
                                  "customer_labels_history_only", "account_spine"])
def test_label_queries_match_reference_sql(spark, sf001, name):
    run = getattr(labels, f"run_{name}")
    assert_same_rows(run(spark, sf001), sf001, getattr(labels_sql, f"{name.upper()}_SQL"))


def test_odd_tables_match_reference_sql(spark, odd):
    assert_same_rows(labels.run_customer_sales_labels(spark, odd), odd, labels_sql.CUSTOMER_SALES_LABELS_SQL)


def test_labels_are_returned_in_order(spark, sf0001):
    keys = [(r.doctor_id, r.month0) for r in labels.run_customer_sales_labels(spark, sf0001).collect()]
    assert keys and keys == sorted(keys)


def test_anchors_of_all_asked_cutoffs(spark, sf0001):
    rows = labels.run_cutoff_month_anchors(spark, sf0001).collect()
    asked = {r.cutoff for r in Tables(spark, sf0001).label_cutoffs.collect()}
    assert len(rows) == len(asked) and {r.month0 for r in rows} == asked
    for r in rows:
        for name, value in r.asDict().items():
            if name != "month0":
                months = int(re.sub(r"\D", "", name)) * (1 if name.endswith("future") else -1)
                assert str(value) == labels._shift_text(str(r.month0), months), (name, r.month0)
