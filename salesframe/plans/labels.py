"""Customer sales labels from the order warehouse.

For a cutoff time ``c`` the job picks the customers that are still active,
extracts their eligible order lines and sums the lines' charges over trailing
and future calendar-month windows around ``c``. Month anchors are computed
from ``c`` itself and clamp to the month's end, keeping the time of day.

Plan shape, chosen so a customer holding a large share of all orders costs
nothing extra:

* the product filters touch only the catalog and the hand-kept line lists,
  both small and broadcast after a size check;
* order lines meet their order header on ``order_id`` (a uniform key);
* each line is summed once, into the span of time between two month anchors
  that it falls in, partially aggregated per task; every label of every cutoff
  is the difference of two running totals over a customer's spans;
* the cohort test is applied to the aggregated rows, one per customer, so no
  row-level join ever meets the hot customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.scalars import prefix_text, row_key, shift_months
from salesframe.operators.joins import broadcast_if_small, not_in_subquery, spread
from salesframe.session import scratch_path
from salesframe.sources.tables import Tables

# Start of the order history that labels look at.
HISTORY_FLOOR = "2010-01-01 00:00:00"
DEFAULT_CUTOFF = "2018-03-31 00:00:00"
# Trailing month windows (net sales over [M(-n), c]) and future ones ([c, M(n)]).
PAST_MONTHS = (1, 2, 3, 6, 12, 18, 24)
FUTURE_MONTHS = (1, 3, 6, 9, 12)
# Anchors carried by the account spine: months back, then months ahead.
SPINE_PAST_MONTHS = (1, 2, 3, 4, 5, 6, 12, 18, 24)
# The department whose products never count, and the facility and order type
# that make an account active.
EXCLUDED_DEPARTMENT = "DIRECT CLINIC"
ACTIVE_FACILITY = 10
ACTIVE_ORDER_TYPE = "New"
ELIGIBLE_TRANSACTION = "NEW"

LABEL_COLUMNS = (["doctor_id", "month0"]
                 + [f"month{n}_net_sales" for n in PAST_MONTHS]
                 + [f"month{n}_future_net_sales" for n in FUTURE_MONTHS]
                 + ["total_historical_sales"])

STAGE_COLUMNS = ["order_id", "doctor_id", "date_invoiced", "total_charge", "pf_product_group",
                 "pf_product_line", "quantity", "transaction_type", "remake_discount", "discount",
                 "product_id", "discount_id", "due_date", "order_product_id", "pf_department_id"]


def ts_lit(value) -> Column:
    """A local-time (no zone) timestamp literal from text or a datetime."""
    return F.lit(str(value)).cast("timestamp_ntz")


def month_ends(first: str, last: str) -> list[str]:
    """Every month end from the month of ``first`` to that of ``last`` at 00:00."""
    y, m = int(first[:4]), int(first[5:7])
    ly, lm = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (ly, lm):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append((nxt - dt.timedelta(days=1)).strftime("%Y-%m-%d 00:00:00"))
        y, m = nxt.year, nxt.month
    return out


def anchor_struct(cutoff) -> Column:
    """All month anchors of one cutoff, a column or a constant, as a struct."""
    c = cutoff if isinstance(cutoff, Column) else ts_lit(cutoff)
    fields = [c.alias("cutoff")]
    fields += [shift_months(c, -n).alias(f"m{n}") for n in SPINE_PAST_MONTHS]
    fields += [shift_months(c, n).alias(f"f{n}") for n in FUTURE_MONTHS]
    return F.struct(*fields)


def cutoff_month_anchors(spark: SparkSession, cutoffs: Sequence) -> DataFrame:
    """One row per cutoff with its month anchors, as the spine carries them."""
    return month_anchors(spark.range(1).select(F.explode(F.array(*[ts_lit(c) for c in cutoffs])).alias("cutoff")))


def month_anchors(cutoffs: DataFrame) -> DataFrame:
    """The month anchors of each row's ``cutoff``."""
    return cutoffs.select(anchor_struct(F.col("cutoff")).alias("a")).select(
        F.col("a.cutoff").alias("month0"),
        *[F.col(f"a.m{n}").alias(f"month{n}") for n in SPINE_PAST_MONTHS],
        *[F.col(f"a.f{n}").alias(f"month{n}_future") for n in FUTURE_MONTHS])


# --------------------------------------------------------------------------- cohort

def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with every flag exactly 0 (a NULL flag fails)."""
    flags = ["account_closed", "is_test_account", "in_house_account", "cod_only"]
    cond = F.lit(True)
    for f in flags:
        cond = cond & (F.col(f) == 0)
    return accounts.where(cond).select("account_id")


def cohort_first_invoice(accounts: DataFrame, order_headers: DataFrame, upto,
                         floor=HISTORY_FLOOR) -> DataFrame:
    """Clean accounts with the time of their first qualifying order in
    ``[floor, upto]``: facility 10 and order type exactly 'New'.

    An account is in the cohort of cutoff ``c`` iff ``first_invoice <= c``,
    so one pass serves any number of cutoffs. The minimum is partially
    aggregated per task, so a customer with many orders sends one row per
    task through the shuffle.
    """
    ts = F.col("date_invoiced_local_dts")
    first = (order_headers
             .where((F.col("origin_facility_id") == ACTIVE_FACILITY)
                    & (F.col("order_type") == ACTIVE_ORDER_TYPE)
                    & ts.between(ts_lit(floor), ts_lit(upto))
                    & F.col("doctor_id").isNotNull())
             .groupBy("doctor_id").agg(F.min(ts).alias("first_invoice")))
    clean = clean_accounts(accounts)
    return (clean.join(first, clean.account_id == first.doctor_id, "inner")
                 .select("doctor_id", "first_invoice"))


def active_cohort(accounts: DataFrame, order_headers: DataFrame,
                  cutoff=DEFAULT_CUTOFF, floor=HISTORY_FLOOR) -> DataFrame:
    """Customers active at ``cutoff``: clean flags and a new facility-10
    order invoiced in ``[floor, cutoff]``."""
    return cohort_first_invoice(accounts, order_headers, cutoff, floor).select("doctor_id")


# --------------------------------------------------------------------------- items

def eligible_products(product_catalog: DataFrame, product_line_lists: DataFrame,
                      list_name: str = "allow") -> DataFrame:
    """Products that count: actual units outside the excluded department, whose
    upper-cased product line is on the allow list (or, with
    ``list_name='deny'``, not on the upper-cased deny list)."""
    line = F.upper(F.col("pf_product_line"))
    base = product_catalog.where(F.col("pf_department_id").isNotNull()
                                 & (F.col("pf_department_id") != EXCLUDED_DEPARTMENT)
                                 & (F.col("pf_is_actual_unit") == 1))
    lists = product_line_lists.where(F.col("list_name") == list_name)
    if list_name == "allow":
        allow = F.broadcast(lists.select(F.col("product_line").alias("_allowed")).distinct())
        products = base.join(allow, line == F.col("_allowed"), "left_semi")
    else:
        deny = lists.select(F.upper("product_line").alias("_denied"))
        products = not_in_subquery(base, line, deny, "_denied")
    return broadcast_if_small(products.select("product_id", "pf_product_group", "pf_product_line",
                                              "pf_department_id"))


def eligible_lines(order_lines: DataFrame, order_headers: DataFrame, product_catalog: DataFrame,
                   product_line_lists: DataFrame, upto, floor=HISTORY_FLOOR,
                   list_name: str = "allow") -> DataFrame:
    """Order lines that count toward labels, with their order's customer and
    times and their product's attributes (the staging columns), for orders
    invoiced in ``[floor, upto]``. The cohort is not applied here.

    Facility and order type are deliberately not checked again: they only
    decide who is active. Repeated line rows stay repeated.
    """
    ts = F.col("date_invoiced_local_dts")
    headers = (order_headers
               .where(ts.between(ts_lit(floor), ts_lit(upto)) & F.col("doctor_id").isNotNull())
               .select("order_id", "doctor_id", ts.alias("date_invoiced"),
                       F.col("due_date_local_dts").alias("due_date")))
    lines = order_lines.where(F.upper(F.col("transaction_type")) == ELIGIBLE_TRANSACTION)
    products = eligible_products(product_catalog, product_line_lists, list_name)
    joined = (lines.join(products, "product_id", "inner")
                   .join(headers, "order_id", "inner"))
    return joined.select(*STAGE_COLUMNS)


# --------------------------------------------------------------------------- labels

def from_cents(col: str) -> Column:
    """A 64-bit count of cents as decimal(24,2), exactly."""
    return (F.col(col).cast("decimal(22,0)") * F.lit(0.01).cast("decimal(2,2)")).cast("decimal(24,2)")


def label_windows(cutoff, future_inclusive: bool = True, history_only: bool = False) -> dict[str, tuple]:
    """From when and until before when the items of each label are invoiced; None is
    the start of history. Times count in microseconds, so an item at exactly
    ``t`` lies before the microsecond that follows."""
    moved = lambda months: dt.datetime.fromisoformat(_shift_text(cutoff, months))
    now, after = moved(0), dt.timedelta(microseconds=1)
    windows = {f"month{n}_net_sales": (moved(-n), now + after) for n in PAST_MONTHS}
    start = now if future_inclusive else now + after
    windows |= {f"month{n}_future_net_sales": (start, max(start, (now if history_only else moved(n)) + after)) for n in FUTURE_MONTHS}
    return windows | {"total_historical_sales": (None, now + after)}


def bounds_passed(when: Column, bounds: Sequence[dt.datetime]) -> Column:
    """How many of the sorted ``bounds`` lie at or before ``when``. A table by month
    leaves only the month's own bounds to compare with."""
    month = lambda t: 12 * t.year + t.month
    first, last = month(bounds[0]), month(bounds[-1])
    own = [[b for b in bounds if month(b) == m] for m in range(first, last + 1)]
    earlier = F.array(*[F.lit(sum(month(b) < m for b in bounds)) for m in range(first, last + 1)])
    inside = F.array(*[F.array(*[ts_lit(b) for b in month_bounds]).cast("array<timestamp_ntz>") for month_bounds in own])
    place = 12 * F.year(when) + F.month(when) - first
    return (F.when(place < 0, 0).when(place > last - first, len(bounds))
             .otherwise(F.get(earlier, place) + F.size(F.filter(F.get(inside, place), lambda b: b <= when))))


def label_sums(items: DataFrame, cohort_first: DataFrame, cutoffs: Sequence,
               future_inclusive: bool = True, history_only: bool = False) -> DataFrame:
    """Windowed charge sums per cohort customer and cutoff.

    ``items`` needs ``doctor_id``, ``date_invoiced``, ``total_charge``.
    ``future_inclusive`` decides whether an item at exactly the cutoff also
    counts as future; ``history_only`` stops items at the cutoff, as the
    original extract does, so future sums see only items stamped at it.

    The bounds of all windows of all cutoffs cut time into spans. Each item is
    added to one sum, that of its customer and span, however many cutoffs there
    are; a label is then the difference of two running totals.
    """
    windows = {str(c): label_windows(c, future_inclusive, history_only) for c in cutoffs}
    bounds = sorted({t for w in windows.values() for ends in w.values() for t in ends if t})
    place = {t: i for i, t in enumerate(bounds)}
    # Charges are summed as whole cents in 64-bit integers (exact, and on
    # Spark's fast path; a decimal(24,2) buffer would use BigDecimal), then
    # turned back into decimal(24,2) once per result row.
    cents = (F.coalesce(F.col("total_charge"), F.lit(0)) * 100).cast("long")
    spans = items.groupBy("doctor_id", bounds_passed(F.col("date_invoiced"), bounds).alias("span")).agg(F.sum(cents).alias("cents"))
    # A customer's running total holds from one span that has items up to the next.
    in_order = Window.partitionBy("doctor_id").orderBy("span")
    steps = spans.select("doctor_id", "span", F.sum("cents").over(in_order).alias("total"),
                         (F.lead("span", 1, len(bounds) + 1).over(in_order) - F.col("span")).alias("held"))
    held = F.transform(F.array_sort("steps"), lambda step: F.array_repeat(step["total"], step["held"]))
    totals = F.concat(F.array_repeat(F.lit(0).cast("long"), F.col("first")), F.flatten(held))
    customers = steps.groupBy("doctor_id").agg(F.collect_list(F.struct("span", "total", "held")).alias("steps"), F.min("span").alias("first"))
    asked = F.array(*[F.struct(ts_lit(c).alias("month0"), F.lit(place[w["total_historical_sales"][1]]).alias("now"), *[
        F.array(F.lit(-1 if start is None else place[start]), F.lit(place[end])).alias(label) for label, (start, end) in w.items()])
        for c, w in windows.items()])
    known = customers.join(cohort_first, "doctor_id").select("doctor_id", "first", "first_invoice", totals.alias("totals"))
    rows = known.select("*", F.explode(asked).alias("asked")).where((F.col("first") <= F.col("asked.now")) & (F.col("first_invoice") <= F.col("asked.month0")))
    # The i-th total holds all items before the i-th bound.
    total = lambda label, end: F.coalesce(F.get("totals", F.col(f"asked.{label}")[end]), F.lit(0).cast("long"))
    money = [c for c in LABEL_COLUMNS if c not in ("doctor_id", "month0")]
    return (rows.select("doctor_id", "asked.month0", *[(total(m, 1) - total(m, 0)).alias(m) for m in money])
                .select("doctor_id", "month0", *[from_cents(m).alias(m) for m in money]))


def customer_labels(t: Tables, cutoffs: Sequence, floor=HISTORY_FLOOR, future_inclusive: bool = True,
                    history_only: bool = False) -> DataFrame:
    """Label rows for every cutoff in ``cutoffs`` (one pass over the facts)."""
    last = max(str(c) for c in cutoffs)
    reach = last if history_only else _shift_text(last, 12)
    items = eligible_lines(t.order_lines, t.order_headers, t.product_catalog, t.product_line_lists,
                           upto=reach, floor=floor)
    cohort = cohort_first_invoice(t.accounts, t.order_headers, upto=last, floor=floor)
    return label_sums(items, cohort, cutoffs, future_inclusive, history_only)


def _shift_text(ts_text: str, months: int) -> str:
    """Text timestamp moved by calendar months with month-end clamping."""
    d = dt.datetime.fromisoformat(str(ts_text))
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    day = min(d.day, (nxt - dt.timedelta(days=1)).day)
    return str(d.replace(year=year, month=month, day=day))


def account_spine(accounts: DataFrame, order_headers: DataFrame, cutoffs: Sequence,
                  floor=HISTORY_FLOOR) -> DataFrame:
    """One row per active customer and cutoff with a text row id and every
    month anchor: the frame the label sums fill."""
    last = max(str(c) for c in cutoffs)
    cohort = cohort_first_invoice(accounts, order_headers, upto=last, floor=floor)
    anchors = F.array(*[anchor_struct(c) for c in cutoffs])
    paired = cohort.select("doctor_id", F.explode(
        F.filter(anchors, lambda a: F.col("first_invoice") <= a["cutoff"])).alias("a"))
    return paired.select(
        "doctor_id", row_key(F.col("a.cutoff"), F.col("doctor_id")).alias("row_id"),
        F.col("a.cutoff").alias("month0"),
        *[F.col(f"a.m{n}").alias(f"month{n}") for n in SPINE_PAST_MONTHS],
        *[F.col(f"a.f{n}").alias(f"month{n}_future") for n in FUTURE_MONTHS])


def stage_order_items(t: Tables, cutoff=DEFAULT_CUTOFF, floor=HISTORY_FLOOR) -> DataFrame:
    """Eligible allow-listed lines of the cohort up to ``cutoff`` (not written)."""
    items = eligible_lines(t.order_lines, t.order_headers, t.product_catalog, t.product_line_lists,
                           upto=cutoff, floor=floor)
    cohort = active_cohort(t.accounts, t.order_headers, cutoff, floor)
    return items.join(cohort, "doctor_id", "left_semi").select(*STAGE_COLUMNS)


def write_clustered(df: DataFrame, path: str, key: str, sort_cols: Sequence[str],
                    partitions: int | None = None) -> None:
    """Write ``df`` laid out by ``key``: rows of one key land in neighbouring
    files, each file sorted by ``sort_cols``.

    Range partitioning on ``(key, first sort column)`` rather than hashing the
    key alone lets a key holding a large share of the rows span several files
    instead of one oversized task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, key, sort_cols[0])
       .sortWithinPartitions(*sort_cols)
       .write.mode("errorifexists").parquet(path))


def order_product_totals(t: Tables, cutoff=DEFAULT_CUTOFF, floor=HISTORY_FLOOR) -> DataFrame:
    """Deny-list extract: charge and quantity per customer, order, invoice
    time, product group and line, for the cohort up to ``cutoff``.

    Sums are taken before the cohort filter; NULL-only sums stay NULL.
    """
    items = eligible_lines(t.order_lines, t.order_headers, t.product_catalog, t.product_line_lists,
                           upto=cutoff, floor=floor, list_name="deny")
    sums = (spread(items, ["order_id"], t.order_lines).groupBy("doctor_id", "order_id", "date_invoiced", "pf_product_group", "pf_product_line")
                 .agg(F.sum("total_charge").alias("total_charge"),
                      F.sum("quantity").alias("total_quantity")))
    cohort = active_cohort(t.accounts, t.order_headers, cutoff, floor)
    return (sums.join(cohort, "doctor_id", "left_semi")
                .select("doctor_id", "order_id", "date_invoiced",
                        prefix_text("pg_", F.col("pf_product_group")).alias("product_group"),
                        prefix_text("pl_", F.col("pf_product_line")).alias("product_line"),
                        "total_charge", "total_quantity"))


# --------------------------------------------------------------------------- jobs

def run_active_cohort(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    t = Tables(spark, folder)
    return active_cohort(t.accounts, t.order_headers, cutoff)


def run_cutoff_month_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """The month anchors of every different cutoff that labels are asked for."""
    return month_anchors(Tables(spark, folder).label_cutoffs.select("cutoff").distinct())


def run_account_spine(spark: SparkSession, folder: str, cutoffs=(DEFAULT_CUTOFF,)) -> DataFrame:
    t = Tables(spark, folder)
    return account_spine(t.accounts, t.order_headers, cutoffs)


def run_customer_sales_labels(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Labels for one cutoff, items read to 12 months after it."""
    return customer_labels(Tables(spark, folder), [cutoff]).orderBy("doctor_id", "month0")


def run_customer_labels_history_only(spark: SparkSession, folder: str,
                                     cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Labels with items stopping at the cutoff, as the original extract runs."""
    return (customer_labels(Tables(spark, folder), [cutoff], history_only=True)
            .orderBy("doctor_id", "month0"))


def run_customer_labels_future_exclusive(spark: SparkSession, folder: str,
                                         cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Labels where an item at exactly the cutoff is past only."""
    return customer_labels(Tables(spark, folder), [cutoff], future_inclusive=False)


DEFAULT_BACKFILL = month_ends("2016-01-31", "2018-06-30")


def run_customer_labels_many_cutoffs(spark: SparkSession, folder: str,
                                     cutoffs=tuple(DEFAULT_BACKFILL), path: str | None = None) -> DataFrame:
    """Label backfill over many cutoffs in one pass, written partitioned by
    ``month0`` and read back."""
    labels = customer_labels(Tables(spark, folder), list(cutoffs))
    out = labels.select(row_key(F.col("month0"), F.col("doctor_id")).alias("row_id"), *LABEL_COLUMNS)
    path = path or scratch_path(spark, "customer_labels")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (out.repartitionByRange(n, "month0", "doctor_id")
        .write.mode("errorifexists").partitionBy("month0").parquet(path))
    back = spark.read.schema(out.schema).parquet(path)
    return back.select(*out.columns)


def run_stage_order_items(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF,
                          path: str | None = None) -> DataFrame:
    """Stage the eligible lines as a table laid out by customer and invoice time."""
    staged = stage_order_items(Tables(spark, folder), cutoff)
    path = path or scratch_path(spark, "stage_order_items")
    write_clustered(staged, path, "doctor_id",
                    ["date_invoiced", "order_id", "pf_product_group", "pf_product_line", "doctor_id"])
    return spark.read.schema(staged.schema).parquet(path)


def run_order_product_totals(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return order_product_totals(Tables(spark, folder), cutoff)
