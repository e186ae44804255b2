"""Label windows: many cutoffs in one run against single runs and against plain sums."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from salesframe.plans import labels
from salesframe.sources.tables import Tables

CUTOFFS = ["2017-03-31 00:00:00", "2018-02-28 12:30:00.000001", "2016-02-29 00:00:00", "2017-03-31 00:00:00.5", "2018-01-31 00:00:00"]


@pytest.mark.parametrize("settings", [{}, {"future_inclusive": False}, {"history_only": True}])
def test_items_on_and_beside_anchors_match_plain_sums(spark, settings):
    rng = random.Random(7)
    anchors = sorted({t for c in CUTOFFS for ends in labels.label_windows(c).values() for t in ends if t})
    near = [t + dt.timedelta(microseconds=m) for t in anchors for m in (-1, 0, 1)]
    items = [(rng.choice("ABC"), t, None if rng.random() < 0.1 else Decimal(rng.randint(-5000, 90000)) / 100) for t in near]
    items += [("B", dt.datetime(2010, 1, 1), Decimal("0.01")), ("D", dt.datetime(2018, 6, 1), Decimal(5))]
    first = {"A": dt.datetime(2015, 1, 1), "B": dt.datetime(2017, 6, 1), "D": dt.datetime(2018, 6, 1)}
    found = labels.label_sums(spark.createDataFrame(items, "doctor_id string, date_invoiced timestamp_ntz, total_charge decimal(14,2)"),
                              spark.createDataFrame(list(first.items()), "doctor_id string, first_invoice timestamp_ntz"), CUTOFFS, **settings)
    expected = set()
    for c in CUTOFFS:
        now, moved = dt.datetime.fromisoformat(c), lambda n: dt.datetime.fromisoformat(labels._shift_text(c, n))
        for doctor, since in first.items():
            own = [(t, m or 0) for d, t, m in items if d == doctor and (t <= now or not settings.get("history_only"))]
            if since <= now and any(t <= now for t, _ in own):
                total = lambda a, b: sum((m for t, m in own if a <= t <= b), Decimal(0))
                start = now if settings.get("future_inclusive", True) else now + dt.timedelta(microseconds=1)
                expected.add((doctor, now, *[total(moved(-n), now) for n in labels.PAST_MONTHS],
                              *[total(start, moved(n)) for n in labels.FUTURE_MONTHS], total(dt.datetime.min, now)))
    assert {tuple(r) for r in found.collect()} == expected


def test_many_cutoffs_equal_single_runs(spark, sf0001):
    t, cutoffs = Tables(spark, sf0001), labels.DEFAULT_BACKFILL
    many = {tuple(r) for r in labels.customer_labels(t, cutoffs).collect()}
    for cutoff in cutoffs[::6]:
        single = {tuple(r) for r in labels.customer_labels(t, [cutoff]).collect()}
        assert single == {r for r in many if str(r[1]) == cutoff} and single
