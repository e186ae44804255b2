"""Scalar column expressions.

Every function maps Columns to a Column built from ``pyspark.sql.functions``,
so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_sales(x) -> Column:
    """ln(1 + x) for positive sales; returns, zeros, NaN and NULL become 0."""
    x = _col(x)
    return F.when((x > 0) & ~F.isnan(x), F.log1p(x)).otherwise(F.lit(0.0))


def restore_sales(x, cap: float) -> Column:
    """Back from the log scale: e^x - 1 clipped to [0, cap]; NULL becomes 0."""
    return F.least(F.greatest(F.expm1(_col(x)), F.lit(0.0)), F.lit(float(cap)))


def shift_months(ts, n) -> Column:
    """Move a timestamp by n calendar months, clamped to the month's last day,
    keeping the time of day (``add_months`` would drop it)."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.timestamp_add("MONTH", n, _col(ts))


def row_key(ts, key) -> Column:
    """Text row id: the date of ``ts`` as yyyy-MM-dd, one space, then ``key``."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd"), F.lit(" "), _col(key).cast("string"))


def prefix_text(prefix: str, s) -> Column:
    """``prefix`` + s; a NULL part keeps the result NULL."""
    return F.concat(F.lit(prefix), _col(s))


def days_between(later, earlier) -> Column:
    return F.datediff(_col(later), _col(earlier))
