"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from salesframe.functions.scalars import (
    log_sales, restore_sales, shift_months, row_key, prefix_text, days_between,
)
