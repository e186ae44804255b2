"""Join and shuffle helpers.

Only tables whose size is checked at run time are broadcast; anything larger
falls back to a shuffle join, which adaptive execution can still convert or
split when one key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 2_000_000
TASK_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it to
    a shuffle join. Meant for dimension tables; the count is a cheap job."""
    return F.broadcast(df) if df.count() <= max_rows else df


def spread(df: DataFrame, keys: Sequence[str], table: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` partitioned by ``keys`` into one task for every ``task_rows`` rows of ``table``, from which it
    derives, and at least one for each core.

    Adaptive execution sizes tasks by their compressed bytes, of which grouping can make many times
    as much in memory. The table's rows are counted from its files' metadata.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, -(-table.count() // task_rows)), *keys)


def not_in_subquery(df: DataFrame, value, values: DataFrame, value_col: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` is NOT IN ``values[value_col]``, with SQL
    semantics: a NULL ``value`` never passes, and a NULL in the list drops
    every row. (A plain left-anti join would keep NULL values.)"""
    listed = values.select(F.col(value_col).alias("_listed")).distinct()
    has_null = listed.where(F.col("_listed").isNull()).limit(1).count() > 0
    kept = (df.where(value.isNotNull())
              .join(F.broadcast(listed.where(F.col("_listed").isNotNull())),
                    value == F.col("_listed"), "left_anti"))
    return kept.where(F.lit(False)) if has_null else kept
