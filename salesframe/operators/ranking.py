"""Exact global row numbers without gathering rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.session import checkpoint_dir


def global_row_number(df: DataFrame, order_cols: Sequence[str], name: str = "_rank") -> DataFrame:
    """``df`` with a 1-based row number in ``order_cols`` order (ties in an
    arbitrary but fixed order).

    The rows are range-partitioned and sorted, and that layout is
    checkpointed to the shared folder so every later pass sees the same
    partitions. Per-partition counts (one number per partition) give each
    partition's first row number; a row's number is that plus its position.
    A window without a partition key would instead pull every row into a
    single task.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = sorted((r["_pid"], r["count"]) for r in laid.groupBy("_pid").count().collect())
    firsts, total = [], 0
    for pid, cnt in counts:
        firsts += [F.lit(pid), F.lit(total)]
        total += cnt
    first = F.element_at(F.create_map(*firsts), F.col("_pid")) if firsts else F.lit(0)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return laid.withColumn(name, first + local + 1).drop("_pid", "_mid")


def total_before(df: DataFrame, order_cols: Sequence[str], amount: str, name: str = "_before") -> DataFrame:
    """``df`` with the sum of ``amount`` over all rows that come earlier in ``order_cols`` order.

    Rows are laid out as in :func:`global_row_number`; each partition's total (one
    number) is added up on the driver, and sums within a partition are its own.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(parts, *order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    starts, total = [], 0
    for pid, held in sorted(tuple(r) for r in laid.groupBy("_pid").agg(F.sum(amount)).collect()):
        starts += [F.lit(pid), F.lit(total).cast("long")]
        total += held
    start = F.element_at(F.create_map(*starts), F.col("_pid")) if starts else F.lit(0)
    within = F.sum(amount).over(Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1))
    return laid.withColumn(name, start + F.coalesce(within, F.lit(0))).drop("_pid")
