"""Distribution statistics that stay exact and distributed.

Exact quantiles are read off value counts: equal values are counted before they
move, and running totals of the counts say which positions a value covers. A
value that most rows share is a single row by then.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.operators.joins import broadcast_if_small
from salesframe.operators.ranking import total_before


def exact_quantiles(values: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Per group, the quantiles ``probs`` of ``value`` (NULLs skipped), each
    interpolated linearly between sorted values at 0-based position
    ``p * (n - 1)``. Columns: groups, ``n``, then ``q0, q1, ...`` in the
    order of ``probs``."""
    groups = list(groups)
    counts = (values.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("_v"))
                    .agg(F.count(F.lit(1)).alias("_count")))
    ranked = total_before(counts, groups + ["_v"], "_count")
    # Stored to be counted: joined without a shuffle, a group with most of the values isn't one task's.
    spans = ranked.groupBy(*groups).agg(F.min("_before").alias("_first"), F.sum("_count").alias("n")).checkpoint()
    # The positions each quantile lies between, and the values that cover them.
    ends = F.flatten(F.array(*[F.transform(F.array(F.floor(F.lit(float(p)) * (F.col("n") - 1)), F.ceil(F.lit(float(p)) * (F.col("n") - 1))),
                                           lambda at, high: F.struct(F.lit(i).alias("quantile"), high.alias("high"), at.alias("at"))) for i, p in enumerate(probs)]))
    place = F.col("_before") - F.col("_first")
    held = F.filter(ends, lambda end: (end["at"] >= place) & (end["at"] < place + F.col("_count")))
    found = ranked.join(broadcast_if_small(spans), groups).select(*groups, "n", "_v", F.inline(held))
    picked = lambda i, high: F.max(F.when((F.col("quantile") == i) & (F.col("high") == high), F.col("_v")))
    wide = found.groupBy(*groups, "n").agg(*[picked(i, high).alias(f"_{i}_{high}") for i in range(len(probs)) for high in (0, 1)])
    part = lambda p: F.lit(float(p)) * (F.col("n") - 1) - F.floor(F.lit(float(p)) * (F.col("n") - 1))
    return wide.select(*groups, "n", *[(F.col(f"_{i}_0") + part(p) * (F.col(f"_{i}_1") - F.col(f"_{i}_0"))).alias(f"q{i}") for i, p in enumerate(probs)])


def scalar_quantiles(values: DataFrame, value: str, probs: Sequence[float]) -> list[float]:
    """Exact quantiles of one whole column, returned to the driver (a few numbers)."""
    one = values.select(F.lit(0).alias("_g"), value)
    row = exact_quantiles(one, ["_g"], value, probs).collect()
    if not row:
        return [None] * len(probs)
    return [row[0][f"q{i}"] for i in range(len(probs))]


def equal_width_histogram(values: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins from the minimum m to the maximum M:
    bin b covers [m + (b-1)w, m + bw), the last bin also holds M; empty bins
    are kept. When m = M every value is in bin 1 and all bounds equal m."""
    spark = values.sparkSession
    v = F.col(value).cast("double")
    lo_hi = values.agg(F.min(v).alias("m"), F.max(v).alias("M")).collect()[0]
    m, big = lo_hi["m"], lo_hi["M"]
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if m is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    width = (big - m) / bins
    if width == 0:
        b = F.lit(1)
    else:
        near = F.least(F.floor((v - F.lit(m)) / F.lit(width)).cast("int") + 1, F.lit(bins))
        # Rounding can put a value beside its bin; the bounds decide.
        b = (F.when(v < F.lit(m) + (near - 1) * F.lit(width), near - 1)
              .when((v >= F.lit(m) + near * F.lit(width)) & (near < bins), near + 1).otherwise(near))
    counts = values.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    lower = F.lit(m) + (F.col("bin") - 1) * F.lit(width)
    upper = F.lit(m) + F.col("bin") * F.lit(width)
    return (grid.join(counts, "bin", "left")
                .select("bin", lower.alias("lower"), upper.alias("upper"),
                        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def gaussian_kde(values: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, bandwidth
    ``s * n^(-1/5)`` (s the sample standard deviation).

    Values are first counted per distinct value, then each distinct value
    adds its kernel to the grid points, partially summed per task.
    """
    spark = values.sparkSession
    v = F.col(value).cast("double")
    st = values.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"),
                    F.min(v).alias("lo"), F.max(v).alias("hi")).collect()[0]
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    grid = spark.range(points).select(F.col("id").cast("int").alias("i"))
    step = (hi - lo) / (points - 1) if n else 0.0
    x = F.lit(lo) + F.col("i") * F.lit(step)
    if not n or s is None or s == 0 or math.isnan(s):
        return grid.select("i", x.alias("x"), F.lit(None).cast("double").alias("density"))
    h = s * n ** (-0.2)
    distinct = values.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    spread = distinct.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    z = (F.lit(lo) + F.col("i") * F.lit(step) - F.col("v")) / F.lit(h)
    kern = F.col("c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = spread.groupBy("i").agg((F.sum(kern) / F.lit(n * h)).alias("density"))
    return grid.join(dens, "i", "left").select("i", x.alias("x"), "density")
