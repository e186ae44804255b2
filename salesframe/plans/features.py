"""Window features of the sales panel at many cutoffs.

Notation: for a cutoff ``t``, ``k = date - t`` in days, ``x[k]`` the log
sales (0 on a day without a row) and ``p[k]`` the promotion value (a 0/1
flag for a series, a count of promoted series for a rollup). A trailing
window of width ``w`` is ``k = -w .. -1``; it never includes the cutoff day,
so nothing on or after ``t`` leaks into a feature.

Plan: each key's days of sales and promotions are one row. Batches of such rows
become matrices of keys and days in which absent days are zeros, and every window of
every cutoff is a slice of them. Features come out as one array per key and cutoff;
nothing is moved between tasks after the days have been gathered. A key with no day
in reach still gets its defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.encode import label_codes_wide
from salesframe.operators.joins import broadcast_if_small
from salesframe.plans.panel import (
    PANEL_END, SERIES, d, rolled_days, series_days,
)
from salesframe.sources.tables import Tables

# Window widths of the rich features; the activity features skip 3.
W6 = (3, 7, 14, 30, 60, 140)
W5 = (7, 14, 30, 60, 140)
PROMO_BACK = (14, 60, 140)
PROMO_AHEAD = (3, 7, 14)
HORIZON = 16
DECAY = 0.9
# Reach of one cutoff into the facts: history back to k = -147 (140 + the
# 7-day shift), targets and planned promotions up to k = 15.
REACH_BACK = -147
REACH_AHEAD = HORIZON - 1

BASIC_START = "2017-01-02"
RICH_START = "2017-01-01"
BASIC_CUTOFFS = ("2017-05-31", "2017-06-07", "2017-06-14", "2017-06-21", "2017-06-28",
                 "2017-07-05", "2017-07-26", "2017-08-16")


def weekly(first: str, n: int) -> list[str]:
    start = dt.date.fromisoformat(first)
    return [(start + dt.timedelta(days=7 * i)).isoformat() for i in range(n)]


def promo_name(i: int) -> str:
    return f"promo_m{-i}" if i < 0 else f"promo_{i}"


class Days:
    """Log sales and promotions of some keys (keys x days) around one cutoff."""

    def __init__(self, sales: np.ndarray, promos: np.ndarray, at: int):
        self._sales, self._promos, self._at = sales, promos, at

    def x(self, a: int, b: int) -> np.ndarray:
        return self._sales[:, self._at + a:self._at + b + 1]

    def p(self, a: int, b: int) -> np.ndarray:
        return self._promos[:, self._at + a:self._at + b + 1]


def _window_stats(days: Days, w: int, shift: int, suffix: str) -> dict[str, np.ndarray]:
    """diff mean, decayed sum, mean, median, min, max, sample std over the
    window of width w ending ``shift`` days before the cutoff."""
    x = days.x(-w - shift, -1 - shift)
    return {f"diff_{w}_mean{suffix}": (x[:, -1] - x[:, 0]) / (w - 1),
            f"mean_{w}_decay{suffix}": x @ DECAY ** np.arange(w - 1, -1, -1.0),
            f"mean_{w}{suffix}": x.mean(axis=1),
            f"median_{w}{suffix}": np.median(x, axis=1),
            f"min_{w}{suffix}": x.min(axis=1),
            f"max_{w}{suffix}": x.max(axis=1),
            f"std_{w}{suffix}": x.std(axis=1, ddof=1)}


def _active_days(active: np.ndarray, w: int) -> tuple[np.ndarray, ...]:
    """How many of the last ``w`` days are active, and the ages of the latest (else w) and the earliest (else 0)."""
    some = active.any(axis=1)
    return active.sum(axis=1), np.where(some, active[:, ::-1].argmax(axis=1) + 1, w), np.where(some, w - active.argmax(axis=1), 0)


def _weekday_means(days: Days) -> dict[str, np.ndarray]:
    return {f"mean_{n}_dow{i}_2017": days.x(i - 7 * n, i - 7)[:, ::7].mean(axis=1) for i in range(7) for n in (4, 20)}


def rich_values(days: Days) -> dict[str, np.ndarray]:
    """The 184 features of one level, in their published order."""
    found = {f"promo_{w}_2017": days.p(-w, -1).sum(axis=1) for w in PROMO_BACK}
    found |= {f"promo_{w}_2017_aft": days.p(1, w).sum(axis=1) for w in PROMO_AHEAD}
    for shift, suffix in ((0, ""), (7, "_2")):
        for w in W6:
            found |= _window_stats(days, w, shift, suffix)
    for w in W5:
        for what, active in (("sales", days.x(-w, -1) > 0), ("promo", days.p(-w, -1) > 0)):
            names = f"has_{what}_days_in_last_{w}", f"last_has_{what}_day_in_last_{w}", f"first_has_{what}_day_in_last_{w}"
            found |= zip(names, _active_days(active, w))
    # Planned days count from the horizon's end: the first is the oldest.
    last = HORIZON - 1
    names = "has_promo_days_in_after_15_days", "last_has_promo_day_in_after_15_days", "first_has_promo_day_in_after_15_days"
    found |= zip(names, _active_days(days.p(1, last) > 0, last))
    found |= {f"day_{i}_2017": days.x(-i, -i)[:, 0] for i in range(1, 16)}
    found |= _weekday_means(days)
    return found | {promo_name(i): days.p(i, i)[:, 0] for i in range(-HORIZON, HORIZON)}


def basic_values(days: Days) -> dict[str, np.ndarray]:
    """The 40 features of the boosted forecast, in their published order."""
    found = {"day_1_2017": days.x(-1, -1)[:, 0]}
    found |= {f"mean_{w}_2017": days.x(-w, -1).mean(axis=1) for w in W6}
    found |= {f"promo_{w}_2017": days.p(-w, -1).sum(axis=1) for w in PROMO_BACK}
    return found | _weekday_means(days) | {f"promo_{i}": days.p(i, i)[:, 0] for i in range(HORIZON)}


def mean14_values(days: Days) -> dict[str, np.ndarray]:
    """Only the 14-day trailing mean, the stand-in forecast of the baselines."""
    return {"mean_14": days.x(-14, -1).mean(axis=1)}


FEATURE_SETS: dict[str, Callable[[Days], dict[str, np.ndarray]]] = {
    "rich": rich_values, "basic": basic_values, "mean14": mean14_values, "none": lambda days: {}}
CHUNK_ROWS = 512  # keys whose days are laid out at a time; bounds a task's memory


def feature_names(kind: str) -> list[str]:
    reach = np.zeros((1, HORIZON - REACH_BACK))
    return list(FEATURE_SETS[kind](Days(reach, reach, -REACH_BACK)))


def _laid_out(days: pa.Array, first: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Log sales and promotions (rows x days) from day number ``first`` on; absent days are 0."""
    row = np.repeat(np.arange(len(days)), days.field("date").value_lengths().fill_null(0).to_numpy())
    day = days.field("date").flatten().cast(pa.int32()).to_numpy(zero_copy_only=False) - first
    inside = (day >= 0) & (day < width)
    place = (row * width + day)[inside]
    values = (days.field(name).flatten().cast(pa.float64()).fill_null(0).to_numpy()[inside] for name in ("x", "p"))
    return tuple(np.bincount(place, v, len(days) * width).reshape(-1, width) for v in values)


def _lists(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as arrays; NaN becomes null."""
    ends = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel(), from_pandas=True))


def day_columns(days: str = "days", name: str = "days"):
    """``days`` as arrays side by side, which take a third of the room of an array of structs."""
    return F.struct(*[F.col(f"{days}.{field}").alias(field) for field in ("date", "x", "p")]).alias(name)


def window_arrays(groups: DataFrame, levels: Sequence[str], cutoffs: Sequence[str], kind: str = "rich", targets: bool = False) -> DataFrame:
    """``groups`` for each cutoff, with ``features`` of all ``levels`` one after another, and ``targets``.

    Each level is a column made by :func:`day_columns`; where it is null, so are its features.
    Targets are log sales of the first level, null after the last sales day.
    """
    others = [f for f in groups.schema if f.name not in levels]
    numbers = [dt.date.fromisoformat(str(c)).toordinal() - dt.date(1970, 1, 1).toordinal() for c in cutoffs]
    end = dt.date.fromisoformat(PANEL_END).toordinal() - dt.date(1970, 1, 1).toordinal()
    first, width = min(numbers) + REACH_BACK, max(numbers) - min(numbers) - REACH_BACK + HORIZON

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch.slice(i, CHUNK_ROWS) for i in range(0, len(batch), CHUNK_ROWS)):
                absent = [chunk[level].is_null().to_numpy(zero_copy_only=False) for level in levels]
                laid = [_laid_out(chunk[level], first, width) for level in levels]
                for number in numbers:
                    found = []
                    for (sales, promos), lacking in zip(laid, absent):
                        values = np.array(list(FEATURE_SETS[kind](Days(sales, promos, number - first)).values()), float).reshape(-1, len(chunk)).T
                        found.append(np.where(lacking[:, None], np.nan, values))
                    columns = [chunk[f.name] for f in others] + [pa.array(np.full(len(chunk), number, np.int32)).cast(pa.date32()), _lists(np.hstack(found))]
                    if targets:
                        ahead = Days(*laid[0], number - first).x(0, REACH_AHEAD)
                        columns.append(_lists(np.where(number + np.arange(HORIZON) <= end, ahead, np.nan)))
                    yield pa.RecordBatch.from_arrays(columns, names)

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in others] + ["cutoff date", "features array<double>"] + ["targets array<double>"] * targets
    names = [f.split(" ")[0] for f in fields]
    return groups.mapInArrow(measured, ", ".join(fields))


def _spread(column: str, names: Sequence[str]) -> list:
    return [F.col(column)[i].alias(name) for i, name in enumerate(names)]


TARGETS = [f"y_{h}" for h in range(HORIZON)]


def window_features(groups: DataFrame, keys: list[str], cutoffs: Sequence[str], kind: str = "rich",
                    targets: bool = False) -> DataFrame:
    """Features per key and cutoff, each in a column.

    ``groups`` has a row per key with its ``days``: date, log sales ``x`` and promotion
    ``p`` (a flag or count), each NULL or absent where there is none. Every key gets a
    row for every cutoff.
    """
    found = window_arrays(groups.select(*keys, day_columns()), ["days"], cutoffs, kind, targets)
    features = _spread("features", feature_names(kind))
    if kind == "basic":  # flags of single days
        features = features[:-HORIZON] + [F.col("features")[len(features) - HORIZON + i].cast("int").alias(f"promo_{i}") for i in range(HORIZON)]
    return found.select(*keys, "cutoff", *features, *(_spread("targets", TARGETS) if targets else []))


# --------------------------------------------------------------------------- levels

def basic_features(daily_sales: DataFrame, forecast_requests: DataFrame,
                   cutoffs: Sequence[str] = BASIC_CUTOFFS, start: str = BASIC_START,
                   targets: bool = False) -> DataFrame:
    return window_features(series_days(daily_sales, forecast_requests, start), SERIES, cutoffs, "basic", targets)


def rich_features(daily_sales: DataFrame, forecast_requests: DataFrame, cutoffs: Sequence[str],
                  start: str = RICH_START, targets: bool = False) -> DataFrame:
    return window_features(series_days(daily_sales, forecast_requests, start), SERIES, cutoffs, "rich", targets)


ITEM_ATTRS = ["item_nbr", "family", "class", "perishable"]
STORE_ATTRS = ["store_nbr", "city", "state", "type", "cluster"]


def hierarchical_features(daily_sales: DataFrame, forecast_requests: DataFrame,
                          item_catalog: DataFrame, stores: DataFrame, cutoffs: Sequence[str],
                          start: str = RICH_START, targets: bool = False) -> DataFrame:
    """561 features per series and cutoff: the rich set of the series, of its
    item (``item_`` prefix) and of its class in its store (``store_class_``),
    then the item's and the store's attributes with text coded as integers.

    Days of sales are joined, not features, which take far more room.
    """
    found = hierarchical_arrays(daily_sales, forecast_requests, item_catalog, stores, cutoffs, start, targets)
    return found.select(*SERIES, "cutoff", *_spread("features", HIERARCHICAL_WINDOWS), *[c for c in ITEM_ATTRS + STORE_ATTRS if c not in SERIES],
                        *(_spread("targets", TARGETS) if targets else []))


HIERARCHICAL_WINDOWS = [prefix + name for prefix in ("", "item_", "store_class_") for name in feature_names("rich")]
HIERARCHICAL_INPUTS = HIERARCHICAL_WINDOWS + ITEM_ATTRS + STORE_ATTRS


def hierarchical_arrays(daily_sales: DataFrame, forecast_requests: DataFrame, item_catalog: DataFrame, stores: DataFrame,
                        cutoffs: Sequence[str], start: str = RICH_START, targets: bool = False) -> DataFrame:
    """The attributes of :func:`hierarchical_features` as columns, and its window features as one array."""
    series = series_days(daily_sales, forecast_requests, start)
    item = rolled_days(series, ["item_nbr"]).select("item_nbr", day_columns(name="item_days"))
    store_class = rolled_days(series, ["class", "store_nbr"], item_catalog).select("class", "store_nbr", day_columns(name="class_days"))
    items, shops = label_codes_wide(item_catalog, stores)
    joined = (series.select(*SERIES, day_columns())
                    .join(broadcast_if_small(items.select(*ITEM_ATTRS)), "item_nbr", "left")
                    .join(broadcast_if_small(shops.select(*STORE_ATTRS)), "store_nbr", "left")
                    .join(store_class, ["class", "store_nbr"], "left")
                    .join(item, "item_nbr", "left"))
    return window_arrays(joined, ["days", "item_days", "class_days"], cutoffs, "rich", targets)


def _hierarchical_inputs():
    """All 561 inputs as one array, from :func:`hierarchical_arrays`."""
    return F.concat("features", F.array(*[F.col(c).cast("double") for c in ITEM_ATTRS + STORE_ATTRS])).alias("features")


def window_names(columns: Sequence[str]) -> list[str]:
    """The window features of a feature frame, in order."""
    others = {"store_nbr", "item_nbr", "cutoff", *ITEM_ATTRS, *STORE_ATTRS}
    return [c for c in columns if c not in others and not c.startswith("y_")]


def hierarchical_feature_names(columns: Sequence[str]) -> list[str]:
    """The 561 model inputs of a hierarchical feature frame, ids included:
    552 window features, then the item's and the store's attributes."""
    return window_names(columns) + ITEM_ATTRS + STORE_ATTRS


# --------------------------------------------------------------------------- matrices

PRESETS = {
    "boosted_a": dict(first="2017-05-31", n_train=6, validation="2017-07-26", test="2017-08-16"),
    "boosted_b": dict(first="2017-05-24", n_train=7, validation="2017-07-19", test="2017-08-16"),
    "hierarchical": dict(first="2017-05-31", n_train=8, validation="2017-07-26", test="2017-08-16"),
}


def preset_cutoffs(preset: str) -> dict[str, str]:
    """cutoff -> split for a preset: weekly training cutoffs, one validation
    cutoff and the test cutoff."""
    cfg = PRESETS[preset]
    out = {c: "train" for c in weekly(cfg["first"], cfg["n_train"])}
    out[cfg["validation"]] = "validation"
    out[cfg["test"]] = "test"
    return out


def with_weight(df: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Sample weight 1.25 for perishable items, else 1."""
    perish = broadcast_if_small(item_catalog.select("item_nbr", F.col("perishable").alias("_perishable")))
    return (df.join(perish, "item_nbr", "left")
              .withColumn("weight", 1.0 + 0.25 * F.coalesce(F.col("_perishable"), F.lit(0)).cast("double"))
              .drop("_perishable"))


def _with_split_and_weight(df: DataFrame, splits: dict[str, str], item_catalog: DataFrame) -> DataFrame:
    split = F.element_at(F.create_map(*[v for c, s in splits.items() for v in (d(c), F.lit(s))]),
                         F.col("cutoff"))
    return with_weight(df, item_catalog).select(*SERIES, "cutoff", split.alias("split"), "weight", "features", "targets")


def training_matrix_boosted(t: Tables, preset: str) -> DataFrame:
    """Basic features and targets as arrays, with split and sample weight, for one boosted preset."""
    splits = preset_cutoffs(preset)
    series = series_days(t.daily_sales, t.forecast_requests, BASIC_START).select(*SERIES, day_columns())
    return _with_split_and_weight(window_arrays(series, ["days"], list(splits), "basic", targets=True), splits, t.item_catalog)


def training_matrix_hierarchical(t: Tables) -> DataFrame:
    """561 features and the targets as arrays, with split and weight, for the hierarchical preset."""
    splits = preset_cutoffs("hierarchical")
    found = hierarchical_arrays(t.daily_sales, t.forecast_requests, t.item_catalog, t.stores, list(splits), targets=True)
    return _with_split_and_weight(found.select(*SERIES, "cutoff", _hierarchical_inputs(), "targets"), splits, t.item_catalog)


def rolling_origin_split(daily_sales: DataFrame) -> DataFrame:
    """Each preset's cutoffs with their 16 target days, the number of series, and
    how many of a training cutoff's target days the validation horizon shares."""
    last = HORIZON - 1
    rows = []
    for preset, config in PRESETS.items():
        for cutoff, split in preset_cutoffs(preset).items():
            apart = abs((dt.date.fromisoformat(config["validation"]) - dt.date.fromisoformat(cutoff)).days)
            rows.append((preset, split, cutoff, max(0, HORIZON - apart) if split == "train" else 0, RICH_START if preset == "hierarchical" else BASIC_START))
    plan = daily_sales.sparkSession.createDataFrame(rows, "preset string, split string, cutoff string, overlap_days int, start string")
    firsts = daily_sales.where(F.col("date").between(d(RICH_START), d(PANEL_END))).groupBy(*SERIES).agg(F.max("date").alias("last_sale"))
    counts = firsts.agg(*[F.count_if(F.col("last_sale") >= d(start)).alias(start) for start in (RICH_START, BASIC_START)])
    series = counts.select(F.explode(F.create_map(*[x for start in (RICH_START, BASIC_START) for x in (F.lit(start), F.col(start))])).alias("start", "series"))
    cutoff = F.col("cutoff").cast("date")
    return plan.join(series, "start").select("preset", "split", cutoff.alias("cutoff"), cutoff.alias("first_target"),
                                             F.date_add(cutoff, last).alias("last_target"), "series", "overlap_days")


# --------------------------------------------------------------------------- jobs

def run_training_matrix_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """The model input of both boosted presets, features as one array."""
    t = Tables(spark, folder)
    a, b = (training_matrix_boosted(t, preset).select(F.lit(preset).alias("preset"), "split", "cutoff", *SERIES, "features", *_spread("targets", TARGETS), "weight")
            for preset in ("boosted_a", "boosted_b"))
    return a.unionByName(b)


def run_training_matrix_hierarchical(spark: SparkSession, folder: str) -> DataFrame:
    """The model input of the hierarchical forecast, its 561 features as one array."""
    return training_matrix_hierarchical(Tables(spark, folder)).select(*SERIES, "cutoff", "split", "features", *_spread("targets", TARGETS), "weight")


def run_rich_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 184 features of every series at the hierarchical forecast's cutoffs."""
    t = Tables(spark, folder)
    series = series_days(t.daily_sales, t.forecast_requests, RICH_START).select(*SERIES, day_columns())
    return window_arrays(series, ["days"], list(preset_cutoffs("hierarchical")))


def run_hierarchical_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 561 features of every series at the hierarchical forecast's cutoffs."""
    t = Tables(spark, folder)
    found = hierarchical_arrays(t.daily_sales, t.forecast_requests, t.item_catalog, t.stores, list(preset_cutoffs("hierarchical")))
    return found.select(*SERIES, "cutoff", _hierarchical_inputs())


def run_rolling_origin_split(spark: SparkSession, folder: str) -> DataFrame:
    """The cutoffs that each forecast preset trains, validates and tests on."""
    return rolling_origin_split(Tables(spark, folder).daily_sales)


def run_basic_features(spark: SparkSession, folder: str, cutoffs=BASIC_CUTOFFS) -> DataFrame:
    t = Tables(spark, folder)
    return basic_features(t.daily_sales, t.forecast_requests, list(cutoffs))
