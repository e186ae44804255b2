"""Running units and item counts per store and day from a stream of daily
sales rows in delivery order.

Late rows (an old date arriving after newer days) update their own day, so
there is no watermark: every store-day keeps its state. The state of one
store-day holds the row ids and items seen so far, bounded by the store's
assortment, which gives exact de-duplication of rows delivered twice (a
copy shares its store and day, hence its group) and exact distinct item
counts, something a streaming aggregation cannot do. Touched store-days are
upserted into a keyed table after each micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salesframe.session import scratch_path
from salesframe.sources.tables import Tables, table_path
from salesframe.streaming.net_sales import stream_glob
from salesframe.streaming.upsert import UpsertTable

KEYS = ["store_nbr", "date"]
RESULT_SCHEMA = T.StructType([
    T.StructField("store_nbr", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("units", T.DoubleType()),
    T.StructField("items", T.LongType()),
    T.StructField("promo_items", T.LongType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("units", T.DoubleType()),
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.LongType())),
    T.StructField("promo_items", T.ArrayType(T.LongType())),
])


def update_store_day(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold new rows of one store-day into its state and emit its totals."""
    if state.exists:
        units, ids, items, promo = state.get
        ids, items, promo = set(ids), set(items), set(promo)
    else:
        units, ids, items, promo = 0.0, set(), set(), set()
    for pdf in batches:
        fresh = pdf.drop_duplicates("id")
        fresh = fresh[~fresh["id"].isin(ids)]
        units += float(fresh["unit_sales"].sum())
        ids.update(int(i) for i in fresh["id"])
        items.update(int(i) for i in fresh["item_nbr"])
        promo.update(int(i) for i in fresh.loc[fresh["onpromotion"].fillna(False).astype(bool), "item_nbr"])
    state.update((units, sorted(ids), sorted(items), sorted(promo)))
    yield pd.DataFrame({"store_nbr": [key[0]], "date": [key[1]], "units": [units],
                        "items": [len(items)], "promo_items": [len(promo)]})


def daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).applyInPandasWithState(
        update_store_day, RESULT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def start_daily_totals(spark: SparkSession, sales_path: str, schema: T.StructType, table: UpsertTable,
                       checkpoint: str, available_now: bool = True, max_files: int | None = None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(stream_glob(spark, sales_path))
    writer = (daily_totals(rows).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(table.write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_sales_stream_daily_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the stream over the folder's daily sales to completion and return
    the upserted table."""
    out = out or scratch_path(spark, "daily_totals")
    table = UpsertTable(f"{out}/table", KEYS, RESULT_SCHEMA)
    schema = Tables(spark, folder).daily_sales.schema
    query = start_daily_totals(spark, table_path(folder, "daily_sales"), schema, table, f"{out}/checkpoint")
    query.awaitTermination()
    return table.read(spark)
