"""Streaming jobs: final state equals the batch answer, also across a
restart with rows split over several deliveries and repeated."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesframe.sources.tables import Tables, table_path
from salesframe.streaming import daily_totals, net_sales, streaming_sql
from salesframe.streaming.upsert import UpsertTable
from tests.oracle import assert_same_rows


def _deliveries(df, parts):
    """``df`` cut into ``parts`` deliveries in key order; each delivery repeats
    a few rows of the previous one, as a redelivery would."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(df.columns[1])))
    out = []
    for p in range(1, parts + 1):
        chunk = ordered.where(F.col("_part") == p)
        if p > 1:
            chunk = chunk.unionByName(ordered.where(F.col("_part") == p - 1).limit(5))
        out.append(chunk.drop("_part"))
    return out


def test_monthly_net_sales_restart(spark, sf0001):
    t = Tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="run-")
    incoming = os.path.join(work, "in")
    os.makedirs(incoming)
    table = UpsertTable(os.path.join(work, "table"), net_sales.KEYS, net_sales.RESULT_SCHEMA)
    for i, chunk in enumerate(_deliveries(t.order_lines, 2)):
        chunk.write.parquet(os.path.join(incoming, f"part{i}"))
        q = net_sales.start_monthly_net_sales(spark, incoming, sf0001, table, os.path.join(work, "ck"))
        q.awaitTermination()
    assert_same_rows(table.read(spark), sf0001, streaming_sql.MONTHLY_NET_SALES_STREAM_SQL)


def test_daily_totals_restart(spark, sf0001):
    t = Tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="run-")
    incoming = os.path.join(work, "in")
    os.makedirs(incoming)
    table = UpsertTable(os.path.join(work, "table"), daily_totals.KEYS, daily_totals.RESULT_SCHEMA)
    for i, chunk in enumerate(_deliveries(t.daily_sales, 3)):
        chunk.write.parquet(os.path.join(incoming, f"part{i}"))
        q = daily_totals.start_daily_totals(spark, incoming, t.daily_sales.schema, table,
                                            os.path.join(work, "ck"))
        q.awaitTermination()
    assert_same_rows(table.read(spark), sf0001, streaming_sql.SALES_STREAM_DAILY_TOTALS_SQL)


def test_stream_jobs_run_on_folder(spark, sf0001):
    assert net_sales.run_monthly_net_sales_stream(spark, sf0001).count() > 0
    assert os.path.exists(table_path(sf0001, "order_lines"))
