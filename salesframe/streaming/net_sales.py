"""Running eligible net sales per customer and invoice month from a stream
of order lines.

Order lines arrive as a stream; order headers and the product lists are
static. A line delivered more than once (same ``order_product_id``) counts
once: the de-duplication state is keyed by that id, so it spreads evenly
however the lines are spread over customers. Per-month totals are a
streaming aggregation in update mode; every micro-batch upserts the touched
(customer, month) rows into a keyed table. The checkpoint holds the source
offsets and both states, so a restart neither loses nor double-counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.plans.labels import ELIGIBLE_TRANSACTION, eligible_products
from salesframe.session import scratch_path
from salesframe.sources.tables import Tables, table_path
from salesframe.streaming.upsert import UpsertTable

KEYS = ["doctor_id", "invoice_month"]
RESULT_SCHEMA = T.StructType([
    T.StructField("doctor_id", T.StringType()),
    T.StructField("invoice_month", T.DateType()),
    T.StructField("net_sales", T.DecimalType(24, 2)),
    T.StructField("line_count", T.LongType()),
])


def monthly_net_sales(lines: DataFrame, order_headers: DataFrame, product_catalog: DataFrame,
                      product_line_lists: DataFrame) -> DataFrame:
    """Eligible net sales and distinct line counts per customer and invoice
    month; works on a stream or a static frame of lines."""
    headers = (order_headers
               .where(F.col("doctor_id").isNotNull() & F.col("date_invoiced_local_dts").isNotNull())
               .select("order_id", "doctor_id",
                       F.trunc(F.to_date("date_invoiced_local_dts"), "month").alias("invoice_month")))
    products = eligible_products(product_catalog, product_line_lists).select("product_id")
    once = lines.dropDuplicates(["order_product_id"])
    counted = (once.where(F.upper(F.col("transaction_type")) == ELIGIBLE_TRANSACTION)
                   .join(products, "product_id", "left_semi")
                   .join(headers, "order_id", "inner"))
    return counted.groupBy(*KEYS).agg(
        F.sum(F.coalesce(F.col("total_charge"), F.lit(0))).cast("decimal(24,2)").alias("net_sales"),
        F.count(F.lit(1)).alias("line_count"))


def stream_glob(spark: SparkSession, path: str) -> str:
    """A glob over a table stored as one file or as a folder of files (or of
    delivery folders): the file stream source takes a plain path as its
    partition base, which must be a folder, while a glob lets it list
    whatever matches."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path.rstrip("/") + "/*"
    return path + "*"


def start_monthly_net_sales(spark: SparkSession, lines_path: str, folder: str, table: UpsertTable,
                            checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Start the stream over the order-line files at ``lines_path``."""
    t = Tables(spark, folder)
    reader = spark.readStream.schema(t.order_lines.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.parquet(stream_glob(spark, lines_path))
    totals = monthly_net_sales(lines, t.order_headers, t.product_catalog, t.product_line_lists)
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(table.write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_monthly_net_sales_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the stream over the folder's order lines to completion and return
    the upserted table."""
    out = out or scratch_path(spark, "monthly_net_sales")
    table = UpsertTable(f"{out}/table", KEYS, RESULT_SCHEMA)
    query = start_monthly_net_sales(spark, table_path(folder, "order_lines"), folder, table, f"{out}/checkpoint")
    query.awaitTermination()
    return table.read(spark)
