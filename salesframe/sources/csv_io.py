"""Typed CSV ingest of the raw sales and request files.

Files are read with declared schemas and no type inference; in FAILFAST mode
a date or number that does not parse fails the job instead of turning into
NULL. The typed rows are then stored as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()), T.StructField("item_nbr", T.LongType()),
    T.StructField("unit_sales", T.DoubleType()), T.StructField("onpromotion", T.BooleanType()),
])
REQUESTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()), T.StructField("item_nbr", T.LongType()),
    T.StructField("onpromotion", T.BooleanType()),
])


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row, read with ``schema``; an empty field is NULL,
    booleans are True/False in any case, dates are yyyy-MM-dd."""
    return (spark.read.schema(schema)
            .option("header", True).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").option("nullValue", "")
            .csv(path))


def ingest_sales_csv(spark: SparkSession, sales_csv: str, requests_csv: str, out: str) -> DataFrame:
    """Read both raw files with declared types, store them as typed tables
    under ``out`` and return the stored sales rows."""
    sales = read_csv_typed(spark, sales_csv, SALES_SCHEMA)
    requests = read_csv_typed(spark, requests_csv, REQUESTS_SCHEMA)
    sales.write.mode("errorifexists").parquet(f"{out}/daily_sales")
    requests.write.mode("errorifexists").parquet(f"{out}/forecast_requests")
    return spark.read.schema(SALES_SCHEMA).parquet(f"{out}/daily_sales")
