"""Named input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of each input table, in stored order.
TABLE_COLUMNS = {
    "accounts": ["account_id", "account_closed", "is_test_account", "in_house_account", "cod_only"],
    "order_headers": ["order_id", "doctor_id", "date_invoiced_local_dts", "due_date_local_dts",
                      "origin_facility_id", "order_type"],
    "order_lines": ["order_id", "order_product_id", "product_id", "total_charge", "quantity",
                    "transaction_type", "discount", "remake_discount", "discount_id"],
    "product_catalog": ["product_id", "pf_product_group", "pf_product_line", "pf_department_id",
                        "pf_is_actual_unit"],
    "product_line_lists": ["list_name", "product_line"],
    "daily_sales": ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"],
    "forecast_requests": ["id", "date", "store_nbr", "item_nbr", "onpromotion"],
    "stores": ["store_nbr", "city", "state", "type", "cluster"],
    "store_traffic": ["date", "store_nbr", "transactions"],
    "item_catalog": ["item_nbr", "family", "class", "perishable"],
    "oil_prices": ["date", "dcoilwtico"],
    "holiday_events": ["date", "type", "locale", "locale_name", "description", "transferred"],
    "label_cutoffs": ["cutoff"],
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    df = spark.read.parquet(table_path(folder, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).daily_sales``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
