"""Reading the stored tables of a sales warehouse folder.

Each table is a Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_DROPS = "sales_drops"
DROP_FILES = "drop_files"
SALES_FACT = "sales_fact"
LOAD_HISTORY = "load_history"
PRODUCTS = "products"
SALESPEOPLE = "salespeople"
REGION_TARGETS = "region_targets"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES_FACT)


def sales_drops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES_DROPS)


def drop_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DROP_FILES)


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOAD_HISTORY)


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCTS)


def salespeople(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALESPEOPLE)


def region_targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGION_TARGETS)
