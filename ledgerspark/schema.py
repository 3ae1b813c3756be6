"""Column lists and types of the sales data model.

A monthly drop is a headed CSV whose 24 data columns arrive as nullable
strings; the cleaned sales fact adds the parsed date, the ``yyyy-MM`` month
key and the load lineage (27 columns); the run log keeps one row per load
attempt.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The 24 data columns of a monthly drop file, in file order.
RAW_COLUMNS = (
    "transaction_id",
    "date",
    "month",
    "year",
    "region",
    "salesperson_id",
    "salesperson_name",
    "product_category",
    "product_name",
    "customer_segment",
    "customer_id",
    "units_sold",
    "unit_price",
    "discount_pct",
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "cost_per_unit",
    "total_cost",
    "gross_profit",
    "profit_margin_pct",
    "monthly_target",
    "return_flag",
    "payment_method",
)


# Money and percent columns of the drop, parsed as decimal(18,2).
DECIMAL_COLUMNS = (
    "unit_price",
    "discount_pct",
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "cost_per_unit",
    "total_cost",
    "gross_profit",
    "profit_margin_pct",
    "monthly_target",
)

_STRING_FACT = (
    "region",
    "salesperson_id",
    "salesperson_name",
    "product_category",
    "product_name",
    "customer_segment",
    "customer_id",
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("yearmonth", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in _STRING_FACT],
        T.StructField("units_sold", T.IntegerType()),
        *[T.StructField(c, MONEY) for c in DECIMAL_COLUMNS],
        T.StructField("return_flag", T.BooleanType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The 27 columns of the sales fact, in table order.
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# The fact without its load time: what a cleaned drop row carries.
CLEAN_COLUMNS = FACT_COLUMNS[:-1]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("rows_raw", T.LongType()),
        T.StructField("rows_clean", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)

# Widest text each fact column may hold in the warehouse; the staged-CSV load
# skips rows that exceed them.
STRING_WIDTHS = {
    "transaction_id": 30,
    "yearmonth": 8,
    "region": 20,
    "salesperson_id": 10,
    "salesperson_name": 100,
    "product_category": 50,
    "product_name": 100,
    "customer_segment": 10,
    "customer_id": 15,
    "payment_method": 20,
    "source_file": 200,
}

# Longest error message the run log stores.
ERROR_MESSAGE_WIDTH = 500

STATUS_SUCCESS = "SUCCESS"
STATUS_FAILED = "FAILED"
STATUS_LOAD_FAILED = "LOAD_FAILED"
