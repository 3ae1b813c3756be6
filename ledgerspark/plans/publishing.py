"""Reporting objects in the catalog, for readers who query by name.

The four views are stored as SQL over the warehouse tables, so they follow later loads. The
monthly summary is a table. Each publication writes a whole new version of it to a folder of its own and
only then points the table there, so a reader sees the old summary or the new one, and a
failed rebuild changes nothing. Folders of older versions stay until an operator removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import views
from ledgerspark.plans import warehouse as wh_tables
from ledgerspark.plans.warehouse import Warehouse
from ledgerspark.schema import FACT_COLUMNS

SUMMARY_TABLE = "monthly_analytics"

# View name -> column that carries its revenue.
VIEWS = {
    "vw_clean_transactions": "net_revenue",
    "vw_monthly_summary": "total_revenue",
    "vw_salesperson_performance": "total_revenue",
    "vw_pipeline_log": None,
}


def _rounded(top: str, bottom: str, digits: int) -> str:
    """SQL for ``top / bottom`` of whole numbers, rounded half away from zero; null for a zero ``bottom``."""
    n, d = f"CAST({top} AS DECIMAL(38,0))", f"CAST({bottom} AS DECIMAL(38,0))"
    whole = f"2 * abs({n}) * {10**digits} + abs({d})"
    units = f"({whole} - ({whole}) % (2 * abs({d}))) / (2 * abs({d}))"
    return f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) AS INT) * CAST(CAST({units} AS DECIMAL(38,0)) AS DOUBLE) / {10**digits}D END"


def _mean(column: str) -> str:
    return _rounded(f"sum({column}) * 100", f"count({column}) * 100", 2)


def view_statements(wh: Warehouse, database: str) -> dict[str, str]:
    """The SELECT statement of each view."""
    repaired = {
        "region": "array_join(transform(split(region, ' '), w -> concat(upper(left(w, 1)), lower(substring(w, 2)))), ' ')",
        "units_sold": "try_cast(abs(CAST(units_sold AS BIGINT)) AS INT)",
        "product_name": f"coalesce(product_name, concat(product_category, '{views.VIEW_UNKNOWN_PRODUCT}'))",
    }
    columns = ", ".join(f"{repaired.get(c, c)} AS {c}" for c in FACT_COLUMNS if c != "cost_per_unit")
    clean = f"{database}.vw_clean_transactions"
    months = ", ".join(views.MONTH_KEYS)
    people = f"{months}, region, salesperson_id, salesperson_name"
    # Both sides in hundredths; the mean target is the sum over the count.
    against = "sum(net_revenue) * 10 * count(monthly_target) - sum(monthly_target) * {} "
    reached = "coalesce(sum(monthly_target) <> 0 AND (" + against + ") * sign(sum(monthly_target)) >= 0, false)"
    band = f"CASE WHEN {reached.format(10)} THEN '{views.BAND_ON}' WHEN {reached.format(8)} THEN '{views.BAND_NEAR}' ELSE '{views.BAND_BELOW}' END"
    achieved = _rounded("sum(net_revenue) * 100 * count(monthly_target) * 100", "sum(monthly_target) * 100", 1)
    mean_target = "CAST(round(CAST(sum(monthly_target) AS DECIMAL(20,2)) / CAST(nullif(count(monthly_target), 0) AS DECIMAL(10,0)), 10) AS DOUBLE)"
    return {
        "vw_clean_transactions": f"SELECT {columns} FROM {wh.fact_table} WHERE unit_price > 0",
        "vw_monthly_summary": f"""
            SELECT {months}, sum(net_revenue) AS total_revenue, sum(gross_profit) AS total_profit, CAST(sum(units_sold) AS BIGINT) AS total_units,
              count(DISTINCT transaction_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers, {_mean("profit_margin_pct")} AS avg_margin
            FROM {clean} GROUP BY {months}""",
        "vw_salesperson_performance": f"""
            SELECT {people}, sum(net_revenue) AS total_revenue, {mean_target} AS monthly_target, {achieved} AS target_achievement_pct,
              sum(gross_profit) AS total_profit, {_mean("profit_margin_pct")} AS avg_margin, count(DISTINCT transaction_id) AS total_transactions,
              count(DISTINCT customer_id) AS unique_customers, count_if(return_flag) AS return_count, {band} AS performance_band
            FROM {clean} GROUP BY {people}""",
        "vw_pipeline_log": f"""
            SELECT log_id, run_timestamp, source_file, rows_raw, rows_clean, rows_rejected, {_rounded("rows_rejected * 100", "rows_raw", 2)} AS rejection_rate_pct,
              status, error_message,
              unix_seconds(run_timestamp) - lag(unix_seconds(run_timestamp)) OVER (ORDER BY run_timestamp, log_id) AS seconds_since_last_run
            FROM {wh.log_table}""",
    }


def publish_summary(spark: SparkSession, summary: DataFrame, table: str, folder: str) -> None:
    """Replaces the table with ``summary``, columns included, once all of it is written below ``folder``."""
    version = f"{folder.rstrip('/')}/version-{uuid.uuid4().hex}"
    summary.write.parquet(version)
    location = version.replace("'", "\\'")
    if spark.catalog.tableExists(table):
        if spark.table(table).schema == spark.read.parquet(version).schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")  # external: its files stay
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


def publish_reporting_tables(spark: SparkSession, wh: Warehouse, folder: str, database: str = "default") -> None:
    """Publishes the four views and the monthly summary in ``database``, replacing earlier ones."""
    publish_summary(spark, views.monthly_analytics(wh_tables.read_fact(spark, wh)), f"{database}.{SUMMARY_TABLE}", folder)
    for name, statement in view_statements(wh, database).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {statement}")


def published_objects(spark: SparkSession, database: str = "default") -> DataFrame:
    """Each published object as a reader finds it by name: its kind, rows and revenue."""
    found = None
    for name, revenue in {**VIEWS, SUMMARY_TABLE: "total_net_revenue"}.items():
        total = F.coalesce(F.sum(revenue), F.lit(0)) if revenue else F.lit(None)
        kind = "view" if name in VIEWS else "table"
        row = spark.table(f"{database}.{name}").agg(F.count("*").alias("row_count"), total.cast("decimal(38,2)").alias("revenue"))
        row = row.select(F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "row_count", "revenue")
        found = found.union(row) if found else row
    return found
