"""Named jobs over a warehouse folder: each takes ``(spark, folder)`` and returns a DataFrame.

A folder holds the stored tables as ``<folder>/<table>.parquet`` (see
:mod:`ledgerspark.sources.tables`). Every job reads whole tables and composes
the operators; nothing runs until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import (
    affinity,
    approx,
    audit,
    changes,
    cleaning,
    customers,
    economics,
    headers,
    monitoring,
    profiles,
    revenue,
    risk,
    series,
    views,
)
from ledgerspark.plans import ingest, maintenance
from ledgerspark.sources import tables


def _view(spark: SparkSession, folder: str) -> DataFrame:
    return views.clean_transactions(tables.sales_fact(spark, folder))


# Views and the summary table.


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _view(spark, folder)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return views.monthly_summary(_view(spark, folder))


def salesperson_performance(spark: SparkSession, folder: str) -> DataFrame:
    return views.salesperson_performance(_view(spark, folder))


def monthly_analytics(spark: SparkSession, folder: str) -> DataFrame:
    return views.monthly_analytics(tables.sales_fact(spark, folder))


def view_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return views.view_row_counts(tables.sales_fact(spark, folder))


def view_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return views.view_total_reconciliation(tables.sales_fact(spark, folder))


# Revenue reports.


def monthly_revenue_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue_vs_target(_view(spark, folder))


def regional_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.regional_ranking(_view(spark, folder))


def salesperson_leaderboard(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    return revenue.salesperson_leaderboard(_view(spark, folder), year)


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.discount_impact(_view(spark, folder))


def category_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.category_yoy_growth(_view(spark, folder))


def segment_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.segment_monthly_trend(_view(spark, folder))


def return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.return_rates(_view(spark, folder))


def rolling_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.rolling_region_revenue(_view(spark, folder))


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.executive_kpis(_view(spark, folder))


def revenue_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_breakdown(_view(spark, folder))


def region_target_gap(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.region_target_gap(views.salesperson_performance(_view(spark, folder)))


def salesperson_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.salesperson_rank_changes(_view(spark, folder))


def seasonal_discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.seasonal_discount_effect(_view(spark, folder))


def basket_size_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.basket_size_by_segment(_view(spark, folder))


def price_deviation_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.price_deviation_report(_view(spark, folder), tables.products(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.payment_method_mix(_view(spark, folder))


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.weekday_revenue(_view(spark, folder))


def ytd_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.ytd_region_revenue(_view(spark, folder))


def quarterly_region_growth(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.quarterly_region_growth(_view(spark, folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_cube(_view(spark, folder))


# Customers.


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_summary(_view(spark, folder))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention_cohorts(_view(spark, folder))


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_concentration(customers.customer_summary(_view(spark, folder)))


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    view = _view(spark, folder)
    return customers.customer_rfm_segments(customers.customer_summary(view), view)


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_customers_by_month(_view(spark, folder))


def shared_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.shared_customers(_view(spark, folder))


def top_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers_by_region(_view(spark, folder))


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_products_by_category(_view(spark, folder))


# Series.


def region_month_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    return series.region_month_series_filled(_view(spark, folder))


def smoothed_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return series.smoothed_region_revenue(series.region_month_series_filled(_view(spark, folder)))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return series.revenue_forecast(series.region_month_series_filled(_view(spark, folder)))


# Cleaning and loading, read-only.


def clean_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales_rows(tables.sales_drops(spark, folder))


def drop_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_quality_report(tables.sales_drops(spark, folder))


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quarantine_rejected_rows(tables.sales_drops(spark, folder))


def check_drop_headers(spark: SparkSession, folder: str) -> DataFrame:
    return headers.check_headers(tables.drop_files(spark, folder))


def pending_drop_files(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.pending_files(tables.drop_files(spark, folder), tables.sales_fact(spark, folder)).select(
        "source_file", "feed_id", "landed_at"
    )


def latest_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The fact as it reads once double loads are repaired: each file's latest load only."""
    return maintenance.latest_load_rows(tables.sales_fact(spark, folder)).select(
        "transaction_id", "txn_date", "yearmonth", "customer_id", "net_revenue", "source_file", "loaded_at"
    )


# Line economics and targets.


def derive_line_economics(spark: SparkSession, folder: str) -> DataFrame:
    return economics.derive_line_economics(tables.sales_fact(spark, folder), tables.products(spark, folder))


def measure_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return economics.measure_consistency_check(tables.sales_fact(spark, folder), tables.products(spark, folder))


def allocate_targets(spark: SparkSession, folder: str) -> DataFrame:
    return economics.allocate_targets(tables.salespeople(spark, folder), tables.region_targets(spark, folder))


# Run log monitoring.


def run_log_view(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.run_log_view(tables.load_history(spark, folder))


def latest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.latest_runs(tables.load_history(spark, folder))


def load_health(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.load_health(tables.load_history(spark, folder))


def file_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.file_status_distribution(tables.load_history(spark, folder))


def failed_file_retries(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.failed_file_retries(tables.load_history(spark, folder))


def file_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.file_arrival_lateness(tables.drop_files(spark, folder))


# Audits.


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_transactions(tables.sales_fact(spark, folder))


def conflicting_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audit.conflicting_transaction_ids(tables.sales_fact(spark, folder))


def double_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.double_loaded_files(tables.sales_fact(spark, folder))


def unlogged_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unlogged_loaded_files(tables.sales_fact(spark, folder), tables.load_history(spark, folder))


def log_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audit.log_fact_reconciliation(tables.sales_fact(spark, folder), tables.load_history(spark, folder))


def roster_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return audit.roster_mismatches(tables.sales_drops(spark, folder), tables.salespeople(spark, folder))


def catalogue_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return audit.catalogue_mismatches(_view(spark, folder), tables.products(spark, folder))


# Approximate analytics and the return model.


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monthly_customers(_view(spark, folder))


def approx_transaction_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_transaction_value_quantiles(_view(spark, folder))


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_customers(tables.sales_drops(spark, folder))


def return_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return risk.return_risk_model(_view(spark, folder))


# Further reports on salespeople and feeds.


def salesperson_tenure_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.salesperson_tenure_revenue(_view(spark, folder), tables.salespeople(spark, folder))


def target_attainment_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.target_attainment_streaks(views.salesperson_performance(_view(spark, folder)))


def feed_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.feed_quality_trend(
        tables.drop_files(spark, folder), cleaning.drop_quality_report(tables.sales_drops(spark, folder))
    )


def discount_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.discount_elasticity(_view(spark, folder))


# What changed and why.


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return changes.revenue_restatements(_view(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return changes.revenue_change_drivers(_view(spark, folder))


def salesperson_churn_impact(spark: SparkSession, folder: str) -> DataFrame:
    return changes.salesperson_churn_impact(_view(spark, folder), tables.salespeople(spark, folder))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.product_affinity(_view(spark, folder), tables.products(spark, folder))


def month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.month_completeness(tables.drop_files(spark, folder), tables.sales_fact(spark, folder))


# What is odd in the deliveries.


def customer_segment_changes(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segment_changes(_view(spark, folder))


def resent_file_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return audit.resent_file_overlap(_view(spark, folder))


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_raw_columns(tables.sales_drops(spark, folder))


def branch_month_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.branch_month_outliers(_view(spark, folder), tables.drop_files(spark, folder))
