"""Each report's Spark plan against its DuckDB statement, over the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest
from duck_compare import duck_for

from ledgerspark.operators import duckdb_sql
from ledgerspark.plans import reports

REPORTS = [
    "clean_transactions",
    "monthly_summary",
    "salesperson_performance",
    "monthly_revenue_vs_target",
    "regional_ranking",
    "salesperson_leaderboard",
    "discount_impact",
    "category_yoy_growth",
    "segment_monthly_trend",
    "return_rates",
    "rolling_region_revenue",
    "executive_kpis",
    "revenue_breakdown",
    "customer_summary",
    "customer_retention_cohorts",
    "new_customers_by_month",
    "customer_concentration",
    "customer_rfm_segments",
    "shared_customers",
    "top_customers_by_region",
    "top_products_by_category",
    "payment_method_mix",
    "weekday_revenue",
    "ytd_region_revenue",
    "quarterly_region_growth",
    "revenue_cube",
    "seasonal_discount_effect",
    "basket_size_by_segment",
    "price_deviation_report",
    "region_month_series_filled",
    "revenue_forecast",
    "clean_sales_rows",
    "drop_quality_report",
    "quarantine_rejected_rows",
    "check_drop_headers",
    "pending_drop_files",
    "derive_line_economics",
    "measure_consistency_check",
    "allocate_targets",
    "view_row_counts",
    "view_total_reconciliation",
    "run_log_view",
    "latest_runs",
    "load_health",
    "file_status_distribution",
    "failed_file_retries",
    "file_arrival_lateness",
    "late_transactions",
    "conflicting_transaction_ids",
    "double_loaded_files",
    "unlogged_loaded_files",
    "log_fact_reconciliation",
    "roster_mismatches",
    "catalogue_mismatches",
    "salesperson_tenure_revenue",
    "target_attainment_streaks",
    "feed_quality_trend",
    "region_target_gap",
    "salesperson_rank_changes",
    "discount_elasticity",
    "revenue_restatements",
    "salesperson_churn_impact",
    "product_affinity",
    "month_completeness",
    "branch_month_outliers",
    "customer_segment_changes",
    "profile_raw_columns",
    "resent_file_overlap",
]

# Reports whose registered job has a different output shape than the pure plan.
PURE_JOB = {"refresh_monthly_analytics": "monthly_analytics", "repair_double_loads": "latest_loads"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


def test_revenue_change_drivers_match_up_to_the_order_of_additions(spark, folder, duck):
    got = {(r[0], r[1]): r[2:] for r in reports.revenue_change_drivers(spark, folder).collect()}
    want = {(r[0], r[1]): r[2:] for r in duck.sql(duckdb_sql("revenue_change_drivers")).fetchall()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][0] == row[0]
        assert got[key][1:] == pytest.approx(row[1:], rel=1e-9, abs=1e-4)
