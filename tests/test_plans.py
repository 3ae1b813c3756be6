"""Physical plan checks: filters reach the scan, scans read only needed columns, no Python in hot paths."""

from __future__ import annotations

import pytest

from ledgerspark.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "monthly_revenue_vs_target",
        "regional_ranking",
        "salesperson_leaderboard",
        "discount_impact",
        "return_rates",
        "customer_summary",
        "customer_concentration",
        "top_customers_by_region",
        "clean_sales_rows",
        "drop_quality_report",
        "revenue_forecast",
        "approx_top_customers",
    ],
)
def test_no_python_in_plan(spark, sf01, name):
    plan = _plan(getattr(reports, name)(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_view_filter_reaches_the_scan_and_columns_are_pruned(spark, sf01):
    plan = _plan(reports.monthly_revenue_vs_target(spark, sf01))
    assert "GreaterThan(unit_price,0.00)" in plan
    assert "customer_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_a_small_run_reads_only_its_own_fact_partitions(spark, sf01, tmp_path):
    from ledgerspark.plans import ingest
    from ledgerspark.plans import warehouse as wh_tables
    from ledgerspark.sources import tables

    tag = tmp_path.name.replace("-", "_")[-20:]
    wh = wh_tables.create_tables(spark, f"pfact_{tag}", f"plog_{tag}", str(tmp_path / "wh"))
    wh_tables.seed_fact(tables.sales_fact(spark, sf01), wh)
    run = spark.createDataFrame([("2022_01_sales_b00000.csv",)], "source_file string")
    rows = ingest.run_files(spark, wh, run)
    assert rows.count() > 0
    assert "dynamicpruning" in rows._jdf.queryExecution().executedPlan().toString().lower()


def test_broadcast_only_within_the_checked_bound(spark):
    from pyspark.sql import functions as F

    from ledgerspark.operators.joins import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("k", F.col("id") % 7)
        small = spark.range(7).withColumnRenamed("id", "k")
        hinted = big.join(bounded_broadcast(small, 10), "k")
        plain = big.join(bounded_broadcast(small, 5), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(plain)
        assert hinted.count() == plain.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
