"""Invariants across runs: a forced reload equals a fresh load, and results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import ingest, reports
from ledgerspark.plans import warehouse as wh_tables
from ledgerspark.sources import tables


def _warehouse(spark, tmp_path, name):
    tag = f"{name}_{tmp_path.name.replace('-', '_')[-16:]}"
    return wh_tables.create_tables(spark, f"f_{tag}", f"l_{tag}", str(tmp_path / name))


def _content(spark, wh, files):
    fact = wh_tables.read_fact(spark, wh).join(files.select("source_file"), "source_file", "left_semi")
    return sorted((tuple(r) for r in fact.drop("loaded_at").collect()), key=repr)


def test_forced_reload_equals_fresh_load(spark, sf01, tmp_path):
    files, drops = tables.drop_files(spark, sf01), tables.sales_drops(spark, sf01)
    fresh = _warehouse(spark, tmp_path, "fresh")
    ingest.ingest_monthly_drops(spark, fresh, files, drops)
    seeded = _warehouse(spark, tmp_path, "seeded")
    wh_tables.seed_fact(tables.sales_fact(spark, sf01), seeded)
    ingest.reload_drops_forced(spark, seeded, files, drops)
    assert _content(spark, seeded, files) == _content(spark, fresh, files)
    # Files outside the manifest keep their rows.
    other = tables.sales_fact(spark, sf01).join(files.select("source_file"), "source_file", "left_anti")
    kept = wh_tables.read_fact(spark, seeded).join(files.select("source_file"), "source_file", "left_anti")
    assert other.count() == kept.count()


@pytest.mark.parametrize("name", ["customer_concentration", "drop_quality_report", "top_customers_by_region", "revenue_forecast"])
def test_results_do_not_depend_on_partitioning(spark, sf01, name):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return sorted((tuple(r) for r in getattr(reports, name)(spark, sf01).collect()), key=repr)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(1) == run(13)


def test_distributed_positions_match_single_task(spark, sf01):
    from ledgerspark.operators.customers import customer_summary
    from ledgerspark.operators.ranking import ordered_positions

    summary = customer_summary(reports.clean_transactions(spark, sf01)).filter(F.col("revenue") > 0)
    args = dict(descending=True, tiebreak=(F.col("customer_id").asc(),), weight="revenue")
    a = ordered_positions(summary, "revenue", single_task_rows=0, buckets=7, **args)
    b = ordered_positions(summary, "revenue", **args)
    cols = ["customer_id", "_pos", "_rank", "_cum", "_rows", "_total"]
    assert sorted(map(tuple, a.select(*cols).collect())) == sorted(map(tuple, b.select(*cols).collect()))
