"""Catalog objects for readers: same rows as the operators, live views, and a summary that a failed rebuild leaves alone."""

from __future__ import annotations

import uuid

import pytest
from duck_compare import rows_of_spark
from pyspark.sql import functions as F

from ledgerspark.operators import monitoring, views
from ledgerspark.plans import publishing
from ledgerspark.plans import warehouse as wh_tables
from ledgerspark.sources import tables


@pytest.fixture(scope="module")
def wh(spark, data_root, tmp_path_factory):
    tag, odd = uuid.uuid4().hex[:8], str(data_root / "odd")
    made = wh_tables.create_tables(spark, f"publish_fact_{tag}", f"publish_log_{tag}", str(tmp_path_factory.mktemp("publish")))
    wh_tables.seed_fact(tables.sales_fact(spark, odd), made)
    wh_tables.seed_log(tables.load_history(spark, odd), made)
    return made


def test_published_objects_hold_the_operators_rows_and_views_follow_the_fact(spark, wh, tmp_path):
    publishing.publish_reporting_tables(spark, wh, str(tmp_path))
    fact, log = wh_tables.read_fact(spark, wh), wh_tables.read_log(spark, wh)
    clean = views.clean_transactions(fact)
    wanted = {
        "vw_clean_transactions": clean,
        "vw_monthly_summary": views.monthly_summary(clean),
        "vw_salesperson_performance": views.salesperson_performance(clean),
        "vw_pipeline_log": monitoring.run_log_view(log),
        "monthly_analytics": views.monthly_analytics(fact),
    }
    for name, df in wanted.items():
        assert spark.table(name).columns == df.columns
        assert rows_of_spark(spark.table(name)) == rows_of_spark(df), name

    before = {r.object_name: r.row_count for r in publishing.published_objects(spark).collect()}
    wh_tables.append_fact(fact.where("unit_price > 0").limit(1).withColumn("source_file", F.lit("later.csv")), wh)
    after = {r.object_name: r.row_count for r in publishing.published_objects(spark).collect()}
    assert after["vw_clean_transactions"] == before["vw_clean_transactions"] + 1
    assert after["monthly_analytics"] == before["monthly_analytics"]


def test_a_failed_rebuild_leaves_the_old_summary_and_a_new_one_may_change_columns(spark, tmp_path):
    table = f"summary_{uuid.uuid4().hex[:8]}"
    publishing.publish_summary(spark, spark.range(3), table, str(tmp_path))
    with pytest.raises(Exception, match="made to fail"):
        publishing.publish_summary(spark, spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), table, str(tmp_path))
    assert spark.table(table).count() == 3
    publishing.publish_summary(spark, spark.range(5), table, str(tmp_path))
    assert spark.table(table).count() == 5
    publishing.publish_summary(spark, spark.range(2).select("id", F.lit("x").alias("more")), table, str(tmp_path))
    assert [tuple(r) for r in spark.table(table).orderBy("id").collect()] == [(0, "x"), (1, "x")]
