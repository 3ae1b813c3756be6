"""The load pipeline on made-up drop files: incremental, forced, failures and the run log."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import ingest, maintenance
from ledgerspark.plans import warehouse as wh_tables
from ledgerspark.schema import LOG_SCHEMA, RAW_COLUMNS

HEADER = ",".join(RAW_COLUMNS)


def _raw_row(file, txn, price="100.00", date="10-01-2024"):
    values = dict.fromkeys(RAW_COLUMNS, None)
    values.update(
        transaction_id=txn, date=date, month="1", year="2024", region="north", salesperson_id="SP-1",
        salesperson_name="A B", product_category="Beauty", product_name="Kit", customer_segment="B2C",
        customer_id="CUST-1", units_sold="2", unit_price=price, discount_pct="0", gross_revenue="200.00",
        discount_amount="0.00", net_revenue="200.00", cost_per_unit="40.00", total_cost="80.00",
        gross_profit="120.00", profit_margin_pct="60.00", monthly_target="1000.00", return_flag="False",
        payment_method="UPI",
    )
    return tuple(values[c] for c in RAW_COLUMNS) + (file,)


@pytest.fixture()
def inputs(spark):
    # Made-up manifest: two good files, one lacking a column, one without bytes, one header-only.
    files = spark.createDataFrame(
        [
            ("f1.csv", HEADER),
            ("f2.csv", HEADER),
            ("bad.csv", HEADER.replace(",discount_pct", "")),
            ("zero.csv", None),
            ("empty.csv", HEADER),
        ],
        "source_file string, header string",
    )
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", source_file string"
    drops = spark.createDataFrame(
        [_raw_row("f1.csv", "T1"), _raw_row("f1.csv", "T2"), _raw_row("f1.csv", "T3", price="0"),
         _raw_row("f2.csv", "T4"), _raw_row("bad.csv", "T5")],
        schema,
    )
    return files, drops


@pytest.fixture()
def wh(spark, tmp_path):
    tag = tmp_path.name.replace("-", "_")[-20:]
    w = wh_tables.create_tables(spark, f"fact_{tag}", f"log_{tag}", str(tmp_path / "wh"))
    # An existing log row and an existing file that is not in the manifest.
    existing = spark.createDataFrame([(41, dt.datetime(2024, 1, 1), "old.csv", 1, 1, 0, "SUCCESS", "")], LOG_SCHEMA)
    wh_tables.append_log(existing, w)
    return w


def _fact_counts(spark, wh):
    return {r.source_file: r["count"] for r in wh_tables.read_fact(spark, wh).groupBy("source_file").count().collect()}


def test_incremental_load_and_rerun(spark, wh, inputs):
    files, drops = inputs
    report = {r.source_file: r for r in ingest.ingest_monthly_drops(spark, wh, files, drops).collect()}
    assert report["f1.csv"].status == "SUCCESS" and (report["f1.csv"].rows_raw, report["f1.csv"].rows_clean) == (3, 2)
    assert report["f1.csv"].rows_rejected == 1 and report["f1.csv"].error_message == ""
    assert report["bad.csv"].status == "FAILED" and "discount_pct" in report["bad.csv"].error_message
    assert report["zero.csv"].status == "FAILED" and report["zero.csv"].rows_raw == 0
    assert report["empty.csv"].status == "SUCCESS" and report["empty.csv"].rows_raw == 0
    assert _fact_counts(spark, wh) == {"f1.csv": 2, "f2.csv": 1}
    log = wh_tables.read_log(spark, wh).collect()
    assert sorted(r.log_id for r in log) == [41, 42, 43, 44, 45, 46]
    assert len({r.run_timestamp for r in log if r.log_id > 41}) == 1

    # Files in the fact are skipped; failed and empty files are retried.
    again = {r.source_file: r.status for r in ingest.ingest_monthly_drops(spark, wh, files, drops).collect()}
    assert set(again) == {"bad.csv", "zero.csv", "empty.csv"}
    assert _fact_counts(spark, wh) == {"f1.csv": 2, "f2.csv": 1}
    loaded_at = wh_tables.read_fact(spark, wh).select("source_file", "loaded_at").distinct().collect()
    assert len(loaded_at) == 2


def test_forced_reload_replaces_and_empties(spark, wh, inputs):
    files, drops = inputs
    ingest.ingest_monthly_drops(spark, wh, files, drops)
    stale = wh_tables.read_fact(spark, wh).filter(F.col("source_file") == "f1.csv").limit(1)
    wh_tables.append_fact(stale.withColumn("source_file", F.lit("keep.csv")).checkpoint(), wh)

    # f2's rows now all fail the rules, so its partition must end up empty.
    schema = drops.schema
    changed = drops.filter(F.col("source_file") != "f2.csv").unionByName(
        drops.sparkSession.createDataFrame([_raw_row("f2.csv", "T4", price="0")], schema)
    )
    first = {r.source_file: r for r in ingest.reload_drops_forced(spark, wh, files, changed).collect()}
    assert first["f2.csv"].status == "SUCCESS" and first["f2.csv"].rows_clean == 0
    assert _fact_counts(spark, wh) == {"f1.csv": 2, "keep.csv": 1}
    rows_before = sorted(tuple(r) for r in wh_tables.read_fact(spark, wh).drop("loaded_at").collect())
    ingest.reload_drops_forced(spark, wh, files, changed)
    rows_after = sorted(tuple(r) for r in wh_tables.read_fact(spark, wh).drop("loaded_at").collect())
    assert rows_before == rows_after


def test_error_messages_name_missing_columns_and_fit_the_log(spark, wh, inputs):
    _, drops = inputs
    wide = ",".join(f"extra_{i:04d}" for i in range(200))
    files = spark.createDataFrame([("wide.csv", wide)], "source_file string, header string")
    report = ingest.ingest_monthly_drops(spark, wh, files, drops).first()
    assert report.status == "FAILED" and all(c in report.error_message for c in RAW_COLUMNS)
    long_text = spark.createDataFrame([("x" * 600,)], "m string")
    assert len(long_text.select(ingest.log_message(F.col("m"))).first()[0]) == 500


def test_repair_keeps_latest_load(spark, wh, inputs):
    files, drops = inputs
    ingest.ingest_monthly_drops(spark, wh, files, drops)
    earlier = wh_tables.read_fact(spark, wh).filter(F.col("source_file") == "f1.csv").withColumn(
        "loaded_at", F.col("loaded_at") - F.expr("INTERVAL 1 DAY")
    )
    wh_tables.append_fact(earlier.checkpoint(), wh)
    assert _fact_counts(spark, wh)["f1.csv"] == 4
    repaired = {r.source_file: r.loads for r in maintenance.repair_double_loads(spark, wh).collect()}
    assert repaired == {"f1.csv": 2}
    assert _fact_counts(spark, wh) == {"f1.csv": 2, "f2.csv": 1}


def test_a_file_that_fails_to_write_does_not_stop_the_others(spark, wh, inputs):
    files, drops = inputs
    # Made-up failure: evaluating f2's rows raises, as a corrupt input split would.
    failing = drops.withColumn(
        "transaction_id",
        F.when(F.col("source_file") == "f2.csv", F.raise_error(F.lit("unreadable block"))).otherwise(F.col("transaction_id")),
    )
    report = {r.source_file: r for r in ingest.ingest_monthly_drops(spark, wh, files, failing).collect()}
    assert report["f1.csv"].status == "SUCCESS" and report["f1.csv"].rows_clean == 2
    assert report["f2.csv"].status == "LOAD_FAILED" and report["f2.csv"].rows_raw == 0
    assert "unreadable block" in report["f2.csv"].error_message and len(report["f2.csv"].error_message) <= 500
    assert _fact_counts(spark, wh) == {"f1.csv": 2}


def test_run_log_repair_logs_unlogged_files(spark, wh, inputs):
    files, drops = inputs
    ingest.ingest_monthly_drops(spark, wh, files, drops)
    # A file whose rows reached the fact without a log row, as after a crash between the two writes.
    orphan = wh_tables.read_fact(spark, wh).filter(F.col("source_file") == "f1.csv").withColumn("source_file", F.lit("orphan.csv"))
    wh_tables.append_fact(orphan.checkpoint(), wh)
    repaired = {r.source_file: r.fact_rows for r in maintenance.repair_run_log(spark, wh).collect()}
    assert repaired == {"orphan.csv": 2}
    logged = wh_tables.read_log(spark, wh).filter(F.col("source_file") == "orphan.csv").collect()
    assert [(r.status, r.rows_clean, r.rows_rejected) for r in logged] == [("SUCCESS", 2, 0)]
    assert maintenance.repair_run_log(spark, wh).count() == 0


def test_bad_files_among_many_fail_alone(spark, wh, inputs):
    _, drops = inputs
    names = [f"m{i}.csv" for i in range(12)]
    files = spark.createDataFrame([(n, HEADER) for n in names], "source_file string, header string")
    rows = spark.createDataFrame([_raw_row(n, f"T-{n}") for n in names], drops.schema)
    bad = F.col("source_file").isin("m3.csv", "m8.csv")
    # Made-up failure: reading a row of two of the files raises.
    failing = rows.withColumn("transaction_id", F.when(bad, F.raise_error(F.lit("unreadable block"))).otherwise(F.col("transaction_id")))
    report = {r.source_file: r.status for r in ingest.ingest_monthly_drops(spark, wh, files, failing).collect()}
    assert {n for n, status in report.items() if status == "LOAD_FAILED"} == {"m3.csv", "m8.csv"}
    assert set(_fact_counts(spark, wh)) == set(names) - {"m3.csv", "m8.csv"}


def test_tables_are_listed_and_stamp_their_load_time(spark, wh):
    assert sorted(r.name for r in wh_tables.list_tables(spark, wh).collect()) == sorted([wh.fact_table, wh.log_table])
    spark.sql(
        f"INSERT INTO {wh.log_table} (log_id, source_file, rows_raw, rows_clean, rows_rejected, status, error_message) "
        "VALUES (99, 'manual.csv', 0, 0, 0, 'FAILED', 'typed in by hand')"
    )
    row = wh_tables.read_log(spark, wh).filter("log_id = 99").first()
    assert row.run_timestamp is not None


def test_many_small_files_share_data_files_and_are_replaced_alone(spark, wh, inputs, tmp_path):
    _, drops = inputs
    names = [f"s{i}.csv" for i in range(150)]
    files = spark.createDataFrame([(n, HEADER) for n in names], "source_file string, header string").coalesce(1)
    rows = spark.createDataFrame([_raw_row(n, f"T-{n}") for n in names], drops.schema).coalesce(2)
    ingest.ingest_monthly_drops(spark, wh, files, rows)
    assert _fact_counts(spark, wh) == dict.fromkeys(names, 1)
    assert len(spark.table(wh.fact_table).inputFiles()) <= wh_tables.FILE_GROUPS

    # One file now has two rows, another none, and each shares its data file with others.
    new = [_raw_row("s1.csv", "T-new"), _raw_row("s1.csv", "T-more"), _raw_row("s2.csv", "T-s2.csv", price="0")]
    ingest.reload_drops_forced(spark, wh, files.where("source_file IN ('s1.csv', 's2.csv')"), spark.createDataFrame(new, drops.schema))
    assert _fact_counts(spark, wh) == {n: 1 + (n == "s1.csv") for n in names if n != "s2.csv"}


def test_fact_rows_are_dealt_out_without_sorting_them_in_memory(spark, wh):
    plan = wh_tables._for_write(wh_tables.read_fact(spark, wh))._jdf.queryExecution().executedPlan().toString()
    shares = [int(n) for n in re.findall(r"hashpartitioning\(file_group#\d+, (\d+)\)", plan)]
    assert shares and max(shares) <= 200  # the default of spark.shuffle.sort.bypassMergeThreshold
