"""Run-log monitoring on made-up attempts: gaps in whole seconds, latest successes, retries and lateness."""

from __future__ import annotations

import datetime as dt

from ledgerspark.operators import monitoring
from ledgerspark.schema import LOG_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_gaps_use_whole_seconds_and_ties_order_by_id(spark):
    log = _log(
        spark,
        [
            (2, T0 + dt.timedelta(seconds=1.1), "a", 10, 9, 1, "SUCCESS", ""),
            (1, T0 + dt.timedelta(seconds=0.9), "a", 0, 0, 0, "FAILED", "bad"),
            (3, T0 + dt.timedelta(seconds=1.1), "b", 0, 0, 0, "SUCCESS", None),
        ],
    )
    got = {r.log_id: (r.seconds_since_last_run, r.rejection_rate_pct) for r in monitoring.run_log_view(log).collect()}
    assert got == {1: (None, None), 2: (1, 10.0), 3: (0, None)}
    latest = [r.log_id for r in monitoring.latest_runs(log, n=2).collect()]
    assert latest == [3, 2]


def test_load_health_uses_each_files_latest_success(spark):
    log = _log(
        spark,
        [
            (1, T0, "a", 10, 8, 2, "SUCCESS", ""),
            (2, T0 + dt.timedelta(hours=1), "a", 10, 9, 1, "SUCCESS", ""),
            (3, T0 + dt.timedelta(hours=1), "b", 0, 0, 0, "FAILED", "x"),
            (4, T0 + dt.timedelta(hours=2), "c", 5, 5, 0, "LOAD_FAILED", "y"),
        ],
    )
    r = monitoring.load_health(log).first()
    assert (r.attempts, r.success_pct, r.files_loaded, r.rows_loaded, r.rows_rejected) == (4, 50.0, 1, 9, 1)
    assert r.last_run == T0 + dt.timedelta(hours=2)


def test_retries_and_recovery(spark):
    log = _log(
        spark,
        [
            (1, T0, "a", 0, 0, 0, "FAILED", "first"),
            (2, T0 + dt.timedelta(hours=1), "a", 0, 0, 0, "LOAD_FAILED", "second"),
            (3, T0 + dt.timedelta(hours=2), "a", 5, 5, 0, "SUCCESS", ""),
            (4, T0, "b", 0, 0, 0, "FAILED", None),
            (5, T0 + dt.timedelta(hours=1), "c", 5, 5, 0, "SUCCESS", ""),
        ],
    )
    got = {r.source_file: tuple(r)[1:] for r in monitoring.failed_file_retries(log).collect()}
    assert got == {"a": (2, T0, "SUCCESS", True, "second"), "b": (1, T0, "FAILED", False, None)}


def test_arrival_lateness(spark):
    files = spark.createDataFrame(
        [
            ("2024_01_sales_x.csv", dt.datetime(2024, 2, 11, 23, 0)),
            ("2024_12_sales_x.csv", dt.datetime(2025, 1, 11, 0, 0, 1)),
            ("2024_03_sales_x.csv", dt.datetime(2024, 3, 30)),
            ("2024_13_sales_x.csv", dt.datetime(2024, 3, 30)),
            ("notes.csv", dt.datetime(2024, 3, 30)),
        ],
        "source_file string, landed_at timestamp",
    )
    got = {r.source_file: (r.file_month, r.days_after_month_end, r.late) for r in monitoring.file_arrival_lateness(files).collect()}
    assert got == {
        "2024_01_sales_x.csv": ("2024-01", 10, False),
        "2024_12_sales_x.csv": ("2024-12", 10, False),
        "2024_03_sales_x.csv": ("2024-03", -2, False),
    }
