"""Pipeline monitoring over the run log and the landed-file manifest.

The run log holds one row per load attempt. Its size grows with files times
attempts, not with sales rows, so the one ordering over the whole log (the gap
since the previous attempt) is a single window over log rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import round_ratio
from ledgerspark.operators.headers import check_headers
from ledgerspark.schema import STATUS_SUCCESS

LATE_AFTER_DAYS = 10

# Year and month at the start of a monthly file's name.
FILE_MONTH = r"^([0-9]{4})_(0[1-9]|1[0-2])_"


def run_log_view(log: DataFrame) -> DataFrame:
    """The run log with its rejection rate and whole seconds since the previous attempt.

    Attempts are ordered by run time, then ``log_id``; each time is truncated
    to the second before the difference; the first attempt has no gap.
    """
    order = Window.orderBy("run_timestamp", "log_id")
    seconds = F.unix_seconds(F.col("run_timestamp"))
    return log.select(
        "log_id",
        "run_timestamp",
        "source_file",
        "rows_raw",
        "rows_clean",
        "rows_rejected",
        round_ratio(F.col("rows_rejected"), F.col("rows_raw"), 2, times=100).alias("rejection_rate_pct"),
        "status",
        "error_message",
        (seconds - F.lag(seconds).over(order)).alias("seconds_since_last_run"),
    )


def latest_runs(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest attempts with their monitoring columns.

    Only one more attempt is needed for the gaps, so the log is cut to ``n + 1`` rows before it is ordered.
    """
    newest = log.orderBy(F.col("run_timestamp").desc(), F.col("log_id").desc()).limit(n + 1)
    return (
        run_log_view(newest)
        .orderBy(F.col("run_timestamp").desc(), F.col("log_id").desc())
        .limit(n)
        .select("log_id", "run_timestamp", "source_file", "status", "rejection_rate_pct", "seconds_since_last_run")
    )


def load_health(log: DataFrame) -> DataFrame:
    """One row: attempts, success rate, files loaded, rows loaded and rejected by each file's latest success, last run."""
    ok = F.col("status") == F.lit(STATUS_SUCCESS)
    per_file = log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.count_if(ok).alias("_ok"),
        F.max("run_timestamp").alias("_last_run"),
        F.max_by(F.struct("rows_clean", "rows_rejected"), F.when(ok, F.struct("run_timestamp", "log_id"))).alias(
            "_last"
        ),
    )
    loaded = F.col("_ok") > 0
    g = per_file.agg(
        F.sum("_attempts").alias("attempts"),
        F.sum("_ok").alias("_ok"),
        F.count_if(loaded).alias("files_loaded"),
        F.sum(F.when(loaded, F.col("_last.rows_clean"))).alias("rows_loaded"),
        F.sum(F.when(loaded, F.col("_last.rows_rejected"))).alias("rows_rejected"),
        F.max("_last_run").alias("last_run"),
    )
    return g.select(
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        round_ratio(F.col("_ok"), F.col("attempts"), 2, times=100).alias("success_pct"),
        "files_loaded",
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
        "last_run",
    )


def file_status_distribution(log: DataFrame) -> DataFrame:
    """Attempts, distinct files and share of all attempts for each load status."""
    g = log.groupBy("status").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("source_file").alias("files")
    )
    total = F.sum("attempts").over(Window.partitionBy(F.lit(1)))
    return g.select("status", "attempts", "files", round_ratio(F.col("attempts"), total, 2, times=100).alias("share_pct"))


def failed_file_retries(log: DataFrame) -> DataFrame:
    """Files with failed attempts: how many, the first failure, the latest status and whether a later success came."""
    ok = F.col("status") == F.lit(STATUS_SUCCESS)
    failed = ~F.coalesce(ok, F.lit(False))
    when_key = F.struct("run_timestamp", "log_id")
    g = log.groupBy("source_file").agg(
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("run_timestamp"))).alias("first_failure"),
        F.max_by("status", when_key).alias("last_status"),
        F.max(F.when(ok, F.col("run_timestamp"))).alias("_last_success"),
        F.max_by(F.when(failed, F.col("error_message")), F.when(failed, when_key)).alias("last_error"),
    )
    return g.filter(F.col("failures") > 0).select(
        "source_file",
        "failures",
        "first_failure",
        "last_status",
        F.coalesce(F.col("_last_success") > F.col("first_failure"), F.lit(False)).alias("recovered"),
        "last_error",
    )


def file_arrival_lateness(files: DataFrame, *, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """For files named ``yyyy_MM_...``: whole days from the end of their month to landing, and a late flag."""
    year = F.regexp_extract("source_file", FILE_MONTH, 1).cast("int")
    month = F.regexp_extract("source_file", FILE_MONTH, 2).cast("int")
    next_year = year + F.when(month == 12, F.lit(1)).otherwise(F.lit(0))
    next_month = F.when(month == 12, F.lit(1)).otherwise(month + F.lit(1))
    month_end = F.make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    micros = F.unix_micros(F.col("landed_at")) - F.unix_micros(month_end)
    day = F.lit(86_400_000_000)
    # The remainder keeps the sign of the dividend, so this truncates toward zero exactly.
    days = ((micros - micros % day) / day).cast("int")
    return files.filter(F.col("source_file").rlike(FILE_MONTH)).select(
        "source_file",
        F.format_string("%04d-%02d", year, month).alias("file_month"),
        "landed_at",
        days.alias("days_after_month_end"),
        (days > F.lit(late_after_days)).alias("late"),
    )


def feed_quality_trend(files: DataFrame, quality: DataFrame) -> DataFrame:
    """Per feed and landing month: files, header failures, raw and clean rows, and the reject mix.

    ``files`` is the landing manifest (``drop_files``); ``quality`` is the
    per-file dry-run report (:func:`ledgerspark.operators.cleaning.drop_quality_report`).
    Files without rows count with zeros.
    """
    checked = check_headers(files.select("source_file", "header")).select("source_file", "passed")
    j = (
        files.select("source_file", "feed_id", F.date_format("landed_at", "yyyy-MM").alias("landed_month"))
        .join(checked, "source_file", "left")
        .join(quality, "source_file", "left")
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    g = j.groupBy("feed_id", "landed_month").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("passed")).alias("header_failures"),
        F.sum(z("rows_raw")).cast("long").alias("rows_raw"),
        F.sum(z("rows_clean")).cast("long").alias("rows_clean"),
        F.sum(z("duplicates_removed")).cast("long").alias("duplicates"),
        F.sum(z("bad_dates_dropped")).cast("long").alias("bad_dates"),
        F.sum(z("corrupt_prices_dropped")).cast("long").alias("bad_prices"),
        F.sum(z("rule_violations_dropped")).cast("long").alias("rule_violations"),
    )
    return g.withColumn(
        "rejection_pct", round_ratio(F.col("rows_raw") - F.col("rows_clean"), F.col("rows_raw"), 2, times=100)
    )


def month_completeness(files: DataFrame, fact: DataFrame) -> DataFrame:
    """For each month, the feeds whose sales the fact should hold and those it lacks.

    A feed is expected every month from its first file's month to the last month of any file. It is
    there if at least one of its files of that month, resent ones too, has rows in the fact.
    """
    named = files.where(F.col("source_file").rlike(FILE_MONTH))
    month = F.to_date(F.concat(F.substring("source_file", 1, 4), F.lit("-"), F.substring("source_file", 6, 2), F.lit("-01")))
    dated = named.select("feed_id", "source_file", month.alias("month"))
    loaded = dated.join(fact.select("source_file").distinct(), "source_file", "left_semi").select("feed_id", "month").distinct()
    last = dated.select(F.max("month")).scalar()
    expected = dated.groupBy("feed_id").agg(F.min("month").alias("first"))
    expected = expected.select("feed_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    state = expected.join(loaded.withColumn("there", F.lit(True)), ["feed_id", "month"], "left")
    missing = F.sort_array(F.collect_list(F.when(F.col("there").isNull(), F.col("feed_id"))))
    counted = state.groupBy("month").agg(F.count("*").alias("expected_feeds"), F.count("there").alias("loaded_feeds"), missing.alias("missing_feeds"))
    return counted.select(
        F.date_format("month", "yyyy-MM").alias("file_month"), "expected_feeds", "loaded_feeds", "missing_feeds", (F.size("missing_feeds") == 0).alias("complete")
    )
