"""Incremental and forced loads of monthly drop files into the sales fact.

One run is a handful of Spark jobs, whatever the number of files:

1. the run manifest - landed files (all of them when forced, else those no
   fact row names yet), each with its header check - is checkpointed, so later
   writes to the fact cannot change which files the run covers;
2. the raw rows of files whose header passes are cleaned in one plan and
   written in one job, appended (incremental) or replacing those files'
   rows (forced);
3. per-file counts come from what was written: clean rows are the fact rows
   stamped with this run's load time, raw rows a count of the drop rows;
4. one run-log row per file is appended, ids continuing the log, and the
   report is read back from the log, so it stays what this run recorded.

A file whose header lacks a required column fails without touching the fact.
If the batch write itself fails, the set of files is halved until each bad
file stands alone, so only those are logged as load failures.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.operators import cleaning, headers
from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.plans import warehouse as wh_tables
from ledgerspark.plans.warehouse import Warehouse
from ledgerspark.schema import (
    ERROR_MESSAGE_WIDTH,
    FACT_COLUMNS,
    STATUS_FAILED,
    STATUS_LOAD_FAILED,
    STATUS_SUCCESS,
)
from ledgerspark.session import require_checkpoint_dir
from ledgerspark.sources import drops as drop_files

REPORT_COLUMNS = ("source_file", "status", "rows_raw", "rows_clean", "rows_rejected", "error_message")

# A run's file list is broadcast to the scans when it has at most this many files.
MAX_BROADCAST_FILES = 1_000_000

logger = logging.getLogger(__name__)


def run_files(spark: SparkSession, wh: Warehouse, names: DataFrame) -> DataFrame:
    """The fact rows of the named files.

    The comparison makes the name list selective in Spark's eyes, so the scan
    reads only the partitions with those files.
    """
    listed = names.filter(F.col("source_file") >= "").select("source_file", wh_tables.file_group())
    listed = bounded_broadcast(listed, MAX_BROADCAST_FILES)
    return wh_tables.stored_fact(spark, wh).join(listed, [wh_tables.PARTITION, "source_file"], "left_semi").select(*FACT_COLUMNS)


def _between_names(drops: DataFrame, names: DataFrame) -> DataFrame:
    """Raw rows from the first to the last of the named files, so that a scan can skip the row groups of others."""
    first, last = names.agg(F.min("source_file"), F.max("source_file")).first()
    return drops.filter(F.col("source_file").between(F.lit(first), F.lit(last)))


def pending_files(files: DataFrame, fact: DataFrame) -> DataFrame:
    """Landed files that no fact row names yet (exact names); earlier failures stay pending.

    The fact side is reduced to its distinct file names before the anti-join,
    so the shuffle carries one name per file and partition.
    """
    loaded = fact.select("source_file").distinct()
    return files.join(loaded, "source_file", "left_anti")


def log_message(message: Column) -> Column:
    """A run-log error message, cut to the width the log stores."""
    return F.substring(message, 1, ERROR_MESSAGE_WIDTH)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _run_manifest(files: DataFrame) -> DataFrame:
    checked = headers.check_headers(files.select("source_file", "header"))
    return checked.select(
        "source_file",
        "passed",
        headers.header_error(F.col("missing_columns")).alias("error"),
    )


def _write_clean(
    spark: SparkSession, wh: Warehouse, drops: DataFrame, names: DataFrame, loaded_at: dt.datetime, force: bool
) -> None:
    # ``names`` is the run's file list, already marked for broadcast when it is small.
    raw = drops.join(names, "source_file", "left_semi")
    rows = cleaning.clean_sales(raw, loaded_at)
    if force:
        wh_tables.replace_fact_files(rows, names, wh)
    else:
        wh_tables.append_fact(rows, wh)


def _write_with_retries(
    spark: SparkSession, wh: Warehouse, drops: DataFrame, passing: DataFrame, loaded_at: dt.datetime, force: bool
) -> DataFrame:
    """Writes the run's clean rows; if that fails, halves the set of files until each bad file stands alone.

    A failed job commits nothing, so a retry cannot double rows. If even a
    write without rows fails, the fault is not in the files, and the error is
    raised. Returns ``(source_file, load_error)`` per failed file.
    """
    code = F.xxhash64("source_file")
    failed = []
    halves = [(0, 0)]  # files whose hash starts with so many bits of this value
    while halves:
        bits, value = halves.pop()
        part = passing.filter(F.shiftrightunsigned(code, 64 - bits) == F.lit(value)) if bits else passing
        names = [r.source_file for r in part.select("source_file").distinct().limit(2).collect()]
        if not names:
            continue
        try:
            _write_clean(spark, wh, drops, part, loaded_at, force)
        except Exception as exc:
            if not bits:
                logger.warning("Writing all files at once failed; looking for the bad ones: %s", exc)
                _write_clean(spark, wh, drops, passing.limit(0), loaded_at, force)
            if len(names) == 1:
                failed.append((names[0], f"Load error: {exc}"))
            else:
                halves += [(bits + 1, 2 * value), (bits + 1, 2 * value + 1)]
    return spark.createDataFrame(failed, "source_file string, load_error string")


def load_files(
    spark: SparkSession,
    wh: Warehouse,
    files: DataFrame,
    drops: DataFrame,
    *,
    force: bool = False,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Loads drop files into the warehouse and logs every attempt; returns the per-file report.

    ``files`` lists landed files (``source_file``, ``header``); ``drops`` holds
    their raw rows (24 string columns and ``source_file``). Without ``force``
    only files absent from the fact are processed and a rerun does nothing;
    with ``force`` every listed file is processed and a successful file's fact
    rows are replaced, also when it now has no clean rows.
    """
    require_checkpoint_dir(spark)
    loaded_at = now or _utc_now()
    # Only the listed files matter: a short list prunes the fact to their partitions.
    todo = files if force else pending_files(files, run_files(spark, wh, files.select("source_file")))
    manifest = _run_manifest(todo).checkpoint(eager=True)

    passing = bounded_broadcast(manifest.filter("passed").select("source_file"), MAX_BROADCAST_FILES)
    drops = _between_names(drops, passing)
    errors = _write_with_retries(spark, wh, drops, passing, loaded_at, force).checkpoint(eager=True)

    stamp = F.lit(loaded_at).cast("timestamp")
    # Rows of this load only: the run's partitions, and within them the row
    # groups whose load-time statistics match. They are counted before stale
    # files are removed, which replaces data files that hold them.
    written = (
        run_files(spark, wh, passing)
        .filter(F.col("loaded_at") == stamp)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows_clean"))
        .checkpoint(eager=True)
    )
    raw_counts = (
        drops.select("source_file").join(passing, "source_file", "left_semi").groupBy("source_file").count()
    )
    if force:
        # Successful files that still hold rows but got none from this load.
        stale = (
            run_files(spark, wh, passing)
            .select("source_file")
            .distinct()
            .join(written, "source_file", "left_anti")
            .join(errors, "source_file", "left_anti")
            .checkpoint(eager=True)
        )
        wh_tables.remove_fact_files(stale, wh)

    report = (
        manifest.join(raw_counts, "source_file", "left")
        .join(written, "source_file", "left")
        .join(errors, "source_file", "left")
    )
    ok = F.col("passed") & F.col("load_error").isNull()
    status = (
        F.when(~F.col("passed"), F.lit(STATUS_FAILED))
        .when(F.col("load_error").isNotNull(), F.lit(STATUS_LOAD_FAILED))
        .otherwise(F.lit(STATUS_SUCCESS))
    )
    attempts = report.select(
        "source_file",
        status.alias("status"),
        F.when(ok, F.coalesce(F.col("count"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_raw"),
        F.when(ok, F.coalesce(F.col("rows_clean"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_clean"),
        F.coalesce(F.col("error"), F.col("load_error"), F.lit("")).alias("error_message"),
    )
    append_run_log(spark, wh, attempts, loaded_at)
    return (
        wh_tables.read_log(spark, wh)
        .filter(F.col("run_timestamp") == F.lit(loaded_at).cast("timestamp"))
        .join(manifest.select("source_file"), "source_file", "left_semi")
        .select(*REPORT_COLUMNS)
    )


def append_run_log(spark: SparkSession, wh: Warehouse, attempts: DataFrame, run_timestamp: dt.datetime) -> None:
    """Appends one run-log row per attempt, ids continuing after the log's current maximum.

    ``attempts`` holds ``source_file``, ``status``, ``rows_raw``, ``rows_clean``
    and ``error_message``; ids follow file-name order, ``rows_rejected`` is
    raw minus clean, and messages are cut to the stored width. The rows are
    checkpointed before the append, so the ids are fixed before the log grows.
    """
    previous = wh_tables.read_log(spark, wh).select(F.max("log_id")).scalar()
    # One row per file of this run: the numbering window is bounded by the run size.
    log_id = F.coalesce(previous, F.lit(0)) + F.row_number().over(Window.orderBy("source_file"))
    rows = attempts.select(
        log_id.cast("long").alias("log_id"),
        F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"),
        "source_file",
        "rows_raw",
        "rows_clean",
        (F.col("rows_raw") - F.col("rows_clean")).alias("rows_rejected"),
        "status",
        log_message(F.col("error_message")).alias("error_message"),
    ).checkpoint(eager=True)
    wh_tables.append_log(rows, wh)


def ingest_monthly_drops(
    spark: SparkSession, wh: Warehouse, files: DataFrame, drops: DataFrame, *, now: dt.datetime | None = None
) -> DataFrame:
    """Incremental load: files not yet in the fact are checked, cleaned, appended and logged."""
    return load_files(spark, wh, files, drops, force=False, now=now)


def reload_drops_forced(
    spark: SparkSession, wh: Warehouse, files: DataFrame, drops: DataFrame, *, now: dt.datetime | None = None
) -> DataFrame:
    """Forced reprocess of every listed file, replacing each successful file's fact rows."""
    return load_files(spark, wh, files, drops, force=True, now=now)


def log_written_files(spark: SparkSession, wh: Warehouse, files: DataFrame, drops: DataFrame) -> None:
    """Logs a success for each of ``files`` that is in the fact, as a crash before the log append leaves it."""
    written = run_files(spark, wh, files.select("source_file")).groupBy("source_file")
    written = written.agg(F.count("*").alias("rows_clean")).checkpoint(eager=True)
    if written.isEmpty():
        return
    raw = _between_names(drops, written).groupBy("source_file").agg(F.count("*").alias("rows_raw"))
    attempts = written.join(raw, "source_file", "left").select(
        "source_file",
        F.lit(STATUS_SUCCESS).alias("status"),
        F.coalesce("rows_raw", "rows_clean").alias("rows_raw"),
        "rows_clean",
        F.lit("").alias("error_message"),
    )
    append_run_log(spark, wh, attempts, _utc_now())


def ingest_folder(
    spark: SparkSession,
    wh: Warehouse,
    folder: str,
    *,
    pattern: str = "*.csv",
    force: bool = False,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Loads the CSV drop files landed in ``folder`` and returns the per-file report of those it tried.

    Only files that the fact lacks are opened (all, with ``force``). A file
    without bytes has no header and fails; an empty folder loads nothing.
    """
    landed = drop_files.landed_files(spark, folder, pattern)
    todo = landed if force else pending_files(landed, run_files(spark, wh, landed.select("source_file")))
    paths = [r.path for r in todo.select("path").collect()]
    if not paths:
        return spark.createDataFrame(
            [], "source_file string, status string, rows_raw long, rows_clean long, rows_rejected long, error_message string"
        )
    found = drop_files.read_headers(spark, paths).checkpoint(eager=True)
    manifest = todo.join(found.select("source_file", "header"), "source_file", "left").select("source_file", "header")
    return load_files(spark, wh, manifest, drop_files.read_drops(spark, paths, found), force=force, now=now)


def load_drop_folder(
    spark: SparkSession, wh: Warehouse, folder: str, *, pattern: str = "*.csv", force: bool = False
) -> DataFrame:
    """Loads a folder as :func:`ingest_folder` does and returns the run's totals.

    Always three rows: ``processed``, ``skipped`` (already in the fact) and
    ``failed`` files, with the rows read, loaded and rejected.
    """
    landed = drop_files.landed_files(spark, folder, pattern).select("source_file")
    report = ingest_folder(spark, wh, folder, pattern=pattern, force=force)
    tried = F.when(F.col("status") == STATUS_SUCCESS, "processed").otherwise("failed")
    outcomes = landed.join(report, "source_file", "left").select(
        F.when(F.col("status").isNull(), "skipped").otherwise(tried).alias("outcome"), "rows_raw", "rows_clean", "rows_rejected"
    )
    each = spark.createDataFrame([("processed",), ("skipped",), ("failed",)], "outcome string")
    files = F.count("*").alias("files")
    rows = [F.sum(c).alias(c) for c in ("rows_raw", "rows_clean", "rows_rejected")]
    return each.join(outcomes.groupBy("outcome").agg(files, *rows), "outcome", "left").na.fill(0)
