"""Drop files as a stream: load each arriving file, keep running monthly totals, raise quality alerts.

Arrival notices - one row per landed file with its name, feed, landing time
and header line - are read as a Structured Streaming file source, in landing
order. Every micro-batch loads its files with the batch load of
:mod:`ledgerspark.plans.ingest`, so a file is loaded whole or not at all:

* progress is durable twice over: the stream checkpoint records which notices
  were consumed, and the run log records every file attempted;
* a micro-batch replayed after a crash skips files that the log settles, and
  only logs files whose rows are already in the fact, so a restart neither
  loses nor repeats rows;
* a file with a bad header is logged as failed once and never retried; one
  that failed to load is tried again with the next batch.

Running monthly revenue follows the run log: for each file loaded, its totals
by month replace those of an earlier load. Alerts are derived from the run-log
rows of all files of a batch and appended once per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions import round_ratio
from ledgerspark.plans import ingest, maintenance
from ledgerspark.plans import warehouse as wh_tables
from ledgerspark.plans.warehouse import Warehouse
from ledgerspark.schema import LOG_SCHEMA, STATUS_FAILED, STATUS_LOAD_FAILED, STATUS_SUCCESS

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("feed_id", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rejection_pct", T.DoubleType()),
    ]
)

HIGH_REJECTION = 0.05
SNAPSHOT = "batch_id"


def read_arrivals(spark: SparkSession, folder: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Arrival notices written to ``folder`` as Parquet files, streamed oldest first."""
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def alerts_from_log(log_rows: DataFrame, arrivals: DataFrame, *, threshold: float = HIGH_REJECTION) -> DataFrame:
    """Quality alerts for logged files: a failed header, a high rejection share, or no rows at all."""
    j = log_rows.join(arrivals.select("source_file", "landed_at"), "source_file")
    raw, rejected = F.col("rows_raw"), F.col("rows_rejected")
    ok = F.col("status") == F.lit(STATUS_SUCCESS)
    # rejected / raw > threshold, compared exactly in integers.
    per_mille = int(round(threshold * 1000))
    reason = (
        F.when(F.col("status") == F.lit(STATUS_FAILED), F.lit("bad_header"))
        .when(ok & (raw > 0) & (rejected * F.lit(1000) > raw * F.lit(per_mille)), F.lit("high_rejection"))
        .when(ok & (raw == 0), F.lit("empty_file"))
    )
    pct = F.when(reason == F.lit("high_rejection"), round_ratio(rejected, raw, 2, times=100))
    return j.select("source_file", "landed_at", reason.alias("reason"), pct.alias("rejection_pct")).filter(
        F.col("reason").isNotNull()
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts raised so far; none before the first one is written."""
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], ALERT_SCHEMA)


def _append_new_alerts(spark: SparkSession, alerts: DataFrame, alerts_path: str) -> None:
    known = read_alerts(spark, alerts_path).select("source_file")
    alerts.join(known, "source_file", "left_anti").write.mode("append").parquet(alerts_path)


def load_batch(
    spark: SparkSession,
    arrivals: DataFrame,
    drops: DataFrame,
    wh: Warehouse,
    alerts_path: str | None = None,
    landed: DataFrame | None = None,
) -> None:
    """Loads the files of one micro-batch of arrival notices; safe to replay after a stop at any point.

    A success or a bad header settles a file. With ``landed``, all notices so
    far, files that failed to load in an earlier batch are tried again.
    """
    log, status = wh_tables.read_log(spark, wh), F.col("status")
    if landed is not None:
        again = log.filter(status == STATUS_LOAD_FAILED).select("source_file")
        arrivals = arrivals.unionByName(landed.join(again, "source_file", "left_semi"))
    arrivals = arrivals.dropDuplicates(["source_file"]).checkpoint(eager=True)
    settled = log.filter(status.isin(STATUS_SUCCESS, STATUS_FAILED)).select("source_file")
    todo = arrivals.join(settled, "source_file", "left_anti").checkpoint(eager=True)
    if not todo.isEmpty():
        ingest.log_written_files(spark, wh, todo, drops)
        ingest.load_files(spark, wh, todo, drops)
    if alerts_path:
        _append_new_alerts(spark, alerts_from_log(wh_tables.read_log(spark, wh), arrivals), alerts_path)


def start_drop_ingest(
    spark: SparkSession,
    arrivals: DataFrame,
    drops: DataFrame,
    wh: Warehouse,
    checkpoint_location: str,
    *,
    alerts_path: str | None = None,
    landing: str | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Starts the stream that loads arriving drop files into the warehouse (and raises alerts).

    ``landing`` names the folder of the notices; without it, files that failed to load wait for a new notice.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        landed = session.read.schema(ARRIVAL_SCHEMA).parquet(landing) if landing else None
        load_batch(session, batch, drops, wh, alerts_path, landed)

    writer = arrivals.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def monthly_totals(fact_rows: DataFrame) -> DataFrame:
    """Revenue, lines and returns of each file by month of the sale date."""
    return fact_rows.groupBy("source_file", "yearmonth").agg(
        F.sum("net_revenue").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("return_flag")).alias("returns"),
    )


def start_monthly_revenue(
    spark: SparkSession,
    wh: Warehouse,
    log_location: str,
    result_path: str,
    checkpoint_location: str,
    *,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Starts the running monthly totals, which follow the run log's files in ``log_location``.

    Each trigger writes the totals of the files loaded since the last one, as a
    partition of ``result_path`` keyed by batch id; a replayed batch replaces
    its own. A file's newest totals count (:func:`latest_monthly_revenue`).
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        loaded = batch.filter(F.col("status") == STATUS_SUCCESS).select("source_file").distinct().checkpoint(eager=True)
        rows = maintenance.latest_load_rows(ingest.run_files(session, wh, loaded))
        # A file that is now empty keeps one row without a month, which replaces its earlier totals.
        (
            loaded.join(monthly_totals(rows), "source_file", "left")
            .withColumn(SNAPSHOT, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SNAPSHOT)
            .parquet(result_path)
        )

    log = spark.readStream.schema(LOG_SCHEMA).parquet(log_location)
    writer = log.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_monthly_revenue(spark: SparkSession, result_path: str) -> DataFrame:
    """Revenue, transactions and returns by month, from the newest totals of each file."""
    totals = spark.read.parquet(result_path)
    newest = totals.groupBy("source_file").agg(F.max(SNAPSHOT).alias(SNAPSHOT))
    return (
        totals.join(newest, ["source_file", SNAPSHOT])
        .filter(F.col("yearmonth").isNotNull())
        .groupBy("yearmonth")
        .agg(*(F.sum(c).alias(c) for c in ("revenue", "transactions", "returns")))
    )
