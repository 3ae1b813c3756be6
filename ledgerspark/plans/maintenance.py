"""Warehouse maintenance: repair double loads, rebuild the summary table, keep rejected rows.

* Double loads: a file loaded twice holds two copies of its rows under two
  load times. The repair keeps each file's latest load and rewrites only the
  partitions with affected files. The rows to keep are checkpointed first, so
  the rewrite never reads the files it replaces.
* The monthly summary table is rebuilt in full from the fact, schema included.
* Rejected drop rows are written, with their reasons, to a quarantine table partitioned by reason.
* Files that reached the fact without a successful run-log row (a crash between
  the fact write and the log append) get that row, with the counts the fact holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.operators import audit, cleaning, views
from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.plans import ingest
from ledgerspark.plans import warehouse as wh_tables
from ledgerspark.plans.warehouse import Warehouse
from ledgerspark.schema import FACT_COLUMNS, FACT_SCHEMA, RAW_COLUMNS
from ledgerspark.session import require_checkpoint_dir


def latest_load_rows(fact: DataFrame, *, max_broadcast_files: int = 1_000_000) -> DataFrame:
    """Fact rows whose load time is the latest of their file; repeats within one load stay.

    The latest time per file comes from an aggregation (one row per file),
    joined back rather than windowed, so a very large file is not gathered
    into one task.
    """
    latest = fact.groupBy("source_file").agg(F.max("loaded_at").alias("_latest"))
    latest = bounded_broadcast(latest, max_broadcast_files)
    return (
        fact.join(latest, "source_file")
        .filter(F.col("loaded_at") == F.col("_latest"))
        .select(*fact.columns)
    )


def repair_double_loads(spark: SparkSession, wh: Warehouse, *, max_broadcast_files: int = 1_000_000) -> DataFrame:
    """Keeps only each file's latest load in the fact, rewriting the affected files in place.

    Returns the files repaired (``source_file``, ``loads``).
    """
    require_checkpoint_dir(spark)
    fact = wh_tables.read_fact(spark, wh)
    affected = (
        fact.groupBy("source_file")
        .agg(F.count_distinct("loaded_at").alias("loads"), F.max("loaded_at").alias("_latest"))
        .filter(F.col("loads") > 1)
        .checkpoint(eager=True)
    )
    keep = (
        fact.join(bounded_broadcast(affected, max_broadcast_files), "source_file")
        .filter(F.col("loaded_at") == F.col("_latest"))
        .select(*fact.columns)
        .checkpoint(eager=True)
    )
    wh_tables.replace_fact_files(keep, affected, wh)
    return affected.select("source_file", "loads")


def _resent_name(source_file: Column) -> Column:
    return F.regexp_replace(source_file, r"\.csv\z", "_resend.csv")


def merge_resent_transactions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Takes out of each resent file's original the transactions that the resent file has too.

    Only originals that lose rows are changed; one left without rows disappears from the fact. Rows
    without transaction id stay, and so do repeats within a file. Returns the changed files.
    """
    require_checkpoint_dir(spark)
    names = wh_tables.read_fact(spark, wh).select("source_file").distinct()
    resent = names.where(F.col("source_file").endswith("_resend.csv")).withColumnRenamed("source_file", "resent_file")
    pairs = names.where(F.col("source_file").endswith(".csv")).withColumn("resent_file", _resent_name(F.col("source_file")))
    pairs = pairs.join(resent, "resent_file", "left_semi").checkpoint(eager=True)
    sent_again = ingest.run_files(spark, wh, pairs.select(F.col("resent_file").alias("source_file")))
    sent_again = sent_again.where("transaction_id IS NOT NULL").select(F.col("source_file").alias("resent_file"), "transaction_id").distinct()
    originals = ingest.run_files(spark, wh, pairs.select("source_file")).withColumn("resent_file", _resent_name(F.col("source_file")))
    marked = originals.join(sent_again.withColumn("_replaced", F.lit(True)), ["resent_file", "transaction_id"], "left").checkpoint(eager=True)
    stays = F.col("_replaced").isNull()
    counts = marked.groupBy("source_file").agg(F.count_if(~stays).alias("rows_replaced"), F.count_if(stays).alias("rows_left"))
    changed = counts.where("rows_replaced > 0").checkpoint(eager=True)
    kept = marked.where(stays).join(changed.select("source_file"), "source_file", "left_semi")
    wh_tables.replace_fact_files(kept, changed, wh)
    wh_tables.remove_fact_files(changed.where("rows_left = 0"), wh)
    return changed


def refresh_monthly_analytics(fact: DataFrame, path: str) -> None:
    """Replaces the monthly summary table at ``path`` in full, schema included."""
    views.monthly_analytics(fact).write.mode("overwrite").parquet(path)


def _replace_files(rows: DataFrame, files: DataFrame, path: str) -> None:
    """Replaces the rows of ``files`` in the table at ``path``, which is partitioned by ``reason``.

    There are far more files than reasons, so a folder for each file would cost more than its rows. Rows of
    other files are written again. The earlier ones are only given up once all new ones are written. A reason
    that no row has any more keeps one row without file, which readers leave out.
    """
    spark = files.sparkSession
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).exists(table):
        if files.isEmpty():
            return
        require_checkpoint_dir(spark)
        rows = rows.checkpoint(eager=True)
        before = spark.read.schema(rows.schema).parquet(path)
        rows = before.where("source_file IS NOT NULL").join(files, "source_file", "left_anti").unionByName(rows)
        emptied = before.select("reason").distinct().join(rows.select("reason").distinct(), "reason", "left_anti")
        rows = rows.unionByName(emptied.checkpoint(eager=True), allowMissingColumns=True)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("reason").parquet(path)


def write_quarantine(drops: DataFrame, path: str) -> None:
    """Writes every rejected raw row (24 strings, file and reason) to the quarantine table at ``path``.

    A file's rows replace those of an earlier run, also when none of its rows are rejected any more.
    """
    _replace_files(cleaning.quarantine_rejected_rows(drops), drops.select("source_file").distinct(), path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected rows at ``path``, with their reasons."""
    strings = [T.StructField(c, T.StringType()) for c in (*RAW_COLUMNS, "reason", "source_file")]
    return spark.read.schema(T.StructType(strings)).parquet(path).where("source_file IS NOT NULL")


def recover_rejected_rows(spark: SparkSession, quarantine: str, recovered: str, now: dt.datetime | None = None) -> None:
    """Moves quarantined rows whose date or price is readable in another notation to the table at ``recovered``.

    They arrive there as fact rows and the rest stays in quarantine. In both tables whole files are
    replaced, the recovered rows first. So a run that was stopped between the two is repeated without
    doubling rows, and a second run finds nothing to move.
    """
    require_checkpoint_dir(spark)
    tagged = cleaning.reread_rejected_rows(read_quarantine(spark, quarantine)).checkpoint(eager=True)
    readable = F.col("reason").isNull()
    loaded_at = F.lit(now or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    rows = tagged.where(readable).select(*[c for c in FACT_COLUMNS if c != "loaded_at"], loaded_at.alias("loaded_at"), F.col("quarantined_for").alias("reason"))
    touched = tagged.where(readable).select("source_file").distinct()
    _replace_files(rows, touched, recovered)
    left = tagged.where(~readable).select("_raw.*", "source_file", F.col("quarantined_for").alias("reason"))
    others = read_quarantine(spark, quarantine).where(~F.col("reason").isin(*cleaning.REREADABLE))
    _replace_files(left.unionByName(others).join(touched, "source_file", "left_semi"), touched, quarantine)


def read_recovered(spark: SparkSession, path: str) -> DataFrame:
    """The recovered rows at ``path``: the fact columns, and why each was rejected as ``reason``."""
    return spark.read.schema(T.StructType([*FACT_SCHEMA.fields, T.StructField("reason", T.StringType())])).parquet(path).where("source_file IS NOT NULL")


def repair_run_log(spark: SparkSession, wh: Warehouse, *, now: dt.datetime | None = None) -> DataFrame:
    """Logs a ``SUCCESS`` row for every fact file that has none, and returns the files repaired.

    The clean count is the file's fact rows; the raw count is not known any
    more, so it is logged equal to the clean count (no rejections claimed).
    """
    run_at = now or dt.datetime.now(dt.timezone.utc)
    missing = audit.unlogged_loaded_files(wh_tables.read_fact(spark, wh), wh_tables.read_log(spark, wh)).checkpoint(
        eager=True
    )
    attempts = missing.select(
        "source_file",
        F.lit("SUCCESS").alias("status"),
        F.col("fact_rows").cast("long").alias("rows_raw"),
        F.col("fact_rows").cast("long").alias("rows_clean"),
        F.lit("").alias("error_message"),
    )
    ingest.append_run_log(spark, wh, attempts, run_at)
    return missing.select("source_file", "fact_rows")
