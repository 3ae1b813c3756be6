"""Data audits: late rows, conflicting ids, double loads, log gaps, roster and catalogue mismatches.

Each audit compares the fact, the drops or the run log with themselves or
with the roster and catalogue, and returns the rows a data team would fix.
Per-file and per-id plans aggregate first, so the shuffles carry counts, not
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.schema import FACT_COLUMNS, STATUS_SUCCESS

RESENT_END = "_resend.csv"
MAX_BROADCAST_FILES = 100_000


def late_transactions(fact: DataFrame) -> DataFrame:
    """Fact rows dated outside the month of the file that delivered them (or with no file month)."""
    file_month = F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    outside = F.col("year").isNull() | F.col("month").isNull() | ~F.col("yearmonth").eqNullSafe(file_month)
    months_late = (F.col("year") * 12 + F.col("month")) - (
        F.year("txn_date") * 12 + F.month("txn_date")
    )
    return fact.filter(outside).select(
        "transaction_id", "source_file", "txn_date", "year", "month", "yearmonth", months_late.cast("int").alias("months_late")
    )


def conflicting_transaction_ids(fact: DataFrame) -> DataFrame:
    """Transaction ids found in more than one file, or in rows that differ (load time ignored).

    Exact repeats (such as a file loaded twice) collapse in a first aggregation
    on the whole row, so the per-id distinct counts see each version once.
    """
    content = [c for c in FACT_COLUMNS if c not in ("loaded_at", "source_file", "transaction_id")]
    per_version = (
        fact.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", "source_file", *content)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_content", F.struct(*content))
    )
    g = per_version.groupBy("transaction_id").agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("_content").alias("versions"),
    )
    return g.filter((F.col("files") > 1) | (F.col("versions") > 1)).select(
        "transaction_id", F.col("rows").cast("long").alias("rows"), "files", "versions"
    )


def double_loaded_files(fact: DataFrame) -> DataFrame:
    """Files whose rows sit in the fact under more than one load time."""
    loads = fact.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    g = loads.groupBy("source_file").agg(
        F.count("loaded_at").alias("loads"),
        F.sum("_n").alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max_by("_n", "loaded_at").alias("rows_in_latest_load"),
    )
    return g.filter(F.col("loads") > 1).select(
        "source_file",
        "loads",
        F.col("rows").cast("long").alias("rows"),
        "first_loaded_at",
        "last_loaded_at",
        F.col("rows_in_latest_load").cast("long").alias("rows_in_latest_load"),
    )


def unlogged_loaded_files(fact: DataFrame, log: DataFrame) -> DataFrame:
    """Files in the fact without a successful run-log row, with their failed attempts."""
    ok = F.col("status") == F.lit(STATUS_SUCCESS)
    attempts = log.groupBy("source_file").agg(
        F.count_if(ok).alias("_ok"), F.count_if(~F.coalesce(ok, F.lit(False))).alias("failed_attempts")
    )
    files = fact.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.max("loaded_at").alias("last_loaded_at")
    )
    j = files.join(attempts, "source_file", "left")
    return j.filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "source_file",
        "fact_rows",
        "last_loaded_at",
        F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("long").alias("failed_attempts"),
    )


def log_fact_reconciliation(fact: DataFrame, log: DataFrame) -> DataFrame:
    """Per file, rows the successful log entries claim against rows actually in the fact."""
    logged = (
        log.filter(F.col("status") == F.lit(STATUS_SUCCESS))
        .groupBy("source_file")
        .agg(F.sum("rows_clean").alias("_logged"))
    )
    present = fact.groupBy("source_file").agg(F.count(F.lit(1)).alias("_fact"))
    j = present.join(logged, "source_file", "full")
    logged_clean = F.coalesce(F.col("_logged"), F.lit(0)).cast("long")
    fact_rows = F.coalesce(F.col("_fact"), F.lit(0)).cast("long")
    return j.select(
        "source_file",
        logged_clean.alias("logged_clean"),
        fact_rows.alias("fact_rows"),
        (fact_rows - logged_clean).alias("difference"),
        (fact_rows == logged_clean).alias("matches"),
    )


def roster_mismatches(drops: DataFrame, roster: DataFrame, *, max_roster_rows: int = 1_000_000) -> DataFrame:
    """Salesperson id and name pairs in the drops that the roster does not know or names differently."""
    pairs = (
        drops.filter(F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id", "salesperson_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    names = bounded_broadcast(
        roster.select("salesperson_id", F.col("salesperson_name").alias("roster_name")), max_roster_rows
    )
    j = pairs.join(names, "salesperson_id", "left")
    known = F.col("roster_name").isNotNull()
    issue = F.when(~known, F.lit("unknown_id")).when(
        ~F.coalesce(F.col("salesperson_name") == F.col("roster_name"), F.lit(False)), F.lit("name_differs")
    )
    return j.select("salesperson_id", "salesperson_name", issue.alias("issue"), "roster_name", "rows").filter(
        F.col("issue").isNotNull()
    )


def catalogue_mismatches(view: DataFrame, products: DataFrame, *, max_catalogue_rows: int = 1_000_000) -> DataFrame:
    """Product and category pairs sold that are not in the catalogue or are filed under another category."""
    pairs = view.groupBy("product_name", "product_category").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("net_revenue").alias("revenue")
    )
    catalogue = bounded_broadcast(
        products.select("product_name", F.col("product_category").alias("_catalogue_category")), max_catalogue_rows
    )
    j = pairs.join(catalogue, "product_name", "left")
    # The join on a null name finds nothing, so a null name is an unknown product.
    listed = F.col("_catalogue_category").isNotNull()
    issue = F.when(~listed, F.lit("unknown_product")).when(
        ~F.coalesce(F.col("product_category") == F.col("_catalogue_category"), F.lit(False)), F.lit("wrong_category")
    )
    return j.select("product_name", "product_category", issue.alias("issue"), "rows", "revenue").filter(
        F.col("issue").isNotNull()
    )


def resent_file_overlap(view: DataFrame) -> DataFrame:
    """What each resent file repeats from its original, which revenue reports count twice.

    Rows of both files meet by transaction id in one aggregation, so a transaction that is
    repeated very often is summed up before the shuffle. A resent file can itself be the
    original of another one.
    """
    name = F.col("source_file")
    known = view.select("source_file", "transaction_id", "net_revenue")
    resent = known.where(name.endswith(RESENT_END))
    files = resent.select(name.alias("resent_file")).distinct()
    originals = known.where(name.endswith(".csv")).withColumn(
        "resent_file", F.concat(F.substring(name, F.lit(1), F.length(name) - 4), F.lit(RESENT_END))
    )
    originals = originals.join(bounded_broadcast(files, MAX_BROADCAST_FILES), "resent_file", "left_semi")
    nothing = F.lit(None).cast("decimal(18,2)").alias("net_revenue")
    both = resent.select(name.alias("resent_file"), "transaction_id", "net_revenue", F.lit(1).alias("new"), F.lit(0).alias("old")).union(
        originals.select("resent_file", "transaction_id", nothing, F.lit(0), F.lit(1))
    )
    per_id = both.groupBy("resent_file", "transaction_id").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"), F.sum("net_revenue").alias("revenue")
    )
    repeated = F.col("transaction_id").isNotNull() & (F.col("new") > 0) & (F.col("old") > 0)
    totals = per_id.groupBy("resent_file").agg(
        F.sum("new").alias("rows"),
        F.sum(F.when(repeated, F.col("new")).otherwise(0)).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(repeated, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias("repeated_revenue"),
        F.sum(F.when(repeated, 0).otherwise(F.col("old"))).alias("original_only_rows"),
    )
    file = F.col("resent_file")
    original = F.concat(F.substring(file, F.lit(1), F.length(file) - len(RESENT_END)), F.lit(".csv"))
    return totals.select(
        file.alias("source_file"), original.alias("original_file"), "rows", "repeated_rows", "repeated_revenue", "original_only_rows"
    )
