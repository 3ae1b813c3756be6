"""Clean CSV export per source file, and the typed bulk load of such staged files.

The export writes one folder per source file (a partition on a copy of the
file name, so every fact column stays in the files) with headed, quoted CSV.
Dynamic partition overwrite replaces the folders of the files being written
and leaves the others alone.

The staged load reads those files as strings and then types them: ``NULL``,
``null`` and empty text become null, dates are ISO, numbers parse strictly,
and text wider than its warehouse column is refused. A row that fails any of
this is skipped and counted, never loaded half-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions import parse_decimal, parse_int
from ledgerspark.schema import CLEAN_COLUMNS, DECIMAL_COLUMNS, STRING_WIDTHS
from ledgerspark.sources.layout import together

EXPORT_PARTITION = "export_file"
NULL_TOKENS = ("NULL", "null", "")
# Spaces are data here (a region may end in one), so the writer must not trim them.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CORRUPT = "_corrupt_record"


def export_clean_csv(clean: DataFrame, folder: str, files: DataFrame | None = None) -> None:
    """Writes clean rows (all fact columns but the load time) as headed CSV, one folder per source file.

    ``files`` lists the source files that were cleaned. One that has no clean rows any more loses
    those of an earlier export.
    """
    (
        together(clean.select(*CLEAN_COLUMNS, F.col("source_file").alias(EXPORT_PARTITION)), EXPORT_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(EXPORT_PARTITION)
        .csv(folder)
    )
    if files is None:
        return
    spark = clean.sparkSession
    gone = files.select("source_file").distinct().join(clean.select("source_file").distinct(), "source_file", "left_anti")
    exported = read_staged_text(spark, folder).select("source_file", F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("path"))
    for row in exported.join(gone, "source_file", "left_semi").distinct().toLocalIterator():
        clean.select(*CLEAN_COLUMNS).limit(0).write.mode("overwrite").options(**CSV_OPTIONS).csv(row.path)


def staged_text_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in CLEAN_COLUMNS] + [T.StructField(CORRUPT, T.StringType())])


def read_staged_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Staged rows as strings, with malformed lines kept in a corrupt-record column."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(staged_text_schema())
        .csv(paths)
    )


def _null_token(col: F.Column) -> F.Column:
    return F.when(~col.isin(*NULL_TOKENS), col)


def type_staged_rows(text: DataFrame) -> DataFrame:
    """Typed clean rows plus ``_bad``: true when the row is malformed, fails a cast or exceeds a width."""
    typed = {}
    checks = [F.col(CORRUPT).isNull()]
    for c in CLEAN_COLUMNS:
        v = _null_token(F.col(c))
        if c == "txn_date":
            out = F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(v, "yyyy-MM-dd"))
        elif c in ("month", "year", "units_sold"):
            out = parse_int(v)
        elif c in DECIMAL_COLUMNS:
            out = parse_decimal(v)
        elif c == "return_flag":
            low = F.lower(v)
            out = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
        else:
            out = v
        if out is v:
            if c in STRING_WIDTHS:
                checks.append(F.coalesce(F.length(v) <= STRING_WIDTHS[c], F.lit(True)))
        else:
            # A value that is present must type.
            checks.append(v.isNull() | out.isNotNull())
        typed[c] = out
    ok = checks[0]
    for chk in checks[1:]:
        ok = ok & chk
    return text.select(*[typed[c].alias(c) for c in CLEAN_COLUMNS], (~ok).alias("_bad"))


def load_staged_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The typed rows of staged clean CSV files; rows that fail typing or width checks are skipped."""
    return type_staged_rows(read_staged_text(spark, paths)).filter(~F.col("_bad")).drop("_bad")


def staged_load_counts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Per source file: staged lines, rows loaded and rows skipped."""
    typed = type_staged_rows(read_staged_text(spark, paths))
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_staged"),
        F.count_if(~F.col("_bad")).alias("rows_loaded"),
        F.count_if(F.col("_bad")).alias("rows_skipped"),
    )


def exported_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines written per source file, counted by reading the exported CSV back."""
    back = read_staged_text(spark, folder)
    # Each folder holds one file's rows, and every row carries that file's name.
    return back.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
