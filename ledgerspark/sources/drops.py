"""Monthly drop files as they land: headed CSV files in a folder.

* :func:`list_drops` lists the files (name order) without reading their bytes.
* :func:`read_headers` takes the first line of every file from a plain text
  scan: only the split that starts a file holds its first line, and within
  that split the first line has the smallest generated id.
* :func:`read_drops` reads the rows as strings, binding columns by the
  file's own header names rather than by position, so a file with swapped,
  extra or missing columns is read correctly (missing columns are null).
  All files are read in one positional pass and matched to their headers.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.schema import RAW_COLUMNS

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def list_drops(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Files in ``folder`` matching ``pattern``: path, base name, size and modification time, in name order.

    Spark's file sources skip files without bytes, so an empty drop does not
    appear here; the landing manifest (``drop_files``) is what records it.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select(
            "path",
            F.col("_metadata.file_name").alias("source_file"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    return files.orderBy("source_file")


def landed_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``path`` and ``source_file`` of every file in ``folder`` that matches ``pattern``, also of files without bytes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).inputFiles()
    named = [(path, path.rsplit("/", 1)[-1]) for path in map(unquote, files)]
    return spark.createDataFrame(named, "path string, source_file string")


def read_headers(spark: SparkSession, folder: str | list[str], pattern: str = "*.csv") -> DataFrame:
    """The first line of each file (``source_file``, ``path``, ``header``) with quotes and carriage returns removed."""
    lines = (
        spark.read.option("pathGlobFilter", pattern)
        .text(folder)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_start"),
        )
        .filter(F.col("_start") == 0)
        .withColumn("_line", F.monotonically_increasing_id())
    )
    first = lines.groupBy("source_file", "path").agg(F.min_by("value", "_line").alias("_first"))
    # Header names may be quoted, and a file written with CRLF endings leaves a trailing carriage return.
    return first.select("source_file", "path", F.regexp_replace(F.col("_first"), '["\r]', "").alias("header"))


def read_drops(
    spark: SparkSession,
    folder: str | list[str],
    headers: DataFrame,
    *,
    pattern: str = "*.csv",
    max_broadcast_files: int = 1_000_000,
) -> DataFrame:
    """Raw drop rows (24 string columns and ``source_file``) of the CSV files in ``folder``.

    One pass over all files: lines are read by position (as many fields as the
    longest header has, the header line skipped), each row meets its
    file's header line (``headers``, one row per file, broadcast when the
    file count is within ``max_broadcast_files``), and every expected column
    is taken from the position its name holds in that header. Absent columns
    are null; extra and reordered columns are handled the same way.
    """
    max_columns = headers.agg(F.max(F.size(F.split("header", ",", -1)))).first()[0] or 1
    positional = T.StructType([T.StructField(f"_f{i}", T.StringType()) for i in range(max_columns)])
    lines = (
        spark.read.options(**CSV_OPTIONS)
        .option("pathGlobFilter", pattern)
        .option("enforceSchema", "true")
        .schema(positional)
        .csv(folder)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    layouts = bounded_broadcast(
        headers.select("source_file", F.split(F.col("header"), ",", -1).alias("_names")), max_broadcast_files
    )
    values = F.array(*[F.col(f"_f{i}") for i in range(max_columns)])
    joined = lines.join(layouts, "source_file")
    picked = []
    for c in RAW_COLUMNS:
        at = F.array_position(F.col("_names"), F.lit(c)).cast("int")
        picked.append(F.when(at > 0, F.element_at(values, at)).alias(c))
    return joined.select(*picked, "source_file")
