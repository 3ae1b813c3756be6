"""Validating the header line of each drop file against the expected raw columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.schema import RAW_COLUMNS


def check_headers(files: DataFrame, *, expected: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """One row per file: the expected columns it lacks, the extra ones, and whether it passes.

    ``files`` holds ``source_file`` and ``header`` (the comma-separated first
    line, null for an empty file). Names compare exactly. A missing column
    fails the file; extra columns and a different order only inform, because
    rows are read by column name.
    """
    wanted = F.array(*[F.lit(c) for c in expected])
    names = F.coalesce(F.split(F.col("header"), ",", -1), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(wanted, names))
    extra = F.array_sort(F.array_except(names, wanted))
    in_order = F.filter(names, lambda n: F.array_contains(wanted, n))
    return files.select(
        "source_file",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        ((F.size(missing) == 0) & (in_order != wanted)).alias("reordered"),
        (F.size(missing) == 0).alias("passed"),
    )


def header_error(missing_columns) -> F.Column:
    """The run-log message for a file whose header lacks columns."""
    return F.when(
        F.size(missing_columns) > 0,
        F.concat(F.lit("Header lacks "), F.array_join(missing_columns, ", ")),
    )
