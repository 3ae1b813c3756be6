"""The warehouse tables the load pipeline writes: the sales fact and the run log.

Both are Parquet catalog tables at a location the caller chooses. A file is the
unit of load, retry and replacement, but there can be very many small ones. So
the fact is partitioned by groups of files: all rows of a file are in the group
that the hash of its name gives. Replacing a file rewrites its group, and a look-up
of a few files reads only theirs. The run log is an append-only table.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.schema import FACT_COLUMNS, FACT_SCHEMA, LOG_COLUMNS, LOG_SCHEMA
from ledgerspark.sources.layout import together

PARTITION = "file_group"
FILE_GROUPS = 64

# Shares that fact rows are dealt into. Up to 200, Spark writes each share as the rows come; with more,
# a task first sorts all its rows in memory and spills them if they don't fit.
SHARES = 200


@dataclass(frozen=True)
class Warehouse:
    """Names of the catalog tables one pipeline writes."""

    fact_table: str
    log_table: str


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Columns that default to the time of the insert when a writer leaves them out.
STAMPED = ("loaded_at", "run_timestamp")


def file_group() -> Column:
    """The partition of the fact that holds the rows of ``source_file``."""
    return F.pmod(F.xxhash64("source_file"), F.lit(FILE_GROUPS)).cast("int").alias(PARTITION)


def _ddl(schema: T.StructType) -> str:
    def column(f: T.StructField) -> str:
        default = " DEFAULT current_timestamp()" if f.name in STAMPED else ""
        return f"`{f.name}` {f.dataType.simpleString()}{default}"

    return ", ".join(column(f) for f in schema.fields)


def create_tables(spark: SparkSession, fact_table: str, log_table: str, location: str) -> Warehouse:
    """Creates the fact and log tables under ``location`` unless they exist, and registers existing partitions."""
    root = location.rstrip("/")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {fact_table} ({_ddl(FACT_SCHEMA)}, `{PARTITION}` int) "
        f"USING parquet PARTITIONED BY ({PARTITION}) LOCATION {_quote(root + '/fact')}"
    )
    try:
        spark.sql(f"ALTER TABLE {fact_table} RECOVER PARTITIONS")
    except Exception as exc:
        # A new location has no files yet, hence no partitions to register.
        if "does not exist" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {log_table} ({_ddl(LOG_SCHEMA)}) USING parquet LOCATION {_quote(root + '/log')}"
    )
    return Warehouse(fact_table, log_table)


def list_tables(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The warehouse's tables as the catalog lists them: name, database and whether each is temporary."""
    names = {wh.fact_table.split(".")[-1], wh.log_table.split(".")[-1]}
    listed = [(t.name, t.namespace[0] if t.namespace else None, t.isTemporary) for t in spark.catalog.listTables() if t.name in names]
    return spark.createDataFrame(listed, "name string, database string, is_temporary boolean")


def stored_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The fact with its partition column, as it is now: other sessions, as those of streams, write to it too."""
    spark.catalog.refreshTable(wh.fact_table)
    return spark.table(wh.fact_table)


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The fact in its 27-column order."""
    return stored_fact(spark, wh).select(*FACT_COLUMNS)


def read_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.table(wh.log_table).select(*LOG_COLUMNS)


def _for_write(rows: DataFrame) -> DataFrame:
    return together(rows.select(*FACT_COLUMNS, file_group()), PARTITION, SHARES)


def append_fact(rows: DataFrame, wh: Warehouse) -> None:
    """Appends fact rows (27 columns, any order)."""
    _for_write(rows).write.insertInto(wh.fact_table)


@contextmanager
def _dynamic_overwrite(spark: SparkSession):
    """Partition overwrite mode set to dynamic for the duration of one insert, then restored.

    A catalog insert takes the mode from the session, not from writer options.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _groups_of(files: DataFrame) -> list[int]:
    return [row[0] for row in files.select(file_group()).distinct().collect()]


def _rows_beside(wh: Warehouse, files: DataFrame, groups: list[int]) -> DataFrame:
    """The fact rows of other files in the given groups."""
    grouped = stored_fact(files.sparkSession, wh).where(F.col(PARTITION).isin(groups))
    return grouped.join(files.select("source_file"), "source_file", "left_anti").select(*FACT_COLUMNS)


def replace_fact_files(rows: DataFrame, files: DataFrame, wh: Warehouse) -> None:
    """Puts ``rows`` in the place of the fact rows of ``files``; other files keep theirs.

    Groups that would be left without any row stay as they are: :func:`remove_fact_files` empties them.
    """
    beside = _rows_beside(wh, files, _groups_of(files))
    with _dynamic_overwrite(rows.sparkSession):
        _for_write(beside.unionByName(rows.select(*FACT_COLUMNS))).write.insertInto(wh.fact_table, overwrite=True)


def remove_fact_files(files: DataFrame, wh: Warehouse) -> None:
    """Removes every fact row of ``files``."""
    spark, groups = files.sparkSession, _groups_of(files)
    if not groups:
        return
    beside = _rows_beside(wh, files, groups)
    emptied = set(groups).difference(_groups_of(beside))
    with _dynamic_overwrite(spark):
        _for_write(beside).write.insertInto(wh.fact_table, overwrite=True)
    view = "_ledgerspark_no_fact_rows"
    spark.createDataFrame([], FACT_SCHEMA).createOrReplaceTempView(view)
    for group in emptied:
        spark.sql(f"INSERT OVERWRITE TABLE {wh.fact_table} PARTITION ({PARTITION} = {group}) SELECT {', '.join(FACT_COLUMNS)} FROM {view}")


def append_log(rows: DataFrame, wh: Warehouse) -> None:
    rows.select(*LOG_COLUMNS).write.insertInto(wh.log_table)


def seed_fact(rows: DataFrame, wh: Warehouse) -> None:
    """Loads existing fact rows into a new warehouse."""
    append_fact(rows, wh)


def seed_log(rows: DataFrame, wh: Warehouse) -> None:
    append_log(rows, wh)
