"""Profiles of what arrives: every raw column before cleaning, and each branch's months against its usual level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import round_ratio
from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.schema import RAW_COLUMNS, STRING_WIDTHS

MAX_BROADCAST_FILES = 100_000
FILE_MONTH = "^([0-9]{4})_(0[1-9]|1[0-2])_"
# All characters that Unicode counts as white space.
WHITE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def profile_raw_columns(drops: DataFrame) -> DataFrame:
    """Gaps, distinct and most frequent values, stray white space and overlong values of each raw column.

    Equal values of a column are counted together first. All checks then run once for each
    distinct value, and a value that fills most rows costs no more than a rare one. Every
    column has a row, also without any data.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_COLUMNS]))
    counted = drops.select(pairs.alias("of")).groupBy("of.column_name", "of.value").agg(F.count("*").alias("rows"))
    names = F.explode(F.array(*[F.lit(c) for c in RAW_COLUMNS])).alias("column_name")
    counted = counted.union(drops.sparkSession.range(1).select(names, F.lit(None).cast("string"), F.lit(0).cast("long")))
    widths = F.create_map(*[F.lit(x) for c in RAW_COLUMNS if c in STRING_WIDTHS for x in (c, STRING_WIDTHS[c])])
    width = F.try_element_at(widths, F.col("column_name"))
    value, rows = F.col("value"), F.col("rows")

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, rows).otherwise(0))

    top = F.min(F.when(value.isNotNull(), F.struct((-rows).alias("less"), value.alias("value"))))
    profile = counted.withColumn("width", width).groupBy("column_name", "width").agg(
        rows_where(value.isNull()).alias("nulls"),
        F.count("value").alias("distinct_values"),
        rows_where(value.rlike(f"^{WHITE}|{WHITE}\\z")).alias("padded"),
        top.alias("top"),
        rows_where(F.length("value") > F.col("width")).alias("too_long"),
    )
    return profile.select(
        "column_name",
        "nulls",
        "distinct_values",
        "padded",
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_rows"),
        F.when(F.col("width").isNotNull(), F.col("too_long")).alias("too_long"),
    )


def _median(ordered: Column, kind: str) -> Column:
    """The exact median of a sorted array of decimals."""
    size = F.size(ordered)
    low, high = F.get(ordered, F.floor((size - 1) / 2).cast("int")), F.get(ordered, F.floor(size / 2).cast("int"))
    return ((low + high) * F.lit(0.5).cast("decimal(2,1)")).cast(kind)


def branch_month_outliers(view: DataFrame, files: DataFrame) -> DataFrame:
    """How far the revenue of each branch's file months lies from the branch's median, in median deviations.

    Sales are summed by file before anything else, so a branch's group holds one row per month.
    """
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue")
    per_file = view.groupBy("source_file").agg(F.count("*").alias("lines"), F.sum("net_revenue").alias("revenue"))
    feeds = bounded_broadcast(files.select("source_file", "feed_id").where(F.col("source_file").rlike(FILE_MONTH)), MAX_BROADCAST_FILES)
    month = F.translate(F.substring("source_file", 1, 7), "_", "-").alias("file_month")
    monthly = per_file.join(feeds, "source_file").groupBy("feed_id", month).agg(F.sum("lines").alias("lines"), revenue)
    branches = monthly.groupBy("feed_id").agg(F.sort_array(F.collect_list(F.struct("revenue", "file_month", "lines"))).alias("months"))
    typical = branches.withColumn("typical_revenue", _median(F.col("months.revenue"), "decimal(29,3)"))
    away = F.sort_array(F.transform("months.revenue", lambda x: F.abs(x - F.col("typical_revenue"))))
    spread = typical.withColumn("spread", _median(away, "decimal(31,4)"))
    each = spread.select("feed_id", "typical_revenue", "spread", F.explode("months").alias("of"))
    deviation = round_ratio(F.col("of.revenue") - F.col("typical_revenue"), F.col("spread"), 2, scale=4)
    return each.select("feed_id", "of.file_month", "of.lines", "of.revenue", "typical_revenue", deviation.alias("deviation"))
