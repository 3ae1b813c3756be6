"""Distributed ordering: global positions, ranks, running sums and top-k per group.

A window without ``partitionBy`` moves every row into one task. The helpers
here order large sets (customers, say) across the cluster instead:

* :func:`ordered_positions` range-partitions on the full sort key (the
  partitioner samples the composite key, so heavy ties split by the
  tiebreak), numbers rows inside each range, checkpoints that numbering, and
  adds the counts and sums of all earlier ranges from a per-range summary
  whose size is bounded by the range count. Inputs whose row count is
  checked to be small take a single window instead.
* :func:`rank_by_value` ranks on a histogram of distinct values, so a value
  shared by millions of rows is one histogram row, not a hot bucket.
* :func:`top_k_per_group` keeps the k largest per group in two phases: a
  salted pre-selection spreads a hot group over many tasks, and only the
  survivors meet in the final per-group window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.session import require_checkpoint_dir

_BUCKET = "_order_bucket"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _order(key: str, descending: bool) -> Column:
    return F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_last()


def _fits(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def _single_task_positions(
    df: DataFrame, key: str, descending: bool, tiebreak: tuple[Column, ...], weight: str | None
) -> DataFrame:
    """The same columns as :func:`ordered_positions`, from one window; only for inputs of checked size."""
    w_val = F.coalesce(F.col(weight), F.lit(0)) if weight else F.lit(0)
    order = Window.orderBy(_order(key, descending), *tiebreak)
    everything = Window.partitionBy(F.lit(1))
    return df.select(
        *df.columns,
        F.row_number().over(order).alias("_pos"),
        F.rank().over(Window.orderBy(_order(key, descending))).alias("_rank"),
        F.sum(w_val).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.count(F.lit(1)).over(everything).alias("_rows"),
        F.sum(w_val).over(everything).alias("_total"),
    )


def ordered_positions(
    df: DataFrame,
    key: str,
    *,
    descending: bool = False,
    tiebreak: tuple[Column, ...] = (),
    weight: str | None = None,
    buckets: int | None = None,
    single_task_rows: int = 100_000,
) -> DataFrame:
    """Adds global ``_pos`` (1-based), ``_rank`` (ties on ``key`` share the lowest position),
    ``_cum`` (running sum of ``weight`` in position order), and ``_rows`` / ``_total`` over all rows.

    Nulls in ``key`` come last. Rows are ordered by ``key`` then ``tiebreak``.
    Inputs of at most ``single_task_rows`` rows (counted) are ordered in one
    window. Larger ones are range-partitioned on the full sort key - Spark
    samples the composite key, so even a value shared by a third of all rows
    is split by the tiebreak - numbered inside each range, and checkpointed so
    the numbering is fixed; the counts and sums of earlier ranges then come
    from a per-range summary bounded by the range count.
    """
    if _fits(df, single_task_rows):
        return _single_task_positions(df, key, descending, tiebreak, weight)
    require_checkpoint_dir(df.sparkSession)
    nb = _bucket_count(df, buckets)
    w_val = F.coalesce(F.col(weight), F.lit(0)) if weight else F.lit(0)
    order = [_order(key, descending), *tiebreak]
    numbered = (
        df.withColumn("_w", w_val)
        .repartitionByRange(nb, *order)
        .sortWithinPartitions(*order)
        .withColumn(_BUCKET, F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Within one partition the generated id counts rows in sorted order from partition_id << 33.
    local_pos = F.col("_seq") - F.shiftleft(F.col(_BUCKET).cast("long"), 33) + F.lit(1)
    running = Window.partitionBy(_BUCKET).orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = numbered.withColumn("_lpos", local_pos).withColumn("_lcum", F.sum("_w").over(running))
    per_bucket = numbered.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_bn"), F.sum("_w").alias("_bw"))
    # One row per range: a global window here is bounded by the range count.
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = per_bucket.select(
        _BUCKET,
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_bw").over(earlier), F.lit(0)).alias("_w_before"),
        F.sum("_bn").over(everything).alias("_rows"),
        F.sum("_bw").over(everything).alias("_total"),
    )
    placed = local.join(F.broadcast(offsets), _BUCKET).select(
        *df.columns,
        (F.col("_n_before") + F.col("_lpos")).alias("_pos"),
        (F.col("_w_before") + F.col("_lcum")).alias("_cum"),
        "_rows",
        "_total",
    )
    # A value's rank is the first position it holds; a tie may span ranges.
    firsts = placed.groupBy(F.col(key).alias("_rk_key")).agg(F.min("_pos").alias("_rank"))
    ranked = placed.join(firsts, F.col(key).eqNullSafe(F.col("_rk_key"))).drop("_rk_key")
    return ranked.select(*df.columns, "_pos", "_rank", "_cum", "_rows", "_total")


def rank_by_value(
    df: DataFrame,
    key: str,
    *,
    descending: bool = False,
    out: str = "rank",
    max_broadcast_values: int = 2_000_000,
) -> DataFrame:
    """Adds ``out`` = 1 + number of rows whose ``key`` comes strictly earlier, and ``_rows`` = all rows.

    Ranks are computed on the histogram of distinct values and joined back; the
    histogram is broadcast when it has at most ``max_broadcast_values`` rows,
    otherwise the join shuffles (and adaptive execution splits a hot value).
    Nulls come last.
    """
    hist = df.groupBy(key).agg(F.count(F.lit(1)).alias("_count"))
    ranked = ordered_positions(hist, key, descending=descending, weight="_count")
    table = ranked.select(
        F.col(key).alias("_rk_key"),
        (F.col("_cum") - F.col("_count") + F.lit(1)).alias(out),
        F.col("_total").alias("_rows"),
    )
    table = bounded_broadcast(table, max_broadcast_values)
    joined = df.join(table, F.col(key).eqNullSafe(F.col("_rk_key")), "inner")
    return joined.drop("_rk_key")


def top_k_per_group(
    df: DataFrame,
    group_cols: tuple[str, ...],
    value: str,
    k: int,
    *,
    salt_from: str,
    salts: int = 64,
    out: str = "rank",
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``; rank = 1 + rows of the group with a larger value.

    Ties share a rank, so a group may return more than ``k`` rows. Phase one
    ranks inside ``(group, salt)`` sub-groups, salted by a hash of
    ``salt_from``; any row of the global top k is in its sub-group's top k, so
    only those survive into the per-group window of phase two.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts))
    order = F.col(value).desc_nulls_last()
    local = Window.partitionBy(*group_cols, "_salt").orderBy(order)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_local_rank", F.rank().over(local))
        .filter(F.col("_local_rank") <= k)
        .drop("_salt", "_local_rank")
    )
    final = Window.partitionBy(*group_cols).orderBy(order)
    return candidates.withColumn(out, F.rank().over(final)).filter(F.col(out) <= k)


def rank_by_values(
    df: DataFrame,
    specs: list[tuple[str, bool, str]],
    *,
    single_task_values: int = 100_000,
) -> DataFrame:
    """Adds one rank column per ``(key, descending, out)`` spec, plus ``_rows`` (all rows).

    Each rank is 1 + the number of rows whose key comes strictly earlier
    (nulls last). The distinct values of every key are counted in one pass;
    a key with at most ``single_task_values`` distinct values is ranked on its
    histogram in one window and broadcast back, a larger one through
    :func:`ordered_positions` buckets and a shuffle join.
    """
    sizes = df.agg(*[F.count_distinct(key).alias(key) for key, _, _ in specs], F.count(F.lit(1)).alias("_n")).first()
    out = df
    for key, descending, name in specs:
        hist = df.groupBy(key).agg(F.count(F.lit(1)).alias("_count"))
        if sizes[key] + 1 <= single_task_values:
            ranked = _single_task_positions(hist, key, descending, (), "_count")
        else:
            ranked = ordered_positions(hist, key, descending=descending, weight="_count", single_task_rows=0)
        table = ranked.select(F.col(key).alias("_rk_key"), (F.col("_cum") - F.col("_count") + F.lit(1)).alias(name))
        if sizes[key] + 1 <= single_task_values:
            table = F.broadcast(table)
        out = out.join(table, F.col(key).eqNullSafe(F.col("_rk_key")), "inner").drop("_rk_key")
    return out.withColumn("_rows", F.lit(sizes["_n"]).cast("long"))
