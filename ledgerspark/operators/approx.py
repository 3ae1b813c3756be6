"""Approximate analytics with mergeable sketches, for fast dashboards over large facts.

* Distinct customers use HyperLogLog sketches (``hll_sketch_agg``), which
  count small sets exactly and stay within about 1% (lgK 14) on large ones;
  the sketches merge across partitions, so the aggregation is one partial pass.
* Quantiles use ``percentile_approx`` with a rank error of at most 1/accuracy.
* Heavy hitters use ``approx_top_k``, a frequent-items sketch of bounded size
  whose count error is below ``3.5 / max_tracked`` of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14


def approx_monthly_customers(view: DataFrame, *, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct customers and exact line count per month and region."""
    return view.groupBy("yearmonth", "region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_customers"),
        F.count(F.lit(1)).alias("transactions"),
    )


def approx_transaction_value_quantiles(
    view: DataFrame, *, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line net revenue per region, returns excluded."""
    sales = view.filter(F.col("return_flag") == F.lit(False))
    q = F.percentile_approx("net_revenue", list(probabilities), accuracy)
    g = sales.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return g.select(
        "region", "rows", *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(names)]
    )


def approx_top_customers(
    drops: DataFrame,
    *,
    min_share: float = 0.0075,
    max_items: int = 200,
    max_tracked: int = 10_000,
) -> DataFrame:
    """Heavy-hitter customers by number of raw lines, found in one bounded-memory pass.

    Returns customers whose estimated share is at least ``min_share``. With the
    sketch error below 0.04% of all rows, every customer holding 1% or more
    is returned and none holding less than 0.5%.
    """
    rows = drops.filter(F.col("customer_id").isNotNull())
    g = rows.agg(
        F.call_function("approx_top_k", F.col("customer_id"), F.lit(max_items), F.lit(max_tracked)).alias("_top"),
        F.count(F.lit(1)).alias("_total"),
    )
    items = g.select(F.explode("_top").alias("_item"), "_total")
    return items.select(
        F.col("_item.item").alias("customer_id"),
        F.col("_item.count").cast("long").alias("approx_rows"),
        (F.col("_item.count") / F.col("_total") * F.lit(100.0)).alias("share_pct"),
    ).filter(F.col("share_pct") >= F.lit(min_share * 100))
