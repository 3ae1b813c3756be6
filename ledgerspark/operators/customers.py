"""Customer analytics: lifetime value, cohorts, concentration, RFM scores and top lists.

One customer may hold a large share of all rows, so every plan aggregates
before it groups by customer (partial aggregation absorbs the hot key), and
orderings over all customers use the distributed helpers of
:mod:`ledgerspark.operators.ranking` instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import round_ratio
from ledgerspark.operators.ranking import ordered_positions, rank_by_values, top_k_per_group


def _with_customer(view: DataFrame) -> DataFrame:
    return view.filter(F.col("customer_id").isNotNull())


def _month_index(yearmonth: F.Column) -> F.Column:
    """Months since year 0 of a ``yyyy-MM`` string."""
    return F.substring(yearmonth, 1, 4).cast("int") * F.lit(12) + F.substring(yearmonth, 6, 2).cast("int")


def customer_summary(view: DataFrame) -> DataFrame:
    """Lifetime value per customer: revenue, profit, orders, first and last purchase, returns, segments."""
    return _with_customer(view).groupBy("customer_id").agg(
        F.sum("net_revenue").alias("revenue"),
        F.sum("gross_profit").alias("profit"),
        F.count_distinct("transaction_id").alias("orders"),
        F.min("txn_date").alias("first_purchase"),
        F.max("txn_date").alias("last_purchase"),
        F.count_if(F.col("return_flag")).alias("returns"),
        F.array_sort(F.collect_set("customer_segment")).alias("segments"),
    )


def _customer_months(view: DataFrame) -> DataFrame:
    """One row per customer and month it bought in, with that month's revenue and the customer's first month."""
    act = _with_customer(view).groupBy("customer_id", "yearmonth").agg(
        F.sum("net_revenue").alias("_revenue"), F.min("txn_date").alias("_first_date")
    )
    # Per customer: at most one row per calendar month, so the window stays small.
    first = F.min(F.struct("_first_date", "yearmonth")).over(Window.partitionBy("customer_id"))
    return act.withColumn("_cohort", first["yearmonth"])


def customer_retention_cohorts(view: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that buys again in each later month."""
    act = _customer_months(view).withColumn(
        "months_since", (_month_index(F.col("yearmonth")) - _month_index(F.col("_cohort"))).cast("int")
    )
    g = act.groupBy(F.col("_cohort").alias("cohort"), "months_since").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return g.withColumn("cohort_size", size).withColumn(
        "retention_pct", round_ratio(F.col("customers"), F.col("cohort_size"), 2, times=100)
    )


def new_customers_by_month(view: DataFrame) -> DataFrame:
    """Customers buying for the first time each month, and the revenue they bring that month."""
    act = _customer_months(view)
    is_new = F.col("yearmonth") == F.col("_cohort")
    return act.groupBy("yearmonth").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_if(is_new).alias("new_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("_revenue"))), F.lit(0)).cast("decimal(28,2)").alias(
            "new_customer_revenue"
        ),
    )


def customer_concentration(summary: DataFrame) -> DataFrame:
    """Cumulative revenue share by customer rank, largest customers first (positive revenue only)."""
    positive = summary.filter(F.col("revenue") > 0).select("customer_id", "revenue")
    ordered = ordered_positions(
        positive, "revenue", descending=True, tiebreak=(F.col("customer_id").asc(),), weight="revenue"
    )
    return ordered.select(
        "customer_id",
        F.col("_pos").cast("long").alias("position"),
        "revenue",
        round_ratio(F.col("_cum"), F.col("_total"), 4, times=100).alias("cumulative_share_pct"),
        round_ratio(F.col("_pos"), F.col("_rows"), 4, times=100).alias("top_pct"),
    )


def _quintile(rank_col: str) -> F.Column:
    # score = 1 + floor(5 * (r - 1) / n)
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - F.lit(1)) / F.col("_rows"))).cast("int")


def customer_rfm_segments(summary: DataFrame, view: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 is best) per customer.

    Recency counts days from the latest sale in the view. Each score ranks
    customers on one measure (ties take the lowest position) and maps the rank
    to ``1 + floor(5 * (rank - 1) / customers)``.
    """
    as_of = view.select(F.max("txn_date")).scalar()
    base = summary.select(
        "customer_id",
        F.datediff(as_of, F.col("last_purchase")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    scored = rank_by_values(
        base,
        [("recency_days", True, "_rr"), ("frequency", False, "_fr"), ("monetary", False, "_mr")],
    )
    scored = scored.select(
        *base.columns, _quintile("_rr").alias("r_score"), _quintile("_fr").alias("f_score"), _quintile("_mr").alias("m_score")
    )
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm"),
    )


def shared_customers(view: DataFrame) -> DataFrame:
    """Customers served by two or more salespeople, with the top salesperson's share of their revenue."""
    pairs = (
        view.filter(F.col("customer_id").isNotNull() & F.col("salesperson_id").isNotNull())
        .groupBy("customer_id", "salesperson_id")
        .agg(F.sum("net_revenue").alias("_rev"))
    )
    # Largest revenue first (nulls last), then the smallest id.
    best = F.min(
        F.struct(
            F.col("_rev").isNull().alias("_missing"), (-F.col("_rev")).alias("_neg"), F.col("salesperson_id").alias("_id")
        )
    )
    g = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("salespeople"), F.sum("_rev").alias("revenue"), best.alias("_best")
    )
    top_rev = -F.col("_best._neg")
    return g.filter(F.col("salespeople") >= 2).select(
        "customer_id",
        "salespeople",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        F.col("_best._id").alias("top_salesperson"),
        round_ratio(top_rev, F.col("revenue"), 2, times=100).alias("top_share_pct"),
    )


def top_customers_by_region(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most revenue in each region (ties may add rows)."""
    g = _with_customer(view).groupBy("region", "customer_id").agg(F.sum("net_revenue").alias("revenue"))
    return top_k_per_group(g, ("region",), "revenue", k, salt_from="customer_id").select(
        "region", "customer_id", "revenue", "rank"
    )


def top_products_by_category(view: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category, with units and returns."""
    g = view.groupBy("product_category", "product_name").agg(
        F.sum("net_revenue").alias("revenue"),
        F.sum("units_sold").cast("long").alias("units"),
        F.count_if(F.col("return_flag")).alias("returns"),
    )
    return top_k_per_group(g, ("product_category",), "revenue", k, salt_from="product_name").select(
        "product_category", "product_name", "revenue", "units", "returns", "rank"
    )


def customer_segment_changes(view: DataFrame) -> DataFrame:
    """Customers recorded under more than one segment: months, lines and revenue under each.

    The window runs over one row per customer and segment, so its groups stay small.
    """
    lines = _with_customer(view).where("customer_segment IS NOT NULL")
    per_segment = lines.groupBy("customer_id", "customer_segment").agg(
        F.array_sort(F.collect_set("yearmonth")).alias("months"),
        F.count("*").alias("lines"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    segments = F.count("*").over(Window.partitionBy("customer_id"))
    return per_segment.withColumn("segments", segments).where("segments > 1").drop("segments")
