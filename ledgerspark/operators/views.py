"""The analysts' views over the sales fact and the monthly summary table.

``clean_transactions`` is the view every report reads: positive-price rows
with the region, unit count and product name repaired. The monthly and
salesperson views aggregate it; ``monthly_analytics`` is the summary table
rebuilt from the fact itself (region and units unrepaired).

Money sums stay exact decimals; every displayed ratio is rounded once, half
away from zero, from exact operands (see :mod:`ledgerspark.functions.rounding`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import mean_rounded, round_ratio, title_case, unknown_product
from ledgerspark.schema import FACT_COLUMNS

MONTH_KEYS = ("year", "month", "yearmonth")

# Placeholder the view gives a product without a name.
VIEW_UNKNOWN_PRODUCT = " - Unknown"

BAND_ON = "On Target"
BAND_NEAR = "Near Target"
BAND_BELOW = "Below Target"


def clean_transactions(fact: DataFrame) -> DataFrame:
    """Fact rows with ``unit_price > 0``: region title-cased, units non-negative, names filled.

    All fact columns but ``cost_per_unit``; repeated rows are kept.
    """
    repaired = {
        "region": title_case(F.col("region")),
        "units_sold": F.abs(F.col("units_sold").cast("long")).try_cast("int"),
        "product_name": F.coalesce(
            F.col("product_name"), unknown_product(F.col("product_category"), VIEW_UNKNOWN_PRODUCT)
        ),
    }
    cols = [repaired[c].alias(c) if c in repaired else F.col(c) for c in FACT_COLUMNS if c != "cost_per_unit"]
    return fact.filter(F.col("unit_price") > 0).select(*cols)


def performance_band(revenue: Column, target_sum: Column, target_count: Column, periods: int = 1) -> Column:
    """Band from the unrounded ratio ``revenue / (mean target * periods)``.

    ``>= 1`` is On Target, ``>= 0.8`` Near Target, anything else (a null ratio
    too) Below Target. Compared exactly as ``revenue * count * 10`` against
    ``target_sum * periods * threshold * 10``, with the sign of the target.
    """
    lhs = revenue * target_count.cast("decimal(20,0)") * F.lit(10)
    sign = F.signum(target_sum)
    on = (lhs - target_sum * F.lit(periods * 10)) * sign >= 0
    near = (lhs - target_sum * F.lit(periods * 8)) * sign >= 0
    valid = target_sum.isNotNull() & (target_sum != 0) & revenue.isNotNull()
    return (
        F.when(valid & on, F.lit(BAND_ON)).when(valid & near, F.lit(BAND_NEAR)).otherwise(F.lit(BAND_BELOW))
    )


def monthly_summary(view: DataFrame) -> DataFrame:
    """Per month: revenue, profit, units, distinct orders and customers, and mean margin."""
    return (
        view.groupBy(*MONTH_KEYS)
        .agg(
            F.sum("net_revenue").alias("total_revenue"),
            F.sum("gross_profit").alias("total_profit"),
            F.sum("units_sold").cast("long").alias("total_units"),
            F.count_distinct("transaction_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            mean_rounded(F.col("profit_margin_pct")).alias("avg_margin"),
        )
    )


def salesperson_performance(view: DataFrame) -> DataFrame:
    """Per month and salesperson: revenue against the mean monthly target, with a band."""
    keys = (*MONTH_KEYS, "region", "salesperson_id", "salesperson_name")
    g = view.groupBy(*keys).agg(
        F.sum("net_revenue").alias("total_revenue"),
        F.sum("monthly_target").alias("_t_sum"),
        F.count("monthly_target").alias("_t_n"),
        F.sum("gross_profit").alias("total_profit"),
        mean_rounded(F.col("profit_margin_pct")).alias("avg_margin"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_if(F.col("return_flag")).alias("return_count"),
    )
    rev, t_sum, t_n = F.col("total_revenue"), F.col("_t_sum"), F.col("_t_n")
    return g.select(
        *keys,
        "total_revenue",
        F.round(t_sum.cast("decimal(20,2)") / F.when(t_n > 0, t_n).cast("decimal(10,0)"), 10).cast("double").alias("monthly_target"),
        round_ratio(rev * t_n.cast("decimal(20,0)"), t_sum, 1, times=100).alias("target_achievement_pct"),
        "total_profit",
        "avg_margin",
        "total_transactions",
        "unique_customers",
        "return_count",
        performance_band(rev, t_sum, t_n).alias("performance_band"),
    )


def monthly_analytics(fact: DataFrame) -> DataFrame:
    """The monthly summary table: month x region x category x segment, from the fact itself.

    Reads the fact (not the view): positive-price rows, region and units as stored.
    """
    keys = (*MONTH_KEYS, "region", "product_category", "customer_segment")
    return (
        fact.filter(F.col("unit_price") > 0)
        .groupBy(*keys)
        .agg(
            F.count_distinct("transaction_id").alias("total_transactions"),
            F.sum("units_sold").cast("long").alias("total_units"),
            F.sum("gross_revenue").alias("total_gross_revenue"),
            F.sum("discount_amount").alias("total_discount"),
            F.sum("net_revenue").alias("total_net_revenue"),
            F.sum("gross_profit").alias("total_profit"),
            mean_rounded(F.col("profit_margin_pct")).alias("avg_margin_pct"),
            F.count_if(F.col("return_flag")).alias("return_count"),
            F.count_distinct("salesperson_id").alias("active_salespeople"),
        )
    )


def view_row_counts(fact: DataFrame) -> DataFrame:
    """Row counts of the clean view, the salesperson view and the monthly view."""
    view = clean_transactions(fact)
    parts = [
        ("clean_transactions", view),
        ("salesperson_performance", salesperson_performance(view)),
        ("monthly_summary", monthly_summary(view)),
    ]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def view_total_reconciliation(fact: DataFrame) -> DataFrame:
    """Per month, the revenue of the monthly view, the salesperson view and the summary table, and whether they agree."""
    view = clean_transactions(fact)
    summary = monthly_summary(view).select(*MONTH_KEYS, F.col("total_revenue").alias("summary_revenue"))
    people = (
        salesperson_performance(view)
        .groupBy(*MONTH_KEYS)
        .agg(F.sum("total_revenue").alias("salesperson_revenue"))
    )
    analytics = (
        monthly_analytics(fact).groupBy(*MONTH_KEYS).agg(F.sum("total_net_revenue").alias("analytics_revenue"))
    )
    j = summary
    for other, tag in ((people, "p"), (analytics, "a")):
        renamed = other.select(*[F.col(k).alias(f"_{tag}_{k}") for k in MONTH_KEYS], *other.columns[3:])
        cond = None
        for k in MONTH_KEYS:
            c = F.col(k).eqNullSafe(F.col(f"_{tag}_{k}"))
            cond = c if cond is None else cond & c
        j = j.join(renamed, cond, "left").drop(*[f"_{tag}_{k}" for k in MONTH_KEYS])
    agree = F.coalesce(
        F.col("summary_revenue").eqNullSafe(F.col("salesperson_revenue"))
        & F.col("summary_revenue").eqNullSafe(F.col("analytics_revenue")),
        F.lit(False),
    )
    return j.select(
        *MONTH_KEYS,
        F.col("summary_revenue").cast("decimal(28,2)").alias("summary_revenue"),
        F.col("salesperson_revenue").cast("decimal(28,2)").alias("salesperson_revenue"),
        F.col("analytics_revenue").cast("decimal(28,2)").alias("analytics_revenue"),
        agree.alias("agree"),
    )
