"""Revenue reports over the clean transactions view.

Every function takes the view (:func:`ledgerspark.operators.views.clean_transactions`)
and returns a report DataFrame. Plans aggregate first - partial aggregation
runs before the shuffle - and apply windows only to the aggregated rows, whose
partitions are months, regions or categories rather than fact rows. "Revenue"
is the sum of net revenue, "profit" the sum of gross profit; money stays an
exact decimal and each displayed ratio is rounded once from exact operands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import mean_rounded, round_ratio
from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.operators.views import MONTH_KEYS, performance_band

MONEY_SUM = "decimal(28,2)"


def _not_returned(view: DataFrame) -> DataFrame:
    # A null flag is neither a return nor a sale here.
    return view.filter(F.col("return_flag") == F.lit(False))


def monthly_revenue_vs_target(view: DataFrame) -> DataFrame:
    """Monthly non-return revenue against the combined target, with month-over-month growth.

    The combined target is the mean monthly target times the distinct
    salespeople of the month. The previous month is the previous row in
    (year, month, yearmonth) order, nulls last; gaps are not filled.
    """
    g = _not_returned(view).groupBy(*MONTH_KEYS).agg(
        F.sum("net_revenue").alias("revenue"),
        F.sum("monthly_target").alias("_t_sum"),
        F.count("monthly_target").alias("_t_n"),
        F.count_distinct("salesperson_id").alias("_people"),
    )
    # One row per month: this global window is bounded by the calendar.
    order = [F.asc_nulls_last(c) for c in MONTH_KEYS]
    prev = F.lag("revenue").over(Window.orderBy(*order))
    rev, t_sum, t_n, people = F.col("revenue"), F.col("_t_sum"), F.col("_t_n"), F.col("_people")
    combined = t_sum * people.cast("decimal(20,0)")
    return (
        g.withColumn("prev_month_revenue", prev)
        .orderBy(*order)
        .select(
            "yearmonth",
            "revenue",
            round_ratio(combined, t_n, 2).alias("total_target"),
            round_ratio(rev * t_n.cast("decimal(20,0)"), combined, 1, times=100).alias("target_ach_pct"),
            "prev_month_revenue",
            round_ratio(rev - F.col("prev_month_revenue"), F.col("prev_month_revenue"), 1, times=100).alias(
                "mom_growth_pct"
            ),
        )
    )


def regional_ranking(view: DataFrame) -> DataFrame:
    """Annual revenue, profit, margin, headcount and revenue per head by region, ranked within each year."""
    g = view.groupBy("region", "year").agg(
        F.sum("net_revenue").alias("annual_revenue"),
        F.sum("gross_profit").alias("annual_profit"),
        mean_rounded(F.col("profit_margin_pct")).alias("avg_margin"),
        F.count_distinct("salesperson_id").alias("headcount"),
    )
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("annual_revenue").desc_nulls_last()))
    return g.select(
        "region",
        "year",
        "annual_revenue",
        "annual_profit",
        "avg_margin",
        "headcount",
        round_ratio(F.col("annual_revenue"), F.col("headcount"), 2).alias("revenue_per_head"),
        rank.alias("revenue_rank"),
    ).orderBy("year", "revenue_rank")


def salesperson_leaderboard(view: DataFrame, year: int = 2024) -> DataFrame:
    """One year's salesperson ranking by revenue, with annual target (mean monthly target x 12) and band."""
    g = (
        view.filter(F.col("year") == F.lit(year))
        .groupBy("salesperson_id", "salesperson_name", "region")
        .agg(
            F.sum("net_revenue").alias("annual_revenue"),
            F.sum("monthly_target").alias("_t_sum"),
            F.count("monthly_target").alias("_t_n"),
            mean_rounded(F.col("profit_margin_pct")).alias("avg_margin"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    rev, t_sum, t_n = F.col("annual_revenue"), F.col("_t_sum"), F.col("_t_n")
    # One row per salesperson: the global rank is bounded by the roster.
    rank = F.rank().over(Window.orderBy(rev.desc_nulls_last()))
    return g.select(
        rank.alias("revenue_rank"),
        "salesperson_id",
        "salesperson_name",
        "region",
        "annual_revenue",
        round_ratio(t_sum * F.lit(12), t_n, 2).alias("annual_target"),
        round_ratio(rev * t_n.cast("decimal(20,0)"), t_sum * F.lit(12), 1, times=100).alias("target_ach_pct"),
        "avg_margin",
        "unique_customers",
        performance_band(rev, t_sum, t_n, periods=12).alias("performance_band"),
    ).orderBy("revenue_rank", "salesperson_id")


def discount_impact(view: DataFrame) -> DataFrame:
    """Per discount level, returns excluded: lines, revenue, discount given up and effective discount rate."""
    return (
        _not_returned(view)
        .groupBy("discount_pct")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("net_revenue").alias("total_revenue"),
            F.sum("discount_amount").alias("revenue_sacrificed"),
            mean_rounded(F.col("profit_margin_pct")).alias("avg_margin"),
            round_ratio(F.sum("discount_amount"), F.sum("gross_revenue"), 2, times=100).alias(
                "effective_discount_rate"
            ),
        )
        .orderBy("discount_pct")
    )


def category_yoy_growth(view: DataFrame) -> DataFrame:
    """Yearly revenue and profit per product category with growth against its previous year row."""
    g = view.groupBy("product_category", "year").agg(
        F.sum("net_revenue").alias("revenue"),
        F.sum("gross_profit").alias("profit"),
        mean_rounded(F.col("profit_margin_pct")).alias("avg_margin"),
    )
    prev = F.lag("revenue").over(Window.partitionBy("product_category").orderBy("year"))
    return (
        g.withColumn("prev_year_revenue", prev)
        .withColumn(
            "yoy_growth_pct",
            round_ratio(F.col("revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue"), 1, times=100),
        )
        .orderBy("product_category", "year")
    )


def segment_monthly_trend(view: DataFrame) -> DataFrame:
    """Monthly revenue, margin, customers and average transaction value per customer segment."""
    return (
        view.groupBy("yearmonth", "year", "month", "customer_segment")
        .agg(
            F.sum("net_revenue").alias("revenue"),
            mean_rounded(F.col("profit_margin_pct")).alias("avg_margin"),
            F.count_distinct("customer_id").alias("unique_customers"),
            round_ratio(F.sum("net_revenue"), F.count_distinct("transaction_id"), 2).alias("avg_transaction_value"),
        )
        .orderBy("year", "month", "customer_segment")
    )


def return_rates(view: DataFrame) -> DataFrame:
    """Return count, rate and revenue lost to returns by product category and region."""
    returned = F.coalesce(F.col("return_flag"), F.lit(False))
    lost = F.sum(F.when(returned, F.abs(F.col("net_revenue"))))
    return (
        view.groupBy("product_category", "region")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(returned).alias("returns"),
            F.coalesce(lost, F.lit(0)).cast(MONEY_SUM).alias("revenue_lost_to_returns"),
        )
        .select(
            "product_category",
            "region",
            "total_transactions",
            "returns",
            round_ratio(F.col("returns"), F.col("total_transactions"), 2, times=100).alias("return_rate_pct"),
            "revenue_lost_to_returns",
        )
        .orderBy(F.col("return_rate_pct").desc_nulls_last(), "product_category", "region")
    )


def rolling_region_revenue(view: DataFrame, months: int = 3) -> DataFrame:
    """Monthly revenue per region with the mean of this and up to ``months - 1`` earlier month rows."""
    g = view.groupBy(*MONTH_KEYS, "region").agg(F.sum("net_revenue").alias("monthly_revenue"))
    w = Window.partitionBy("region").orderBy(*MONTH_KEYS).rowsBetween(-(months - 1), Window.currentRow)
    rolling = round_ratio(F.sum("monthly_revenue").over(w), F.count("monthly_revenue").over(w), 2)
    return (
        g.withColumn("rolling_3m_avg", rolling)
        .orderBy("region", *MONTH_KEYS)
        .select("yearmonth", "region", "monthly_revenue", "rolling_3m_avg")
    )


def executive_kpis(view: DataFrame) -> DataFrame:
    """One row: revenue, profit, profit share, distinct orders and customers, revenue per customer."""
    g = view.agg(
        F.sum("net_revenue").alias("revenue"),
        F.sum("gross_profit").alias("profit"),
        F.count_distinct("transaction_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return g.select(
        "revenue",
        "profit",
        round_ratio(F.col("profit"), F.col("revenue"), 2, times=100).alias("profit_pct"),
        "orders",
        "customers",
        round_ratio(F.col("revenue"), F.col("customers"), 2).alias("revenue_per_customer"),
    )


_BREAKDOWN_DIMENSIONS = ("region", "product_category", "customer_segment")


def revenue_breakdown(view: DataFrame) -> DataFrame:
    """Revenue, profit, customers and revenue share for each region, each category and each segment.

    One scan with grouping sets; a null value is its own row. Shares divide by
    the dimension's total, which is the total of all rows.
    """
    dims = _BREAKDOWN_DIMENSIONS
    g = view.groupingSets([[d] for d in dims], *dims).agg(
        F.sum("net_revenue").alias("revenue"),
        F.sum("gross_profit").alias("profit"),
        F.count_distinct("customer_id").alias("customers"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    dimension = F.when(F.col("_g_region") == 0, F.lit("region")).when(
        F.col("_g_product_category") == 0, F.lit("product_category")
    ).otherwise(F.lit("customer_segment"))
    value = F.when(F.col("_g_region") == 0, F.col("region")).when(
        F.col("_g_product_category") == 0, F.col("product_category")
    ).otherwise(F.col("customer_segment"))
    g = g.select(dimension.alias("dimension"), value.alias("value"), "revenue", "profit", "customers")
    total = F.sum("revenue").over(Window.partitionBy("dimension"))
    return g.select(
        "dimension",
        "value",
        "revenue",
        "profit",
        "customers",
        round_ratio(F.col("revenue"), total, 2, times=100).alias("revenue_share_pct"),
    )


def region_target_gap(performance: DataFrame) -> DataFrame:
    """Monthly revenue of each region against the sum of its salespeople's mean targets.

    Reads :func:`ledgerspark.operators.views.salesperson_performance` rows; the
    per-salesperson mean targets are summed at ten decimal places and that sum is
    rounded to six, so thirds and the like add up exactly before the last rounding.
    """
    g = performance.groupBy(*MONTH_KEYS, "region").agg(
        F.sum("total_revenue").alias("revenue"),
        F.round(F.sum(F.col("monthly_target").cast("decimal(28,10)")), 6).cast("decimal(38,6)").alias("_target"),
        F.count_if(F.col("performance_band") == F.lit("On Target")).alias("on_target_people"),
    )
    rev, target = F.col("revenue"), F.col("_target")
    return g.select(
        *MONTH_KEYS,
        "region",
        rev.cast(MONEY_SUM).alias("revenue"),
        round_ratio(target, F.lit(1), 2, scale=6).alias("target"),
        round_ratio(rev - target, F.lit(1), 2, scale=6).alias("gap"),
        round_ratio(rev, target, 1, times=100, scale=6).alias("attainment_pct"),
        "on_target_people",
    )


def salesperson_rank_changes(view: DataFrame) -> DataFrame:
    """Each salesperson's monthly revenue rank in the region and its move since the salesperson's previous month."""
    g = view.groupBy("region", "yearmonth", "salesperson_id").agg(F.sum("net_revenue").alias("revenue"))
    ranked = g.withColumn(
        "rank", F.rank().over(Window.partitionBy("region", "yearmonth").orderBy(F.col("revenue").desc_nulls_last()))
    )
    prev = F.lag("rank").over(Window.partitionBy("region", "salesperson_id").orderBy("yearmonth"))
    return ranked.withColumn("prev_rank", prev).withColumn("rank_change", F.col("prev_rank") - F.col("rank"))


def seasonal_discount_effect(view: DataFrame, festive_months: tuple[int, ...] = (10, 11, 12)) -> DataFrame:
    """Discount depth, revenue and margin in the festive quarter against the rest of the year, per category."""
    season = F.when(F.col("month").isin(*festive_months), F.lit("festive")).otherwise(F.lit("regular"))
    return (
        _not_returned(view)
        .filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", season.alias("season"), "product_category")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            mean_rounded(F.col("discount_pct")).alias("avg_discount_pct"),
            F.sum("net_revenue").alias("revenue"),
            F.sum("discount_amount").alias("discount_given"),
            mean_rounded(F.col("profit_margin_pct")).alias("avg_margin"),
        )
    )


def basket_size_by_segment(view: DataFrame) -> DataFrame:
    """Average units and gross value per sale line by customer segment and category, returns excluded."""
    return (
        _not_returned(view)
        .groupBy("customer_segment", "product_category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            mean_rounded(F.col("units_sold")).alias("avg_units"),
            mean_rounded(F.col("gross_revenue")).alias("avg_gross"),
            F.max("units_sold").alias("max_units"),
        )
    )


def price_deviation_report(
    view: DataFrame, products: DataFrame, *, threshold_pct: int = 5, max_catalogue_rows: int = 1_000_000
) -> DataFrame:
    """Lines sold more than ``threshold_pct`` percent away from the catalogue base price.

    Compared exactly: ``|price - base| * 100 > threshold * |base|``.
    """
    catalogue = bounded_broadcast(products.select("product_name", "base_price"), max_catalogue_rows)
    j = view.select("transaction_id", "source_file", "product_name", "unit_price").join(
        catalogue, "product_name", "inner"
    )
    price, base = F.col("unit_price"), F.col("base_price")
    beyond = (base != 0) & (F.abs(price - base) * F.lit(100) > F.abs(base) * F.lit(threshold_pct))
    return j.filter(beyond).select(
        "transaction_id",
        "source_file",
        "product_name",
        "unit_price",
        "base_price",
        round_ratio(price - base, base, 2, times=100).alias("deviation_pct"),
    )


def payment_method_mix(view: DataFrame) -> DataFrame:
    """Monthly lines and revenue share of each payment method within its month and customer segment."""
    g = view.groupBy("yearmonth", "customer_segment", "payment_method").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("net_revenue").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("yearmonth", "customer_segment"))
    return g.select(
        "yearmonth",
        "customer_segment",
        "payment_method",
        "transactions",
        "revenue",
        round_ratio(F.col("revenue"), total, 2, times=100).alias("share_pct"),
    )


def weekday_revenue(view: DataFrame) -> DataFrame:
    """Revenue and lines by ISO day of week (1 Monday .. 7 Sunday) and region."""
    return (
        view.groupBy("region", (F.weekday("txn_date") + F.lit(1)).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("net_revenue").alias("revenue"))
        .select(
            "region",
            "weekday",
            "transactions",
            "revenue",
            round_ratio(F.col("revenue"), F.col("transactions"), 2).alias("avg_line_revenue"),
        )
    )


def ytd_region_revenue(view: DataFrame) -> DataFrame:
    """Monthly revenue per region with its running total within the year."""
    g = (
        view.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("region", "year", "month")
        .agg(F.sum("net_revenue").alias("monthly_revenue"))
    )
    w = Window.partitionBy("region", "year").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("ytd_revenue", F.sum("monthly_revenue").over(w).cast(MONEY_SUM))


def quarterly_region_growth(view: DataFrame) -> DataFrame:
    """Quarterly revenue per region against the same quarter a year before."""
    quarter = F.floor((F.col("month") + F.lit(2)) / F.lit(3)).cast("int")
    g = (
        view.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("region", "year", quarter.alias("quarter"))
        .agg(F.sum("net_revenue").alias("revenue"))
    )
    # The frame holds exactly the row of year - 1, if there is one.
    prior = F.sum("revenue").over(Window.partitionBy("region", "quarter").orderBy("year").rangeBetween(-1, -1))
    return g.withColumn("prior_year_revenue", prior.cast(MONEY_SUM)).withColumn(
        "yoy_pct",
        round_ratio(F.col("revenue") - F.col("prior_year_revenue"), F.col("prior_year_revenue"), 1, times=100),
    )


def revenue_cube(view: DataFrame) -> DataFrame:
    """Revenue, profit and lines for every combination of region, category and segment, with subtotals."""
    dims = ("region", "product_category", "customer_segment")
    g = view.cube(*dims).agg(
        F.sum("net_revenue").alias("revenue"),
        F.sum("gross_profit").alias("profit"),
        F.count(F.lit(1)).alias("transactions"),
        *[(F.grouping(d) == 1).alias(f"_all_{d}") for d in dims],
    )
    return g.select(
        *dims,
        F.col("_all_region").alias("all_regions"),
        F.col("_all_product_category").alias("all_categories"),
        F.col("_all_customer_segment").alias("all_segments"),
        "revenue",
        "profit",
        "transactions",
    )


def salesperson_tenure_revenue(view: DataFrame, roster: DataFrame, *, max_roster_rows: int = 1_000_000) -> DataFrame:
    """Revenue by whole years since hire: how much experienced and new salespeople sell.

    Sales join the roster on ``salesperson_id`` (ids the roster lacks are left
    out). Tenure counts calendar months from the hire month to the sale month;
    a sale dated before the hire month gets a negative tenure year, which
    flags roster or drop errors. ``sold_after_leaving`` counts lines dated
    after the salesperson's leaving date.
    """
    people = bounded_broadcast(roster.select("salesperson_id", "hired_on", "left_on"), max_roster_rows)
    j = view.join(people, "salesperson_id")
    months = (F.year("txn_date") * 12 + F.month("txn_date")) - (F.year("hired_on") * 12 + F.month("hired_on"))
    tenure = F.floor(months / F.lit(12)).cast("int")
    g = j.groupBy(tenure.alias("tenure_years")).agg(
        F.count_distinct("salesperson_id").alias("salespeople"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_revenue").alias("revenue"),
        F.count_if(F.col("txn_date") > F.col("left_on")).alias("sold_after_leaving"),
    )
    return g.select(
        "tenure_years",
        "salespeople",
        "lines",
        "revenue",
        round_ratio(F.col("revenue"), F.col("salespeople"), 2).alias("revenue_per_salesperson"),
        "sold_after_leaving",
    )


def target_attainment_streaks(performance: DataFrame) -> DataFrame:
    """Per salesperson, the longest run of consecutive calendar months On Target.

    Reads :func:`ledgerspark.operators.views.salesperson_performance` rows. A
    salesperson-month is On Target when every row of it is; a missing month or
    a month below target ends a run. Ties keep the earliest run.
    """
    index = F.substring("yearmonth", 1, 4).cast("int") * F.lit(12) + F.substring("yearmonth", 6, 2).cast("int")
    months = (
        performance.filter(F.col("salesperson_id").isNotNull() & F.col("yearmonth").isNotNull())
        .groupBy("salesperson_id", "yearmonth")
        .agg(F.bool_and(F.col("performance_band") == F.lit("On Target")).alias("_on"))
        .withColumn("_m", index)
    )
    # One row per salesperson and month: each window partition is bounded by the calendar.
    on = months.filter("_on").withColumn(
        "_island", F.col("_m") - F.row_number().over(Window.partitionBy("salesperson_id").orderBy("_m"))
    )
    runs = on.groupBy("salesperson_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("yearmonth").alias("_start"), F.max("yearmonth").alias("_end")
    )
    best = runs.groupBy("salesperson_id").agg(
        F.max_by(F.struct("_len", "_start", "_end"), F.struct(F.col("_len"), -F.col("_island"))).alias("_best")
    )
    totals = months.groupBy("salesperson_id").agg(
        F.count(F.lit(1)).alias("months"), F.count_if("_on").alias("on_target_months")
    )
    return totals.join(best, "salesperson_id", "left").select(
        "salesperson_id",
        "months",
        "on_target_months",
        F.coalesce(F.col("_best._len"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("_best._start").alias("streak_start"),
        F.col("_best._end").alias("streak_end"),
    )


def discount_elasticity(view: DataFrame) -> DataFrame:
    """Whether deeper discounts sell more: units per line at each discount level of a category.

    Returns excluded. ``units_index`` compares the level's mean units per line
    with the category's undiscounted lines (100 = the same), exactly from the
    integer sums; it is null when the category has no undiscounted lines.
    """
    g = (
        _not_returned(view)
        .groupBy("product_category", "discount_pct")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("units_sold").alias("_units"),
            F.count("units_sold").alias("_n_units"),
            F.sum("net_revenue").alias("revenue"),
        )
    )
    # One row per discount level: each category's window is bounded by its levels.
    base = Window.partitionBy("product_category")
    base_units = F.max(F.when(F.col("discount_pct") == 0, F.col("_units"))).over(base)
    base_n = F.max(F.when(F.col("discount_pct") == 0, F.col("_n_units"))).over(base)
    whole = "decimal(17,0)"  # products of two counts pass the range of a long
    wide = lambda name: F.col(name).cast(whole)
    return g.select(
        "product_category",
        "discount_pct",
        "lines",
        round_ratio(F.col("_units"), F.col("_n_units"), 2).alias("avg_units"),
        "revenue",
        round_ratio(wide("_units") * base_n.cast(whole), wide("_n_units") * base_units.cast(whole), 2, times=100).alias("units_index"),
    )
