"""What changed and why: restated months, drivers of yearly revenue, and customers after their salesperson left.

All three aggregate the analysts' view first, so windows and joins run over months,
products and customers, never over all sales lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import round_ratio
from ledgerspark.operators.joins import bounded_broadcast

MONEY_SUM = "decimal(28,2)"
MAX_BROADCAST_SALESPEOPLE = 100_000


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)


def _month_number(year: Column, month: Column) -> Column:
    return year.cast("int") * 12 + month.cast("int")


def _yearmonth_number(yearmonth: Column) -> Column:
    return _month_number(F.substring(yearmonth, 1, 4), F.substring(yearmonth, 6, 2))


def revenue_restatements(view: DataFrame) -> DataFrame:
    """For each sales month, what a report at the end of each later month would have shown.

    A row counts from the month (UTC) in which it was loaded. ``reported_pct`` is the share of the
    month's revenue over all loads, null when that is zero.
    """
    loaded_on = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    after = _month_number(F.year(loaded_on), F.month(loaded_on)) - _yearmonth_number(F.col("yearmonth"))
    added = view.groupBy("yearmonth", after.alias("months_after")).agg(
        F.count("*").alias("added_rows"), _money(F.sum("net_revenue")).alias("added_revenue")
    )
    month = Window.partitionBy("yearmonth")
    so_far = month.orderBy(F.asc_nulls_last("months_after")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = added.select("*", _money(F.sum("added_revenue").over(so_far)).alias("reported_revenue"), F.sum("added_revenue").over(month).alias("all"))
    pct = round_ratio(F.col("reported_revenue"), F.col("all"), 2, times=100)
    return known.select("yearmonth", "months_after", "added_rows", "added_revenue", "reported_revenue", pct.alias("reported_pct"))


def revenue_change_drivers(view: DataFrame) -> DataFrame:
    """Each category's revenue change on the year before, split into volume, price and mix.

    Volume is the change in units at last year's average revenue per unit, price what
    products sold in both years earned more per unit, and mix all the rest, with new and
    discontinued products. Returns are left out. Without units in the year before the split is null.
    """
    lines = view.where("return_flag = false AND year IS NOT NULL AND net_revenue IS NOT NULL")
    yearly = lines.groupBy("product_category", "product_name", "year").agg(
        F.sum(F.col("units_sold").cast("long")).alias("units"), F.sum("net_revenue").alias("revenue")
    )
    # Every year's figures also serve as the year before of the next, which saves a join.
    keys = ["product_category", "product_name"]
    none_units, none_revenue = F.lit(None).cast("long"), F.lit(None).cast(yearly.schema["revenue"].dataType)
    this = yearly.select(*keys, "year", F.col("units").alias("u1"), F.col("revenue").alias("r1"), none_units.alias("u0"), none_revenue.alias("r0"))
    before = yearly.select(*keys, (F.col("year") + 1).alias("year"), none_units.alias("u1"), none_revenue.alias("r1"), F.col("units").alias("u0"), F.col("revenue").alias("r0"))
    sums = [F.sum(c).alias(c) for c in ("u1", "r1", "u0", "r0")]
    per_product = this.union(before).groupBy(*keys, "year").agg(*sums)
    u1, r1, u0, r0 = (F.col(c).cast("double") for c in ("u1", "r1", "u0", "r0"))
    price = F.when((F.col("u1") > 0) & (F.col("u0") > 0), r1 - u1 * r0 / u0)
    category = per_product.withColumn("price", price).groupBy("product_category", "year").agg(
        *sums, F.coalesce(F.sum("price"), F.lit(0.0)).alias("price")
    )
    change = (F.col("r1") - F.col("r0")).cast(MONEY_SUM)
    known = F.col("u0") > 0
    volume = F.when(known, (u1 - u0) * r0 / u0)
    return category.where("r1 IS NOT NULL AND r0 IS NOT NULL").select(
        "product_category",
        "year",
        change.alias("revenue_change"),
        volume.alias("volume_effect"),
        F.when(known, F.col("price")).alias("price_effect"),
        (change.cast("double") - volume - F.col("price")).alias("mix_effect"),
    )


def salesperson_churn_impact(view: DataFrame, roster: DataFrame) -> DataFrame:
    """Revenue of a former salesperson's customers by months from the leaving month, whoever sold it.

    Leavers who are still to leave after the last sale don't count. A customer belongs to every leaver who sold to
    it before leaving, so sales are summed by customer, month and seller before they meet the leavers.
    """
    leavers = roster.where(F.col("left_on") <= view.select(F.max("txn_date")).scalar())
    leavers = bounded_broadcast(leavers.select(F.col("salesperson_id").alias("leaver"), "left_on"), MAX_BROADCAST_SALESPEOPLE)
    lines = view.where("customer_id IS NOT NULL")
    sold = lines.join(leavers, F.col("salesperson_id") == F.col("leaver")).where("txn_date <= left_on")
    served = sold.select("leaver", "left_on", "customer_id").distinct()
    monthly = lines.groupBy("customer_id", "yearmonth", "salesperson_id").agg(F.sum("net_revenue").alias("revenue"))
    own = F.when(F.col("salesperson_id") == F.col("leaver"), F.col("revenue"))
    per_customer = monthly.join(served, "customer_id").groupBy("leaver", "left_on", "customer_id", "yearmonth").agg(
        F.sum("revenue").alias("revenue"), F.sum(own).alias("own")
    )
    after = _yearmonth_number(F.col("yearmonth")) - _month_number(F.year("left_on"), F.month("left_on"))
    by_month = per_customer.groupBy("leaver", "left_on", after.alias("months_after")).agg(
        F.count("*").alias("active_customers"), _money(F.sum("revenue")).alias("revenue"), _money(F.sum("own")).alias("leaver_revenue")
    )
    counts = served.groupBy("leaver").agg(F.count("*").alias("customers"))
    return by_month.join(counts, "leaver").select(
        F.col("leaver").alias("salesperson_id"), "left_on", "months_after", "customers", "active_customers", "revenue", "leaver_revenue"
    )
