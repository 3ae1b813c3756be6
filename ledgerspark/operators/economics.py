"""Line economics and sales targets: how the fact's money measures are defined.

A line's measures follow from units, unit price, discount and the catalogue
cost ratio; returns flip the sign of net revenue, profit and margin. Targets
split a region's monthly target evenly over its roster and grow linearly per
year after the base year. These rules both derive measures and audit the
stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rounding import round_ratio_decimal
from ledgerspark.operators.joins import bounded_broadcast

MEASURES = (
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "cost_per_unit",
    "total_cost",
    "gross_profit",
    "profit_margin_pct",
)

_OUT = "decimal(28,2)"


def _r2(col: Column) -> Column:
    # Spark rounds decimals half away from zero.
    return F.round(col, 2).cast(_OUT)


def line_measures(units: Column, price: Column, discount_pct: Column, cost_ratio: Column) -> dict[str, Column]:
    """The seven money measures of one sale line, before return signs, as decimal(28,2)."""
    u = F.abs(units.cast("long")).cast("decimal(20,0)")
    gross = _r2(u * price)
    discount = _r2(gross * discount_pct / F.lit(100))
    net = (gross - discount).cast(_OUT)
    cost_per_unit = _r2(price * cost_ratio)
    total_cost = (cost_per_unit * u).cast(_OUT)
    profit = (net - total_cost).cast(_OUT)
    margin = F.when(net > 0, round_ratio_decimal(profit, net, 2, times=100)).otherwise(F.lit(0).cast(_OUT))
    return {
        "gross_revenue": gross,
        "discount_amount": discount,
        "net_revenue": net,
        "cost_per_unit": cost_per_unit,
        "total_cost": total_cost,
        "gross_profit": profit,
        "profit_margin_pct": margin,
    }


def return_signed(measures: dict[str, Column], returned: Column) -> dict[str, Column]:
    """On a returned line, net revenue, profit and margin become minus their absolute values."""
    out = dict(measures)
    for name in ("net_revenue", "gross_profit", "profit_margin_pct"):
        c = measures[name]
        out[name] = F.when(returned, -F.abs(c)).otherwise(c).cast(_OUT)
    return out


def apply_return_signs(df: DataFrame, flag: str = "return_flag") -> DataFrame:
    """Applies the return sign rule to the measure columns of ``df`` in place."""
    signed = return_signed({m: F.col(m) for m in ("net_revenue", "gross_profit", "profit_margin_pct")}, F.col(flag))
    return df.withColumns({k: v for k, v in signed.items()})


def derive_line_economics(fact: DataFrame, products: DataFrame, *, max_catalogue_rows: int = 1_000_000) -> DataFrame:
    """Recomputes each fact line's measures from units, price, discount and the catalogue cost ratio.

    Lines whose product is not in the catalogue are dropped; repeated lines
    stay repeated. The catalogue is broadcast only when its row count is
    within ``max_catalogue_rows``; otherwise the join shuffles.
    """
    catalogue = bounded_broadcast(products.select("product_name", "cost_ratio"), max_catalogue_rows)
    joined = fact.join(catalogue, "product_name", "inner")
    m = return_signed(
        line_measures(F.col("units_sold"), F.col("unit_price"), F.col("discount_pct"), F.col("cost_ratio")),
        F.coalesce(F.col("return_flag"), F.lit(False)),
    )
    return joined.select("transaction_id", "source_file", *[m[k].alias(k) for k in MEASURES])


def measure_consistency_check(fact: DataFrame, products: DataFrame, *, max_catalogue_rows: int = 1_000_000) -> DataFrame:
    """Fact lines whose stored net revenue or profit differs from the recomputed value (nulls differ)."""
    catalogue = bounded_broadcast(products.select("product_name", "cost_ratio"), max_catalogue_rows)
    joined = fact.join(catalogue, "product_name", "inner")
    m = return_signed(
        line_measures(F.col("units_sold"), F.col("unit_price"), F.col("discount_pct"), F.col("cost_ratio")),
        F.coalesce(F.col("return_flag"), F.lit(False)),
    )
    out = joined.select(
        "transaction_id",
        "source_file",
        F.col("net_revenue").alias("stored_net_revenue"),
        m["net_revenue"].alias("expected_net_revenue"),
        F.col("gross_profit").alias("stored_gross_profit"),
        m["gross_profit"].alias("expected_gross_profit"),
    )
    same = F.coalesce(
        (F.col("stored_net_revenue") == F.col("expected_net_revenue"))
        & (F.col("stored_gross_profit") == F.col("expected_gross_profit")),
        F.lit(False),
    )
    return out.filter(~same)


def allocate_targets(
    roster: DataFrame,
    region_targets: DataFrame,
    years: tuple[int, ...] = (2022, 2023, 2024),
) -> DataFrame:
    """Monthly target per salesperson and year: region target / roster headcount, grown linearly.

    ``monthly_target = r2(target / headcount * (1 + growth_pct / 100 * (year - base_year)))``.
    A region without a target row gives a null target.
    """
    headcount = roster.groupBy("region").agg(F.count(F.lit(1)).alias("headcount"))
    people = (
        roster.select("salesperson_id", "region", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
        .join(headcount, "region")
        .join(region_targets.select("region", "monthly_target", "base_year", "growth_pct"), "region", "left")
    )
    # target * (100 + growth_pct * years) / (100 * headcount), rounded once, exactly.
    grown = F.col("monthly_target") * (
        F.lit(100) + F.col("growth_pct") * (F.col("year") - F.col("base_year")).cast("decimal(10,0)")
    )
    target = round_ratio_decimal(grown, F.col("headcount") * F.lit(100), 2, scale=4)
    return people.select(
        "salesperson_id",
        "region",
        "year",
        F.col("headcount").cast("long").alias("headcount"),
        target.alias("monthly_target"),
    )
