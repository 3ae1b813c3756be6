"""Monthly revenue series per region: gap filling, exponential smoothing and a trend forecast.

Series rows are per region and calendar month, so they are small however
large the fact is; the heavy work is the aggregation that produces them.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import round_ratio

MONEY_SUM = "decimal(28,2)"


def _month_start(yearmonth: F.Column) -> F.Column:
    return F.try_to_date(F.concat(yearmonth, F.lit("-01")), "yyyy-MM-dd")


def region_month_series_filled(view: DataFrame) -> DataFrame:
    """Gap-free monthly revenue per region: every month from the first to the last, zero where nothing sold.

    The month range spans all regions; each present region gets every month of
    it, generated per region with ``sequence`` (no cross join), then the actual
    sums are joined on (region, month).
    """
    rows = view.filter(F.col("region").isNotNull() & F.col("yearmonth").isNotNull())
    sums = rows.groupBy("region", "yearmonth").agg(
        F.sum("net_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_lines")
    )
    per_region = sums.groupBy("region").agg(F.min("yearmonth").alias("_lo"), F.max("yearmonth").alias("_hi"))
    # One row per region: the global window is bounded by the number of regions.
    everything = Window.partitionBy(F.lit(1))
    bounds = per_region.select(
        "region",
        _month_start(F.min("_lo").over(everything)).alias("_first"),
        _month_start(F.max("_hi").over(everything)).alias("_last"),
    )
    months = bounds.select(
        "region", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    ).select("region", F.date_format("_month", "yyyy-MM").alias("yearmonth"))
    joined = months.join(sums, ["region", "yearmonth"], "left")
    return joined.select(
        "region",
        "yearmonth",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("transactions"),
        F.col("_lines").isNull().alias("filled"),
    )


def _smoother(alpha: Fraction):
    """The per-region recurrence, self-contained so executors need only pandas and the standard library."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("yearmonth")
        state = None
        out = []
        for x in pdf["revenue"]:
            x = Fraction(x) if x is not None else Fraction(0)
            state = x if state is None else alpha * x + (1 - alpha) * state
            # Round half away from zero to 2 places.
            scaled = abs(state) * 100
            whole = (scaled.numerator * 2 + scaled.denominator) // (2 * scaled.denominator)
            out.append(float(Fraction(whole if state >= 0 else -whole, 100)))
        return pd.DataFrame(
            {"region": pdf["region"], "yearmonth": pdf["yearmonth"], "revenue": pdf["revenue"], "smoothed": out}
        )

    return run


def smoothed_region_revenue(series: DataFrame, alpha: str = "0.5") -> DataFrame:
    """Exponentially smoothed monthly revenue per region: ``s_1 = x_1``, ``s_t = a*x_t + (1-a)*s_(t-1)``.

    The recurrence runs month by month in exact rational arithmetic, one task
    per region; a region's series has one row per calendar month.
    """
    return series.select("region", "yearmonth", "revenue").groupBy("region").applyInPandas(
        _smoother(Fraction(alpha)), "region string, yearmonth string, revenue decimal(28,2), smoothed double"
    )


def revenue_forecast(series: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of revenue per region from an ordinary least-squares line over t = 1..n.

    With sums over the series, ``D = n*sum(t^2) - sum(t)^2`` and
    ``b = (n*sum(t*y) - sum(t)*sum(y)) / D``, the forecast at ``n + h`` is
    ``(2*D*sum(y) + n*(n + 2h - 1)*(n*sum(t*y) - sum(t)*sum(y))) / (2*n*D)``,
    evaluated exactly and rounded once.
    """
    t = F.row_number().over(Window.partitionBy("region").orderBy("yearmonth"))
    numbered = series.select("region", "yearmonth", "revenue").withColumn("_t", t.cast("long"))
    s = numbered.groupBy("region").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_t").alias("_st"),
        F.sum(F.col("_t") * F.col("_t")).alias("_stt"),
        F.sum("revenue").cast("decimal(38,2)").alias("_sy"),
        F.sum(F.col("revenue") * F.col("_t").cast("decimal(20,0)")).cast("decimal(38,2)").alias("_sty"),
        F.max("yearmonth").alias("_last"),
    )
    n, st, stt, sy, sty = (F.col(c) for c in ("_n", "_st", "_stt", "_sy", "_sty"))
    d = (n * stt - st * st).cast("decimal(38,0)")
    slope_num = n.cast("decimal(20,0)") * sty - st.cast("decimal(20,0)") * sy
    h = F.col("h")
    num = F.lit(2) * d * sy + (n * (n + F.lit(2) * h - F.lit(1))).cast("decimal(38,0)") * slope_num
    den = F.lit(2) * n.cast("decimal(20,0)") * d
    return (
        s.filter(n >= 2)
        .withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "region",
            F.date_format(F.add_months(_month_start(F.col("_last")), h), "yyyy-MM").alias("yearmonth"),
            h.cast("int").alias("h"),
            round_ratio(num, den, 2).alias("forecast"),
        )
    )
