"""Bands, null return flags, row-based lags and tied ranks on made-up fact rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark.operators import revenue, views
from ledgerspark.schema import FACT_SCHEMA


def _fact(spark, rows):
    """Made-up fact rows: one default line, changed field by field."""
    base = {f.name: None for f in FACT_SCHEMA.fields}
    base.update(
        transaction_id="T", txn_date=dt.date(2024, 1, 5), month=1, year=2024, yearmonth="2024-01", region="north",
        salesperson_id="SP-1", salesperson_name="A", product_category="Beauty", product_name="Kit",
        customer_segment="B2C", customer_id="C1", units_sold=1, unit_price=Decimal("10.00"),
        discount_pct=Decimal("0.00"), gross_revenue=Decimal("10.00"), discount_amount=Decimal("0.00"),
        net_revenue=Decimal("10.00"), cost_per_unit=Decimal("4.00"), total_cost=Decimal("4.00"),
        gross_profit=Decimal("6.00"), profit_margin_pct=Decimal("60.00"), monthly_target=Decimal("100.00"),
        return_flag=False, payment_method="UPI", source_file="f.csv", loaded_at=dt.datetime(2024, 2, 1),
    )
    data = [tuple({**base, **r}[f.name] for f in FACT_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, FACT_SCHEMA)


@pytest.mark.parametrize(
    "revenue_value,target,band,pct",
    [
        ("100.00", "100.00", "On Target", 100.0),
        ("99.96", "100.00", "Near Target", 100.0),
        ("80.00", "100.00", "Near Target", 80.0),
        ("79.99", "100.00", "Below Target", 80.0),
        ("50.00", "0.00", "Below Target", None),
    ],
)
def test_performance_bands(spark, revenue_value, target, band, pct):
    fact = _fact(spark, [dict(net_revenue=Decimal(revenue_value), monthly_target=Decimal(target))])
    row = views.salesperson_performance(views.clean_transactions(fact)).first()
    assert (row.performance_band, row.target_achievement_pct) == (band, pct)


def test_null_return_flags(spark):
    fact = _fact(spark, [dict(return_flag=None, net_revenue=Decimal("5.00")), dict(return_flag=True, net_revenue=Decimal("-7.00"))])
    view = views.clean_transactions(fact)
    assert revenue.monthly_revenue_vs_target(view).count() == 0
    assert revenue.discount_impact(view).count() == 0
    r = revenue.return_rates(view).first()
    assert (r.total_transactions, r.returns, r.return_rate_pct, r.revenue_lost_to_returns) == (2, 1, 50.0, Decimal("7.00"))


def test_lag_skips_gaps_and_ranks_tie(spark):
    fact = _fact(
        spark,
        [
            dict(year=2024, month=1, yearmonth="2024-01", net_revenue=Decimal("10.00")),
            dict(year=2024, month=3, yearmonth="2024-03", net_revenue=Decimal("15.00")),
            dict(region="south", net_revenue=Decimal("5.00")),
            dict(region="east", net_revenue=Decimal("5.00")),
        ],
    )
    view = views.clean_transactions(fact)
    months = {r.yearmonth: (r.prev_month_revenue, r.mom_growth_pct) for r in revenue.monthly_revenue_vs_target(view).collect()}
    assert months["2024-03"] == (Decimal("20.00"), -25.0)
    ranks = {r.region: r.revenue_rank for r in revenue.regional_ranking(view).collect()}
    assert ranks == {"North": 1, "South": 2, "East": 2}


def test_view_repairs(spark):
    fact = _fact(spark, [dict(region="NORTH ", units_sold=-4, product_name=None), dict(unit_price=Decimal("0.00"))])
    rows = views.clean_transactions(fact).collect()
    assert len(rows) == 1 and (rows[0].region, rows[0].units_sold, rows[0].product_name) == ("North ", 4, "Beauty - Unknown")
    assert "cost_per_unit" not in views.clean_transactions(fact).columns
