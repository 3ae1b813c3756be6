"""Restatements, change drivers, churn and affinity on hand-worked rows; all sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark.operators import affinity, changes, monitoring, revenue, views
from ledgerspark.schema import FACT_COLUMNS, FACT_SCHEMA

USUAL = {
    "unit_price": Decimal(10),
    "units_sold": 1,
    "net_revenue": Decimal(10),
    "yearmonth": "2023-01",
    "year": 2023,
    "month": 1,
    "txn_date": dt.date(2023, 1, 5),
    "return_flag": False,
    "customer_id": "C1",
    "salesperson_id": "S1",
    "region": "North",
    "product_category": "Toys",
    "product_name": "Ball",
    "source_file": "2023_01_a.csv",
    "loaded_at": dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc),
    "monthly_target": Decimal(100),
}


@pytest.fixture
def view(spark):
    def made(*rows: dict):
        full = [USUAL | row for row in rows]
        return views.clean_transactions(spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in full], FACT_SCHEMA))

    return made


def test_restatements_add_up_over_load_months(view):
    late = dt.datetime(2023, 4, 30, 23, 59, tzinfo=dt.timezone.utc)
    df = view({}, {"net_revenue": Decimal(30), "loaded_at": late}, {"net_revenue": None, "loaded_at": late})
    rows = [tuple(r) for r in changes.revenue_restatements(df).orderBy("months_after").collect()]
    assert rows == [("2023-01", 1, 1, Decimal(10), Decimal(10), 25.0), ("2023-01", 3, 2, Decimal(30), Decimal(40), 100.0)]


def test_change_splits_into_volume_price_and_mix(view):
    old = {"year": 2022, "yearmonth": "2022-01"}
    df = view(
        {**old, "units_sold": 10, "net_revenue": Decimal(100)},
        {**old, "units_sold": 10, "net_revenue": Decimal(300), "product_name": "Kite"},
        {"units_sold": 20, "net_revenue": Decimal(220)},
        {"units_sold": 5, "net_revenue": Decimal(400), "product_name": "Robot"},
        {"return_flag": True, "net_revenue": Decimal(-50)},
        {"year": 2025, "yearmonth": "2025-01"},  # no sales the year before
    )
    rows = [tuple(r) for r in changes.revenue_change_drivers(df).collect()]
    # 5 more units at 20 each; 20 balls at 11 instead of 10; the rest is mix.
    assert rows == [("Toys", 2023, Decimal(220), 100.0, 20.0, 100.0)]


def test_churn_counts_customers_for_every_leaver_that_served_them(spark, view):
    roster = spark.createDataFrame(
        [("S1", dt.date(2023, 2, 10)), ("S2", dt.date(2023, 3, 1)), ("S3", None), ("S4", dt.date(2030, 1, 1))],
        "salesperson_id string, left_on date",
    )
    march = {"yearmonth": "2023-03", "txn_date": dt.date(2023, 3, 1)}
    df = view({}, {"customer_id": "C2"}, {**march, "salesperson_id": "S2"}, {**march, "salesperson_id": "S4", "net_revenue": None})
    found = {(r.salesperson_id, r.months_after): tuple(r)[3:] for r in changes.salesperson_churn_impact(df, roster).collect()}
    assert found == {
        ("S1", -1): (2, 2, Decimal(20), Decimal(20)),
        ("S1", 1): (2, 1, Decimal(10), Decimal(0)),
        ("S2", -2): (1, 1, Decimal(10), Decimal(0)),
        ("S2", 0): (1, 1, Decimal(10), Decimal(10)),
    }


def test_affinity_counts_each_customer_once_and_leaves_returns_out(spark, view):
    products = spark.createDataFrame([("Ball",), ("Kite",), ("Top",)], "product_name string")
    kite = {"product_name": "Kite"}
    df = view({}, {}, kite, {"customer_id": "C2"}, {**kite, "customer_id": "C2"}, {**kite, "customer_id": "C3"}, {"product_name": "Top", "return_flag": True}, {"product_name": "?"})
    assert [tuple(r) for r in affinity.product_affinity(df, products).collect()] == [("Ball", "Kite", 2, 3, 2, 1.0)]


def test_a_month_is_complete_when_every_started_feed_is_loaded(spark):
    files = spark.createDataFrame(
        [("a", "2023_01_a.csv"), ("a", "2023_03_a.csv"), ("b", "2023_03_b.csv"), ("b", "2023_03_b_resend.csv"), ("c", "notes.csv")],
        "feed_id string, source_file string",
    )
    fact = spark.createDataFrame([("2023_01_a.csv",), ("2023_03_b_resend.csv",)], "source_file string")
    rows = [tuple(r) for r in monitoring.month_completeness(files, fact).orderBy("file_month").collect()]
    assert rows == [("2023-01", 1, 1, [], True), ("2023-02", 1, 0, ["a"], False), ("2023-03", 2, 1, ["a"], False)]


def test_months_without_number_come_last(view):
    df = view({"year": None, "month": None, "net_revenue": Decimal(7)}, {}, {"month": 2, "yearmonth": "2023-02", "net_revenue": Decimal(20)})
    rows = [(r.revenue, r.prev_month_revenue) for r in revenue.monthly_revenue_vs_target(df).collect()]
    assert rows == [(Decimal(10), None), (Decimal(20), Decimal(10)), (Decimal(7), Decimal(20))]


def test_region_targets_add_thirds_exactly(view):
    people = [{"salesperson_id": s, "monthly_target": Decimal(t)} for s in "XYZ" for t in ["100.00"] * 5 + ["100.05"]]
    (row,) = revenue.region_target_gap(views.salesperson_performance(view(*people))).collect()
    assert row.target == 300.03  # three times 600.05 / 6 is 300.025
