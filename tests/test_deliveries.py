"""Reports on what is odd in deliveries, on hand-worked rows; all sales are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from ledgerspark.operators import audit, customers, profiles
from ledgerspark.schema import RAW_COLUMNS

VIEW = "source_file string, transaction_id string, net_revenue decimal(18,2)"


def test_resent_rows_pair_by_transaction_id(spark):
    rows = [
        ("a.csv", "t1", 10), ("a.csv", "t1", 10), ("a.csv", "t2", 5), ("a.csv", None, 1),
        ("a_resend.csv", "t1", 11), ("a_resend.csv", "t3", 7), ("a_resend.csv", None, 1),
        ("a_resend_resend.csv", "t3", None), ("b_resend.csv", "t1", 2), ("c.csv", "t1", 3),
    ]
    table = spark.createDataFrame([(f, t, None if x is None else Decimal(x)) for f, t, x in rows], VIEW)
    found = {tuple(r) for r in audit.resent_file_overlap(table).collect()}
    assert found == {
        ("a_resend.csv", "a.csv", 3, 1, Decimal(11), 2),
        ("a_resend_resend.csv", "a_resend.csv", 1, 1, Decimal(0), 2),
        ("b_resend.csv", "b.csv", 1, 0, Decimal(0), 0),
    }


def test_customers_under_two_segments(spark):
    rows = [("C1", "B2B", "2023-02", 5), ("C1", "B2B", "2023-01", 6), ("C1", "b2b", "2023-01", None), ("C2", "B2B", "2023-01", 1), ("C2", None, "2023-01", 1)]
    table = spark.createDataFrame(
        [(*r[:3], None if r[3] is None else Decimal(r[3])) for r in rows],
        "customer_id string, customer_segment string, yearmonth string, net_revenue decimal(18,2)",
    )
    found = {(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in customers.customer_segment_changes(table).collect()}
    assert found == {("C1", "B2B", ("2023-01", "2023-02"), 2, Decimal(11)), ("C1", "b2b", ("2023-01",), 1, Decimal(0))}


def test_months_are_measured_in_median_deviations(spark):
    sold = {"2023_01_a.csv": 100, "2023_02_a.csv": 110, "2023_03_a.csv": 131, "2023_04_a.csv": 400, "2023_01_b.csv": 7, "notes.csv": 9}
    view = spark.createDataFrame([(f, None, Decimal(x)) for f, x in sold.items()], VIEW)
    files = spark.createDataFrame([(f, f[-5]) for f in sold], "source_file string, feed_id string")
    found = {(r.feed_id, r.file_month): (r.typical_revenue, r.deviation) for r in profiles.branch_month_outliers(view, files).collect()}
    # Median of a: 120.5; deviations 20.5, 10.5, 10.5, 279.5 with median 15.5.
    assert found == {
        ("a", "2023-01"): (Decimal("120.5"), -1.32),
        ("a", "2023-02"): (Decimal("120.5"), -0.68),
        ("a", "2023-03"): (Decimal("120.5"), 0.68),
        ("a", "2023-04"): (Decimal("120.5"), 18.03),
        ("b", "2023-01"): (Decimal(7), None),
    }


def test_raw_column_profile(spark):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    values = ["North", "North", "South", "South", "West\u3000", "\x85x", "", "West\n", "N" * 21, None]
    table = spark.createDataFrame([tuple(x if c in ("region", "date") else None for c in RAW_COLUMNS) for x in values], schema)
    found = {r[0]: tuple(r)[1:] for r in profiles.profile_raw_columns(table).collect()}
    assert len(found) == 24
    assert found["region"] == (1, 7, 3, "North", 2, 1)
    assert found["date"] == (1, 7, 3, "North", 2, None)
    assert found["customer_id"] == (10, 0, 0, None, 0, 0)
    empty = profiles.profile_raw_columns(table.limit(0)).collect()
    assert len(empty) == 24 and all(r.nulls == r.top_rows == 0 for r in empty)
