"""Cleaning of raw drop rows: first failure wins, and every raw row is accounted for once."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import parsing
from ledgerspark.operators import cleaning
from ledgerspark.schema import RAW_COLUMNS

GOOD = {
    "transaction_id": "TXN-1",
    "date": "15-03-2024",
    "month": "3",
    "year": "2024",
    "region": "north ",
    "salesperson_id": "SP-0001",
    "salesperson_name": "Asha Rao",
    "product_category": "Beauty",
    "product_name": "Hair Dryer",
    "customer_segment": "B2C",
    "customer_id": "CUST-1",
    "units_sold": "-3",
    "unit_price": "Rs.650.50",
    "discount_pct": "10",
    "gross_revenue": "1951.50",
    "discount_amount": "195.15",
    "net_revenue": "1756.35",
    "cost_per_unit": "260.20",
    "total_cost": "780.60",
    "gross_profit": "975.75",
    "profit_margin_pct": "55.56",
    "monthly_target": "15000.00",
    "return_flag": "TRUE",
    "payment_method": "UPI",
}


def _row(file="a.csv", **changes):
    values = {**GOOD, **changes}
    return tuple(values[c] for c in RAW_COLUMNS) + (file,)


@pytest.fixture()
def raw(spark):
    # Made-up drop rows, one per edge case.
    rows = [
        _row(),
        _row(),  # an exact repeat within the file
        _row(file="b.csv"),  # the same row in another file is not a repeat
        _row(transaction_id="TXN-2", region="NORTH "),  # differs only in case: kept
        _row(transaction_id="TXN-3", date="31-02-2024"),
        _row(transaction_id="TXN-4", date="1-2-2024"),
        _row(transaction_id="TXN-5", date=None, unit_price="n/a"),  # bad date and bad price: counted as date
        _row(transaction_id="TXN-6", unit_price="$5"),
        _row(transaction_id="TXN-7", unit_price="1,200"),
        _row(transaction_id="TXN-8", unit_price="0"),
        _row(transaction_id="TXN-9", discount_pct="100.01"),
        _row(transaction_id="TXN-10", discount_pct="100"),
        _row(transaction_id="TXN-11", discount_pct=None),
        _row(transaction_id="TXN-12", units_sold="3.0"),
        _row(transaction_id="TXN-13", units_sold="0"),
        _row(transaction_id="TXN-14", product_name=None),
        _row(transaction_id="TXN-15", product_name=None, product_category=None),
        _row(transaction_id="TXN-16", return_flag="unknown", net_revenue="NaN"),
    ]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", source_file string"
    return spark.createDataFrame(rows, schema)


def test_clean_rows(raw):
    clean = {(r.transaction_id, r.source_file, r.region): r for r in cleaning.clean_sales_rows(raw).collect()}
    assert len(clean) == 8
    first = clean[("TXN-1", "a.csv", "North ")]
    assert first.units_sold == 3 and first.unit_price == Decimal("650.50") and first.return_flag is True
    assert first.yearmonth == "2024-03" and first.month == 3
    assert ("TXN-1", "b.csv", "North ") in clean and ("TXN-2", "a.csv", "North ") in clean
    assert clean[("TXN-13", "a.csv", "North ")].units_sold == 0
    assert clean[("TXN-14", "a.csv", "North ")].product_name == "Beauty - Unknown Product"
    assert clean[("TXN-15", "a.csv", "North ")].product_name is None
    odd = clean[("TXN-16", "a.csv", "North ")]
    assert odd.return_flag is None and odd.net_revenue is None


def test_quality_report_reconciles(raw):
    report = {r.source_file: r for r in cleaning.drop_quality_report(raw).collect()}
    a = report["a.csv"]
    assert (a.rows_raw, a.duplicates_removed, a.bad_dates_dropped, a.corrupt_prices_dropped, a.rule_violations_dropped) == (
        17,
        1,
        3,
        2,
        4,
    )
    assert a.rows_clean == 7 and a.rows_rejected == 10 and a.status == "SUCCESS"
    assert a.rows_raw == a.rows_clean + a.duplicates_removed + a.bad_dates_dropped + a.corrupt_prices_dropped + a.rule_violations_dropped
    assert report["b.csv"].rows_clean == 1


def test_quarantine_accounts_for_every_rejected_row(raw):
    rejected = cleaning.quarantine_rejected_rows(raw).collect()
    clean = cleaning.clean_sales_rows(raw).count()
    assert len(rejected) + clean == raw.count()
    reasons = sorted(r.reason for r in rejected)
    assert reasons == ["bad_date"] * 3 + ["bad_price"] * 2 + ["duplicate"] + ["rule"] * 4
    assert {r.transaction_id for r in rejected if r.reason == "bad_date"} == {"TXN-3", "TXN-4", "TXN-5"}


def test_duplicates_expand_in_chunks(spark):
    # A made-up row repeated 23 times, expanded in chunks of 5.
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", source_file string"
    raw = spark.createDataFrame([_row()] * 23 + [_row(transaction_id="TXN-X", date=None)] * 3, schema)
    rejected = cleaning.rejected_rows_of(cleaning.tag_drop_rows(raw), chunk=5).collect()
    reasons = sorted(r.reason for r in rejected)
    assert reasons == ["bad_date"] + ["duplicate"] * 24
    assert len(rejected) + cleaning.clean_sales_rows(raw).count() == raw.count()


def test_only_rows_with_copies_are_grouped(spark, raw):
    distinct = cleaning.dedupe_rows(raw)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
    grouped = cleaning.dedupe_rows(raw, max_broadcast_repeats=0)
    assert "LeftAnti" not in grouped._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, distinct.collect())) == sorted(map(str, grouped.collect()))
    assert distinct.where("copies > 1").count() == 1


def test_quarantine_table_keeps_all_raw_columns(spark, raw, tmp_path):
    from ledgerspark.plans import maintenance

    path = str(tmp_path / "quarantine")
    maintenance.write_quarantine(raw, path)
    maintenance.write_quarantine(raw, path)
    kept = spark.read.parquet(path)
    assert sorted(kept.columns) == sorted([*RAW_COLUMNS, "source_file", "reason"])
    assert kept.count() == cleaning.quarantine_rejected_rows(raw).count()


def test_numbers_and_dates_end_with_the_text(spark):
    """The values are made up to end in a line break."""
    row = spark.createDataFrame([("12\n", "01-02-2024\n")], "n string, d string").select(
        F.col("n").rlike(parsing.PLAIN_DECIMAL), F.col("d").rlike(parsing.DROP_DATE)
    )
    assert tuple(row.first()) == (False, False)
