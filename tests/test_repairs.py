"""Resent files, readable rejections and outputs of files that changed; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from ledgerspark.operators import cleaning
from ledgerspark.plans import maintenance
from ledgerspark.plans import warehouse as wh_tables
from ledgerspark.schema import FACT_COLUMNS, FACT_SCHEMA, RAW_COLUMNS
from ledgerspark.sources import staged


@pytest.fixture
def wh(spark, tmp_path):
    tag = uuid.uuid4().hex[:8]
    return wh_tables.create_tables(spark, f"repair_fact_{tag}", f"repair_log_{tag}", str(tmp_path / "wh"))


def test_a_resent_file_replaces_its_originals_transactions(spark, wh):
    rows = [
        ("a.csv", "1"), ("a.csv", "1"), ("a.csv", "2"), ("a.csv", None),
        ("a_resend.csv", "1"), ("a_resend.csv", "3"), ("a_resend.csv", None),
        ("b.csv", "1"), ("c.csv", "9"), ("c_resend.csv", "9"),
    ]
    full = [tuple({"source_file": f, "transaction_id": t, "units_sold": i}.get(c) for c in FACT_COLUMNS) for i, (f, t) in enumerate(rows)]
    wh_tables.append_fact(spark.createDataFrame(full, FACT_SCHEMA), wh)
    for rewritten in (2, 0):  # running again changes nothing
        assert maintenance.merge_resent_transactions(spark, wh).count() == rewritten
        assert sorted(r.units_sold for r in wh_tables.read_fact(spark, wh).collect()) == [2, 3, 4, 5, 6, 7, 9]


def _drops(spark, *rows):
    usual = {"units_sold": "1", "discount_pct": "0", "date": "05-01-2024", "unit_price": "10", "source_file": "a.csv"}
    columns = [*RAW_COLUMNS, "source_file"]
    full = [tuple((usual | {"transaction_id": str(i)} | row).get(c) for c in columns) for i, row in enumerate(rows)]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in columns))


def test_rows_in_other_notations_are_recovered_once(spark, tmp_path):
    drops = _drops(
        spark,
        {"date": "2024-02-29"},
        {"date": "5-1-2024", "unit_price": "₹ 1,299.50"},
        {"unit_price": "Rs. 1,200"},
        {"date": "2023-02-29"},
        {"unit_price": "1.299,00"},
        {"unit_price": "n/a"},
        {"unit_price": "$5", "discount_pct": "150"},
        {"unit_price": "0"},
        {"source_file": "b.csv", "unit_price": "$7"},
        {},
    )
    quarantine, recovered = str(tmp_path / "quarantine"), str(tmp_path / "recovered")
    maintenance.write_quarantine(drops, quarantine)
    for _ in range(2):
        maintenance.recover_rejected_rows(spark, quarantine, recovered)
        found = {r.transaction_id: (r.txn_date, r.unit_price, r.reason) for r in maintenance.read_recovered(spark, recovered).collect()}
        assert found == {
            "0": (dt.date(2024, 2, 29), Decimal(10), "bad_date"),
            "1": (dt.date(2024, 1, 5), Decimal("1299.50"), "bad_date"),
            "2": (dt.date(2024, 1, 5), Decimal(1200), "bad_price"),
            "8": (dt.date(2024, 1, 5), Decimal(7), "bad_price"),
        }
        left = {r.transaction_id: (r.unit_price, r.reason) for r in maintenance.read_quarantine(spark, quarantine).collect()}
        assert left == {
            "3": ("10", "bad_date"), "4": ("1.299,00", "bad_price"), "5": ("n/a", "bad_price"), "6": ("$5", "bad_price"), "7": ("0", "rule"),
        }


def test_a_corrected_file_leaves_no_rejections_and_an_emptied_one_no_export(spark, tmp_path):
    quarantine, exported = str(tmp_path / "quarantine"), str(tmp_path / "export")
    good, bad = _drops(spark, {}, {"source_file": "b.csv"}), _drops(spark, {"unit_price": "?"}, {"source_file": "b.csv"})
    maintenance.write_quarantine(bad, quarantine)
    assert maintenance.read_quarantine(spark, quarantine).count() == 1
    maintenance.write_quarantine(good, quarantine)
    assert maintenance.read_quarantine(spark, quarantine).count() == 0
    for drops, files in ((good, ["a.csv", "b.csv"]), (bad, ["b.csv"])):
        staged.export_clean_csv(cleaning.clean_sales_rows(drops), exported, drops)
        assert sorted(r.source_file for r in staged.exported_row_counts(spark, exported).collect()) == files


def test_rejections_of_many_files_share_few_data_files(spark, tmp_path):
    quarantine, recovered = tmp_path / "quarantine", tmp_path / "recovered"
    bad = [{"source_file": f"{i:03}.csv", "unit_price": "$7" if i % 2 else "?"} for i in range(200)]
    maintenance.write_quarantine(_drops(spark, *bad), str(quarantine))
    maintenance.write_quarantine(_drops(spark, {"source_file": "000.csv"}, {"source_file": "002.csv", "date": "?"}), str(quarantine))
    maintenance.recover_rejected_rows(spark, str(quarantine), str(recovered))
    left = maintenance.read_quarantine(spark, str(quarantine)).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in left} == {"bad_price": 98, "bad_date": 1}
    assert maintenance.read_recovered(spark, str(recovered)).count() == 100
    assert all(len(list(table.rglob("*.parquet"))) < 100 for table in (quarantine, recovered))
