"""Drop files as CSV: listing, first lines, rows bound by header name, export and typed reload."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import cleaning
from ledgerspark.plans import ingest
from ledgerspark.plans import warehouse as wh_tables
from ledgerspark.schema import CLEAN_COLUMNS, RAW_COLUMNS
from ledgerspark.sources import drops, staged

VALUES = {
    "transaction_id": "TXN-9",
    "date": "05-01-2024",
    "month": "1",
    "year": "2024",
    "region": "west",
    "salesperson_id": "SP-7",
    "salesperson_name": "Lee, Ana",
    "product_category": "Sports",
    "product_name": 'Ball "Pro"',
    "customer_segment": "B2B",
    "customer_id": "CUST-7",
    "units_sold": "4",
    "unit_price": "Rs.25.00",
    "discount_pct": "5",
    "gross_revenue": "100.00",
    "discount_amount": "5.00",
    "net_revenue": "95.00",
    "cost_per_unit": "10.00",
    "total_cost": "40.00",
    "gross_profit": "55.00",
    "profit_margin_pct": "57.89",
    "monthly_target": "900.00",
    "return_flag": "False",
    "payment_method": "UPI",
}


def _csv_line(names):
    out = []
    for n in names:
        v = VALUES.get(n, "note")
        out.append('"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v)
    return ",".join(out)


def _write_drops(folder):
    # Made-up drop files: standard, swapped columns with an extra one, a missing column, no bytes at all.
    swapped = list(RAW_COLUMNS)
    swapped[10], swapped[20] = swapped[20], swapped[10]
    layouts = {
        "2024_01_sales_a.csv": list(RAW_COLUMNS),
        "2024_01_sales_b.csv": swapped + ["store_note"],
        "2024_01_sales_c.csv": [c for c in RAW_COLUMNS if c != "discount_pct"],
    }
    for name, cols in layouts.items():
        (folder / name).write_text(",".join(cols) + "\n" + _csv_line(cols) + "\n" + _csv_line(cols) + "\n")
    quoted = ",".join(f'"{c}"' for c in RAW_COLUMNS)
    (folder / "2024_01_sales_e.csv").write_bytes((quoted + "\r\n" + _csv_line(RAW_COLUMNS) + "\r\n").encode())
    (folder / "2024_01_sales_d.csv").write_text("")
    (folder / "notes.txt").write_text("not a drop")


def test_read_drops_binds_columns_by_header_name(spark, tmp_path):
    _write_drops(tmp_path)
    listed = drops.list_drops(spark, str(tmp_path))
    assert [r.source_file for r in listed.collect()] == [
        "2024_01_sales_a.csv", "2024_01_sales_b.csv", "2024_01_sales_c.csv", "2024_01_sales_e.csv",
    ]
    headers = drops.read_headers(spark, str(tmp_path))
    found = {r.source_file: r.header for r in headers.collect()}
    assert "2024_01_sales_d.csv" not in found and found["2024_01_sales_b.csv"].endswith("store_note")
    assert found["2024_01_sales_e.csv"] == ",".join(RAW_COLUMNS)
    rows = drops.read_drops(spark, str(tmp_path), headers).collect()
    assert len(rows) == 7
    for r in rows:
        assert r.customer_id == "CUST-7" and r.profit_margin_pct == "57.89" and r.salesperson_name == "Lee, Ana"
        assert r.product_name == 'Ball "Pro"'
    assert {r.discount_pct for r in rows if r.source_file == "2024_01_sales_c.csv"} == {None}


def test_ingest_folder(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _write_drops(landing)
    tag = tmp_path.name.replace("-", "_")[-20:]
    wh = wh_tables.create_tables(spark, f"ffact_{tag}", f"flog_{tag}", str(tmp_path / "wh"))
    report = {r.source_file: r for r in ingest.ingest_folder(spark, wh, str(landing)).collect()}
    assert report["2024_01_sales_a.csv"].status == "SUCCESS" and report["2024_01_sales_a.csv"].rows_raw == 2
    assert report["2024_01_sales_a.csv"].rows_clean == 1  # the two lines are equal
    assert report["2024_01_sales_b.csv"].status == "SUCCESS" and report["2024_01_sales_e.csv"].status == "SUCCESS"
    assert report["2024_01_sales_c.csv"].status == "FAILED" and report["2024_01_sales_d.csv"].status == "FAILED"  # no bytes
    fact = wh_tables.read_fact(spark, wh).collect()
    assert {r.unit_price for r in fact} == {Decimal("25.00")} and len(fact) == 3


def test_export_and_staged_reload_round_trip(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", source_file string"
    long_name = "x" * 120
    raw = spark.createDataFrame(
        [
            tuple(VALUES[c] for c in RAW_COLUMNS) + ("f1.csv",),
            tuple({**VALUES, "transaction_id": "TXN-10", "region": None}[c] for c in RAW_COLUMNS) + ("f1.csv",),
            tuple({**VALUES, "transaction_id": "TXN-12", "region": "north ", "salesperson_name": " Ana"}[c] for c in RAW_COLUMNS)
            + ("f1.csv",),
            tuple({**VALUES, "transaction_id": "TXN-11", "product_name": long_name}[c] for c in RAW_COLUMNS) + ("f2.csv",),
        ],
        schema,
    )
    clean = cleaning.clean_sales_rows(raw)
    out = str(tmp_path / "export")
    staged.export_clean_csv(clean, out)
    assert {r.source_file: r.rows for r in staged.exported_row_counts(spark, out).collect()} == {"f1.csv": 3, "f2.csv": 1}
    loaded = staged.load_staged_csv(spark, out)
    assert sorted(map(tuple, loaded.collect())) == sorted(
        map(tuple, clean.filter(F.length("product_name") <= 100).select(*CLEAN_COLUMNS).collect())
    )
    counts = {r.source_file: (r.rows_staged, r.rows_loaded, r.rows_skipped) for r in staged.staged_load_counts(spark, out).collect()}
    assert counts == {"f1.csv": (3, 3, 0), "f2.csv": (1, 0, 1)}
    assert {r.region for r in loaded.collect()} == {"West", None, "North "}

    # Rewriting one file's rows replaces only its folder.
    staged.export_clean_csv(clean.filter(F.col("source_file") == "f1.csv").limit(1), out)
    assert {r.source_file: r.rows for r in staged.exported_row_counts(spark, out).collect()} == {"f1.csv": 1, "f2.csv": 1}


def test_ingest_of_an_empty_folder_does_nothing(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    tag = tmp_path.name.replace("-", "_")[-20:]
    wh = wh_tables.create_tables(spark, f"efact_{tag}", f"elog_{tag}", str(tmp_path / "wh"))
    assert ingest.ingest_folder(spark, wh, str(landing)).count() == 0
    assert wh_tables.read_log(spark, wh).count() == 0


def test_folder_totals_count_processed_skipped_and_failed_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _write_drops(landing)
    tag = tmp_path.name.replace("-", "_")[-20:]
    wh = wh_tables.create_tables(spark, f"tfact_{tag}", f"tlog_{tag}", str(tmp_path / "wh"))
    first = {r.outcome: tuple(r)[1:] for r in ingest.load_drop_folder(spark, wh, str(landing)).collect()}
    assert first == {"processed": (3, 5, 3, 2), "skipped": (0, 0, 0, 0), "failed": (2, 0, 0, 0)}
    again = {r.outcome: tuple(r)[1:] for r in ingest.load_drop_folder(spark, wh, str(landing)).collect()}
    assert again == {"processed": (0, 0, 0, 0), "skipped": (3, 0, 0, 0), "failed": (2, 0, 0, 0)}
    assert wh_tables.read_fact(spark, wh).count() == 3
