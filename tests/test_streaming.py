"""The drop-file stream: whole files, restarts without loss or repeats, running totals and alerts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import ingest
from ledgerspark.plans import warehouse as wh_tables
from ledgerspark.schema import RAW_COLUMNS
from ledgerspark.streaming import drops as drop_stream

HEADER = ",".join(RAW_COLUMNS)


def _raw(file, txn, date="10-01-2024", price="100.00", flag="False"):
    values = dict.fromkeys(RAW_COLUMNS, None)
    values.update(
        transaction_id=txn, date=date, month="1", year="2024", region="north", salesperson_id="SP-1",
        salesperson_name="A", product_category="Beauty", product_name="Kit", customer_segment="B2C",
        customer_id="C1", units_sold="1", unit_price=price, discount_pct="0", net_revenue="100.00",
        return_flag=flag, payment_method="UPI",
    )
    return tuple(values[c] for c in RAW_COLUMNS) + (file,)


def test_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    # Made-up arrivals: a good file, a late file for an earlier month, a bad header and a mostly bad file.
    arrivals = [
        ("a.csv", "f", dt.datetime(2024, 2, 1), HEADER, 10),
        ("late.csv", "f", dt.datetime(2024, 3, 1), HEADER, 10),
        ("bad.csv", "f", dt.datetime(2024, 3, 2), "transaction_id,date", 10),
        ("rough.csv", "f", dt.datetime(2024, 3, 3), HEADER, 10),
    ]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", source_file string"
    drops = spark.createDataFrame(
        [
            _raw("a.csv", "T1"), _raw("a.csv", "T2", flag="True"),
            _raw("late.csv", "T3", date="15-12-2023"),
            _raw("bad.csv", "T4"),
            _raw("rough.csv", "T5"), _raw("rough.csv", "T6", price="n/a"),
        ],
        schema,
    )
    tag = tmp_path.name.replace("-", "_")[-20:]
    root = str(tmp_path)
    wh = wh_tables.create_tables(spark, f"sfact_{tag}", f"slog_{tag}", root)
    landing, alerts, totals = f"{root}/arrivals", f"{root}/alerts", f"{root}/totals"

    def land(rows):
        spark.createDataFrame(rows, drop_stream.ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run():
        q = drop_stream.start_drop_ingest(spark, drop_stream.read_arrivals(spark, landing), drops, wh, f"{root}/ck1", alerts_path=alerts)
        q.awaitTermination()
        q = drop_stream.start_monthly_revenue(spark, wh, f"{root}/log", totals, f"{root}/ck2")
        q.awaitTermination()

    land(arrivals[:2])
    run()
    first = drop_stream.latest_monthly_revenue(spark, totals).collect()
    assert {r.yearmonth: r.transactions for r in first} == {"2024-01": 2, "2023-12": 1}

    # A replayed batch: the same notices land again; nothing is loaded twice.
    land(arrivals[:2])
    land(arrivals[2:])
    run()
    fact = wh_tables.read_fact(spark, wh)
    assert sorted(r.transaction_id for r in fact.collect()) == ["T1", "T2", "T3", "T5"]
    got = {r.yearmonth: (r.revenue, r.transactions, r.returns) for r in drop_stream.latest_monthly_revenue(spark, totals).collect()}
    assert {k: v[1:] for k, v in got.items()} == {"2024-01": (3, 1), "2023-12": (1, 0)}
    log = wh_tables.read_log(spark, wh)
    assert log.groupBy("source_file").count().filter(F.col("count") > 1).count() == 0
    assert {r.source_file: r.status for r in log.collect()} == {
        "a.csv": "SUCCESS", "late.csv": "SUCCESS", "bad.csv": "FAILED", "rough.csv": "SUCCESS",
    }
    found = {r.source_file: (r.reason, r.rejection_pct) for r in spark.read.parquet(alerts).collect()}
    assert found == {"bad.csv": ("bad_header", None), "rough.csv": ("high_rejection", 50.0)}


def _warehouse(spark, tmp_path):
    """An empty warehouse, notices of a good and a mostly bad file, and their rows, all made up."""
    tag = tmp_path.name.replace("-", "_")[-20:]
    wh = wh_tables.create_tables(spark, f"ffact_{tag}", f"flog_{tag}", str(tmp_path))
    day = dt.datetime(2024, 2, 1)
    notices = spark.createDataFrame([("a.csv", "f", day, HEADER, 10), ("rough.csv", "f", day, HEADER, 10)], drop_stream.ARRIVAL_SCHEMA)
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", source_file string"
    rows = [_raw("a.csv", "T1"), _raw("rough.csv", "T2"), _raw("rough.csv", "T3", price="n/a")]
    return wh, notices, spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("broken", ["append_log", "alerts"])
def test_a_batch_stopped_between_writes_is_completed_by_its_replay(spark, tmp_path, monkeypatch, broken):
    wh, notices, drops = _warehouse(spark, tmp_path)
    alerts = str(tmp_path / "alerts")

    def stop(*_):
        raise RuntimeError("machine lost")

    with monkeypatch.context() as m:
        m.setattr(*((wh_tables, "append_log", stop) if broken == "append_log" else (drop_stream, "_append_new_alerts", stop)))
        with pytest.raises(RuntimeError):
            drop_stream.load_batch(spark, notices, drops, wh, alerts)
    for _ in range(2):
        drop_stream.load_batch(spark, notices, drops, wh, alerts)
    assert sorted(r.transaction_id for r in wh_tables.read_fact(spark, wh).collect()) == ["T1", "T2"]
    log = {(r.source_file, r.status, r.rows_raw, r.rows_clean) for r in wh_tables.read_log(spark, wh).collect()}
    assert log == {("a.csv", "SUCCESS", 1, 1), ("rough.csv", "SUCCESS", 2, 1)}
    assert wh_tables.read_log(spark, wh).count() == 2
    assert [(r.source_file, r.reason) for r in spark.read.parquet(alerts).collect()] == [("rough.csv", "high_rejection")]


def test_a_file_that_failed_to_load_is_tried_again_with_the_next_batch(spark, tmp_path):
    wh, notices, drops = _warehouse(spark, tmp_path)
    fault = F.when(F.col("source_file") == "a.csv", F.raise_error(F.lit("storage away"))).otherwise(F.col("transaction_id"))
    drop_stream.load_batch(spark, notices, drops.withColumn("transaction_id", fault), wh, landed=notices)
    assert {r.source_file for r in wh_tables.read_fact(spark, wh).collect()} == {"rough.csv"}
    drop_stream.load_batch(spark, notices.limit(0), drops, wh, landed=notices)
    assert {r.source_file for r in wh_tables.read_fact(spark, wh).collect()} == {"a.csv", "rough.csv"}


def test_a_reloaded_file_counts_once_in_the_running_totals(spark, tmp_path):
    wh, notices, drops = _warehouse(spark, tmp_path)
    for load in (ingest.ingest_monthly_drops, ingest.reload_drops_forced):
        load(spark, wh, notices, drops)
        q = drop_stream.start_monthly_revenue(spark, wh, str(tmp_path / "log"), str(tmp_path / "totals"), str(tmp_path / "ck"))
        q.awaitTermination()
        got = drop_stream.latest_monthly_revenue(spark, str(tmp_path / "totals")).collect()
        assert [(r.yearmonth, r.revenue, r.transactions) for r in got] == [("2024-01", 200, 2)]
