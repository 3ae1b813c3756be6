"""Approximate reports within their stated error, and the return model's held-out ranking quality."""

from __future__ import annotations

import bisect

import pytest
from duck_compare import duck_for
from pyspark.sql import functions as F

from ledgerspark.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_approx_customers_within_five_percent(spark, folder):
    got = {(r.yearmonth, r.region): (r.approx_customers, r.transactions) for r in reports.approx_monthly_customers(spark, folder).collect()}
    exact = (
        reports.clean_transactions(spark, folder)
        .groupBy("yearmonth", "region")
        .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("t"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        approx, lines = got[(r.yearmonth, r.region)]
        assert lines == r.t
        if r.n < 100:
            assert approx == r.n
        else:
            assert abs(approx - r.n) <= 0.05 * r.n


def test_quantiles_within_one_percent_of_rank(spark, folder):
    con = duck_for(folder)
    sales = con.sql(
        """SELECT array_to_string(list_transform(string_split(lower(region), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region,
                  net_revenue FROM sales_fact WHERE unit_price > 0 AND return_flag = false"""
    ).fetchall()
    by_region: dict = {}
    for region, v in sales:
        by_region.setdefault(region, []).append(v)
    for r in reports.approx_transaction_value_quantiles(spark, folder).collect():
        values = by_region[r.region]
        assert r.rows == len(values)
        # Ranks among the region's sorted values; null revenues are not values.
        known = sorted(v for v in values if v is not None)
        n = len(known)
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in known if v < p) + 1
            hi = sum(1 for v in known if v <= p)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1, (r.region, q)


def test_heavy_hitters(spark, folder):
    con = duck_for(folder)
    total = con.sql("SELECT count(*) FROM sales_drops WHERE customer_id IS NOT NULL").fetchall()[0][0]
    counts = dict(con.sql("SELECT customer_id, count(*) FROM sales_drops WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.customer_id: r for r in reports.approx_top_customers(spark, folder).collect()}
    for c, n in counts.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.005 * total:
            assert c not in got
    for c, r in got.items():
        assert abs(r.approx_rows - counts[c]) <= 0.005 * total
    assert "CUST-00000007" in got


def test_return_model_ranks_held_out_returns(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = reports.return_risk_model(spark, folder)
    view = reports.clean_transactions(spark, folder).select("transaction_id", "source_file", "txn_date", "return_flag")
    rows = (
        scored.join(view, ["transaction_id", "source_file"])
        .filter("txn_date >= DATE'2024-01-01' AND return_flag IS NOT NULL")
        .select("return_probability", "return_flag")
        .collect()
    )
    assert all(0.0 <= r.return_probability <= 1.0 for r in rows)
    pos = [r.return_probability for r in rows if r.return_flag]
    neg = [r.return_probability for r in rows if not r.return_flag]
    assert len(pos) >= 50
    # Area under the ROC curve as the share of (return, sale) pairs ranked correctly.
    neg_sorted = sorted(neg)
    wins = sum(bisect.bisect_left(neg_sorted, p) + 0.5 * (bisect.bisect_right(neg_sorted, p) - bisect.bisect_left(neg_sorted, p)) for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.60
