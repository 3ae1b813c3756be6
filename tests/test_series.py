"""Monthly series: gap filling, exact smoothing and the trend forecast against brute force."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from ledgerspark.operators import series


def _round2(x: Fraction) -> float:
    scaled = abs(x) * 100
    whole = (scaled.numerator * 2 + scaled.denominator) // (2 * scaled.denominator)
    return float(Fraction(whole if x >= 0 else -whole, 100))


def _view(spark):
    # Made-up monthly sales: the East region skips March.
    rows = [
        ("North", "2024-01", Decimal("100.01")),
        ("North", "2024-02", Decimal("50.00")),
        ("North", "2024-03", Decimal("-20.35")),
        ("North", "2024-04", Decimal("10.00")),
        ("East", "2024-01", Decimal("5.00")),
        ("East", "2024-02", Decimal("7.25")),
        ("East", "2024-04", Decimal("1.00")),
        (None, "2024-05", Decimal("9.00")),
    ]
    return spark.createDataFrame(rows, "region string, yearmonth string, net_revenue decimal(18,2)")


def test_filled_series(spark):
    got = {(r.region, r.yearmonth): (r.revenue, r.transactions, r.filled) for r in series.region_month_series_filled(_view(spark)).collect()}
    assert len(got) == 8
    assert got[("East", "2024-03")] == (Decimal("0.00"), 0, True)
    assert got[("North", "2024-03")] == (Decimal("-20.35"), 1, False)


def test_smoothing_is_exact(spark):
    filled = series.region_month_series_filled(_view(spark))
    got = {(r.region, r.yearmonth): r.smoothed for r in series.smoothed_region_revenue(filled).collect()}
    xs = [Fraction("100.01"), Fraction("50.00"), Fraction("-20.35"), Fraction("10.00")]
    s = xs[0]
    want = [_round2(s)]
    for x in xs[1:]:
        s = (x + s) / 2
        want.append(_round2(s))
    assert [got[("North", m)] for m in ("2024-01", "2024-02", "2024-03", "2024-04")] == want


def test_forecast_matches_least_squares(spark):
    filled = series.region_month_series_filled(_view(spark))
    got = {(r.region, r.h): (r.yearmonth, r.forecast) for r in series.revenue_forecast(filled).collect()}
    ys = [Fraction("5.00"), Fraction("7.25"), Fraction(0), Fraction("1.00")]
    n = len(ys)
    ts = range(1, n + 1)
    st, stt = sum(ts), sum(t * t for t in ts)
    sy, sty = sum(ys), sum(t * y for t, y in zip(ts, ys))
    b = (n * sty - st * sy) / (n * stt - st * st)
    a = (sy - b * st) / n
    for h in (1, 2, 3):
        assert got[("East", h)] == (f"2024-{4 + h:02d}", _round2(a + b * (n + h)))


def test_smoothing_matches_brute_force_on_the_sales_tables(spark, sf01):
    from ledgerspark.plans import reports

    filled = {}
    for r in reports.region_month_series_filled(spark, sf01).collect():
        filled.setdefault(r.region, []).append((r.yearmonth, Fraction(r.revenue)))
    want = {}
    for region, rows in filled.items():
        s = None
        for month, x in sorted(rows):
            s = x if s is None else (x + s) / 2
            want[(region, month)] = _round2(s)
    got = {(r.region, r.yearmonth): r.smoothed for r in reports.smoothed_region_revenue(spark, sf01).collect()}
    assert got == want
