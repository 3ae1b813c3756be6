"""Line economics, return signs and target allocation on hand-computed lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import economics


def test_line_measures_and_return_signs(spark):
    # Made-up line: 3 units at 1,234.57 with 15% off and a 0.38 cost ratio.
    df = spark.createDataFrame(
        [(-3, Decimal("1234.57"), Decimal("15.00"), Decimal("0.38"), True), (2, Decimal("10.00"), Decimal("100.00"), Decimal("0.50"), False)],
        "u int, p decimal(18,2), d decimal(18,2), k decimal(4,2), r boolean",
    )
    m = economics.return_signed(economics.line_measures(F.col("u"), F.col("p"), F.col("d"), F.col("k")), F.col("r"))
    first, second = df.select(*[m[c].alias(c) for c in economics.MEASURES]).collect()
    # gross 3703.71; discount 555.56 (555.5565); net 3148.15; cost/unit 469.14 (469.1366); total 1407.42; profit 1740.73
    assert tuple(first) == (
        Decimal("3703.71"), Decimal("555.56"), Decimal("-3148.15"), Decimal("469.14"),
        Decimal("1407.42"), Decimal("-1740.73"), Decimal("-55.29"),
    )
    # A fully discounted line earns nothing, so its margin is 0 rather than a division by zero.
    assert second.net_revenue == Decimal("0.00") and second.profit_margin_pct == Decimal("0.00")
    signed = economics.apply_return_signs(
        spark.createDataFrame(
            [(Decimal("5.00"), Decimal("-2.00"), Decimal("10.00"), True), (Decimal("5.00"), Decimal("2.00"), Decimal("1.00"), None)],
            "net_revenue decimal(18,2), gross_profit decimal(18,2), profit_margin_pct decimal(18,2), return_flag boolean",
        )
    ).collect()
    assert [tuple(r)[:3] for r in signed] == [
        (Decimal("-5.00"), Decimal("-2.00"), Decimal("-10.00")),
        (Decimal("5.00"), Decimal("2.00"), Decimal("1.00")),
    ]


def test_targets_split_the_region_over_its_roster(spark):
    roster = spark.createDataFrame(
        [("SP-1", "North"), ("SP-2", "North"), ("SP-3", "North"), ("SP-4", "Lakes")], "salesperson_id string, region string"
    )
    targets = spark.createDataFrame(
        [("North", Decimal("100000.00"), 2022, Decimal("10.00"))],
        "region string, monthly_target decimal(18,2), base_year int, growth_pct decimal(5,2)",
    )
    got = {(r.salesperson_id, r.year): (r.headcount, r.monthly_target) for r in economics.allocate_targets(roster, targets).collect()}
    assert got[("SP-1", 2022)] == (3, Decimal("33333.33"))
    assert got[("SP-1", 2023)] == (3, Decimal("36666.67"))
    assert got[("SP-2", 2024)] == (3, Decimal("40000.00"))
    assert got[("SP-4", 2023)] == (1, None)


def test_summary_rebuild_replaces_the_table_and_its_schema(spark, sf01, tmp_path):
    from ledgerspark.operators import views
    from ledgerspark.plans import maintenance
    from ledgerspark.sources import tables

    path = str(tmp_path / "monthly_analytics")
    # A made-up older table with a different layout at the same place.
    spark.createDataFrame([(1, "old")], "year int, note string").write.parquet(path)
    maintenance.refresh_monthly_analytics(tables.sales_fact(spark, sf01), path)
    rebuilt = spark.read.parquet(path)
    assert "note" not in rebuilt.columns and rebuilt.columns[:3] == ["year", "month", "yearmonth"]
    assert rebuilt.count() == views.monthly_analytics(tables.sales_fact(spark, sf01)).count()
