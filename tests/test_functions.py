"""Column functions: exact rounding, strict parsing and title case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.functions import (
    parse_decimal,
    parse_drop_date,
    parse_flag,
    parse_int,
    round_ratio,
    round_ratio_decimal,
    strip_price_prefix,
    title_case,
)


def _one(spark, expr, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_round_ratio_is_half_away_from_zero(spark):
    rows = [(1005, 100000), (-1005, 100000), (1, 3), (2, 3), (5, 0), (None, 4), (7, None), (0, 5), (-1, 200)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, times=1)).collect()]
    assert got == [0.01, -0.01, 0.33, 0.67, None, None, None, 0.0, -0.01]


def test_round_ratio_exact_on_decimals(spark):
    # 1.005 cannot be held exactly as a double; the exact decimal rounds up.
    df = spark.createDataFrame([(Decimal("1.005"), Decimal("1.00"))], "n decimal(18,3), d decimal(18,2)")
    assert df.select(round_ratio(F.col("n"), F.col("d"), 2, scale=3)).first()[0] == 1.01
    assert df.select(round_ratio_decimal(F.col("n"), F.col("d"), 2, scale=3)).first()[0] == Decimal("1.01")


def test_percent_of_large_sums(spark):
    df = spark.createDataFrame([(Decimal("123456789012345.67"), Decimal("3.00"))], "n decimal(28,2), d decimal(28,2)")
    assert df.select(round_ratio(F.col("n"), F.col("d"), 1, times=100)).first()[0] == 4115226300411522.3


def test_drop_dates_are_strict(spark):
    # Made-up date strings, malformed on purpose.
    got = _one(spark, parse_drop_date(F.col("v")), "v string", ["31-02-2024", "1-2-2024", "2024-02-01", None, "29-02-2024", "01-12-2023"])
    assert got == [None, None, None, None, dt.date(2024, 2, 29), dt.date(2023, 12, 1)]


def test_prices_strip_one_prefix_and_parse_plainly(spark):
    # Made-up price strings, malformed on purpose.
    text = strip_price_prefix(F.col("v"))
    got = _one(spark, parse_decimal(text), "v string", ["Rs.650.50", "$5", "1,200", "NaN", "0", "Rs.Rs.5", "1.005", " 5", "1e3"])
    assert got == [Decimal("650.50"), None, None, None, Decimal("0.00"), None, Decimal("1.01"), None, None]


def test_integers_parse_plainly(spark):
    # Made-up unit counts, malformed on purpose.
    got = _one(spark, parse_int(F.col("v")), "v string", ["-3", "0", "3.0", None, "01", "99999999999"])
    assert got == [-3, 0, None, None, 1, None]


def test_flags_accept_common_spellings(spark):
    # Made-up flag spellings.
    got = _one(spark, parse_flag(F.col("v")), "v string", ["True", "TRUE", "1", "y", "no", "F", "unknown", None, " true"])
    assert got == [True, True, True, True, False, False, None, None, None]


def test_title_case_keeps_spaces(spark):
    got = _one(spark, title_case(F.col("v")), "v string", ["north ", "SOUTH", "middle  east", None, "", "wEST"])
    assert got == ["North ", "South", "Middle  East", None, "", "West"]
