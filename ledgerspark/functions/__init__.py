"""Column expressions: exact rounding, strict parsing and text repair."""

from ledgerspark.functions.parsing import (
    common_date,
    common_price,
    is_plain_decimal,
    parse_decimal,
    parse_drop_date,
    parse_flag,
    parse_int,
    strip_price_prefix,
)
from ledgerspark.functions.rounding import mean_rounded, round_ratio, round_ratio_decimal
from ledgerspark.functions.text import title_case, unknown_product

__all__ = [
    "common_date",
    "common_price",
    "is_plain_decimal",
    "mean_rounded",
    "parse_decimal",
    "parse_drop_date",
    "parse_flag",
    "parse_int",
    "round_ratio",
    "round_ratio_decimal",
    "strip_price_prefix",
    "title_case",
    "unknown_product",
]
