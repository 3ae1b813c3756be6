"""Exact rounding of ratios, half away from zero.

Reports show ratios such as attainment or margin rounded to one or two
places. Spark's decimal division already rounds its quotient at six places
and a double quotient carries binary error, so rounding that result again can
land on the wrong side of a half. These helpers instead scale both operands to
whole numbers and round with integer arithmetic: for ``n >= 0`` and ``d > 0``,
``round(n / d, k) = floor((2 * n * 10**k + d) / (2 * d)) / 10**k``. The floor
is taken as ``(a - a % b) / b``, which stays exact in decimal(38,0) where
Spark's ``div`` would wrap past the long range. Everything stays a JVM
expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _as_whole(col: Column, scale: int) -> Column:
    """The exact value of ``col * 10**scale`` as a whole decimal."""
    return (col.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast(_WHOLE)


def _rounded_units(num: Column, den: Column, digits: int, times: int, scale: int) -> tuple[Column, Column]:
    """``round(num / den * times, digits) * 10**digits`` as a signed whole decimal, and its validity."""
    n = _as_whole(num, scale)
    d = _as_whole(den, scale)
    top = F.abs(n) * F.lit(2 * times * 10**digits) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    whole = ((top - top % bottom) / bottom).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    valid = n.isNotNull() & d.isNotNull() & (d != 0)
    return signed, valid


def round_ratio(num: Column, den: Column, digits: int, *, times: int = 1, scale: int = 2) -> Column:
    """``num / den * times`` rounded half away from zero to ``digits`` places, as a double.

    ``num`` and ``den`` may be integers or decimals with at most ``scale``
    decimal places. The result is null when either side is null or ``den`` is 0.
    """
    units, valid = _rounded_units(num, den, digits, times, scale)
    return F.when(valid, units.cast("double") / F.lit(float(10**digits)))


def round_ratio_decimal(
    num: Column, den: Column, digits: int, *, times: int = 1, scale: int = 2, precision: int = 28
) -> Column:
    """Like :func:`round_ratio` but returns ``decimal(precision, digits)``."""
    units, valid = _rounded_units(num, den, digits, times, scale)
    return F.when(valid, (units / F.lit(10**digits)).cast(f"decimal({precision},{digits})"))


def mean_rounded(col: Column, digits: int = 2) -> Column:
    """Aggregate: the exact mean of the non-null values, rounded; null when there are none."""
    return round_ratio(F.sum(col), F.count(col), digits)
