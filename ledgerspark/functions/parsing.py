"""Strict parsers for the string columns of a monthly drop.

Every parser returns null instead of raising, whatever the ANSI setting, and
accepts only the plain forms a clean file holds: Spark's own casts would also
take exponents, padding or ``NaN``, which a drop must treat as dirty.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
DROP_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SHORT_DATE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"

# Spellings of a boolean that the return flag accepts, compared in lower case.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def is_plain_decimal(col: Column) -> Column:
    """True when the text is a plain decimal number such as ``-12.50``; false for null."""
    return F.coalesce(col.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_int(col: Column) -> Column:
    """A plain integer string as int; anything else, or an overflow, gives null."""
    return F.when(col.rlike(PLAIN_INTEGER), col.try_cast("int"))


def parse_decimal(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """A plain decimal string rounded half away from zero to ``scale`` places; else null."""
    return F.when(col.rlike(PLAIN_DECIMAL), col.try_cast(f"decimal({precision},{scale})"))


def strip_price_prefix(col: Column, prefixes: tuple[str, ...] = ("Rs.",)) -> Column:
    """Removes one leading currency prefix (the first of ``prefixes`` that matches)."""
    if not prefixes:
        return col
    pattern = "^(?:" + "|".join(re.escape(p) for p in prefixes) + ")"
    return F.regexp_replace(col, pattern, "")


def parse_drop_date(col: Column, fmt: str = "dd-MM-yyyy", shape: str = DROP_DATE) -> Column:
    """A calendar date written exactly as ``dd-MM-yyyy``; impossible dates give null."""
    return F.when(col.rlike(shape), F.try_to_date(col, fmt))


def common_date(col: Column) -> Column:
    """A date written yyyy-MM-dd or with one-digit days or months, as dd-MM-yyyy; other text is unchanged."""
    part = F.split(col, "-")
    iso = F.concat_ws("-", part[2], part[1], part[0])
    padded = F.concat_ws("-", F.lpad(part[0], 2, "0"), F.lpad(part[1], 2, "0"), part[2])
    return F.when(col.rlike(ISO_DATE), iso).when(col.rlike(SHORT_DATE), padded).otherwise(col)


def common_price(col: Column, prefixes: tuple[str, ...] = ("Rs.",)) -> Column:
    """A price without currency signs, white space, one leading prefix and thousands commas.

    A comma after the decimal point stays, so such text is still no number.
    """
    bare = strip_price_prefix(F.regexp_replace(col, r"[\p{Sc}\s\p{Z}]", ""), prefixes)
    return F.when(bare.rlike(r"[.].*,"), bare).otherwise(F.replace(bare, F.lit(","), F.lit("")))


def parse_flag(col: Column) -> Column:
    """true/t/yes/y/1 or false/f/no/n/0 in any case; anything else is null."""
    low = F.lower(col)
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
