"""Cleaning raw drop rows into typed sales rows.

The rules, in the order a row is judged:

1. duplicates - rows of one file equal in all 24 raw strings keep one copy;
2. bad date   - the date is not a real calendar date written ``dd-MM-yyyy``;
3. bad price  - the unit price, after one leading ``Rs.``, is not a plain decimal;
4. rule       - unit_price > 0, 0 <= discount_pct <= 100 and a parsable unit count.

Surviving rows keep their text, except that the region is title-cased and a
missing product name gets a placeholder. Numbers parse strictly; negative unit
counts are flipped; stored money measures are kept as delivered.

Few rows are repeated, so whole rows are not shuffled to find copies. A first
job counts a hash of each row's transaction id and file, and only rows whose hash
occurs more than once are grouped by all their strings. Each distinct row is then tagged with its first
failure, and the clean rows, the per-file quality report and the quarantine all
derive from that tagged plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import (
    common_date,
    common_price,
    is_plain_decimal,
    parse_decimal,
    parse_drop_date,
    parse_flag,
    parse_int,
    strip_price_prefix,
    title_case,
    unknown_product,
)
from ledgerspark.schema import CLEAN_COLUMNS, DECIMAL_COLUMNS, RAW_COLUMNS

REASON_DUPLICATE = "duplicate"
REASON_BAD_DATE = "bad_date"
REASON_BAD_PRICE = "bad_price"
REASON_RULE = "rule"
REREADABLE = (REASON_BAD_DATE, REASON_BAD_PRICE)

# Placeholder for a drop row without a product name.
DROP_UNKNOWN_PRODUCT = " - Unknown Product"


_RAW = "_raw"

# Hashes of repeated rows that are broadcast; with more, all rows are grouped.
MAX_BROADCAST_REPEATS = 2_000_000


def _non_negative_int(col: Column) -> Column:
    return F.abs(col.cast("long")).try_cast("int")


def _reject(df: DataFrame, failed: Column, reason: str) -> DataFrame:
    """Records ``reason`` on rows that fail here and have not failed an earlier step."""
    return df.withColumn("reason", F.coalesce(F.col("reason"), F.when(failed, F.lit(reason))))


def _repeated_codes(coded: DataFrame, max_codes: int) -> DataFrame | None:
    """Each ``_code`` that more than one row has, for a broadcast; nothing if there are more than ``max_codes``."""
    repeated = coded.groupBy("_code").count().where("count > 1").select("_code")
    found = repeated.limit(max_codes + 1).toArrow()
    return F.broadcast(coded.sparkSession.createDataFrame(found, "_code long")) if found.num_rows <= max_codes else None


def dedupe_rows(raw: DataFrame, *, max_broadcast_repeats: int = MAX_BROADCAST_REPEATS) -> DataFrame:
    """One row per distinct raw row of each file, with ``copies``, the raw strings kept in ``_raw``, and no reason yet.

    Rows count as equal when all 24 strings and the file agree (nulls equal). Equal
    rows have the same transaction id, so a row whose id is unique in its file has no copy. Partial
    aggregation collapses the others before the shuffle.
    """
    keys = [*RAW_COLUMNS, "source_file"]
    coded = raw.select(*keys, F.xxhash64("transaction_id", "source_file").alias("_code"))
    repeated = _repeated_codes(coded, max_broadcast_repeats)
    if repeated is None:
        distinct = _counted(raw, keys)
    else:
        single = coded.join(repeated, "_code", "left_anti").select(*keys, F.lit(1).cast("long").alias("copies"))
        distinct = single.unionByName(_counted(coded.join(repeated, "_code", "left_semi"), keys))
    return distinct.select(
        *keys,
        "copies",
        F.struct(*RAW_COLUMNS).alias(_RAW),
        F.lit(None).cast("string").alias("reason"),
    )


def _counted(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def parse_txn_date(df: DataFrame, fmt: str = "dd-MM-yyyy") -> DataFrame:
    """Adds ``txn_date`` from the raw ``date``; a missing or impossible date is a ``bad_date``."""
    out = df.withColumn("txn_date", parse_drop_date(F.col("date"), fmt))
    return _reject(out, F.col("txn_date").isNull(), REASON_BAD_DATE)


def add_yearmonth(df: DataFrame) -> DataFrame:
    """Adds ``yearmonth`` (``yyyy-MM``) of the sale date."""
    return df.withColumn("yearmonth", F.date_format("txn_date", "yyyy-MM"))


def normalize_region(df: DataFrame) -> DataFrame:
    """Title-cases ``region`` word by word; spaces and unknown names stay as they are."""
    return df.withColumn("region", title_case(F.col("region")))


def parse_price(df: DataFrame, prefixes: tuple[str, ...] = ("Rs.",)) -> DataFrame:
    """Types ``unit_price`` after one leading currency prefix; anything but a plain decimal is a ``bad_price``."""
    text = strip_price_prefix(F.col("unit_price"), prefixes)
    out = df.withColumn("_price_ok", is_plain_decimal(text)).withColumn("unit_price", parse_decimal(text))
    return _reject(out, ~F.col("_price_ok"), REASON_BAD_PRICE).drop("_price_ok")


def fill_product_name(df: DataFrame, suffix: str = DROP_UNKNOWN_PRODUCT) -> DataFrame:
    """A missing product name becomes ``<category><suffix>``; without a category it stays null."""
    return df.withColumn("product_name", F.coalesce(F.col("product_name"), unknown_product(F.col("product_category"), suffix)))


def cast_measures(df: DataFrame) -> DataFrame:
    """Types the integer, money, percent and flag columns; text that does not parse becomes null."""
    typed = {c: parse_int(F.col(c)) for c in ("month", "year", "units_sold")}
    typed.update({c: parse_decimal(F.col(c)) for c in DECIMAL_COLUMNS if c != "unit_price"})
    typed["return_flag"] = parse_flag(F.col("return_flag"))
    return df.withColumns(typed)


def repair_units(df: DataFrame) -> DataFrame:
    """Negative unit counts become positive; the stored amounts are not recomputed."""
    return df.withColumn("units_sold", _non_negative_int(F.col("units_sold")))


def apply_business_rules(df: DataFrame) -> DataFrame:
    """``unit_price > 0``, ``0 <= discount_pct <= 100`` and a unit count; other rows are a ``rule`` failure."""
    price, discount = F.col("unit_price"), F.col("discount_pct")
    ok = F.coalesce((price > 0) & (discount >= 0) & (discount <= 100) & F.col("units_sold").isNotNull(), F.lit(False))
    return _reject(df, ~ok, REASON_RULE)


def add_lineage(df: DataFrame, loaded_at) -> DataFrame:
    """Adds the load time, one value for every row of a load (the caller supplies the clock)."""
    return df.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))


def project_fact(df: DataFrame) -> DataFrame:
    """The fact columns in table order (with ``loaded_at`` when lineage was added)."""
    cols = CLEAN_COLUMNS + (("loaded_at",) if "loaded_at" in df.columns else ())
    return df.select(*cols)


def tag_drop_rows(raw: DataFrame, *, price_prefixes: tuple[str, ...] = ("Rs.",)) -> DataFrame:
    """Distinct raw rows of each file, typed, with ``copies``, the raw strings (``_raw``) and the first failure.

    ``raw`` holds the 24 raw string columns and ``source_file``. ``reason`` is
    null for a row that survives, else ``bad_date``, ``bad_price`` or ``rule``.
    """
    return _judged(raw.transform(dedupe_rows), price_prefixes).select(*CLEAN_COLUMNS, "copies", _RAW, "reason")


def _judged(rows: DataFrame, price_prefixes: tuple[str, ...]) -> DataFrame:
    """Rows typed, with the first check that they fail as ``reason``."""
    return (
        rows.transform(parse_txn_date)
        .transform(add_yearmonth)
        .transform(normalize_region)
        .transform(parse_price, price_prefixes)
        .transform(fill_product_name)
        .transform(cast_measures)
        .transform(repair_units)
        .transform(apply_business_rules)
    )


def reread_rejected_rows(quarantined: DataFrame, *, price_prefixes: tuple[str, ...] = ("Rs.",)) -> DataFrame:
    """Rows rejected for their date or price, judged again with other notations of both.

    Each keeps its raw strings (``_raw``) and why it was rejected (``quarantined_for``); ``reason``
    is null if it now passes every check. Copies were settled before, so none are sought.
    """
    rows = quarantined.where(F.col("reason").isin(*REREADABLE)).select(
        *RAW_COLUMNS, "source_file", F.struct(*RAW_COLUMNS).alias(_RAW), F.col("reason").alias("quarantined_for"), F.lit(None).cast("string").alias("reason")
    )
    plain = rows.withColumns({"date": common_date(F.col("date")), "unit_price": common_price(F.col("unit_price"), price_prefixes)})
    return _judged(plain, ()).select(*CLEAN_COLUMNS, _RAW, "quarantined_for", "reason")


def clean_sales_rows(raw: DataFrame, *, price_prefixes: tuple[str, ...] = ("Rs.",)) -> DataFrame:
    """The typed rows that survive cleaning: one per distinct raw row of a file that passes every check."""
    tagged = tag_drop_rows(raw, price_prefixes=price_prefixes)
    return clean_rows_of(tagged)


def clean_rows_of(tagged: DataFrame) -> DataFrame:
    """The surviving typed rows of :func:`tag_drop_rows` output, in fact column order (no load time)."""
    return tagged.filter(F.col("reason").isNull()).transform(project_fact)


def clean_sales(raw: DataFrame, loaded_at, *, price_prefixes: tuple[str, ...] = ("Rs.",)) -> DataFrame:
    """The whole transform of a load: clean rows with the load time, as fact rows."""
    return clean_sales_rows(raw, price_prefixes=price_prefixes).transform(add_lineage, loaded_at).transform(project_fact)


def quality_report_of(tagged: DataFrame) -> DataFrame:
    """Per-file counts from :func:`tag_drop_rows` output; every raw row counted once by its first failure."""
    reason = F.col("reason")
    return (
        tagged.groupBy("source_file")
        .agg(
            F.sum("copies").alias("rows_raw"),
            F.count_if(reason.isNull()).alias("rows_clean"),
            F.sum(F.col("copies") - 1).alias("duplicates_removed"),
            F.count_if(reason == REASON_BAD_DATE).alias("bad_dates_dropped"),
            F.count_if(reason == REASON_BAD_PRICE).alias("corrupt_prices_dropped"),
            F.count_if(reason == REASON_RULE).alias("rule_violations_dropped"),
        )
        .select(
            "source_file",
            F.col("rows_raw").cast("long").alias("rows_raw"),
            "rows_clean",
            (F.col("rows_raw") - F.col("rows_clean")).cast("long").alias("rows_rejected"),
            F.col("duplicates_removed").cast("long").alias("duplicates_removed"),
            "bad_dates_dropped",
            "corrupt_prices_dropped",
            "rule_violations_dropped",
            F.when(F.col("rows_clean") > 0, F.lit("SUCCESS")).otherwise(F.lit("EMPTY")).alias("status"),
        )
    )


def drop_quality_report(raw: DataFrame, *, price_prefixes: tuple[str, ...] = ("Rs.",)) -> DataFrame:
    """Dry-run quality report: per file, raw, clean and rejected rows by first failure, without loading."""
    return quality_report_of(tag_drop_rows(raw, price_prefixes=price_prefixes))


DUPLICATE_CHUNK = 100_000


def rejected_rows_of(tagged: DataFrame, *, chunk: int = DUPLICATE_CHUNK) -> DataFrame:
    """Every raw row that cleaning drops, with its 24 raw strings, file and first-failure reason.

    Of a set of equal rows, all copies but one are ``duplicate``; the kept copy
    appears too when it fails a later check. Extra copies are expanded in two
    steps: a row with ``c`` extra copies first becomes ``ceil(c / chunk)`` chunk
    rows, which a shuffle spreads over the cluster, and each chunk then
    expands to at most ``chunk`` rows, so no task builds more than one chunk
    however often a row repeats.
    """
    reason, extra = F.col("reason"), F.col("copies") - 1

    def piece(why: Column, number: Column, rows: Column) -> Column:
        return F.struct(why.alias("reason"), number.cast("long").alias("number"), rows.cast("int").alias("rows"))

    failed = F.filter(F.array(piece(reason, F.lit(-1), F.lit(1))), lambda own: own["reason"].isNotNull())
    numbers = F.slice(F.sequence(F.lit(0).cast("long"), F.ceil(extra / F.lit(chunk))), F.lit(2), F.ceil(extra / F.lit(chunk)).cast("int"))
    chunks = F.transform(numbers, lambda n: piece(F.lit(REASON_DUPLICATE), n, F.least(F.lit(chunk), extra - (n - 1) * F.lit(chunk))))
    pieces = (
        tagged.filter(reason.isNotNull() | (extra > 0))
        .select(_RAW, "source_file", F.explode(F.concat(failed, chunks)).alias("_piece"))
        .repartition("source_file", "_piece.number", F.xxhash64(_RAW))
    )
    return pieces.select(
        *[F.col(f"{_RAW}.{c}").alias(c) for c in RAW_COLUMNS],
        "source_file",
        F.explode(F.array_repeat("_piece.reason", F.col("_piece.rows"))).alias("reason"),
    )


def quarantine_rejected_rows(raw: DataFrame, *, price_prefixes: tuple[str, ...] = ("Rs.",)) -> DataFrame:
    """Rejected raw rows with their reasons; together with the clean rows they account for every raw row."""
    return rejected_rows_of(tag_drop_rows(raw, price_prefixes=price_prefixes))
