"""Quality rules for documents, in DataFrame expressions only.

Two kinds of rule decide. Rules on the document alone reject short texts and
texts that repeat themselves. The cross-document rule hashes normalised lines,
counts in how many distinct documents of its host each line stands, takes lines
above the limit out, and rejects documents that are depleted without them.

Copies of one document are no evidence of boilerplate. So documents are told
apart by an anchor, the smallest hashes of their three-word windows together. Edited
copies mostly share all of these, while pages filled with one template differ in some.
A line must also keep most of its documents after that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.durable import stored
from ledgerspark.operators.joins import bounded_broadcast

SPACE = "[\\x20\\x09-\\x0D]"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PCT = 50
ANCHOR_HASHES = 8
MIN_LINE_DOCS = 20  # distinct documents of a host that make a line boilerplate
MIN_DISTINCT_PCT = 50  # of the documents with the line, copies counting once
MIN_KEPT_PCT = 20  # of a document's words, outside boilerplate lines
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_LISTS = 20_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(words: Column) -> Column:
    """The hash of every three-word window, in the order of the text."""
    return bound(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)),
        ),
    )


def _repeat_words(windows: Column, ordered: Column) -> Column:
    """Words covered by windows that occur at least twice; ``ordered`` holds the same hashes sorted."""
    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    repeated = bound(
        placed,
        lambda s: F.filter(
            s, lambda x, i: x["hash"].eqNullSafe(F.get(s, i - 1)["hash"]) | x["hash"].eqNullSafe(F.get(s, i + 1)["hash"])
        ),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).alias("last")),
        lambda a, at: F.struct((a["covered"] + F.least(F.lit(3), at - a["last"])).alias("covered"), at.alias("last")),
        lambda a: a["covered"],
    )
    # Most texts repeat no window, which the plain hashes show without placing them.
    return F.when(F.exists(F.transform(ordered, lambda x, i: x.eqNullSafe(F.get(ordered, i + 1))), lambda same: same), covered).otherwise(
        F.lit(0).cast("long")
    )


def _line_hash(words: Column) -> Column:
    return F.xxhash64(F.lower(F.array_join(words, " ")))


def _line_words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(BLANKS)), f"{SPACE}+")


def _measures(text: Column) -> Column:
    """All measures, lines and the anchor of a text, which is split into words once."""
    worded = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def of_windows(lines: Column, line_words: Column, words: Column, windows: Column, ordered: Column) -> Column:
        hashed = F.transform(
            line_words,
            lambda w: F.struct(_line_hash(w).alias("hash"), F.size(w).alias("words")),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(windows, ordered).alias("n_repeat_words"),
            F.array_distinct(hashed).alias("lines"),
            F.xxhash64(F.slice(ordered, 1, ANCHOR_HASHES)).alias("anchor"),
        )

    def of_lines(lines: Column) -> Column:
        split = F.transform(lines, _line_words)
        return bound(split, lambda line_words: bound(F.flatten(line_words), lambda words: of_words(lines, line_words, words)))

    def of_words(lines: Column, line_words: Column, words: Column) -> Column:
        return bound(
            _windows(words),
            lambda windows: bound(
                F.sort_array(windows), lambda ordered: of_windows(lines, line_words, words, windows, ordered)
            ),
        )

    return bound(worded, of_lines)


def measured(docs: DataFrame) -> DataFrame:
    """``key``, ``host`` and the measures of rows with ``key``, ``host`` and ``text``."""
    text = F.coalesce("text", F.lit(""))
    symbols = (F.size(F.split(text, SYMBOL)) - 1).cast("long")
    return docs.select("key", "host", symbols.alias("n_symbols"), _measures(text).alias("of")).select(
        "key", "host", "n_symbols", "of.*"
    )


def boilerplate_lines(documents: DataFrame) -> DataFrame:
    """(host, line) of lines above the limits, from rows with ``host``, ``anchor`` and ``lines``."""
    per_anchor = (
        documents.select("host", "anchor", F.explode("lines.hash").alias("line"))
        .groupBy("host", "line", "anchor")
        .agg(F.count("*").alias("docs"))
    )
    per_line = per_anchor.groupBy("host", "line").agg(F.count("*").alias("distinct_docs"), F.sum("docs").alias("docs"))
    return per_line.where(
        (F.col("distinct_docs") >= MIN_LINE_DOCS) & (100 * F.col("distinct_docs") >= MIN_DISTINCT_PCT * F.col("docs"))
    ).select("host", "line")


def judged(documents: DataFrame) -> DataFrame:
    """``documents`` (from ``measured``) with ``base_failed``, ``boilerplate_words``, ``common`` and ``kept``.

    ``common`` has the hashes of the document's boilerplate lines, or is null.

    Each row is judged by itself, so repeated rows and repeated ids get a verdict
    each. A null text has no words and fails; null hosts form one host.
    """
    known = stored(documents.withColumn("number", F.monotonically_increasing_id()), "quality")
    common = boilerplate_lines(known).select(F.col("host").alias("common_host"), F.col("line").alias("common_line"))
    lines = known.select("number", "host", F.explode("lines").alias("line"))
    hit = lines.join(common, F.col("host").eqNullSafe(F.col("common_host")) & (F.col("line.hash") == F.col("common_line")))
    removed = hit.groupBy("number").agg(
        F.sum("line.words").alias("boilerplate_words"), F.collect_list("line.hash").alias("common")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    depleted = 100 * (F.col("n_words") - F.col("boilerplate_words")) < MIN_KEPT_PCT * F.col("n_words")
    return (
        known.join(removed, "number", "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & ~depleted)
    )


def scores(docs: DataFrame) -> DataFrame:
    """One row per document with its measures and the verdict."""
    known = measured(docs.select(F.col("doc_id").alias("key"), F.col("source").alias("host"), "text"))
    return judged(known).select(
        F.col("key").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "boilerplate_words",
    )


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines and with ``n_chars`` counted anew.

    All columns stay; of repeated rows all or none stay.
    """
    row = [F.col(f"`{c}`") for c in docs.columns]
    marked = docs.select(F.struct(*row).alias("row"), F.xxhash64(*row).alias("key"))
    known = measured(marked.select("key", F.col("row.source").alias("host"), "row.text"))
    verdicts = stored(judged(known).where(~F.col("kept") | F.col("common").isNotNull()).select("key", "kept", "common"), "verdicts")
    rejected = verdicts.where(~F.col("kept")).select("key").distinct()
    cut = verdicts.where("kept").select("key", "common").dropDuplicates(["key"])
    passed = marked.join(bounded_broadcast(rejected, MAX_BROADCAST_ROWS), "key", "left_anti")
    joined = passed.join(bounded_broadcast(cut, MAX_BROADCAST_LISTS), "key", "left")
    own = F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("common", _line_hash(_line_words(line))))
    texts = joined.select("row", "common", F.when(F.col("common").isNull(), F.col("row.text")).otherwise(F.array_join(own, "\n")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("common").isNull(), F.col("row.n_chars")).otherwise(length)
    return texts.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
