"""Removal of boilerplate lines that stand on many sites.

The sites of every line are counted by a HyperLogLog sketch, merged by the aggregation
on the line's hash. Lines whose estimate comes near the limit get an exact distinct
count before anything is removed.

Copies of one document are no evidence, on however many sites they are. So a group of
copies, edited ones included, counts for one site only. Copies are known by the smallest
hashes of their five-word shingles, most of which they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.arrays import Block, blocks, lists, mixed, powers, sums
from ledgerspark.llm.durable import stored

MIN_SITES = 10
NEAR = 0.25  # share around the limit within which estimates are not trusted
MARKS = 8  # smallest shingle hashes of a document
SHARED_MARKS = 3  # that copies have in common, and documents with some equal lines mostly don't
MAX_FREQUENT = 10_000  # marks that are joined by broadcast
NEWLINE = 10


def _line_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every \\n-separated line (0 without a word) and the bounds by row."""
    newline = block.data == NEWLINE
    before = np.concatenate([[0], np.cumsum(newline)])
    per_row = np.diff(before[block.bounds]) + 1
    bounds = np.concatenate([[0], np.cumsum(per_row)])
    begin = np.zeros(int(bounds[-1]), np.int64)
    begin[bounds[:-1]] = block.bounds[:-1]
    inner = np.ones(len(begin), bool)
    inner[bounds[:-1]] = False
    begin[inner] = np.flatnonzero(newline) + 1
    end = np.concatenate([begin[1:], block.bounds[-1:]])
    first, last = np.searchsorted(block.words[0], begin), np.searchsorted(block.words[0], end)
    place = np.arange(len(block.word_hashes)) - np.repeat(first, last - first)
    terms = block.word_hashes * powers(int(place.max(initial=0)) + 1)[place]
    hashes = mixed(sums(terms, first, last) + np.uint64(1))
    return np.where(last > first, hashes, np.uint64(0)), bounds


def line_table(docs: DataFrame) -> DataFrame:
    """``number``, ``doc_id``, ``site`` (a hash), ``marks`` and the distinct ``lines`` (hashes) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, bounds = _line_hashes(block)
                shingles, ends = block.shingles(5)
                rows = [np.unique(hashes[a:b][hashes[a:b] != 0]) for a, b in zip(bounds, bounds[1:])]
                marks = [_smallest(shingles[a:b]) for a, b in zip(ends, ends[1:])]
                columns = [batch.column(c).slice(block.first, block.rows) for c in ("number", "doc_id", "site")]
                for found in (marks, rows):
                    sizes = np.concatenate([[0], np.cumsum([len(r) for r in found])])
                    columns.append(lists(np.concatenate(found).view(np.int64), sizes, pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, names=["number", "doc_id", "site", "marks", "lines"])

    site = F.xxhash64(F.coalesce("source", F.lit("\0"))).alias("site")
    key = F.col("doc_id").cast("string").alias("doc_id")
    return docs.select(F.monotonically_increasing_id().alias("number"), key, site, "text").mapInArrow(
        run, "number bigint, doc_id string, site bigint, marks array<bigint>, lines array<bigint>"
    )


def _smallest(shingles: np.ndarray) -> np.ndarray:
    """The ``MARKS`` smallest different values, fewer if the smallest ones repeat very often."""
    some = 4 * MARKS
    return np.unique(np.partition(shingles, some)[:some] if len(shingles) > some else shingles)[:MARKS]


def copies_on_one_site(documents: DataFrame) -> DataFrame:
    """``number`` and ``place`` of documents that have copies: the one site for which all of these count.

    Each mark chooses one of its sites. A document follows the third most frequent of its marks,
    so the members of a group mostly follow the same one, whichever marks their edits have changed.
    """
    needed = F.least(F.lit(SHARED_MARKS), F.size("marks")).alias("needed")
    each = documents.select("number", "site", needed, F.explode("marks").alias("mark"))
    chosen = F.min_by("site", F.xxhash64("mark", "site")).alias("place")
    shared = stored(each.groupBy("mark").agg(F.count("*").alias("docs"), chosen).where("docs > 1"), "shared-marks")
    # Frequent marks are few, as each has its share of all; the others make no large groups.
    least = (shared.agg(F.sum("docs")).first()[0] or 0) / MAX_FREQUENT
    frequent = F.broadcast(shared.where(F.col("docs") > least))
    others = each.join(frequent, "mark", "left_anti").join(shared.where(F.col("docs") <= least), "mark")
    known = each.join(frequent, "mark").unionByName(others.select("mark", "number", "site", "needed", "docs", "place"))
    ranked = known.groupBy("number", "needed").agg(F.sort_array(F.collect_list(F.struct("docs", "mark", "place")), asc=False).alias("by"))
    return ranked.where(F.size("by") >= F.col("needed")).select("number", F.get("by", F.col("needed") - 1)["place"].alias("place"))


def boilerplate(documents: DataFrame) -> DataFrame:
    """The hashes (``line``) of lines on at least ``MIN_SITES`` sites, from a stored ``line_table``."""
    placed = documents.select("number", "site", "lines").join(copies_on_one_site(documents), "number", "left")
    each = stored(placed.select(F.coalesce("place", "site").alias("site"), F.explode("lines").alias("line")), "lines")
    sketched = each.groupBy("line").agg(F.count("*").alias("docs"), F.hll_sketch_agg("site").alias("sites"))
    estimated = stored(
        sketched.where(F.col("docs") >= MIN_SITES)
        .select("line", F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= MIN_SITES * (1 - NEAR)),
        "line-spread",
    )
    sure = F.col("sites") >= MIN_SITES * (1 + NEAR)
    near = each.join(estimated.where(~sure).select("line"), "line", "left_semi")
    # Distinct pairs first, so that a very common line is never gathered in one task.
    exact = near.distinct().groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= MIN_SITES)
    return estimated.where(sure).select("line").union(exact.select("line"))


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``n_lines`` and ``n_removed`` as last columns.

    A document left without lines stays with an empty text; a null text stays
    null. Repeated rows and repeated ids are treated alike. Columns named like
    the two counts are replaced.
    """
    known = stored(line_table(docs), "document-lines")
    common = boilerplate(known)
    hits = (
        known.select("doc_id", F.explode("lines").alias("line"))
        .join(common, "line")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("common"))
        .select(F.col("doc_id").alias("hit"), "common")
    )
    # The text stays outside the row, so that it is shuffled and handed to Python once.
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    row = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"])
    marked = docs.select(row.alias("row"), F.col("doc_id").cast("string").alias("id"), "text")
    joined = marked.join(hits, F.col("id").eqNullSafe(F.col("hit")), "left").select("row", "text", "common")
    schema = T.StructType([joined.schema["row"]]).add("text", "string").add("n_lines", "long").add("n_removed", "long")
    cut = joined.mapInArrow(_cut, schema)
    return cut.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns], "n_lines", "n_removed")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with their texts cut, returned block by block, so that memory doesn't follow the size of a batch."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            part = batch.slice(block.first, block.rows)
            texts, common = part.column("text").to_pylist(), part.column("common")
            hashes, bounds = _line_hashes(block)
            removed = np.zeros(block.rows, np.int64)
            for i in range(block.rows):
                if hits := common[i].as_py():
                    out = np.isin(hashes[bounds[i] : bounds[i + 1]].view(np.int64), hits)
                    removed[i] = out.sum()
                    if out.any():
                        texts[i] = "\n".join(x for x, gone in zip(texts[i].split("\n"), out) if not gone)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(bounds)), pa.array(removed)],
                names=["row", "text", "n_lines", "n_removed"],
            )
