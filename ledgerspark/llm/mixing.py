"""A corpus mixed from its sources to target weights by pivotal dependent rounding.

A source's target over its size gives every document of it the same fractional
number of copies. The whole part is taken as it is. The fractions are rounded in
pairs: mass moves at random from one document to the other, so that their
expected words stay the same, until one of them is a whole copy or none. Each
bucket of documents leaves one fraction per source; those meet in larger buckets
up a reduction tree. So a source misses its target by one short document at most,
not by the sum of many independent draws.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import blocks
from ledgerspark.llm.durable import stored
from ledgerspark.operators.ranking import ordered_positions

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BUCKET_ROWS = 4_096
FAN_IN = 64


def word_counts(docs: DataFrame) -> DataFrame:
    """``key``, ``source`` and ``size`` (words in the text, 0 for null) of rows with ``key``, ``source`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(block.word_bounds) for block in blocks(batch.column("text"))]
            counted = pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("source"), counted], names=["key", "source", "size"])

    return docs.select("key", "source", "text").mapInArrow(run, "key bigint, source string, size bigint")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source.

    Sources in code point order (null last) take the weights in turn and share the
    size of all. A target stops at ``MAX_REPEATS`` times its source; what it leaves
    goes to the others by weight, until no target is above.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.col("_pos") - 1) % len(weights)
    weight = F.get(F.array(*map(F.lit, weights)), turn.cast("int")).cast("double")
    ranked = stored(ordered_positions(per_source, "source").select("source", "source_size", weight.alias("weight")), "sources")
    limit = MAX_REPEATS * F.col("source_size")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level != before:  # words for each unit of weight; rises until no more sources reach their limit
        full = limit <= level * F.col("weight")
        held, open_weight = ranked.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (total - (held or 0)) / open_weight if open_weight else level
    return ranked.select("source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def _draw(key: int, level: int) -> float:
    """A number in [0, 1) fixed by its arguments."""
    x = (key + 0x9E3779B97F4A7C15 * (level + 1)) & (2**64 - 1)
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & (2**64 - 1)
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & (2**64 - 1)
    return ((x ^ (x >> 31)) >> 11) / 2**53


def _pivot(p: float, q: float, ratio: float, draw: float) -> tuple[float, float]:
    """Moves mass between two fractions, ``ratio`` being the size of the first over the second, until one is whole."""
    up, down = min(1 - p, q / ratio), min(p, (1 - q) / ratio)
    if draw * (up + down) < down:
        return (1.0, q - up * ratio) if 1 - p <= q / ratio else (p + up, 0.0)
    return (0.0, q + down * ratio) if p <= (1 - q) / ratio else (p - down, 1.0)


def _paired(level: int):
    """Rounds each run of rows of one bucket and source; its last fraction stays open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, open_row = None, None
        for batch in batches:
            done = []
            columns = batch.to_pydict()
            for row in zip(columns["bucket"], columns["source"], columns["key"], columns["weight"], columns["part"]):
                bucket, source, key, weight, part = row
                if (bucket, source) != group:
                    if open_row:
                        done.append(open_row)
                    group, open_row = (bucket, source), None
                if open_row:
                    old = open_row[4]
                    old, part = _pivot(old, part, open_row[3] / weight, _draw(key or 0, level))
                    if 0 < old < 1:
                        open_row = (*open_row[:4], old)
                        done.append((*row[:4], part))
                        continue
                    done.append((*open_row[:4], old))
                open_row = (*row[:4], part)
                if not 0 < part < 1:
                    done.append(open_row)
                    open_row = None
            yield _rows(done)
        yield _rows([open_row] if open_row else [])

    return run


_FIELDS = {"bucket": pa.int64(), "source": pa.string(), "key": pa.int64(), "weight": pa.float64(), "part": pa.float64()}


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _FIELDS]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FIELDS.values())], names=list(_FIELDS))


def rounded(parts: DataFrame) -> DataFrame:
    """``key``, ``source`` and ``extra`` (0 or 1) of rows with ``key``, ``source``, ``weight`` > 0 and ``part`` in (0, 1)."""
    buckets = max(1, -(-parts.count() // BUCKET_ROWS))
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets))
    left, decided, level = parts.select(bucket.alias("bucket"), "source", "key", "weight", "part"), [], 0
    while True:
        dealt = left.repartition("bucket").sortWithinPartitions("bucket", "source", F.desc("weight"), "key")
        ran = stored(dealt.mapInArrow(_paired(level), "bucket bigint, source string, key bigint, weight double, part double"), "rounding")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        decided.append(ran.where(~is_open).select("key", "source", F.col("part").cast("int").alias("extra")))
        left = ran.where(is_open)
        if buckets == 1:
            break
        buckets, level = -(-buckets // FAN_IN), level + 1
        left = left.withColumn("bucket", F.floor(F.col("bucket") / FAN_IN).cast("long"))
    # One document of each source is left; the nearer whole number keeps the source close to its target.
    out = left.select("key", "source", F.when(F.col("part") >= 0.5, 1).otherwise(0).alias("extra"))
    for each in decided:
        out = out.union(each)
    return out


def copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for rows with ``key``, ``source``, ``text``.

    Rows with one key are taken or left together. Documents without words are
    taken once, as they don't count. An empty table gives an empty result.
    """
    sizes = stored(word_counts(docs), "sizes")
    goals = targets(sizes, weights)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    goals = goals.withColumn("share", share).withColumnRenamed("source", "goal_source")
    units = sizes.groupBy("key", "source").agg(F.sum("size").cast("double").alias("weight")).where("weight > 0")
    part = F.col("share") - F.floor("share")
    parts = units.join(goals, F.col("source").eqNullSafe(F.col("goal_source"))).select("key", "source", "weight", part.alias("part"))
    extra = rounded(parts.where("part > 0")).toDF("extra_key", "extra_source", "extra")
    whole: Column = F.when(F.col("size") > 0, F.floor("share")).otherwise(1)
    return (
        sizes.join(goals, F.col("source").eqNullSafe(F.col("goal_source")))
        .join(extra, F.col("key").eqNullSafe(F.col("extra_key")) & F.col("source").eqNullSafe(F.col("extra_source")), "left")
        .select("key", "source", "size", "source_size", "target", (whole + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))
    )


def mix(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes) of every document.

    Ids are numbers; a null id is a document like any other.
    """
    return copies(docs.select(F.col("doc_id").cast("long").alias("key"), "source", "text")).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    row = [F.col(f"`{c}`") for c in docs.columns]
    marked = docs.select(F.struct(*row).alias("row"), F.xxhash64(*row).alias("key"))
    taken = copies(marked.select("key", "row.source", "row.text")).groupBy("key").agg(F.max("copies").alias("copies"))
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return marked.join(taken.where("copies > 0"), "key").select("row", repeats).select("row.*")
