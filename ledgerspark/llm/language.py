"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams of a language in order. A
document's own list is compared with each profile by its out-of-place distance:
how many ranks each n-gram is away, or the most possible if the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import blocks

PROFILE_SIZE = 400
LANGUAGES_AT_ONCE = 16  # with counts in the memory of one task
HELD_OUT = 2  # remainder of the id's checksum that marks documents never learned from

# A-Z and a-z, then every byte of a character outside ASCII; all others part words (1).
_SYMBOL = np.ones(256, np.int64)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(2, 28)
_SYMBOL[128:] = np.arange(28, 156)
_BASE = 156


def _ngrams(text: np.ndarray) -> np.ndarray:
    """Codes of the 1-, 2- and 3-grams of a text's bytes, each run of other characters being one break."""
    s = np.concatenate([[1], _SYMBOL[text], [1]])
    s = s[(s != 1) | np.concatenate([[True], s[:-1] != 1])]
    pairs = s[:-1] * _BASE + s[1:]
    return np.concatenate([s[s != 1], pairs, pairs[:-1] * _BASE + s[2:]])


def _ranked(codes: np.ndarray) -> np.ndarray:
    """The most frequent codes, ties in the order of the codes."""
    values, counts = np.unique(codes, return_counts=True)
    return values[np.lexsort((values, -counts))[:PROFILE_SIZE]]


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for testing; null ids are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def profiles(labelled: DataFrame) -> DataFrame:
    """``lang``, ``code`` and ``rank`` (from 0) of each language's profile, from all rows with ``lang`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, of in counts.items():
                codes = np.flatnonzero(of)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(of[codes])], names=["lang", "code", "n"]
                )
            counts.clear()

        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in blocks(batch.column("text")):
                own: dict[str, list[np.ndarray]] = {}
                for i in range(block.rows):
                    text = block.data[block.bounds[i] : block.bounds[i + 1]]
                    own.setdefault(langs[block.first + i], []).append(_ngrams(text))
                for lang, codes in own.items():
                    if lang not in counts:
                        if len(counts) == LANGUAGES_AT_ONCE:
                            yield from counted()
                        counts[lang] = np.zeros(_BASE**3, np.int64)
                    counts[lang] += np.bincount(np.concatenate(codes), minlength=_BASE**3)
        yield from counted()

    summed = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(run, "lang string, code bigint, n bigint")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    return summed.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE_SIZE).select("lang", "code", "rank")


def _compared(names: list[str], codes: np.ndarray, ranks: np.ndarray):
    """Predictions against profiles given as one sorted list of codes and their rank by language."""

    def predict(text: np.ndarray) -> tuple[str, float]:
        own = _ranked(_ngrams(text))
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        away = np.abs(ranks[at] - np.arange(len(own))[:, None])
        away[(codes[at] != own)] = PROFILE_SIZE
        total = np.minimum(away, PROFILE_SIZE).sum(axis=0)
        best = int(total.argmin())
        return names[best], 1 - float(total[best]) / (PROFILE_SIZE * len(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column("lettered").to_pylist()
            for block in blocks(batch.column("text")):
                found = [
                    predict(block.data[a:b]) if lettered[block.first + i] and names else ("und", 0.0)
                    for i, (a, b) in enumerate(zip(block.bounds, block.bounds[1:]))
                ]
                ids = batch.column("doc_id").slice(block.first, block.rows)
                langs, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
                yield pa.RecordBatch.from_arrays([ids, langs, scores], names=["doc_id", "lang_pred", "score"])

    return run


def predicted(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (1: same order as the profile) of every document.

    ``learned`` holds ``PROFILE_SIZE`` rows a language, which every task gets.
    Texts that are null or have no letter are ``und``, as all are without profiles.
    """
    rows = learned.toPandas()
    names = sorted(rows["lang"].unique())
    codes = np.unique(rows["code"].to_numpy(np.int64))
    ranks = np.full((len(codes), len(names)), 2 * PROFILE_SIZE)
    ranks[np.searchsorted(codes, rows["code"]), np.searchsorted(names, rows["lang"])] = rows["rank"]
    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(
        _compared(names, codes, ranks), "doc_id bigint, lang_pred string, score double"
    )


def identify(docs: DataFrame) -> DataFrame:
    """Predictions for all documents by profiles of those that are not held out."""
    learned = profiles(docs.where(~held_out(F.col("doc_id"))))
    return predicted(docs, learned).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
