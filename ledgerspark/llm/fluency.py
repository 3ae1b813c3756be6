"""Stupid-backoff scores of documents by a word-pair model of the corpus itself.

Every word and pair of the corpus counts. The most frequent words are numbered, and
their counts are small enough for every task; so are those of the most frequent pairs,
summed beforehand. All other pairs go to the partition that counts them and are scored
there: pairs of numbered words by the hash of the pair, those with a rare word by that
word, whose own count shows there too. No partition thus gets more than a small share
of the corpus for one pair or word. The sums come back packed by the block of documents
that they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import blocks, lists, mixed
from ledgerspark.llm.durable import stored

VOCABULARY = 60_000  # numbered words; 480 kB with their hashes
BACKOFF = 0.4
MIN_COUNT = 2  # of a pair; rarer ones back off to the word alone
PAIRS_AT_ONCE = 2_000_000  # about as many for each partition of the table
HOT_SHARE = 20_000  # pairs that make up more than one in so many are counted beforehand

START, BASE = 0, VOCABULARY + 1  # words are numbered from 1
RARE = np.uint64(1 << 63)  # set in the codes of words without number, which are hashes
PACKED = "home bigint, docs array<bigint>, sums array<double>"


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` for every word of the corpus, letters A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.zeros(0, np.uint64), *(block.word_hashes for block in blocks(batch.column("text")))]
            words, n = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _coded(words: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Document ids, row, word before and word (as codes) of every word, block by block."""
    order = np.argsort(words)
    known = words[order]
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text")):
            hashes, sizes = block.word_hashes, np.diff(block.word_bounds)
            word = hashes | RARE
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                word = np.where(known[at] == hashes, (order[at] + 1).astype(np.uint64), word)
            before = np.concatenate([np.full(1, START, np.uint64), word])[: len(word)]
            before[block.word_bounds[:-1][sizes > 0]] = START
            yield ids[block.first : block.first + block.rows], np.repeat(np.arange(block.rows), sizes), before, word


def _pair_counts(words: np.ndarray, common: int):
    """Counts the pairs of the ``common`` first words, batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, before, word in _coded(words, batches):
            both = (before <= common) & (word <= common)
            pairs, n = np.unique(before[both] * np.uint64(BASE) + word[both], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n, pa.int64())], names=["pair", "n"])

    return run


def _known(words: np.ndarray, hot: np.ndarray, scores: np.ndarray):
    """The number of words of each document, and the sum over its pairs in ``hot``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, row, before, word in _coded(words, batches):
            pair = np.where((before | word) < RARE, before * np.uint64(BASE) + word, RARE)
            at = np.searchsorted(hot, pair)
            score = np.where(np.append(hot, RARE + np.uint64(1))[at] == pair, np.append(scores, 0.0)[at], 0.0)
            sums = np.bincount(row, score, len(ids)).astype(np.float64)
            columns = [pa.array(ids), pa.array(np.bincount(row, minlength=len(ids)), pa.int64()), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "words", "log_score"])

    return run


def _packed(ids: np.ndarray, rows: int, part: np.ndarray, row: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each partition: its documents of a block, their sizes, and their entries in ``columns``."""
    dealt = np.lexsort((row, part))
    part, row = part[dealt], row[dealt]
    new = np.flatnonzero(np.diff(part * rows + row, prepend=-1))
    counts = np.diff(np.append(new, len(row)))
    places, first = np.unique(part[new], return_index=True)
    by_doc, by_pair = np.append(first, len(new)), np.append(new[first], len(row))
    packed = {
        "part": pa.array(places),
        "home": pa.array(np.full(len(places), ids[0])),
        "docs": lists(ids[row[new]], by_doc, pa.int64()),
        "sizes": lists(counts, by_doc, pa.int32()),
    }
    packed |= {name: lists(x[dealt], by_pair, pa.from_numpy_dtype(x.dtype)) for name, x in columns.items()}
    return pa.RecordBatch.from_arrays(list(packed.values()), names=list(packed))


def _numbered_pairs(words: np.ndarray, hot: np.ndarray, parts: int):
    """Deals out the pairs of numbered words that aren't in ``hot``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, row, before, word in _coded(words, batches):
            own = (before | word) < RARE
            pair = before[own] * np.uint64(BASE) + word[own]
            cold = ~np.isin(pair, hot)
            pair, row = pair[cold], row[own][cold]
            if len(pair):
                part = (mixed(pair) % np.uint64(parts)).astype(np.int64)
                yield _packed(ids, len(ids), part, row, {"pairs": pair.astype(np.uint32).view(np.int32)})

    return run


def _rare_pairs(words: np.ndarray, parts: int):
    """Deals out the pairs with a rare word by that word; those of two rare words once by each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, row, before, word in _coded(words, batches):
            second, first = np.flatnonzero(word >= RARE), np.flatnonzero(before >= RARE)
            at = np.concatenate([second, first])
            if len(at):
                by_second = np.arange(len(at)) < len(second)
                part = (mixed(np.where(by_second, word[at], before[at])) % np.uint64(parts)).astype(np.int64)
                columns = {"befores": before[at].view(np.int64), "words": word[at].view(np.int64), "seconds": by_second.astype(np.int8)}
                yield _packed(ids, len(ids), part, row[at], columns)

    return run


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy()


def _summed(table: pa.Table, logs: np.ndarray) -> pa.Table:
    """Sums of the entries' ``logs`` by document, still packed by block."""
    sizes = _flat(table, "sizes")
    sums = np.add.reduceat(logs, np.cumsum(sizes, dtype=np.int64) - sizes)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(table.column("docs")).to_numpy())])
    return table.select(["home", "docs"]).append_column("sums", lists(sums, bounds, pa.float64()))


def _numbered_scored(singles: np.ndarray, total: int):
    """Scores one partition of the pairs of numbered words."""

    def run(table: pa.Table) -> pa.Table:
        codes, which, n = np.unique(_flat(table, "pairs").view(np.uint32), return_inverse=True, return_counts=True)
        before, word = codes // BASE, codes % BASE
        score = np.where(n >= MIN_COUNT, n / np.maximum(singles[before], 1), BACKOFF * singles[word] / total)
        return _summed(table, np.log(score)[which])

    return run


def _rare_scored(singles: np.ndarray, total: int):
    """Scores one partition of the pairs with a rare word.

    All occurrences of its rare words are here as second words, which gives their counts.
    A pair of two rare words is here for one of them, and scores only where the count of
    that one is needed.
    """

    def run(table: pa.Table) -> pa.Table:
        before, word = (_flat(table, c).view(np.uint64) for c in ("befores", "words"))
        by_second = _flat(table, "seconds") > 0
        rare, n_rare = np.unique(word[by_second], return_counts=True)

        def count(codes: np.ndarray) -> np.ndarray:
            """Of numbered words and of the rare ones here; 1 for others, which aren't scored."""
            at = np.minimum(np.searchsorted(rare, codes), len(rare) - 1)
            own = np.where(rare[at] == codes, n_rare[at], 1)
            return np.where(codes < RARE, singles[np.where(codes < RARE, codes, 0).astype(np.int64)], own)

        order = np.lexsort((word, before, by_second))
        b, w, s = before[order], word[order], by_second[order]
        new = np.append(True, (b[1:] != b[:-1]) | (w[1:] != w[:-1]) | (s[1:] != s[:-1]))
        n = np.diff(np.append(np.flatnonzero(new), len(b)))
        b, w, s = b[new], w[new], s[new]
        score = np.where(n >= MIN_COUNT, n / np.maximum(count(b), 1), BACKOFF * count(w) / total)
        elsewhere = (b >= RARE) & (w >= RARE) & ((n >= MIN_COUNT) == s)
        logs = np.empty(len(order))
        logs[order] = np.repeat(np.where(elsewhere, 0.0, np.log(score)), n)
        return _summed(table, logs)

    return run


def _gathered(table: pa.Table) -> pa.Table:
    """One row for each document of some blocks, from the sums of all partitions."""
    ids, which = np.unique(_flat(table, "docs"), return_inverse=True)
    sums = np.bincount(which, _flat(table, "sums"), len(ids))
    return pa.table({"doc_id": ids, "words": np.zeros(len(ids), np.int64), "log_score": sums})


def scores(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (natural logarithm) and ``mean_log_score`` of every document.

    Rows that share an id are scored as one document. A text without words, or a
    null one, has no words, a score of 0 and a null mean. A null id is reported
    as -1.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    counted = stored(word_counts(texts), "word-counts")
    total, texts_with_words = counted.agg(F.sum("n")).first()[0] or 0, texts.where(F.col("text").rlike("[^\\x20\\x09-\\x0D]")).count()
    top = counted.orderBy(F.desc("n"), "word").limit(VOCABULARY).toPandas()
    singles = np.zeros(BASE)
    singles[START], singles[1 : len(top) + 1] = texts_with_words, top["n"]
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    common = int((top["n"] * HOT_SHARE >= total).sum())
    pairs = texts.mapInArrow(_pair_counts(words, common), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    often = pairs.where((F.col("n") * HOT_SHARE >= total) & (F.col("n") >= MIN_COUNT)).orderBy("pair").toPandas()
    hot = often["pair"].to_numpy(np.int64).view(np.uint64)
    hot_scores = np.log(often["n"].to_numpy(np.float64) / singles[(hot // np.uint64(BASE)).astype(np.int64)])
    parts = max(1, -(-total // PAIRS_AT_ONCE))
    packed = "part bigint, home bigint, docs array<bigint>, sizes array<int>"
    numbered = texts.mapInArrow(_numbered_pairs(words, hot, parts), f"{packed}, pairs array<int>")
    rare = texts.mapInArrow(_rare_pairs(words, parts), f"{packed}, befores array<bigint>, words array<bigint>, seconds array<tinyint>")
    scored = numbered.groupBy("part").applyInArrow(_numbered_scored(singles, total), PACKED).union(
        rare.groupBy("part").applyInArrow(_rare_scored(singles, total), PACKED)
    )
    sums = scored.groupBy("home").applyInArrow(_gathered, "doc_id bigint, words bigint, log_score double")
    known = texts.mapInArrow(_known(words, hot, hot_scores), "doc_id bigint, words bigint, log_score double")
    summed = sums.union(known).groupBy("doc_id").agg(F.sum("words").alias("n_words"), F.sum("log_score").alias("log_score"))
    return summed.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
