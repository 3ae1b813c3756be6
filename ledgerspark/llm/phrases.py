"""Phrase collocations: word sequences that occur together far more often than apart.

Counting every phrase of a corpus makes a huge table, mostly of phrases seen once.
Three things keep it small:

* Each task counts in a trie of words whose leaves are hash containers. A container that
  grows too large bursts into several. When the whole trie
  is full, its largest subtrees leave it as sorted runs.
* The runs are merged by the phrase's first two words, one prefix in one partition.
* A phrase can't be more frequent than its parts. So words are counted first, then
  pairs of frequent words, then longer phrases made of frequent pairs. What is frequent
  is known from a bitmap of fixed size. Its false hits cost time, never exactness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import Block, blocks, mixed
from ledgerspark.llm.durable import stored

MIN_COUNT = 30
MAX_WORDS = 4
CONTAINED_PCT = 80  # share of a phrase's occurrences inside one longer phrase that makes it redundant
TOP = 2000
SCALE = 2_000_000

DIGIT = 6  # bits of a word id that an inner node tells apart
BURST = 20_000  # entries of a container
ID_AT = 48  # bits for the count in a container's values, below those of the word id
COUNT = (1 << ID_AT) - 1
MAX_ENTRIES = 600_000  # of all tries in a task
FILTER_BITS = 2**27
SALTS = 64


class PieceBlock(Block):
    """Rows split into pieces at punctuation and line ends, and those into words at spaces and tabs."""

    breaks = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
    blank = breaks | np.isin(np.arange(256), list(b" \t"))

    @cached_property
    def pieces(self) -> np.ndarray:
        """A number for each word that changes from piece to piece."""
        before = np.concatenate([[0], np.cumsum(self.breaks[self.data])])
        return before[self.words[0]] + np.repeat(np.arange(self.rows), np.diff(self.word_bounds))

    @cached_property
    def lower(self) -> np.ndarray:
        return np.where(self.data == 9, np.uint8(32), super().lower)

    def phrases(self, at: np.ndarray, n: int) -> list[bytes]:
        """The phrases of ``n`` words that begin at the given words, with one space between words."""
        starts, ends = self.words
        text, begin, end = self.lower.tobytes(), starts[at], ends[at + n - 1]
        letters = np.concatenate([[0], np.cumsum(ends - starts)])
        found = [text[a:b] for a, b in zip(begin.tolist(), end.tolist())]
        for i in np.flatnonzero(end - begin > letters[at + n] - letters[at] + n - 1).tolist():
            found[i] = b" ".join(found[i].split())
        return found


def _sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` words in a row."""
    size = max(len(hashes) - n + 1, 0)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = mixed(out + hashes[k : k + size])
    return out


def _seed(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


class FrequentFilter:
    """Which hashes may belong to frequent phrases, as a bitmap of ``FILTER_BITS`` bits."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def __call__(self, hashes: np.ndarray, lang: str) -> np.ndarray:
        bits = mixed(hashes + _seed(lang)) % np.uint64(FILTER_BITS)
        return (self.words[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63))) & np.uint64(1) == 1


class PhraseTrie:
    """Counts of phrases in hash containers below a shallow trie over the id of their first word.

    An inner node has a child for each ``DIGIT`` bits of the id. A container maps phrases to their
    count, with the id's leading bits above it (``ID_AT``), so that it can burst by them.
    """

    def __init__(self) -> None:
        self.root: list = [{} for _ in range(1 << DIGIT)]
        self.entries = 0

    def add(self, ids: np.ndarray, phrases: list[bytes], counts: np.ndarray) -> None:
        """Adds phrases with the given first-word ids."""
        lead = (ids >> np.uint64(64 - 2 * DIGIT)).astype(np.int64)
        values = (counts + (lead << ID_AT)).tolist()
        order = np.argsort(lead.astype(np.int16), kind="stable")
        edges = np.searchsorted(lead[order], np.arange((1 << 2 * DIGIT) + 1)).tolist()
        order, step = order.tolist(), 1 << DIGIT
        for digit, node in enumerate(self.root):
            if isinstance(node, list):
                for second, container in enumerate(node):
                    at = digit * step + second
                    self._fill(container, phrases, values, order[edges[at] : edges[at + 1]])
            else:
                self._fill(node, phrases, values, order[edges[digit * step] : edges[(digit + 1) * step]])
                if len(node) > BURST:
                    self.root[digit] = self._burst(node)

    def _fill(self, container: dict[bytes, int], phrases: list[bytes], values: list[int], at: list[int]) -> None:
        before = len(container)
        for i in at:
            phrase = phrases[i]
            if phrase in container:
                container[phrase] += values[i] & COUNT
            else:
                container[phrase] = values[i]
        self.entries += len(container) - before

    @staticmethod
    def _burst(container: dict[bytes, int]) -> list[dict[bytes, int]]:
        children: list[dict[bytes, int]] = [{} for _ in range(1 << DIGIT)]
        for phrase, value in container.items():
            children[(value >> ID_AT) & ((1 << DIGIT) - 1)][phrase] = value
        return children

    def spill(self, down_to: int = 0) -> Iterator[list[tuple[bytes, int]]]:
        """Takes the largest subtrees out until ``down_to`` entries are left, each as a sorted run."""
        sizes = [sum(map(len, node)) if isinstance(node, list) else len(node) for node in self.root]
        for digit in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
            if self.entries <= down_to:
                break
            node, self.root[digit] = self.root[digit], {}
            self.entries -= sizes[digit]
            yield sorted(entry for box in (node if isinstance(node, list) else [node]) for entry in box.items())


def _block_counts(block: PieceBlock, lang: str, lengths: tuple[int, ...], known: FrequentFilter | None) -> Iterator[tuple]:
    """For each length the distinct phrases of a block as far as their parts may be frequent: first-word ids, texts, counts."""
    hashes, pieces = block.word_hashes, block.pieces
    part = min(lengths) - 1  # words of the parts that the filter knows
    fine = known(_sequence_hashes(hashes, part), lang) if known and len(hashes) >= part else None
    for n in lengths:
        size = len(hashes) - n + 1
        if size <= 0:
            continue
        valid = pieces[:size] == pieces[n - 1 :]
        if fine is not None:
            for k in range(n - part + 1):
                valid = valid & fine[k : k + size]
        at = np.flatnonzero(valid)
        _, first, counts = np.unique(_sequence_hashes(hashes, n)[at], return_index=True, return_counts=True)
        yield hashes[at[first]], block.phrases(at[first], n), counts


def _runs(lengths: tuple[int, ...], known):
    def packed(lang: str, run: list[tuple[bytes, int]]) -> pa.RecordBatch:
        phrases = pa.array([phrase for phrase, _ in run], pa.binary()).cast(pa.string())
        counts = pa.array([value & COUNT for _, value in run], pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(run)), phrases, counts], names=["lang", "phrase", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                trie = tries.setdefault(lang, PhraseTrie())
                texts = batch.column("text").filter(pc.equal(langs, lang))
                for block in blocks(texts, PieceBlock):
                    for found in _block_counts(block, lang, lengths, known.value if known else None):
                        trie.add(*found)
                    if sum(t.entries for t in tries.values()) > MAX_ENTRIES:
                        for name, full in tries.items():
                            yield from (packed(name, run) for run in full.spill(full.entries // 4) if run)
        for name, trie in tries.items():
            yield from (packed(name, run) for run in trie.spill() if run)

    return run


def _counted(texts: DataFrame, lengths: tuple[int, ...], known=None) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` over all texts, the tasks' runs merged by their first two words."""
    runs = texts.mapInArrow(_runs(lengths, known), "lang string, phrase string, count bigint")
    parted = runs.select("lang", F.substring_index("phrase", " ", 2).alias("prefix"), "phrase", "count")
    parted = parted.select("lang", "prefix", F.expr("substring(phrase, length(prefix) + 1)").alias("rest"), "count")
    merged = parted.repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("count").alias("count"))
    return merged.select("lang", F.concat("prefix", "rest").alias("phrase"), "count")


def _filter_of(frequent: DataFrame, n: int):
    """The broadcast filter of the given phrases of ``n`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                for block in blocks(batch.column("phrase").filter(pc.equal(langs, lang)), PieceBlock):
                    bits = mixed(_sequence_hashes(block.word_hashes, n)[::n] + _seed(lang)) % np.uint64(FILTER_BITS)
                    flags = np.uint64(1) << (bits & np.uint64(63))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((bits >> np.uint64(6)).astype(np.int64)), pa.array(flags.view(np.int64))], names=["at", "flags"]
                    )

    found = frequent.select("lang", "phrase").mapInArrow(run, "at bigint, flags bigint")
    table = found.groupBy("at").agg(F.bit_or("flags").alias("flags")).toArrow()
    words = np.zeros(FILTER_BITS // 64, np.uint64)
    words[table.column("at").to_numpy()] = table.column("flags").to_numpy().view(np.uint64)
    return frequent.sparkSession.sparkContext.broadcast(FrequentFilter(words))


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _scored(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """``candidates`` with ``l``, ``r`` and ``score`` of their weakest cut."""
    words = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"), _part(F.col("words"), F.col("k") + 1, F.size("words")).alias("right")
    )
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    # Decimals, as the product can pass 64 bits.
    score = F.expr(f"CAST({SCALE} AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + CAST(r AS DECIMAL(19,0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _redundant(candidates: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longer``: the largest count among the longer candidates around a phrase."""
    words = F.split("phrase", " ")
    longer = candidates.select("lang", "a", words.alias("words")).where(F.size("words") > 2)
    parts = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " ")),
        )
    )
    return longer.select("lang", "a", F.explode(parts).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of the two parts of its weakest cut, and
    ``n`` all words of the language. Phrases lie within one piece of text between punctuation marks
    or line ends. A null language is ``und`` and a null text empty. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(_counted(texts, (1,)), "word-counts")
    enough = F.col("count") >= MIN_COUNT
    pairs = stored(_counted(texts, (2,), _filter_of(words.where(enough), 1)).where(enough), "pair-counts")
    lengths = tuple(range(3, MAX_WORDS + 1))
    longer = stored(_counted(texts, lengths, _filter_of(pairs, 2)).where(enough), "phrase-counts")
    candidates = pairs.union(longer).withColumnRenamed("count", "a")
    scored = _scored(candidates, words.where(enough).union(pairs).union(longer))
    alone = scored.join(_redundant(candidates), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PCT * F.col("a"))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each slice first, so that no task sorts all phrases of a language.
    sliced = alone.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    best = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
