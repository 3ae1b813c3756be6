"""Binary files of token ids with random access to every token.

The ids are stored as directly addressable codes. An id is split into bytes, the lowest in
level 0, the next in level 1 and so on, as many as the id needs. A bitmap per level says which
ids go on, and a directory of bit counts tells where in the next level. So any token, and
any range of tokens, is read by looking up a few bytes, without decoding what comes before.

Layout of a file, all integers little-endian, all parts padded to 8 bytes:

* ``TOKDAC01``, then as 64-bit integers: file number, documents, tokens, levels
* the documents' ids, and where each begins (with the end of the last), as 64-bit integers
* per level: its number of bytes; the bytes; and, but for the last level, the bitmap
  (lowest bit first) and the number of set bits before every 512th

A newline follows at the end. Files hold whole documents in ascending order, also from file to file.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.operators.joins import bounded_broadcast

MAGIC = b"TOKDAC01"
FILE_TOKENS = 4_000_000
BITS_PER_COUNT = 512
NO_ID = np.iinfo(np.int64).min
MAX_CACHED_WORDS = 400_000
MARKS = b".,;:!?"
FILES_PER_TASK = 2**20
MAX_BROADCAST_FILES = 200_000


def _padded(data: np.ndarray) -> bytes:
    raw = data.tobytes()
    return raw + bytes(-len(raw) % 8)


def packed_file(number: int, doc_ids: list[int], starts: list[int], ids: np.ndarray) -> bytes:
    """One file of whole documents; ``starts`` has one more entry than ``doc_ids``."""
    levels, left = [], ids.astype("<u4")
    while True:
        goes_on = left > 255
        levels.append((left.astype(np.uint8), goes_on))
        if not goes_on.any():
            break
        left = left[goes_on] >> 8
    parts = [MAGIC, np.array([number, len(doc_ids), len(ids), len(levels)], "<i8").tobytes()]
    parts += [np.array(doc_ids, "<i8").tobytes(), np.array(starts, "<i8").tobytes()]
    for depth, (chunks, goes_on) in enumerate(levels):
        parts += [np.array([len(chunks)], "<i8").tobytes(), _padded(chunks)]
        if depth < len(levels) - 1:
            per_block = np.add.reduceat(goes_on, np.arange(0, len(goes_on), BITS_PER_COUNT), dtype=np.int64)
            parts += [_padded(np.packbits(goes_on, bitorder="little")), (np.cumsum(per_block) - per_block).astype("<i8").tobytes()]
    return b"".join(parts)


class TokenFile:
    """Random access to the tokens of one file, given as bytes or as a memory map."""

    def __init__(self, data):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, 8
        self.number, n_docs, self.n_tokens, n_levels = self._take("<i8", 4).tolist()
        self.doc_ids, self.starts = self._take("<i8", n_docs), self._take("<i8", n_docs + 1)
        self._levels = []
        for depth in range(n_levels):
            n = int(self._take("<i8", 1)[0])
            chunks, bits, before = self._take(np.uint8, n), None, None
            if depth < n_levels - 1:
                bits, before = self._take(np.uint8, -(-n // 8)), self._take("<i8", -(-n // BITS_PER_COUNT))
            self._levels.append((chunks, bits, before))

    def _take(self, kind, n: int) -> np.ndarray:
        found = np.frombuffer(self._data, kind, n, self._at)
        self._at += -(-found.nbytes // 8) * 8
        return found

    @staticmethod
    def _rank(bits: np.ndarray, before: np.ndarray, at: int) -> int:
        """Set bits before place ``at``."""
        if at == 0:
            return 0
        block = (at - 1) // BITS_PER_COUNT
        rest = np.unpackbits(bits[block * BITS_PER_COUNT // 8 : -(-at // 8)], count=at - block * BITS_PER_COUNT, bitorder="little")
        return int(before[block]) + int(rest.sum())

    def __len__(self) -> int:
        return self.n_tokens

    def __getitem__(self, at: int) -> int:
        """The token at one place."""
        if not 0 <= at < self.n_tokens:
            raise IndexError(at)
        return int(self.tokens(at, at + 1)[0])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The tokens from ``start`` up to ``stop``."""
        out, places = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for depth, (chunks, bits, before) in enumerate(self._levels):
            out[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * depth)
            if bits is None or start == stop:
                break
            goes_on = np.unpackbits(bits[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start]
            places = places[goes_on == 1]
            start = self._rank(bits, before, start)
            stop = start + len(places)
        return out

    def document(self, k: int) -> np.ndarray:
        """All tokens of the file's ``k``-th document."""
        return self.tokens(int(self.starts[k]), int(self.starts[k + 1]))


class _Words(dict):
    """word -> packed ids, encoded when first asked for.

    Where the vocabulary lower-cases and parts letters from punctuation, a word is looked up without
    the marks after it, and one of ASCII letters goes straight to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        normal, split = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._parts = bool(normal and split) and [p for p, _ in split.pre_tokenize_str(normal.normalize_str("Ab,."))] == ["ab", ",."]

    def _encoded(self, word: bytes) -> bytes:
        if self._parts:
            letters = word.rstrip(MARKS)
            if letters != word and letters.decode().isalpha():
                return self[letters] + self[word[len(letters) :]]
            if word.isalpha():
                return np.array([t.id for t in self._tokenizer.model.tokenize(word.lower().decode())], "<u4").tobytes()
        return np.array(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        packed = self._encoded(word)
        if len(word) <= 64:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


@cache
def _encoder(vocabulary: str, word_by_word: bool) -> Callable[[bytes], bytes]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if word_by_word:
        words = _Words(tokenizer)
        return lambda text: b"".join(map(words.__getitem__, text.split()))
    return lambda text: np.array(tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end_id: int, word_by_word: bool = False) -> None:
    """Encodes ``text`` and writes the ids, with ``end_id`` after each document, to new files in ``folder``.

    ``vocabulary`` is the content of a ``tokenizers`` file. With ``word_by_word`` each word between
    blanks is encoded once per task, which is right for vocabularies that drop white space.
    Documents go in ascending order of ``doc_id``, those without id first, and those of one id by
    text. A null text is empty and gives only the end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(shared.value, word_by_word), np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() * FILES_PER_TASK
        doc_ids, ids, starts = [], [], [0]

        def file() -> pa.RecordBatch:
            content = packed_file(number, doc_ids, starts, np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                doc_ids.append(NO_ID if doc_id is None else doc_id)
                ids.append(encode(text.as_buffer().to_pybytes()) + end)
                starts.append(starts[-1] + len(ids[-1]) // 4)
                if starts[-1] >= FILE_TOKENS:
                    yield file()
                    number, doc_ids, ids, starts = number + 1, [], [], [0]
        if doc_ids:
            yield file()

    order = [F.asc_nulls_first("doc_id"), "text"]
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    files = known.repartitionByRange(F.asc_nulls_first("doc_id"), F.xxhash64("text")).sortWithinPartitions(*order).mapInArrow(run, "content binary")
    # Spark writes a string column's bytes as they are, so each row becomes a binary file on any file system.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and packed ``ids`` from the files in ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_buffer())
                for first in range(0, len(file.doc_ids), 1000):
                    part = range(first, min(first + 1000, len(file.doc_ids)))
                    ids = [None if i == NO_ID else i for i in file.doc_ids[part.start : part.stop].tolist()]
                    starts, ends = file.starts[part.start : part.stop], file.starts[part.start + 1 : part.stop + 1]
                    packed = [file.document(k).astype("<u4").tobytes() for k in part]
                    columns = [pa.array(ids, pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(packed, pa.binary())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.number] * len(part), pa.int64()), *columns], names=["file", "doc_id", "start", "n_tokens", "ids"]
                    )

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [TokenFile(content.as_buffer()) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.number for f in files], pa.int64()), pa.array([f.n_tokens for f in files], pa.int64())], names=["file", "size"]
            )

    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    documents = content.mapInArrow(run, "file bigint, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    # One row per file, millions of tokens each, so one task can sum them up.
    before = F.coalesce(F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = content.mapInArrow(sizes, "file bigint, size bigint").select("file", before.alias("before"))
    placed = documents.join(bounded_broadcast(offsets, MAX_BROADCAST_FILES), "file")
    return placed.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
