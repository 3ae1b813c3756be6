"""Removal of long passages that an earlier document already has, byte by byte.

A byte goes if a string of ``LENGTH`` bytes around it also starts in a document with
a smaller id. Equal strings have the same anchor (the smallest hash among their
shorter substrings), which deals the work out without comparing all with all:

1. Anchors that only one document has are dropped; most text ends here.
2. The passages around the others are cut out. Equal ones in some rows are settled
   there: only the first document's goes on, so a common passage is no hot spot.
3. The passages with one anchor meet in one partition. There all strings are
   sorted by one hash, and equal ones show what earlier documents have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import _BYTE, blocks, lists, mixed
from ledgerspark.llm.durable import stored
from ledgerspark.operators.joins import bounded_broadcast

LENGTH = 50
ANCHOR = 20  # bytes
ANCHORS_AT_ONCE = 2_000_000
TEXT_BYTES_AT_ONCE = 3_000_000  # of all texts, for each partition of passages
ROWS_AT_ONCE = 2_000
MAX_BROADCAST_ROWS = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[: len(values) - size], values[size:]), 2 * size
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _sixteens(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every 2, 4 and 16 bytes in a row."""
    one = _BYTE[data]
    two = one[:-1] * _MIX + one[1:]
    four = two[:-2] * _MIX + mixed(two[2:])
    eight = four[:-4] * _MIX + four[4:]
    return two, four, eight[:-8] * _MIX + mixed(eight[8:])


def window_anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of every string of ``LENGTH`` bytes in ``data``."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    _, four, sixteen = _sixteens(data)
    return _sliding(mixed(sixteen[:-4] * _MIX + four[16:]), LENGTH - ANCHOR + 1, np.minimum)


def _anchors(parts: int):
    """For each partition the distinct anchors of some documents, one document after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                found = [np.unique(window_anchors(block.data[a:b])) for a, b in zip(block.bounds, block.bounds[1:])]
                sizes = np.array([len(x) for x in found])
                if not sizes.sum():
                    continue
                anchors, row = np.concatenate(found), np.repeat(np.arange(block.rows), sizes)
                part = (mixed(anchors) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                part, row, anchors = part[order], row[order], anchors[order]
                new = np.flatnonzero(np.diff(part * block.rows + row, prepend=-1))
                places, first = np.unique(part[new], return_index=True)
                by_row, by_anchor = np.append(first, len(new)), np.append(new[first], len(row))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(places),
                        lists(rows[block.first + row[new]], by_row, pa.int64()),
                        lists(np.diff(np.append(new, len(row))), by_row, pa.int32()),
                        lists(anchors.view(np.int64), by_anchor, pa.int64()),
                    ],
                    names=["part", "rows", "sizes", "anchors"],
                )

    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Each document's anchors that another document has too."""
    flat = {c: table.column(c).combine_chunks().flatten().to_numpy() for c in ("rows", "sizes", "anchors")}
    _, which, n = np.unique(flat["anchors"], return_inverse=True, return_counts=True)
    shared = n[which] > 1
    return pa.table({"row": np.repeat(flat["rows"], flat["sizes"])[shared], "anchor": flat["anchors"][shared]})


def _packed(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and the compressed ``text``, as whole texts are shuffled twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            packed = pa.array([pack(x.as_buffer()) for x in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), packed], names=["row", "doc_id", "packed"])

    return docs.select("row", "doc_id", "text").mapInArrow(run, "row bigint, doc_id bigint, packed binary")


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts out each run of strings with one shared anchor: its ``start``, ``count`` and text.

    Of equal passages among ``ROWS_AT_ONCE`` rows only the first document's stays open. In later
    documents it goes whole, which a null ``passage`` says.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
        rows, docs, anchors = batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("anchors")
        found: list[tuple] = []
        first: dict[bytes, int] = {}  # place in found
        for block in blocks(pa.array([unpack(x.as_buffer()) for x in batch.column("packed")], pa.binary())):
            for i in range(block.rows):
                at = block.first + i
                shared = np.unique(anchors[at].values.to_numpy().view(np.uint64))
                data = block.data[block.bounds[i] : block.bounds[i + 1]]
                own = window_anchors(data)
                new = np.flatnonzero(np.diff(own, prepend=~own[:1]))
                ends = np.append(new[1:], len(own))
                is_shared = shared[np.minimum(np.searchsorted(shared, own[new]), len(shared) - 1)] == own[new]
                raw = data.tobytes()
                keys = own.view(np.int64)[new[is_shared]].tolist()
                for a, b, key in zip(new[is_shared].tolist(), ends[is_shared].tolist(), keys):
                    passage = raw[a : b + LENGTH - 1]
                    before = first.setdefault(passage, len(found))
                    if before < len(found) and docs[at] > found[before][1]:
                        passage = None
                    elif before < len(found) and docs[at] < found[before][1]:
                        first[passage] = len(found)
                        found[before] = (*found[before][:5], None)
                    if passage is None and found[-1][0] == rows[at] and found[-1][5] is None and sum(found[-1][2:4]) == a:
                        found[-1] = (*found[-1][:3], b - found[-1][2], key, None)  # one run with the passage before
                    else:
                        found.append((rows[at], docs[at], a, b - a, key, passage))
        yield _table(found, ("row", "doc_id", "start", "count", "anchor"), "passage")


def _table(rows: list[tuple], numbers: tuple[str, ...], text: str) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * (len(numbers) + 1)
    arrays = [*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, names=[*numbers, text])


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of all suffixes of at least ``LENGTH`` bytes by their first ``LENGTH`` bytes, doubling the prefix."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    packed = np.zeros(len(data), np.uint64)
    for k in range(8):
        packed = (packed << np.uint64(8)) | padded[k : k + len(data)]
    rank, size = np.unique(packed[: len(data) - 7], return_inverse=True)[1], 8
    while size < LENGTH:
        step = min(size, LENGTH - size)
        pairs = (rank[: len(rank) - step].astype(np.int64) << 32) | rank[step:]
        rank, size = np.unique(pairs, return_inverse=True)[1], size + step
    return rank


def equal_strings(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the ``LENGTH``-byte strings that start at ``at``, equal ones together, and where each group begins.

    They are sorted by one hash, and strings with equal hashes are compared byte by byte. Should two
    differ, all are ranked by their text instead.
    """
    two, _, sixteen = _sixteens(data)
    n = len(data) - LENGTH + 1  # 16 + 16 + 16 + 2 bytes
    hashes = mixed(sixteen[:n] * _MIX + sixteen[16 : n + 16]) * _MIX + sixteen[32 : n + 32]
    hashes = (mixed(hashes) * _MIX + two[48 : n + 48])[at]
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    eights = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    one, other = at[order[same]], at[order[same + 1]]
    if any((eights[one + k] != eights[other + k]).any() for k in (*range(0, LENGTH - 8, 8), LENGTH - 8)):
        hashes = suffix_ranks(data)[at]
        order = np.argsort(hashes)
    ordered = hashes[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _repeated(table: pa.Table) -> pa.Table:
    """The runs of strings that an earlier document has, among the passages of one partition."""
    numbers = table.select(["row", "start", "count"])
    is_open = pc.is_valid(table.column("passage"))
    later, table = numbers.filter(pc.invert(is_open)), table.filter(is_open)
    if not len(table):
        return later
    texts = table.column("passage").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, offsets = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    docs, strings = table.column("doc_id").to_numpy(), table.column("count").to_numpy()
    owner = np.repeat(np.arange(len(strings)), strings)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    order, groups = equal_strings(data, offsets[owner] + within)
    owners = docs[owner[order]]
    first = np.repeat(np.minimum.reduceat(owners, groups), np.diff(np.append(groups, len(order))))
    gone = np.empty(len(order), bool)
    gone[order] = first < owners
    new = np.flatnonzero(np.diff(2 * owner + ~gone, prepend=-1))
    counts = np.diff(np.append(new, len(owner)))[gone[new]]
    new = new[gone[new]]
    starts = table.column("start").to_numpy()[owner[new]] + within[new]
    first = pa.table({"row": table.column("row").to_numpy()[owner[new]], "start": starts, "count": counts})
    return pa.concat_tables([later, first])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row``, ``start`` and ``count`` of strings that go, for rows with ``row``, ``doc_id`` and ``text``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size // (12 * ANCHORS_AT_ONCE))
    dealt = docs.select("row", "text").mapInArrow(
        _anchors(parts), "part bigint, rows array<bigint>, sizes array<int>, anchors array<bigint>"
    )
    shared = dealt.groupBy("part").applyInArrow(_shared_anchors, "row bigint, anchor bigint")
    shared = shared.groupBy("row").agg(F.collect_list("anchor").alias("anchors"))
    schema = "row bigint, doc_id bigint, start bigint, count bigint, anchor bigint, passage binary"
    cut = _packed(docs).join(shared, "row").select("row", "doc_id", "packed", "anchors").mapInArrow(_passages, schema)
    # What is decided already goes along with any partition.
    key = F.when(F.col("passage").isNull(), F.col("row")).otherwise(F.col("anchor"))
    part = F.pmod(F.xxhash64(key), F.lit(max(1, size // TEXT_BYTES_AT_ONCE)))
    dealt = cut.select(part.alias("part"), "row", "doc_id", "start", "count", "passage")
    return dealt.groupBy("part").applyInArrow(_repeated, "row bigint, start bigint, count bigint")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
        texts, copies, spans = batch.column("packed"), batch.column("is_copy").to_pylist(), batch.column("spans")
        out = []
        for text, is_copy, own in zip(texts, copies, spans):
            raw = unpack(text.as_buffer())
            edge = np.zeros(len(raw) + 1, np.int64)
            if is_copy and len(raw) >= LENGTH:
                edge[0], edge[-1] = 1, -1
            elif own.is_valid:
                start, count = (own.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(edge, start, 1)
                np.add.at(edge, start + count + LENGTH - 1, -1)
            gone = np.cumsum(edge[:-1]) > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
            out.append((len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out)) if out else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes of every document.

    A null text is empty. A document without id is neither earlier nor later than
    any other, so nothing in it is removed. What is left may cut a character in two.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    one, other = F.xxhash64("text").alias("text_one"), F.xxhash64(F.lit(1), "text").alias("text_other")
    marked = known.select("*", F.xxhash64("doc_id", "text").alias("row"), one, other)
    long_enough = F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH)
    firsts = stored(
        marked.where(long_enough).groupBy("text_one", "text_other").agg(F.min(F.struct("doc_id", "row")).alias("first")), "first-texts"
    )
    copies = marked.where(long_enough).select("row", "doc_id", "text_one", "text_other").join(firsts, ["text_one", "text_other"])
    copies = stored(copies.where("doc_id > first.doc_id").select("row").distinct(), "copies")
    known_copies = bounded_broadcast(copies, MAX_BROADCAST_ROWS)
    texts = marked.where(long_enough).select("row", "doc_id", "text").join(known_copies, "row", "left_anti")
    spans = repeated_spans(texts).groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    spans = spans.select("row", "spans", F.lit(False).alias("is_copy"))
    nothing = F.lit(None).cast(spans.schema["spans"].dataType)
    removed = spans.union(copies.select("row", nothing, F.lit(True)))
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    joined = _packed(marked).join(removed, "row", "left")
    return joined.select("doc_id", "packed", "spans", F.coalesce("is_copy", F.lit(False)).alias("is_copy")).mapInArrow(_digested, schema)
