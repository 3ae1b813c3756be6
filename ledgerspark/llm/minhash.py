"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of MinHash groups are computed for each document. Every
group of the one combined with every group of the other makes a table key, so
``GROUPS`` squared tables cost 2 * ``GROUPS`` groups of hashes. Two documents of
similarity 0.75 share a key with a chance of 99.7 %.

Documents with a common key are candidates. Each is compared on the full sets of word
shingles with the hub of its key, the document that has most company over all keys. So a
group of n copies costs about n comparisons, not n squared.

What this leaves apart is settled exactly. Two sets similar enough share one of the lowest
``n - 75 % of n + 1`` hashes of each, in any common order of the hashes. Frequent shingles
come last in this order, so few documents meet at a hash, and only those of different
components are compared. Hashes at which many meet nevertheless belong to families of
documents with mostly frequent shingles. There, all documents outside the largest component
are compared with the whole family, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import blocks, lists, mixed, places
from ledgerspark.llm.components import components
from ledgerspark.llm.durable import discard, stored
from ledgerspark.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 75
GROUPS = 8  # in each of the two collections
GROUP_HASHES = 2
MAX_BROADCAST_ROWS = 200_000
SAMPLED = 8  # one document in so many tells which shingles are frequent
MIN_SAMPLED = 4  # documents of the sample with a frequent shingle
MAX_FREQUENT = 1_000_000  # shingles sorted last; the choice changes the time, not the links
MAX_MEETING = 64  # documents at a hash that are paired directly
BLOCK_SHINGLES = 200_000  # of the documents of a family that one task compares with as many

_FACTORS = mixed(np.arange(1, 2 * GROUPS * GROUP_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, distinct shingle hashes by row, and their bounds, for each block of texts."""
    for block in blocks(texts):
        hashes, bounds = block.shingles(SHINGLE_WORDS)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        yield block.first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _group_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each MinHash group (columns) of each non-empty set (rows)."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    minima = np.stack([np.minimum.reduceat(values * factor, starts) for factor in _FACTORS], axis=1)
    groups = np.zeros((len(starts), 2 * GROUPS), np.uint64)
    for k in range(GROUP_HASHES):
        groups = mixed(groups + minima[:, k::GROUP_HASHES])
    return groups


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``mark`` (two sums that name the set) and ``groups`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _sets(batch.column("text")):
                sizes = np.diff(bounds)
                marks, groups = np.zeros((len(sizes), 2), np.uint64), np.zeros((len(sizes), 2 * GROUPS), np.uint64)
                if len(values):
                    starts = bounds[:-1][sizes > 0]
                    marks[sizes > 0, 0] = np.add.reduceat(values, starts)
                    marks[sizes > 0, 1] = np.add.reduceat(mixed(values), starts)
                    groups[sizes > 0] = _group_hashes(values, bounds)
                columns = [lists(x.ravel().view(np.int64), np.arange(len(sizes) + 1) * x.shape[1], pa.int64()) for x in (marks, groups)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes, pa.int64()), *columns],
                    names=["doc_id", "n_shingles", "mark", "groups"],
                )

    schema = "doc_id bigint, n_shingles bigint, mark array<bigint>, groups array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _keyed(sketched: DataFrame) -> DataFrame:
    """``key`` and ``id`` of every document for every pair of groups from the two collections."""
    one, other = F.slice("groups", 1, GROUPS), F.slice("groups", GROUPS + 1, GROUPS)
    return sketched.select("id", F.posexplode(one).alias("i", "x"), other.alias("other")).select(
        "id", "i", "x", F.posexplode("other").alias("j", "y")
    ).select(F.xxhash64("i", "x", "j", "y").alias("key"), "id")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id`` and the full ``shingles`` of rows with ``id`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _sets(batch.column("text")):
                ids = batch.column("id").slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, lists(values.view(np.int64), bounds, pa.int64())], names=["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, "id bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    wanted = bounded_broadcast(stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted"), MAX_BROADCAST_ROWS)
    sets = stored(shingle_sets(docs.join(wanted, "id", "left_semi")), "sets")
    left, right = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    both = F.size(F.array_intersect("a_set", "b_set"))
    sized = pairs.join(left, "a").join(right, "b").select("a", "b", both.alias("both"), (F.size("a_set") + F.size("b_set")).alias("sum"))
    alike = sized.where(100 * F.col("both") >= MIN_SIMILARITY_PCT * (F.col("sum") - F.col("both"))).select("a", "b")
    alike = stored(alike, "edges")
    discard(sets)
    return alike


def _hub_links(shared: DataFrame, docs: DataFrame) -> DataFrame:
    """Links of documents with the hub of a key, from rows of ``key``, ``id`` and ``company`` (documents met over all keys)."""
    hubs = shared.groupBy("key").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("hub"))
    pairs = shared.join(hubs, "key").where("id <> hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b"))
    return _confirmed(stored(pairs.distinct(), "pairs"), docs)


def _frequent(docs: DataFrame, distinct: DataFrame) -> np.ndarray:
    """Hashes of shingles that many ``distinct`` documents of a sample have, in ascending order."""
    sampled = docs.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).join(distinct, "id", "left_semi")
    sample = shingle_sets(sampled).select(F.explode("shingles").alias("shingle"))
    counts = sample.groupBy("shingle").count().where(F.col("count") >= MIN_SAMPLED)
    found = counts.orderBy(F.desc("count")).limit(MAX_FREQUENT).select("shingle").toArrow()
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def _lowest(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The ``lowest`` hashes of each ``distinct`` set, the ``last`` of these, the ``size`` of the set and how many are the ``rest``.

    Frequent shingles count as higher than all others. Copies are left out after the hashing, so that no text is shuffled.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, distinct))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(frequent.value, np.uint64(2**64 - 1))
        for batch in batches:
            for first, values, bounds in _sets(batch.column("text")):
                sizes = np.diff(bounds)
                filled = sizes > 0
                if not filled.any():
                    continue
                often = known[np.searchsorted(known[:-1], values)] == values
                starts = np.repeat(bounds[:-1], sizes)
                rare = np.concatenate([[0], np.cumsum(~often)])
                rares_before = rare[:-1] - rare[starts]
                n_rare = np.repeat(rare[bounds[1:]] - rare[bounds[:-1]], sizes)
                place = np.where(often, n_rare + np.arange(len(values)) - starts - rares_before, rares_before)
                rest = (MIN_SIMILARITY_PCT * sizes + 99) // 100 - 1
                chosen = place < np.repeat(sizes - rest, sizes)
                ranks = ((values >> np.uint64(2)) + (often.astype(np.uint64) << np.uint64(62))).view(np.int64)[chosen]
                ends = np.concatenate([[0], np.cumsum((sizes - rest)[filled])])
                ids = batch.column("id").slice(first, len(sizes)).filter(pa.array(filled))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes[filled]), pa.array(rest[filled]), pa.array(np.maximum.reduceat(ranks, ends[:-1])), lists(ranks, ends, pa.int64())],
                    names=["id", "size", "rest", "last", "lowest"],
                )

    hashed = docs.select("id", "text").mapInArrow(run, "id bigint, size bigint, rest bigint, last bigint, lowest array<bigint>")
    return hashed.join(distinct, "id", "left_semi")


def _placed(rows: DataFrame, found: DataFrame) -> DataFrame:
    return rows.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _other_links(docs: DataFrame, distinct: DataFrame, found: DataFrame) -> DataFrame:
    """Links that join all components which similar documents of different ones belong to."""
    lowest = stored(_lowest(docs, distinct), "lowest")
    met = F.count("*").over(Window.partitionBy("hash"))
    meetings = stored(lowest.select("id", F.explode("lowest").alias("hash")).withColumn("met", met).where("met > 1"), "meetings")
    known = stored(_placed(lowest.drop("lowest"), found), "placed")
    discard(lowest)
    links = _confirmed(_close_pairs(meetings.where(F.col("met") <= MAX_MEETING), known), docs)
    crowded = meetings.where(F.col("met") > MAX_MEETING).select("hash", "id")
    if not crowded.isEmpty():
        links = links.union(_family_links(crowded, known, docs))
    discard(meetings, known)
    return links


def _close_pairs(meetings: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of different components that share enough of their lowest hashes to be similar."""
    rows = meetings.select("hash", "id").join(known, "id")
    one, other = (rows.select("hash", *[F.col(c).alias(f"{side}_{c}") for c in known.columns]) for side in "ab")
    sizes = F.col("a_size") + F.col("b_size")
    near = 100 * F.least("a_size", "b_size") >= MIN_SIMILARITY_PCT * F.greatest("a_size", "b_size")
    pairs = one.join(other, "hash").where((F.col("a_id") > F.col("b_id")) & (F.col("a_component") != F.col("b_component")) & near)
    # Up to the lower one of the two last hashes, all that the sets share is counted; beyond it there is only the rest.
    rest = F.when(F.col("a_last") <= F.col("b_last"), F.col("a_rest")).otherwise(F.col("b_rest"))
    pairs = pairs.groupBy("a_id", "b_id", sizes.alias("sizes"), rest.alias("rest")).count()
    enough = (100 + MIN_SIMILARITY_PCT) * (F.col("count") + F.col("rest")) >= MIN_SIMILARITY_PCT * F.col("sizes")
    return stored(pairs.where(enough).select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct(), "pairs")


def _family_links(crowded: DataFrame, known: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between components within families, which are documents joined by crowded hashes."""
    firsts = crowded.groupBy("hash").agg(F.min("id").alias("first"))
    families = components(crowded.join(firsts, "hash").select(F.col("id").alias("a"), F.col("first").alias("b")))
    members = stored(known.join(families.withColumnRenamed("component", "family"), "id").select("id", "family", "component", "size"), "members")
    sizes = members.groupBy("family", "component").agg(F.sum("size").alias("size")).groupBy("family").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.sum("size").alias("all"), F.max("size").alias("most")
    )
    parts, blocks_apart = (F.ceil(size / BLOCK_SHINGLES) for size in (F.col("all"), F.col("all") - F.col("most")))
    split = sizes.where("all > most").select("family", "largest", parts.alias("parts"), blocks_apart.alias("blocks"))
    placed = stored(members.drop("size").distinct().join(split, "family"), "family-members")
    wanted = bounded_broadcast(placed.select("id"), MAX_BROADCAST_ROWS)
    sets = stored(shingle_sets(docs.join(wanted, "id", "left_semi")).join(placed, "id"), "family-sets")

    def dealt(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other."""
        at = F.pmod(F.xxhash64("id"), F.col(own_count)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)).alias(other)
        return rows.select("family", at, every, "component", "shingles").groupBy("family", "part", "block")

    apart = dealt(sets.where("component <> largest"), "block", "blocks", "part", "parts")
    everyone = dealt(sets, "part", "parts", "block", "blocks")
    return stored(apart.cogroup(everyone).applyInArrow(_linked_components, "a bigint, b bigint"), "family-links")


def _linked_components(some: pa.Table, others: pa.Table) -> pa.Table:
    """Pairs of components with a link between a document of the one table and one of the other."""
    pairs = set()
    if some.num_rows and others.num_rows:
        column, component = some.column("shingles").combine_chunks(), some.column("component").to_numpy()
        sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
        order = np.argsort(flat, kind="stable")
        owner = np.repeat(np.arange(len(sizes)), sizes)[order]
        known, first = np.unique(flat[order], return_index=True)
        first = np.append(first, len(flat))
        for mine, shingles in zip(others.column("component").to_pylist(), others.column("shingles")):
            own = shingles.values.to_numpy()
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            at = at[known[at] == own]
            both = np.bincount(owner[places(first[at], first[at + 1] - first[at])], minlength=len(sizes))
            alike = (100 * both >= MIN_SIMILARITY_PCT * (sizes + len(own) - both)) & (component != mine)
            pairs.update((max(mine, other), min(mine, other)) for other in np.unique(component[alike]).tolist())
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Texts without words and documents without id are linked with nothing and kept.
    Documents that share an id count as one component.
    """
    known = stored(sketches(docs), "sketches")
    same = known.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("mark", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.min("groups").alias("groups")
    )
    same = stored(same, "distinct-sets")
    keyed = _keyed(same)
    shared = stored(keyed.join(keyed.groupBy("key").agg(F.count("*").alias("met")).where("met > 1"), "key"), "shared")
    company = stored(shared.groupBy("id").agg(F.sum("met").alias("company")), "company")
    distinct = bounded_broadcast(same.select("id"), MAX_BROADCAST_ROWS)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = components(_hub_links(shared.select("key", "id").join(company, "id"), texts))
    discard(shared, company)
    found = components(_other_links(texts, distinct, found).union(found.toDF("a", "b")))
    whole = same.join(found, "id", "left").select(
        F.col("mark").alias("set_mark"), F.col("n_shingles").alias("set_size"), F.coalesce("component", "id").alias("component")
    )
    one_set = (F.col("mark") == F.col("set_mark")) & (F.col("n_shingles") == F.col("set_size"))
    component = F.coalesce("component", "doc_id")
    return known.join(whole, one_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def first_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component left, its smallest id; repeated rows stay once."""
    judged = stored(near_duplicates(docs), "near-duplicates")
    dropped = judged.where("NOT kept").select("doc_id").distinct()
    repeated = judged.where("kept AND n_shingles > 0").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(bounded_broadcast(dropped, MAX_BROADCAST_ROWS), "doc_id", "left_anti")
    repeated = bounded_broadcast(stored(repeated, "repeated"), MAX_BROADCAST_ROWS)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)
