"""A prefix trie of conversations that share their beginnings, for training without repeated context.

A rebuilt conversation is the head of one conversation followed by the rest of another. Its
texts are never put together. Each stored turn has a fingerprint of everything up to it, and these
compose: the fingerprint of a joined sequence follows from those of its parts and their lengths.
Equal fingerprints at one depth are one node of the trie.

The same composition carries running values from one sorted range of turns to the next, so
a very long conversation may span many tasks.

Fingerprints only propose groups. Within a group all members must refer to turns of one content,
and the stored texts behind each content must be equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import places
from ledgerspark.llm.durable import stored
from ledgerspark.operators.joins import bounded_broadcast

BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
IDS_AT_ONCE = 20_000  # of conversations that end in one node, joined into one piece of text
MAX_HOT_PARENTS = 50_000

NODE = ["depth", "print_a", "print_b"]
STATE = "depth bigint, print_a bigint, print_b bigint, bytes_to bigint"


def _powers(exponents: np.ndarray) -> np.ndarray:
    """Both bases to the given powers modulo 2**64, one column each."""
    out, square, left = np.ones((len(exponents), 2), np.uint64), BASES.copy(), exponents.astype(np.uint64)
    while left.any():
        out = np.where((left & np.uint64(1) == 1)[:, None], out * square, out)
        square, left = square * square, left >> np.uint64(1)
    return out


def _composed(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Fingerprints of sequences followed by others of the given lengths."""
    return first * _powers(length) + second


def _prints(batch: pa.RecordBatch, a: str, b: str) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy().view(np.uint64) for c in (a, b)], axis=1)


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth, fingerprint and bytes up to each turn of one sorted range, as if each conversation began in it."""
    conv, depth, print_, total = None, 0, np.zeros(2, np.uint64), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, turns, sizes = batch.column("conv_id").to_numpy(), _prints(batch, "turn_a", "turn_b"), batch.column("bytes").to_numpy()
        starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
        lengths = np.diff(np.append(starts, len(ids)))
        within = places(np.ones(len(starts), np.int64), lengths)
        # Sum of turn * base ** -place, set right by base ** place at each turn.
        inverse = np.array([pow(int(b), -1, 2**64) for b in BASES], np.uint64)
        scaled = turns * _powers_of(inverse, within)
        sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(scaled, axis=0, dtype=np.uint64)])
        begin = np.repeat(starts, lengths)
        prints = (sums[1:] - sums[begin]) * _powers(within)
        bytes_before = np.concatenate([[0], np.cumsum(sizes)])
        bytes_to = bytes_before[1:] - bytes_before[begin]
        if ids[0] == conv:  # goes on from the batch before
            head = slice(0, int(lengths[0]))
            prints[head] = _composed(print_, prints[head], within[head])
            within[head] += depth
            bytes_to[head] += total
        conv, depth, print_, total = ids[-1], int(within[-1]), prints[-1], int(bytes_to[-1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(within), *(pa.array(p.copy().view(np.int64)) for p in prints.T), pa.array(bytes_to)],
            names=[*batch.schema.names, "depth", "print_a", "print_b", "bytes_to"],
        )


def _powers_of(bases: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """Powers of two bases for exponents that are small where batches are small."""
    table = np.ones((int(exponents.max()) + 1, 2), np.uint64)
    table[1:] = bases
    return np.cumprod(table, axis=0, dtype=np.uint64)[exponents]


def _carried(parts: list) -> dict[int, tuple]:
    """For each range that begins within a conversation: what came before, as (conv_id, depth, prints, bytes)."""
    found, last = {}, None
    for row in sorted(parts, key=lambda r: r.part):
        end = row.last
        state = (end.conv_id, end.depth, np.array([[end.print_a, end.print_b]], np.int64).view(np.uint64), end.bytes_to)
        if last and last[0] == row.first:
            found[row.part] = last
            if row.first == end.conv_id:
                state = (last[0], last[1] + state[1], _composed(last[2], state[2], np.array([state[1]])), last[3] + state[3])
        last = state
    return found


def fingerprinted(turns: DataFrame) -> DataFrame:
    """Each turn with its place in the conversation (``depth``) and the fingerprint and bytes of all turns up to it.

    Turns go by number, those without one first, and at equal numbers by role and text.
    Texts equal in their first 60 characters then go in a fixed order.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.substring(text, 1, 60).alias("begin"),
        F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(F.lit(1), text, role).alias("turn_b"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "begin", "turn_a"]
    ranges = known.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = ranges.select("conv_id", "turn_a", "turn_b", "bytes", F.spark_partition_id().alias("part"))
    schema = f"conv_id bigint, turn_a bigint, turn_b bigint, bytes bigint, part int, {STATE}"
    local = stored(kept.mapInArrow(_running, schema), "turns")
    # One row for each range of turns.
    ends = local.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", *NODE, "bytes_to")).alias("last"))
    carried = _carried(ends.collect())
    if not carried:
        return local.drop("part")

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, part = batch.column("conv_id").to_numpy(), batch.column("part").to_numpy()
            depth, prints = batch.column("depth").to_numpy().copy(), _prints(batch, "print_a", "print_b")
            bytes_to = batch.column("bytes_to").to_numpy().copy()
            for p in set(part.tolist()) & carried.keys():
                conv, before, print_, total = carried[p]
                at = (part == p) & (ids == conv)
                prints[at] = _composed(print_, prints[at], depth[at])
                depth[at] += before
                bytes_to[at] += total
            columns = [pa.array(depth), *(pa.array(c.copy().view(np.int64)) for c in prints.T), pa.array(bytes_to)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *columns], names=batch.schema.names)

    return local.mapInArrow(go_on, schema).drop("part")


def _continued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Own turns after a head: the head's state, followed by the own turns since the cut."""
    for batch in batches:
        get = {c: batch.column(c).to_numpy() for c in ("depth", "cut_depth", "head_depth", "bytes_to", "cut_bytes_to", "head_bytes_to")}
        since = get["depth"] - get["cut_depth"]
        own = _prints(batch, "print_a", "print_b") - _prints(batch, "cut_print_a", "cut_print_b") * _powers(since)
        prints = _composed(_prints(batch, "head_print_a", "head_print_b"), own, since)
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("conv_id", "turn_a", "turn_b", "bytes")),
                pa.array(get["head_depth"] + since),
                *(pa.array(p.copy().view(np.int64)) for p in prints.T),
                pa.array(get["head_bytes_to"] + get["bytes_to"] - get["cut_bytes_to"]),
            ],
            names=["conv_id", "turn_a", "turn_b", "bytes", "depth", "print_a", "print_b", "bytes_to"],
        )


def members(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for each rebuilt conversation and depth, from 0: its node, its last turn's content and bytes so far."""
    state = [*NODE, "bytes_to"]
    head = branches.join(turns.withColumnRenamed("conv_id", "head_id"), "head_id").where("depth <= head_turns")
    head = head.select("conv_id", "turn_a", "turn_b", "bytes", *state)
    joints = head.groupBy("conv_id").agg(F.max(F.struct(*state)).alias("head"))
    own = turns.join(branches.select("conv_id", "head_turns"), "conv_id")
    cuts = own.where("depth = head_turns").select("conv_id", F.struct(*state).alias("cut"))
    rest = own.where("depth > head_turns").join(joints, "conv_id", "left").join(cuts, "conv_id", "left")
    zero = F.lit(0).cast("long")
    known = [F.coalesce(f"{side}.{c}", zero).alias(f"{side}_{c}") for side in ("head", "cut") for c in state]
    rest = rest.select("conv_id", "turn_a", "turn_b", "bytes", *state, *known)
    rest = rest.mapInArrow(_continued, f"conv_id bigint, turn_a bigint, turn_b bigint, bytes bigint, {STATE}")
    roots = branches.select("conv_id", *[zero.alias(c) for c in head.columns[1:]])
    return roots.unionByName(head).unionByName(rest)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted ids of each node as comma-joined pieces of text."""
    for batch in batches:
        for first in range(0, batch.num_rows, IDS_AT_ONCE):
            part = batch.slice(first, IDS_AT_ONCE)
            keys = np.stack([part.column(c).to_numpy() for c in NODE], axis=1)
            starts = np.append(np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])), len(keys))
            ids = part.column("conv_id").to_pylist()
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, starts[1:])]
            at = part.take(pa.array(starts[:-1]))
            yield pa.RecordBatch.from_arrays([*at.columns, pa.array(texts)], names=[*at.schema.names, "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order; only the running digest is held."""
    node, digest, n = None, None, 0
    done: list[tuple] = []

    def packed() -> pa.RecordBatch:
        columns = list(zip(*done)) if done else [[]] * 5
        kinds = [pa.int64()] * 4 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*NODE, "n_ends", "ends_sha256"])

    for batch in batches:
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
            if key != node:
                if node:
                    done.append((*node, n, digest.hexdigest()))
                node, digest, n = key, hashlib.sha256(), 0
            else:
                digest.update(b",")
            digest.update(ids.encode())
            n += ids.count(",") + 1
        yield packed()
        done = []
    if node:
        done.append((*node, n, digest.hexdigest()))
        yield packed()


def _ends(last: DataFrame) -> DataFrame:
    """For each node in which conversations end: how many, and the digest of their ids."""
    order = [*NODE, "conv_id"]
    ids = last.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = ids.mapInArrow(_joined_ids, "depth bigint, print_a bigint, print_b bigint, conv_id bigint, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(
        _digests, "depth bigint, print_a bigint, print_b bigint, n_ends bigint, ends_sha256 string"
    )


def _verify(turns: DataFrame, members_: DataFrame) -> None:
    """Raises an error if one fingerprint stands for different turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = turns.select(F.xxhash64(role, text).alias("turn_a"), F.xxhash64(F.lit(1), text, role).alias("turn_b"), role.alias("role"), text.alias("text"))
    repeated = members_.groupBy("turn_a", "turn_b").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    texts = content.join(repeated, ["turn_a", "turn_b"], "left_semi").groupBy("turn_a", "turn_b")
    differing = texts.agg(F.min(F.struct("role", "text")).alias("low"), F.max(F.struct("role", "text")).alias("high")).where("low <> high")
    if not differing.isEmpty():
        raise ValueError("two different turns have the same hash")


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all rebuilt conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``branches`` has one row per rebuilt
    conversation: ``conv_id``, and ``head_id`` and ``head_turns``, the conversation whose first turns
    replace as many of its own. Without ``branches`` conversations stay as they are.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (bytes that members need not repeat, over the whole subtree) and
    ``ends_sha256`` (digest of the members that end here). Null roles and texts are empty, rows without
    conversation are left out, and repeated rows are turns of their own. No conversations give no rows.
    """
    if branches is None:
        branches = turns.select("conv_id", F.col("conv_id").alias("head_id"), F.lit(0).alias("head_turns")).distinct()
    branches = stored(
        branches.where("conv_id IS NOT NULL").select(*[F.col(c).cast("long") for c in ("conv_id", "head_id", "head_turns")]), "branches"
    )
    rows = stored(members(fingerprinted(turns), branches), "members")
    _verify(turns, rows.where("depth > 0"))
    before = F.col("bytes_to") - F.col("bytes")
    last = stored(rows.groupBy("conv_id").agg(F.max(F.struct(*NODE, "bytes_to")).alias("end")).select("conv_id", "end.*"), "last-turns")
    ends = stored(_ends(last), "ends")
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"),
        F.count("*").alias("n_convs"),
        F.min(before).alias("before"),
        (F.min("turn_a") == F.max("turn_a")).alias("one_a"),
        (F.min("turn_b") == F.max("turn_b")).alias("one_b"),
    )
    nodes = nodes.join(ends.select(*NODE, "n_ends"), NODE, "left").withColumn("is_leaf", F.coalesce(F.col("n_ends") == F.col("n_convs"), F.lit(False)))
    nodes = stored(nodes, "nodes")
    if not nodes.where("NOT (one_a AND one_b)").isEmpty():
        raise ValueError("two different conversations have the same fingerprint")
    # A conversation that is the smallest member of a node is so in all deeper nodes on its way. So sums over a
    # subtree, each node counted once, are sums over members, each counting what it owns.
    owned = nodes.groupBy("owner").agg(F.min("depth").alias("owned_from"), F.min("before").alias("shared_bytes"), F.max("is_leaf").alias("owns_leaf"))
    per_conv = last.join(owned.withColumnRenamed("owner", "conv_id"), "conv_id", "left").select(
        "conv_id",
        F.col("depth").alias("length"),
        F.coalesce("owned_from", F.col("depth") + 1).alias("owned_from"),
        F.coalesce("shared_bytes", "bytes_to").alias("shared_bytes"),
        F.coalesce("owns_leaf", F.lit(False)).cast("long").alias("owns_leaf"),
    )
    shares = rows.join(per_conv, "conv_id").select(
        *NODE,
        "turn_a",
        "turn_b",
        "conv_id",
        "owned_from",
        "owns_leaf",
        ((F.col("owned_from") <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))).cast("long").alias("child"),
        F.when(F.col("depth") < F.col("owned_from"), F.col("shared_bytes") - before).otherwise(0).alias("saved"),
    )
    summed = shares.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("owns_leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    summed = stored(summed, "summed-nodes")
    nothing = hashlib.sha256().hexdigest()
    full = summed.join(_parents(rows, nodes, owned, summed), ["conv_id", "depth"], "left").join(ends.drop("n_ends"), NODE, "left")
    own_parent = F.when(F.col("depth") > 0, F.col("conv_id"))
    return full.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", own_parent).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )


def _parents(rows: DataFrame, nodes: DataFrame, owned: DataFrame, summed: DataFrame) -> DataFrame:
    """The parent's smallest member for the first node that each conversation owns; deeper ones have itself.

    Parents with very many children are few (a bounded share of all nodes), so they are looked up
    in a broadcast table and no task gets all their children.
    """
    tops = owned.where("owned_from > 0").select(F.col("owner").alias("conv_id"), "owned_from")
    above = rows.join(tops, "conv_id").where("depth = owned_from - 1").select(F.col("conv_id").alias("child"), *NODE)
    limit = summed.count() // MAX_HOT_PARENTS + 1000
    hot = bounded_broadcast(summed.where(F.col("n_children") > limit).select(*NODE, F.col("conv_id").alias("hot_parent")), MAX_HOT_PARENTS)
    marked = stored(above.join(hot, NODE, "left"), "first-owned")
    rest = marked.where("hot_parent IS NULL").drop("hot_parent").join(nodes.select(*NODE, F.col("owner").alias("parent_conv_id")), NODE)
    found = marked.where("hot_parent IS NOT NULL").select("child", "depth", F.col("hot_parent").alias("parent_conv_id"))
    return rest.select("child", "depth", "parent_conv_id").union(found).select(
        F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), "parent_conv_id"
    )
