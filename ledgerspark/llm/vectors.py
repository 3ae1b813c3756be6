"""Near-duplicate embeddings by a robust-pruned neighbour graph over overlapping cluster shards.

Every vector goes to the shards of its nearest centroids. Each shard links its
vectors to near ones, pruned so that the links point in different directions, and
to some far ones. The lists of a vector from all its shards are united. Then each
vector is searched for in its home shard: greedily from the medoid, and on from
everything in range until nothing new is in range. The search goes on in the home
shards of all that it found, until these lead to no further shard. Each shard counts
only the vectors at home there, so none counts twice. Cosines of what is found are
verified in double precision.

Equal vectors are one vertex. Centroids come from a sample of ``SAMPLE_ROWS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import components
from ledgerspark.llm.durable import stored

MIN_COSINE = 0.9
SAMPLE_ROWS = 20_000
SHARD_ROWS = 1_000  # vectors at home in a shard, on average
SHARDS_EACH = 6
CANDIDATES, FAR, DEGREE = 40, 8, 24
SPREAD = 1.2  # how much nearer to a kept neighbour a candidate must be to be pruned
BEAM = 24
SLACK = 0.05  # below the least cosine, within which the search still goes on
PAIRS_AT_ONCE = 500_000


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.zeros((0, 1))


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``id`` (smallest), ``copies``, ``embedding`` and ``vector`` (length 1, doubles) of every different usable vector."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    same = (
        embeddings.where(F.col("vec_id").isNotNull() & usable)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    values = F.col("embedding").cast("array<double>")
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    return same.withColumn("length", length).where("length > 0").select(
        "id", "copies", "embedding", F.transform(values, lambda x: x / F.col("length")).alias("vector")
    )


def usual_length(vectors: DataFrame) -> int:
    """The most common number of components."""
    most = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return most["length"] if most else 1


def with_heads(vectors: DataFrame, length: int) -> DataFrame:
    """``vectors`` with ``head``: the first ``length`` components, filled up with zeros."""
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), length)), 1, length)
    return vectors.withColumn("head", F.when(F.size("vector") == length, F.col("vector")).otherwise(filled))


def centroids(vectors: DataFrame, rows: int, seed: int = 7) -> np.ndarray:
    """Directions of about one cluster for each ``SHARD_ROWS`` vectors, from a bounded sample."""
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).orderBy("id").limit(SAMPLE_ROWS)
    points = np.array([r["head"] for r in sample.select("head").toLocalIterator()])
    if not len(points):
        return np.zeros((0, 1))
    count = min(max(1, round(rows / SHARD_ROWS)), max(1, len(points) // 4))
    centres = points[np.random.default_rng(seed).choice(len(points), count, replace=False)]
    for _ in range(8):
        nearest = (points @ centres.T).argmax(axis=1)
        moved = np.zeros_like(centres)
        np.add.at(moved, nearest, points)
        lengths = np.linalg.norm(moved, axis=1, keepdims=True)
        centres = np.where(lengths > 0, moved / np.maximum(lengths, 1e-12), centres)
    return centres


def sharded(vectors: DataFrame, centres: np.ndarray, shards_each: int = SHARDS_EACH) -> DataFrame:
    """Each vector once for each of its shards, with the nearest of them as ``home``.

    Vectors of different lengths never share a shard, so nothing links them.
    """
    each = min(shards_each, len(centres))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(-(_matrix(batch.column("head")) @ centres.T), axis=1, kind="stable")[:, :each]
                near = near + batch.column("length").to_numpy()[:, None].astype(np.int64) * len(centres)
                at = pa.array(np.repeat(np.arange(batch.num_rows), each))
                columns = [pa.array(near.ravel()), pa.array(np.repeat(near[:, 0], each)), *(batch.column(c).take(at) for c in ("id", "copies", "vector"))]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "home", "id", "copies", "vector"])

    return vectors.select("id", "copies", "vector", "head", F.size("vector").alias("length")).mapInArrow(
        run, "shard bigint, home bigint, id bigint, copies bigint, vector array<double>"
    )


def _pruned(near: np.ndarray, cosines: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Which candidates (nearest first) each vertex keeps: none that is much nearer to one kept before."""
    among = points[near]
    away, between = 1 - cosines, 1 - among @ among.transpose(0, 2, 1)
    alive = np.ones(near.shape, bool)
    for i in range(near.shape[1]):
        covered = SPREAD * between[:, i, i + 1 :] <= away[:, i + 1 :]
        alive[:, i + 1 :] &= ~(alive[:, i, None] & covered)
    return alive & (np.cumsum(alive, axis=1) <= DEGREE)


def _linked_shard(table: pa.Table) -> pa.Table:
    """Both directions of the pruned links in one shard."""
    table = table.sort_by("id")
    ids, points = table.column("id").to_numpy(), _matrix(table.column("vector")).astype(np.float32)
    draw, found = np.random.default_rng(len(ids)), []
    for first in range(0, len(ids), 256):
        own = np.arange(first, min(first + 256, len(ids)))
        cosines = points[own] @ points.T
        cosines[np.arange(len(own)), own] = -2
        count = min(CANDIDATES, len(ids) - 1)
        near = np.argpartition(-cosines, count, axis=1)[:, :count] if count else np.zeros((len(own), 0), np.int64)
        near = np.hstack([near, draw.integers(0, len(ids), (len(own), FAR))])
        values = np.take_along_axis(cosines, near, axis=1)
        order = np.argsort(-values, axis=1)
        near, values = np.take_along_axis(near, order, axis=1), np.take_along_axis(values, order, axis=1)
        keep = _pruned(near, values, points) & (values > -2)
        rows, columns = np.nonzero(keep)
        found.append(np.stack([own[rows], near[rows, columns]]))
    a, b = np.hstack(found)
    return pa.table({"id": ids[np.concatenate([a, b])], "neighbour": ids[np.concatenate([b, a])]})


def _expanded(
    points: np.ndarray, starts: np.ndarray, links: np.ndarray, asked: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(query row, vertex) pairs in range, from a greedy search by all ``asked`` vectors at once."""
    seen = np.zeros((len(asked), len(points)), bool)
    medoid = int((points @ points.mean(axis=0)).argmax())
    row = np.arange(len(asked))

    def visit(rows: np.ndarray, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The links of the given vertices not seen yet by these rows, with their cosines."""
        counts = starts[vertices + 1] - starts[vertices]
        at = np.arange(counts.sum()) + np.repeat(starts[vertices] - np.cumsum(counts) + counts, counts)
        code = np.unique(np.repeat(rows, counts) * len(points) + links[at])
        code = code[~seen.ravel()[code]]
        seen.ravel()[code] = True
        rows, vertices = code // len(points), code % len(points)
        return rows, vertices, np.einsum("ij,ij->i", asked[rows], points[vertices])

    # Greedy steps: each query goes on from its best vertex not yet expanded, among its BEAM best.
    best = np.full((len(asked), len(points)), -2, np.float32)
    best[row, medoid], best[row, entries] = asked @ points[medoid], np.einsum("ij,ij->i", asked, points[entries])
    seen[row, medoid] = seen[row, entries] = True
    values, done = best.copy(), np.zeros(len(asked), bool)
    for _ in range(BEAM):
        at = best.argmax(axis=1)
        done |= best[row, at] <= -2
        best[row, at] = -2
        rows, vertices, cosines = visit(row[~done], at[~done])
        best[rows, vertices] = values[rows, vertices] = cosines
    # Range steps: on from everything in range, until that adds nothing in range.
    rows, vertices = np.nonzero(values >= MIN_COSINE - SLACK)
    in_range = [(rows, vertices)]
    while len(rows):
        fresh = []
        for first in range(0, len(rows), PAIRS_AT_ONCE // DEGREE):
            part = slice(first, first + PAIRS_AT_ONCE // DEGREE)
            r, v, cosines = visit(rows[part], vertices[part])
            near = cosines >= MIN_COSINE - SLACK
            fresh.append((r[near], v[near]))
        rows, vertices = (np.concatenate(x) for x in zip(*fresh))
        in_range.append((rows, vertices))
    rows, vertices = (np.concatenate(x) for x in zip(*in_range))
    return rows, vertices


def _searched_shard(table: pa.Table, asked: pa.Table) -> pa.Table:
    """What the ``asked`` vectors find in a shard, in rows of two kinds.

    Rows with ``least`` link an id to the smallest id of its group here, and give an
    asked one the number of its ``links`` to vectors at home here. Rows with ``shard``
    name a further shard to ask for an id, and a vector there to ``enter`` by.
    """
    if not len(asked) or not len(table):
        return pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "least", "shard", "enter")})
    table = table.sort_by("id")
    ids, copies, homes = (table.column(c).to_numpy() for c in ("id", "copies", "home"))
    here = table.column("shard")[0].as_py()
    exact = _matrix(table.column("vector"))
    points = exact.astype(np.float32)
    lists = table.column("neighbours").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    names = lists.flatten().to_numpy()
    at = np.minimum(np.searchsorted(ids, names), len(ids) - 1)
    inside = ids[at] == names
    links, owner = at[inside], np.repeat(np.arange(len(ids)), sizes)[inside]
    starts = np.searchsorted(owner, np.arange(len(ids) + 1))
    askers, vectors = asked.column("id").to_numpy(), _matrix(asked.column("vector"))
    entries = np.searchsorted(ids, asked.column("enter").to_numpy())
    nodes = np.unique(np.concatenate([ids, askers]))
    asker_node, id_node = np.searchsorted(nodes, askers), np.searchsorted(nodes, ids)
    count, least = np.zeros(len(askers), np.int64), np.arange(len(nodes))
    pairs, onward = [np.zeros((2, 0), np.int64)], [np.zeros((3, 0), np.int64)]
    for first in range(0, len(askers), 500):
        part = slice(first, first + 500)
        rows, vertices = _expanded(points, starts, links, vectors[part].astype(np.float32), entries[part])
        rows += first
        away = np.stack([rows, homes[vertices], vertices])[:, homes[vertices] != here]
        _, once = np.unique(away[:2], axis=1, return_index=True)
        onward.append(away[:, once])
        for begin in range(0, len(rows), PAIRS_AT_ONCE):
            x, y = rows[begin : begin + PAIRS_AT_ONCE], vertices[begin : begin + PAIRS_AT_ONCE]
            near = (homes[y] == here) & (askers[x] != ids[y])
            x, y = x[near], y[near]
            near = np.einsum("ij,ij->i", vectors[x], exact[y]) >= MIN_COSINE
            np.add.at(count, x[near], copies[y[near]])
            pairs.append(np.stack([asker_node[x[near]], id_node[y[near]]]))
    a, b = np.hstack(pairs)
    before = None
    while before is None or (before != least).any():  # spreads the smallest position over each group
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, least[a])
    others = np.setdiff1d(b, asker_node)
    rows, shards, vertices = np.hstack(onward)
    nulls = lambda n: pa.nulls(n, pa.int64())
    return pa.concat_tables(
        pa.table(dict(zip(("id", "links", "least", "shard", "enter"), columns)))
        for columns in (
            (askers, count, nodes[least[asker_node]], nulls(len(askers)), nulls(len(askers))),
            (nodes[others], nulls(len(others)), nodes[least[others]], nulls(len(others)), nulls(len(others))),
            (askers[rows], nulls(len(rows)), nulls(len(rows)), shards, ids[vertices]),
        )
    )


def _searched(members: DataFrame, graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """The link rows of ``_searched_shard`` for all vectors, each asked in every shard that its search leads to."""
    lists = members.join(graph, "id", "left").withColumn("neighbours", F.coalesce("neighbours", F.array().cast("array<bigint>")))
    shards = stored(lists, "shard-graphs")
    asked = members.where("shard = home").select("id", "shard", F.col("id").alias("enter"))
    done, links = asked.select("id", "shard"), None
    while True:
        queries = asked.join(vectors.select("id", "vector"), "id")
        found = shards.groupBy("shard").cogroup(queries.groupBy("shard")).applyInArrow(
            _searched_shard, "id bigint, links bigint, least bigint, shard bigint, enter bigint"
        )
        found = stored(found, "vector-links")
        own = found.where("least IS NOT NULL").select("id", "links", "least")
        links = own if links is None else links.union(own)
        onward = found.where("shard IS NOT NULL").groupBy("id", "shard").agg(F.min("enter").alias("enter"))
        asked = stored(onward.join(done, ["id", "shard"], "left_anti"), "asked")
        if asked.isEmpty():
            return links
        done = done.union(asked.select("id", "shard"))


def near_duplicates(embeddings: DataFrame, shards_each: int = SHARDS_EACH) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Null, zero and non-finite vectors, and those without id, are linked with nothing
    and kept. Rows that share an id count as one component. Vectors of different lengths
    aren't linked. More ``shards_each`` find more links and cost more.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    vectors = stored(unit_vectors(rows), "vectors")
    heads = with_heads(vectors, usual_length(vectors))
    members = stored(sharded(heads, centroids(heads, heads.count()), shards_each), "shards")
    near = members.groupBy("shard").applyInArrow(_linked_shard, "id bigint, neighbour bigint")
    graph = stored(near.groupBy("id").agg(F.collect_set("neighbour").alias("neighbours")), "neighbours")
    found = _searched(members, graph, vectors)
    groups = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.where("links IS NOT NULL").groupBy("id").agg(F.sum("links").alias("links"))
    of_vector = vectors.join(links, "id").join(groups, "id", "left").select(
        F.col("embedding").alias("same"),
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    known = F.col("vec_id").isNotNull() & (F.col("embedding") == F.col("same"))
    return rows.join(of_vector, known, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def audited_recall(embeddings: DataFrame, found: DataFrame, queries: int = 1000) -> float:
    """Share of the links of some vectors that ``found`` has, by comparing those with all rows.

    The sample is drawn from all vectors of the usual length, linked or not, so that links
    which the search missed altogether lower the share too.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    usable = unit_vectors(rows)
    vectors = usable.where(F.size("vector") == usual_length(usable))
    sample = vectors.select("id").orderBy(F.xxhash64("id"), "id").limit(queries)
    known = found.select(F.col("vec_id").alias("id"), "n_links").join(sample, "id")
    asked = vectors.join(known, "id").select("vector", "n_links").toPandas()
    if asked.empty:
        return 1.0
    points = np.stack(asked["vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = (_matrix(batch.column("vector")) @ points.T >= MIN_COSINE) * batch.column("copies").to_numpy()[:, None]
                yield pa.RecordBatch.from_arrays([pa.array([int(near.sum())], pa.int64())], names=["links"])

    # Each vector also finds itself.
    all_links = vectors.select("vector", "copies").mapInArrow(run, "links bigint").agg(F.sum("links")).first()[0] - len(asked)
    return float(asked["n_links"].sum() / all_links) if all_links else 1.0
