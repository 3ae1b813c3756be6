"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.durable import discard, stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that has an edge ``a`` - ``b``.

    Alternately hangs the larger and the smaller neighbours of each node on its
    smallest one. Every edge then leads towards the smallest node of its component,
    and after a few turns directly to it. Only minima are aggregated, so a node
    with very many edges is no burden.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        old, links = links, stored(moved.union(least.select("a", "least")).distinct(), "links")
        discard(old)
    roots = links.select(F.col("b").alias("id")).distinct()
    found = stored(links.toDF("id", "component").union(roots.select("id", F.col("id").alias("component"))), "components")
    discard(links)
    return found
