"""Distributed ordering helpers against brute force, with the bucketed path forced on small data."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators.ranking import ordered_positions, rank_by_value, rank_by_values, top_k_per_group


def _values(spark, n=400, seed=7):
    rnd = random.Random(seed)
    # Many ties and a few nulls, as in real revenue columns.
    picks = [rnd.choice([rnd.randint(-50, 50), 7, 7, 7, None]) for _ in range(n)]
    rows = [(f"c{i:04d}", None if p is None else Decimal(p) / 4) for i, p in enumerate(picks)]
    return rows, spark.createDataFrame(rows, "id string, v decimal(18,2)")


def test_ordered_positions_bucketed_matches_brute_force(spark):
    rows, df = _values(spark)
    got = ordered_positions(df, "v", descending=True, tiebreak=(F.col("id").asc(),), weight="v", buckets=6, single_task_rows=0)
    got = {r.id: (r._pos, r._rank, r._cum, r._rows, r._total) for r in got.collect()}
    key = lambda r: (r[1] is None, -(r[1] or 0), r[0])
    ordered = sorted(rows, key=key)
    total = sum(v for _, v in rows if v is not None)
    cum = Decimal(0)
    for pos, (i, v) in enumerate(ordered, start=1):
        cum += v or 0
        rank = 1 + sum(1 for _, w in rows if (v is not None and w is not None and w > v) or (v is None and w is not None))
        assert got[i] == (pos, rank, cum, len(rows), total), i


def test_single_task_path_agrees(spark):
    rows, df = _values(spark, n=120, seed=3)
    a = ordered_positions(df, "v", tiebreak=(F.col("id").asc(),), weight="v", buckets=5, single_task_rows=0)
    b = ordered_positions(df, "v", tiebreak=(F.col("id").asc(),), weight="v")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_rank_by_value_gives_lowest_position_to_ties(spark):
    rows, df = _values(spark, n=200, seed=11)
    got = {r.id: (r.rank, r._rows) for r in rank_by_value(df, "v").collect()}
    for i, v in rows:
        smaller = sum(1 for _, w in rows if w is not None and (v is None or w < v))
        assert got[i] == (1 + smaller, len(rows))


def test_top_k_per_group_matches_full_rank(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", "b"]), f"c{i}", rnd.randint(0, 30)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, id string, v long")
    got = {(r.g, r.id): r.rank for r in top_k_per_group(df, ("g",), "v", 10, salt_from="id", salts=16).collect()}
    want = {}
    for g, i, v in rows:
        rank = 1 + sum(1 for h, _, w in rows if h == g and w > v)
        if rank <= 10:
            want[(g, i)] = rank
    assert got == want


def test_rank_by_values_bucketed_matches_brute_force(spark):
    rows, df = _values(spark, n=300, seed=13)
    df = df.withColumn("w", F.col("v") * -1)
    got = rank_by_values(df, [("v", False, "rv"), ("w", True, "rw")], single_task_values=0)
    got = {r.id: (r.rv, r.rw, r._rows) for r in got.collect()}
    for i, v in rows:
        smaller = sum(1 for _, x in rows if x is not None and (v is None or x < v))
        # w = -v ranked descending puts the same rows first as v ascending.
        assert got[i] == (1 + smaller, 1 + smaller, len(rows))
