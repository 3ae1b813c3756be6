"""Groups of near copies whose members are only just similar; all text is made up for the tests."""

from __future__ import annotations

import numpy as np

from ledgerspark.llm import minhash


def test_all_links_of_loosely_similar_copies_count(spark):
    draw, texts = np.random.default_rng(1), []
    for i in range(500):
        words = [f"w{j}" for j in range(300)]
        for j in draw.choice(300, 6, replace=False):
            words[j] = f"new{i}x{j}"
        texts.append(words)
    sets = [{tuple(words[j : j + 5]) for j in range(296)} for words in texts]
    component = list(range(500))
    for a in range(500):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if component[a] != component[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(table).collect()}
    assert [found[i] for i in range(500)] == component


def test_no_pair_at_the_limit_is_missed(spark):
    pairs, rows = 3000, []
    for i in range(pairs):
        words = [f"{i}w{j}" for j in range(104)]
        changed = 14 if i % 10 else 15  # of 100 shingles; 86 / 114 is enough, 85 / 115 is not
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-changed] + [f"{i}new{j}" for j in range(changed)]))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(table).collect()}
    assert [i for i in range(pairs) if found[2 * i + 1] != (2 * i if i % 10 else 2 * i + 1)] == []


def test_texts_are_hashed_before_they_would_be_shuffled(spark):
    docs = spark.createDataFrame([(i, f"some made-up text with the number {i}") for i in range(20)], "id bigint, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = minhash._lowest(docs, docs.select("id"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" in plan.split("MapInArrow")[0]
