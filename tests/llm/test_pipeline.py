"""The stages from raw documents to token ids."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_each_takes_effect(spark, docs, tmp_path):
    folder, table = str(tmp_path), docs
    counts = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        made = stage(spark, table, folder)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert made.columns == docs.columns
        made.write.parquet(f"{folder}/{i}")
        table = spark.read.parquet(f"{folder}/{i}")
        counts.append(table.select("doc_id").distinct().count())
    assert counts[0] == 7 and counts[2] == 5  # a null id counts as one here
    assert table.where("octet_length(ids) = 0 AND text <> ''").count() == 0


def test_run_gives_the_documents_with_ids(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {"doc_id", "text", "ids", "decoded"} <= set(corpus_pipeline.run(spark, str(tmp_path)).columns)


def test_line_dedup_keeps_columns_named_like_its_counts(spark):
    table = spark.createDataFrame([(1, "one\ntwo", "a", 77, 78, 7)], "doc_id long, text string, source string, n_lines int, n_removed int, n_chars long")
    assert [tuple(r) for r in corpus_pipeline.line_dedup(spark, table, "").collect()] == [(1, "one\ntwo", "a", 77, 78, 7)]


def test_near_dedup_drops_copies_without_common_minhash_groups(spark):
    rows = []
    for i in (155, 478):  # similar enough (86 of 114 shingles), though no group of each collection agrees
        words = [f"{i}w{j}" for j in range(104)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-14] + [f"{i}new{j}" for j in range(14)]))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.near_dedup(spark, table, "").collect()) == [310, 956]
