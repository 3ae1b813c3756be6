"""Pages that consist mostly of their host's template; all text is made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa

from ledgerspark.llm import lines, quality
from ledgerspark.llm.arrays import BLOCK_BYTES


def test_a_host_of_nearly_empty_template_pages_is_rejected(spark):
    template = "\n".join(" ".join(f"t{line}x{k}" for k in range(17)) for line in range(10))
    rows = [(i, template + "\n" + " ".join(f"own{i}x{k}" for k in range(35)), "a") for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert quality.kept_documents(table).count() == 0


def test_kept_documents_lose_their_hosts_boilerplate_lines(spark):
    own = [" ".join(f"own{i}x{k}" for k in range(200)) for i in range(40)]
    rows = [(i, f"Home  page of things\n\n{text}\nall rights reserved", "a", 0) for i, text in enumerate(own)]
    rows.append((90, f"Home page of things\n{own[0]}", "b", 7))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    kept = {r.doc_id: r for r in quality.kept_documents(table).collect()}
    assert all(kept[i].text == f"\n{text}" and kept[i].n_chars == len(text) + 1 for i, text in enumerate(own))
    assert kept[90] == rows[-1]  # the lines are no boilerplate on another host


def _removed(spark, rows):
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return {r.doc_id: r.n_removed for r in lines.without_boilerplate(table).collect()}


def _story(name, words=240):
    return "\n".join(" ".join(f"{name}x{at + k}" for k in range(12)) for at in range(0, words, 12))


def test_copies_of_one_document_leave_a_common_line_common(spark):
    line = "subscribe to our letter for more"
    rows = [(i, f"{_story(i)}\n{line}", f"site{i % 12}") for i in range(60)]
    assert set(_removed(spark, rows).values()) == {1}
    rows += [(1000 + i, f"{_story('copied')}\n{line}", f"site{i % 12}") for i in range(100)]
    assert set(_removed(spark, rows).values()) == {1}


def test_edited_copies_on_many_sites_keep_their_lines(spark):
    draw, rows = random.Random(4), []
    for i in range(1000):
        words = _story("edited", 600).split(" ")
        for k in range(3):
            words[draw.randrange(len(words))] = f"edit{i}x{k}"
        rows.append((i, " ".join(words), f"site{i % 25}"))
    assert set(_removed(spark, rows).values()) == {0}


def test_texts_are_returned_in_small_blocks():
    texts = [f"line {i}\n" + "word " * 100_000 for i in range(12)]
    rows = pa.array([{"doc_id": i} for i in range(12)])
    batch = pa.RecordBatch.from_arrays([rows, pa.array(texts), pa.array([None] * 12, pa.list_(pa.int64()))], names=["row", "text", "common"])
    out = list(lines._cut(iter([batch])))
    assert [t for part in out for t in part.column("text").to_pylist()] == texts
    assert len(out) > 1 and max(sum(map(len, part.column("text").to_pylist())) for part in out) <= BLOCK_BYTES
