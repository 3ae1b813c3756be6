"""Token files, the conversation trie and collocations against plain versions; all text is made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm import conversations, phrases, token_files
from ledgerspark.llm.queries import word_vocabulary


@pytest.mark.parametrize("largest", [1, 255, 256, 70_000, 2**32 - 1])
def test_every_token_of_a_file_is_found_alone_and_in_ranges(largest):
    ids = np.random.default_rng(largest).integers(0, largest, 3000, np.uint32, endpoint=True)
    ids[::7] = largest
    file = token_files.TokenFile(token_files.packed_file(3, [5, 9], [0, 1000, 3000], ids))
    assert [file[i] for i in range(0, 3000, 11)] == ids[::11].tolist()
    assert all((file.tokens(a, b) == ids[a:b]).all() for a, b in [(0, 3000), (511, 513), (512, 1024), (700, 700), (2999, 3000)])
    assert (file.document(1) == ids[1000:]).all() and file.doc_ids.tolist() == [5, 9]


def test_files_hold_what_the_tokenizers_library_gives(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 500)
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(docs, word_vocabulary(), folder, 2, word_by_word=True)
    found = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    assert len(found) == len(rows)
    for row, got in zip(rows, found):
        want = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert (got.doc_id, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (row.doc_id, start, want)
        start += len(want)


def test_no_documents_give_no_tokens(spark, nothing, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(nothing, word_vocabulary(), folder, 2)
    assert token_files.read_tokens(spark, folder).count() == 0
    assert phrases.collocations(nothing).count() == 0
    assert conversations.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_trie_nodes_are_the_distinct_beginnings(spark):
    draw = random.Random(5)
    turns = [(c, t if draw.random() < 0.9 else None, draw.choice(["user", None]), draw.choice(["yes", "né", "", None])) for c in range(60) for t in range(draw.randrange(7))]
    heads = [(c, draw.randrange(70), draw.randrange(5)) for c in range(65)]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, depth string").repartition(5)
    found = conversations.prefix_trie(table, spark.createDataFrame(heads, "conv_id long, head_id long, head_turns int")).collect()
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    rebuilt = {c: tuple(own.get(h, [])[:n] + own.get(c, [])[n:]) for c, h, n in heads}
    nodes = defaultdict(list)
    for conv, path in rebuilt.items():
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(conv)
    want = Counter()
    for path, convs in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaves = sum(not any(q[:-1] == p for q in nodes if q) for p in below)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        want[min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs), sum(bool(q) and q[:-1] == path for q in nodes), leaves, saved] += 1
    assert Counter(tuple(r)[:7] for r in found) == want


def test_a_conversation_may_span_many_sorted_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame([(c, t, "user", f"{t % 5}") for c, n in ((1, 700), (2, 699), (3, 3)) for t in range(n)], "conv_id long, turn int, role string, text string")
        found = conversations.prefix_trie(table).orderBy("depth").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.depth, r.n_convs) for r in found] == [(d, 3 if d <= 3 else 2 if d <= 699 else 1) for d in range(701)]


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    draw = random.Random(2)
    texts = [(draw.choice(["en", None]), " ".join(draw.choice(["New  York", "new\tyork city", "a", "b.", "c,", "É"]) for _ in range(60))) for _ in range(40)]
    monkeypatch.setattr(phrases, "BURST", 3)
    table = spark.createDataFrame([*texts, ("en", None), ("en", "")], "lang string, text string").withColumn("count", F.lit(1))
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.collocations(table).collect()}
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in texts:
        for piece in text.replace("N", "n").replace("Y", "y").replace(",", ".").replace("\t", " ").split("."):
            words = piece.split()
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    want = {}
    for lang, of in counts.items():
        common = {p: a for p, a in of.items() if len(p) > 1 and a >= 30}
        for p, a in common.items():
            around = [b for q, b in common.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in around):
                score, k = min((2_000_000 * a // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
                want[lang, " ".join(p)] = (a, of[p[:k]], of[p[k:]], sum(c for q, c in of.items() if len(q) == 1), score)
    assert found == want and found
