"""Document operators against direct computations over small tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm import bpe, fluency, language, lines, minhash, mixing, quality, repeats
from ledgerspark.llm.queries import word_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_encoding_equals_the_tokenizers_library(docs, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    extra = ["<|endoftext|>It's 12<|ENDOFTEXT|>", "ΑΣ ΣΑ İ é", "a" * 300]
    more = docs.sparkSession.createDataFrame([(100 + i, t) for i, t in enumerate(extra)], "doc_id bigint, text string")
    table = docs.select("doc_id", "text").union(more)
    vocabulary = word_vocabulary()
    found = bpe.decode(bpe.encode(table, vocabulary), vocabulary).collect()
    assert len(found) == len(rows) + len(extra)
    for row in found:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    for row in bpe.digests(docs, vocabulary).where("doc_id = 6").collect():
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (0, *2 * [hashlib.sha256(b"").hexdigest()])


def test_quality_measures(docs, rows):
    found = {r.doc_id: r for r in quality.scores(docs).collect()}
    for doc_id, text, *_ in rows:
        words, own = WORD.findall(text or ""), found[doc_id]
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if seen[tuple(words[j : j + 3])] > 1 for k in range(3)}
        worded = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert own.n_words == len(words) and own.word_chars == sum(map(len, words))
        assert own.n_repeat_words == len(covered) and own.n_dup_lines == len(worded) - len(set(worded))
        assert own.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert own.kept == (not own.base_failed)


def test_quality_rejects_documents_made_of_boilerplate(spark):
    shared = "\n".join(f"common line {k} " + "word " * 9 for k in range(8))
    own = lambda i, n: " ".join(f"own{i}x{j}" for j in range(n))
    rows = [(i, own(i, 300) + "\n" + shared, "a") for i in range(60)] + [(90, own(90, 5) + "\n" + shared, "a")]
    rows += [(100 + i, "\n".join(own(1000 + k, 40) for k in range(4)).replace("own1002x3 ", f"new{i} "), "b") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id for r in quality.kept_documents(table).collect()}
    assert kept == {r[0] for r in rows} - {90}  # copies of one document aren't boilerplate


def test_lines_on_many_sites_go(spark):
    rows = [(i, f"a{i} b{i} c{i} d{i} e{i} f{i} g{i}\nAll rights  reserved.\n\nlast {i}", f"site{i % 12}") for i in range(60)]
    copied = "\n".join(f"line {k} of a text that is copied to all sites" for k in range(5))
    rows += [(100 + i, copied, f"site{i % 12}") for i in range(40)] + [(200, None, None), (201, "", "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 AS n_lines")
    found = {r.doc_id: r for r in lines.without_boilerplate(table).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "a3 b3 c3 d3 e3 f3 g3\n\nlast 3" and (found[3].n_lines, found[3].n_removed) == (4, 1)
    assert found[100].text == copied and found[200].text is None and found[201].text == ""


def test_near_duplicates(docs, rows):
    found = [r for r in minhash.near_duplicates(docs).collect()]
    assert len(found) == len(rows)
    component = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert component == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, 12: 12, 13: 13}
    for r in found:
        words = WORD.findall(lower(next(t for i, t, *_ in rows if i == r.doc_id)))
        assert r.n_shingles == len({tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else ())
    kept = minhash.first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11, 12, 13]


def test_a_large_group_of_near_copies_is_one_component(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[:i] + ["new"] + words[i + 1 :])) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.component_id for r in minhash.near_duplicates(table).collect()} == {0}


def test_mix_meets_its_targets(spark):
    sizes = {"a": 4000, "b": 6000, "c": 300, None: 5000}
    rows = [(i, "w " * (1 + i % 40), s) for s, n in sizes.items() for i in range(n // 20)]
    rows = [(k, *r[1:]) for k, r in enumerate(rows)] + [(None, None, "a")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(table).collect()
    assert sorted(found, key=str) == sorted(mixing.mix(table).collect(), key=str) and len(found) == len(rows)
    source = {r[0]: r[2] for r in rows}
    own = Counter()
    for i, text, s in rows:
        own[s] += len(WORD.findall(text or ""))
    weight, total = {"a": 5, "b": 2, "c": 1, None: 5}, sum(own.values())
    want, full = {}, set()
    while True:
        left = total - sum(3 * own[s] for s in full)
        want = {s: 3 * own[s] if s in full else left * w / sum(weight[x] for x in weight if x not in full) for s, w in weight.items()}
        over = {s for s in want if s not in full and want[s] > 3 * own[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == own[s] and math.isclose(r.target, want[s]) and r.taken <= 3 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 40 for s in want)


def test_repeated_passages(docs, rows):
    texts = sorted({(i, (t or "").encode()) for i, t, *_ in rows if i is not None})
    first: dict[bytes, int] = {}
    for i, raw in texts:
        for j in range(len(raw) - 49):
            first.setdefault(raw[j : j + 50], i)
    want = {}
    for i, raw in texts:
        gone = [False] * len(raw)
        for j in range(len(raw) - 49):
            if first[raw[j : j + 50]] < i:
                gone[j : j + 50] = [True] * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(raw), sum(gone), runs, kept)
    found = repeats.without_repeats(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.n_removed == 0
        else:
            assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id]
            assert r.kept_sha256 == hashlib.sha256(want[r.doc_id][3]).hexdigest()


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(found) > 150 and sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(docs):
    found = defaultdict(set)
    for r in language.identify(docs).collect():
        found[r.doc_id].add(r.lang_pred)
    assert found[5] == found[6] == found[7] == {"und"} and found[1] <= {"en", "de"}


@pytest.mark.parametrize(("numbered", "hot_share"), [(60_000, 20_000), (40, 50)])
def test_backoff_scores(docs, rows, monkeypatch, numbered, hot_share):
    monkeypatch.setattr(fluency, "VOCABULARY", numbered)  # fewer than the words here, as in a large corpus
    monkeypatch.setattr(fluency, "HOT_SHARE", hot_share)
    monkeypatch.setattr(fluency, "PAIRS_AT_ONCE", 5_000)
    words = defaultdict(list)
    for i, text, *_ in rows:
        words[-1 if i is None else i].append(WORD.findall(lower(text)))
    pairs = Counter(p for texts in words.values() for x in texts for p in zip([None, *x], x))
    single = Counter(w for texts in words.values() for x in texts for w in x)
    total, single[None] = sum(single.values()), sum(bool(x) for texts in words.values() for x in texts)
    score = lambda a, b: pairs[a, b] / single[a] if pairs[a, b] >= 2 else 0.4 * single[b] / total
    found = {r.doc_id: r for r in fluency.scores(docs).collect()}
    assert found.keys() == words.keys()
    for i, texts in words.items():
        assert found[i].n_words == sum(map(len, texts))
        assert math.isclose(found[i].log_score, sum(math.log(score(*p)) for x in texts for p in zip([None, *x], x)), abs_tol=1e-6)


@pytest.mark.parametrize(
    "operator",
    [
        lambda d: bpe.digests(d, word_vocabulary()), quality.scores, quality.kept_documents, lines.without_boilerplate,
        minhash.near_duplicates, minhash.first_of_each, mixing.mix, mixing.mixed_documents, repeats.without_repeats,
        language.identify, fluency.scores,
    ],
)
def test_empty_tables_give_empty_results(nothing, operator):
    assert operator(nothing).count() == 0
