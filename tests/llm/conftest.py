"""Small documents with the odd cases that real tables hold; all text is made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, mark string, ids int, hash bigint"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    text = [draw.choice(["the", "of", "and", "Is"]) if draw.random() < 0.2 else f"w{draw.randrange(10**6)}" for _ in range(words)]
    return "".join(w + (".\n" if i % 12 == 11 else " ") for i, w in enumerate(text))


def edited(text: str, at: list[int]) -> str:
    words = text.split(" ")
    for i in at:
        words[i] = f"changed{i}"
    return " ".join(words)


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    base, other = prose(1, 400), prose(2, 300)
    texts = [
        (1, base, "en", "a"),
        (2, base, "en", "b"),
        (3, edited(base, [20, 200]), None, "a"),
        (4, other, "en", None),
        (4, other, "en", None),
        (5, "", "de", "b"),
        (6, None, "de", "c"),
        (7, " \n\t ", None, "c"),
        (8, "One two", "en", "a"),
        (9, "one TWO", "en", "a"),
        (None, prose(3, 80), "en", "a"),
        (10, prose(4, 20_000), "en", "d"),
        (11, "x " * 500, "en", "d"),
        (12, "Änderung für Straße, 😀 ok\n" * 30, "de", "é"),
        (13, prose(5, 60) + base[300:900], "en", "b"),
    ]
    return [(*t, None if t[1] is None else len(t[1]), "m", 1, 2) for t in texts]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
