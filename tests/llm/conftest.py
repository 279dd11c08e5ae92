"""Small documents with odd rows: nulls, empty and blank texts, repeats, and columns named like results.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string, kept string, size string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "se", "lü", "nk", "e"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    base, passage = prose(1, 120), prose(2, 60)
    some = [base, base, base.replace(" ", "  ", 3), " ".join(base.split()[:-4]), base.upper(), "", " \n\t", None, "one",
            "two words", "two words", prose(3, 90) + " " + passage + " " + prose(4, 90), passage + "\n" + prose(5, 50),
            "na " * 300, "x" * 5000, prose(6, 3000), "a line here\n" * 5, "ça é ü. 日本語 😀 " * 20]
    some += [prose(100 + i, 40 + i) for i in range(20)]
    rows = [(i * 7 % 101, t, None if i == 4 else "en", None if i % 5 == 0 else f"s{i % 3}", 0, "x", None, "y")
            for i, t in enumerate(some)]
    return rows + [rows[0], rows[0], (None, base, "en", "s1", 0, "x", None, "y"), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
