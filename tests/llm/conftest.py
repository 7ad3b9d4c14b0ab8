from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, part int, score double, copies string"


def made_up_text(rng: random.Random, n: int) -> str:
    """Words without meaning, made up for the tests."""
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def corpus(spark):
    """Small made-up documents: copies, near copies, shared passages, null,
    empty, blank and long texts, non-ASCII letters, a repeated row, and columns
    whose names the operators also use."""
    rng = random.Random(3)
    base = [made_up_text(rng, rng.randint(5, 150)) for _ in range(40)]
    shared = made_up_text(rng, 15)
    texts = [*base, None, "", " \n\t ", "x", "Été à la plage. " * 4, "a" * 300, "=" * 120]
    texts += [base[3], base[3].upper(), made_up_text(rng, 4000)]
    texts += [f"{made_up_text(rng, 12)} {shared} {made_up_text(rng, 9)}" for _ in range(6)]
    for _ in range(12):  # edited copies
        words = base[7].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None]), 1, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
