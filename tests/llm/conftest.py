import random

import pytest

FILLER = "the of and to in is that for it with as was on are by this be from or an which not have had they one you were all her".split()


@pytest.fixture(scope="session")
def prose():
    """Makes up a text of so many words; equal seeds give equal texts."""

    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        letters = "abcdefghijklmnopqrstuvwxyz"
        return " ".join(rng.choice(FILLER) if rng.random() < 0.4 else "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table of (doc_id, text), with other columns to carry along."""

    def make(rows):
        full = [(i, text, "en", f"source {(i or 0) % 3}", None) for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return make
