"""Small document tables for the corpus operators. All texts are made up for the tests."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from whole rows."""

    def build(rows, schema=COLUMNS):
        full = [r if isinstance(r, tuple) else (i, r, "en", "web", len(r or "")) for i, r in enumerate(rows)]
        return spark.createDataFrame(full, schema).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """NULL, empty and blank texts, repeats, a very long text and unusual characters."""
    rng = random.Random(7)
    vocabulary = ["river", "stone", "über", "señal", "naïve", "x", "THE", "the", "a,", "日本", "𝒳y"]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(40)]
    long = " ".join(rng.choices(vocabulary, k=30_000))
    return [None, "", " \t\n", "one", "\x0b\x0cword\r\n", "a b c", prose[0], prose[0], long, *prose]
