"""Edge-case and empty corpus tables. Every job runs on these as well as the standard tables."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "_0 _1 row size kept component_id count draw lang_pred LANG_REJECTED secrets licenses decoded "
    "token_ids piece_ids start offset payload content refers_to cell score rank a.b back`tick"
).split()


@pytest.fixture(scope="session")
def odd_tables(frame, write_tables) -> str:
    """Write tables with nulls, empty and very long texts, ties, duplicates and name collisions."""
    rng = random.Random(5)
    texts = [
        (generate_text(rng, rng.randint(40, 200), lang), lang)
        for lang in [*SYLLABLES] * 20
    ]
    texts += [(text, rng.choice([None, "aa"])) for text in EDGE_CASE_TEXTS]
    # The password is a dummy value.
    texts += [
        (generate_text(rng, 150_000) + " password=made-up-42", "aa"),
        texts[0],
        (texts[1][0], None),
    ]
    texts += [(texts[2][0] + " more", "cc")]
    docs = [
        (n - 3, text, lang, None, text and len(text) or None)
        for n, (text, lang) in enumerate(texts)
    ]
    docs += [
        docs[7],
        (None, generate_text(rng, 50), "aa", "web", 0),
        (2**62, *docs[9][1:]),
    ]

    large_body = "é" * 500
    small_body = "é" * 499 + "x"
    bodies = [
        None,
        "",
        large_body,
        large_body,
        large_body,
        small_body,
        small_body,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        texts[-4][0],
    ]
    pages = [
        (n - 1, rng.choice([None, "", "http://a.example/é \r\nX: y"]), html)
        for n, html in enumerate(bodies)
    ]

    vectors = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(150)] + [
        [1.0, 2.0, 3.0, 4.0]
    ] * 80
    invalid_vectors = [
        None,
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [1.0, 1.0, 1.0, math.inf],
    ]
    embeddings = [(n - 20, vector, None) for n, vector in enumerate(vectors)]
    embeddings += [
        (300 + 100 * n, vector, 1) for n, vector in enumerate(invalid_vectors)
    ]
    embeddings += [embeddings[3], (None, vectors[0], 1)]

    def build_table(name: str, rows: list[tuple]) -> DataFrame:
        return frame(rows, SCHEMAS[name]).select(
            "*", *(F.lit("x").alias(n) for n in CONFLICTING_COLUMNS)
        )

    rows_by_table = {
        "documents": docs,
        "pages": [*pages, pages[2], pages[4], (None, None, small_body)],
        "embeddings": embeddings,
    }
    return write_tables(
        **{name: build_table(name, rows) for name, rows in rows_by_table.items()}
    )


@pytest.fixture(scope="session")
def empty_tables(frame, write_tables) -> str:
    return write_tables(**{name: frame([], schema) for name, schema in SCHEMAS.items()})


@pytest.fixture(params=["tables", "odd_tables", "empty_tables"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
