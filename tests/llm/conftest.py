"""Small document tables built row by row, with the odd cases every operation must bear."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, n bigint, own string"

ENGLISH = "the quick brown fox jumps over the lazy dog and then it runs back to the old stone house near the river"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und dann läuft er zurück zum alten haus am fluss"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows, and columns named like results."""
    rows = [(1, ENGLISH, "en", "a"), (2, GERMAN, "de", "b"), (3, ENGLISH.replace(" ", "\n", 3), "en", "a"),
            (4, None, None, None), (5, "", "en", "a"), (6, " \t ", None, "b"), (7, "12 34 %%", "de", None),
            (8, (ENGLISH + " ") * 2000, "en", "a"), (9, GERMAN, "de", "b"), (9, GERMAN, "de", "b"),
            (None, ENGLISH, "en", "a"), (11, "x" * 50_000, "en", "c"), (12, ENGLISH + " again", "en", "a")]
    return spark.createDataFrame([(*r, 0, "x", 1, "y") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
