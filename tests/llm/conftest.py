"""Small tables with the odd rows that every operator must take."""

import os

import pytest

ODD = "doc_id long, text string, lang string, source string, n_chars long, id long, score double, class_id string, size int"


@pytest.fixture()
def odd_documents(spark):
    """Nulls, empty and long texts, repeated rows, ties, and columns named like an operator's own (all made up)."""
    words = " ".join(f"word{i % 977}" for i in range(30_000))
    rows = [(1, None, "en", "a"), (2, "", None, "a"), (3, " \n\t ", "en", None), (4, words, "en", "b"), (5, "x" * 200_000, "en", "b"),
            (6, "The same text here, word for word.", "en", "a"), (7, "The same text here, word for word.", "en", "a"),
            (7, "The same text here, word for word.", "en", "a"), (None, "A row without an id.", None, None), (-8, "é 𝄞 漢字", "zz", "b")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 0, 0.5, "c", 1) for r in rows], ODD)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], ODD)


@pytest.fixture(scope="session")
def pieces():
    """A few subwords, so that no vocabulary file is needed."""
    return ["▁", *(f"▁{a}" for a in "abtw"), *"abcdefghijklmnopqrstuvwxyz", "th", "er", "▁the", "ab", "wor"]
