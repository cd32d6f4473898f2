"""Small documents for the tests of the training-data operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, node string, size long, text_sha256 string"
WORDS = [f"w{k}" for k in range(400)]


def story(start: int, length: int = 120) -> str:
    """Made-up prose without repeated words."""
    return " ".join(WORDS[start : start + length])


TEXTS = [
    (1, story(0)), (2, story(0).upper()), (3, story(0).replace("w60 ", "other ")), (4, story(150)), (5, None), (6, ""),
    (7, " \n\t "), (8, "Only three words"), (9, "only three WORDS"), (10, "É a b c d"), (11, "é a b c d"), (12, story(0, 90) + " " + story(200, 60)),
    (13, story(150) + "\n" + story(150)), (14, "x" * 100_000), (15, "<|endoftext|> it's  here\n\n 12.5€ 😀"), (None, story(150)), (1, story(0)),
    (16, "Released under the MIT License. Cc-by-NC; the mit license"), (17, story(0) + " " + story(130, 3)),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Copies, near copies, odd texts, nulls, a repeated row, and columns named like the operators' own."""
    rows = [(i, t, None if i == 4 else "en", None if i == 3 else f"s{(i or 0) % 3}", "n", 1, "t") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
