"""Small made-up documents with odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, id string, rest string, keys string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghiklmnoprstuvw") for _ in range(draw.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null and empty texts, a missing id, repeated rows, one very long text, columns with clashing names."""
    rest = ("x", None, "z")
    return [(1, None, *rest), (2, "", *rest), (3, " \n\t ", *rest), (4, "one", *rest), (4, "one", *rest),
            (None, prose(1, 80), *rest), (5, prose(2, 30_000), *rest), (6, prose(1, 80), *rest), (7, prose(1, 80), *rest)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
