"""Documents made up for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, text_digest int"


def prose(seed: int, n: int) -> str:
    """``n`` invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "do", "ri", "mel", "tos", "un"]) for _ in range(draw.randrange(1, 5))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows, and columns named like internal ones."""
    long = prose(1, 30_000)
    rows = [
        (1, prose(2, 120)), (2, prose(2, 120)), (2, prose(2, 120)), (3, None), (4, ""), (5, " \n\t "), (6, long),
        (7, "x" * 9000), (8, prose(3, 60) + "\n" + prose(2, 120)), (9, "Größe ñandú 漢字 🙂 don't <|endoftext|>"), (None, prose(4, 80)), (None, None),
    ]
    return spark.createDataFrame([(i, t, "en" if i else None, None, "x", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
