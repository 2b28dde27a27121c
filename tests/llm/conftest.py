"""Rows that every corpus operator must survive; all are made up for the tests."""

import os
import random
import sys
from pathlib import Path

import pytest

# Python workers import the library from the repository.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, (ROOT, os.environ.get("PYTHONPATH"))))
sys.path.insert(0, ROOT)

SCHEMA = "doc_id long, text string, lang string, key long, row string, class int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "tu", "re", "so"], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text): nulls, empty and long texts, copies, near copies, repeated rows and ids."""
    base = prose(1, 300)
    near = base.rsplit(" ", 3)[0] + " changed the end"
    texts = [(1, base), (2, base), (3, near), (4, None), (5, ""), (6, "  \n "), (7, prose(2, 9000)), (8, "x" * 50_000),
             (9, "one two"), (10, "One\ttwo"), (None, base), (None, None), (11, "é ü 日本 a b  c \n d"), (11, "other"),
             (12, "same row"), (12, "same row")]
    return texts + [(100 + i, prose(i, 20 + 7 * i)) for i in range(40)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with further columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "aa", 1, "r", 2) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
