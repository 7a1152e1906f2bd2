import os
from pathlib import Path

import pytest

# Python workers import the library by themselves, from wherever the tests are run
os.environ["PYTHONPATH"] = f"{Path(__file__).parents[2]}:{os.environ.get('PYTHONPATH', '')}"

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up rows: null, empty and blank texts, repeated rows, an extra column named like a result."""
    words = " ".join(f"word{i % 97}x{i % 13}" for i in range(3000))
    rows = [(1, None, "en", None, None), (2, "", None, "s", 0), (3, " \n\t ", "en", "s", 4), (4, words, "en", "s", len(words)),
            (5, "one two three\none two three", None, None, None), (5, "one two three\none two three", None, None, None), (6, "7 + 7 = 14", "fr", "s", 10)]
    return spark.createDataFrame([(*r, "mine") for r in rows], DOCUMENTS + ", score string")
