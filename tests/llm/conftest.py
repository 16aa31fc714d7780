"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Made-up words, a dozen to a line."""
    pick = random.Random(seed)
    out = ["".join("bdfklmnprst"[(w // 5 ** k) % 11] + "aeiou"[(w // 5 ** k) % 5] for k in range(4))
           for w in (pick.randrange(vocabulary) for _ in range(words))]
    return "\n".join(" ".join(out[k:k + 12]) for k in range(0, words, 12))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, empty and very long texts, repeated rows."""
    base = [prose(k, 90) for k in range(8)]
    passage = prose(99, 60)
    texts = [*base, base[0], base[0].upper(), base[1] + " and a few more words", base[1].replace("\n", "  "),
             f"{base[2]} {passage}", f"{passage}\n{base[3]}", f"{passage} {passage}", None, "", " \t\n ", "one", "One",
             "two words here", "two  words here", "one two three four five", "no\u00a0break \u2003 spaces é ß 漢字",
             "12345 67890", "ha ha " * 40, prose(7, 40_000), "# $ % & *\n# $ % & *\n\n\n<|>", "x" * 200_000]
    rows = [(k, text, ("en", "fr", None)[k % 3], (None, "a", "a", "b")[k % 4], len(text or ""))
            for k, text in enumerate(texts)]
    return rows + [rows[4], rows[4], (None, base[5], None, None, None), (3, "another text with a used id", "en", "a", 1)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows, with a column that clashes with names the operators use."""
    from pyspark.sql import functions as F

    return (spark.createDataFrame(odd_rows, DOCUMENTS).repartition(5)
            .withColumns({"score": F.lit("mine"), "node": F.lit(1), "row_key": F.lit("k"), "tokens": F.lit("t")}))


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
