"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Nulls in every column, an empty text, white space only, repeated rows, one long text.
ODD = [
    (1, None, "en", "a", None), (2, "", None, None, 0), (3, " \n\t ", "en", "a", 4), (4, "One two three.", "en", "a", 14),
    (4, "One two three.", "en", "a", 14), (5, "one TWO three.", None, "b", 14), (None, "One two three.", "en", "b", 14),
    (6, "word " * 30_000, "en", "b", 150_000), (7, "ÄÖÜ ß – 𝔘nicode.", "de", "b", 16), (8, "1 2 3 4 5 6 7", "en", None, 13),
]
# Names that the operations use for columns of their own.
CLASHING = ("id", "row", "size", "run", "key", "base", "many", "word", "n", "start", "group_id", "score", "times")


def documents(spark, rows, clashing: bool = False):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", *[f"'other' AS {c}" for c in CLASHING]) if clashing else df


def sentences(rng: random.Random, n: int, words: int = 12, vocabulary: int = 4000) -> list[str]:
    """Random sentences of made-up words."""
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words)).capitalize() + "." for _ in range(n)]
