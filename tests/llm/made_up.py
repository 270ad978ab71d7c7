"""Synthetic corpora for testing the training-data operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ren sta vu el dor phi qua né zü bor tan wix ol gem ury".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "é\u00a0\u2003😀 \x00 \x1f",
    "a\n\nb\r\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words with occasional full stops and newlines."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 14 + [". ", ".\n"]) for word in words
    ).strip()


def apply_word_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_words = [f"w{rng.randrange(10**9)}"]
        words[pos : pos + 1] = rng.choice([new_words, [], new_words + [words[pos]]])
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows, extra_cols: str = "") -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows.

    Each space-separated name in ``extra_cols`` adds a constant string column, for testing column
    name collisions.
    """
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs_df.select(
        "*", *(lit("mine").alias(name) for name in extra_cols.split())
    )
