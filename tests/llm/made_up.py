"""Synthetic test documents covering edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.storage import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "kept",
        "keep_id",
        "class_id",
        "row_count",
        "digest",
        "key",
        "row",
        "version",
        "score",
        "ids",
        "start",
    ),
    *(
        "length",
        "spans",
        "label",
        "draw",
        "measures",
        "count",
        "payload",
        "original",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from a 300-word vocabulary with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu wé xa yo".split()
    vocabulary = [first + second for first in syllables for second in syllables][:300]
    return " ".join(
        rng.choices(vocabulary, [1 / (rank + 3) for rank in range(300)], k=num_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  ÉTÉ in İstanbul, we'll see:\r\n\r\n  3.14\x00 \U0001f3c3\U0001f3fd é ́x ΟΔΟΣ 中文。\x1c\x85  ",
    "same line\nsame line\n\n \nsame line \nsame line",
    "a <|endoftext|> b",
    "x" * 40_000,
    generate_text(0, 60_000),
)
# Edge-case texts, plus a duplicate text, a duplicate row, a null id, and the minimum and maximum ids.
EDGE_CASE_DOCS = (
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_text(1, 80)),
    (21, generate_text(1, 80)),
    (22, generate_text(2, 80)),
    (22, generate_text(2, 80)),
    (None, generate_text(3, 80)),
    (-(2**63), generate_text(4, 80)),
    (2**63 - 1, generate_text(5, 80)),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with the operators' internal names."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id long, text string")
    )
