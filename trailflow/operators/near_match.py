"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edit_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Hash the prefix and suffix around every character and insertion point of each distinct string."""
    text, edit_pos = F.col(text_col), F.col("_hole")
    prefix = F.left(text, F.shiftright(edit_pos, 1))
    suffix = F.substr(text, F.shiftright(edit_pos + 1, 1) + 1)
    return (
        df.select(text_col)
        .distinct()
        .withColumn("_hole", F.explode(F.sequence(F.lit(0), 2 * F.length(text))))
        .select(text_col, F.xxhash64(prefix, suffix).alias("_signature"))
    )


def find_one_edit_pairs(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return the distinct string pairs that differ by exactly one insertion, deletion or substitution.

    Such strings share the prefix and suffix around the edit, which serve as an equi-join key. Fan-out is low: a key
    has at most one distinct string for each character that can appear at the edit position.
    """
    return (
        _edit_signatures(left, left_col)
        .join(_edit_signatures(right, right_col), "_signature")
        .filter(F.levenshtein(left_col, right_col, 1) == 1)
        .select(left_col, right_col)
        .distinct()
    )
