"""Model evaluation metrics computed in a single pass, without sorting the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCORE_BINS = 1000


def median_relative_error(predicted_col: str, actual_col: str) -> Column:
    """Return an aggregate expression for the approximate median relative error, ignoring null actual values."""
    return F.percentile_approx(
        F.abs(F.col(predicted_col) - F.col(actual_col)) / F.col(actual_col), 0.5
    )


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute the ROC AUC, or return ``None`` unless both classes are present.

    Scores from 0 to 1 are grouped into ``_SCORE_BINS`` bins, and rows in the same bin count as ties.
    """
    bins = df.groupBy(F.floor(F.col(score_col) * _SCORE_BINS)).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    )
    u_statistic = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(bins.collect()):
        u_statistic += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return u_statistic / (positives * negatives) if positives and negatives else None
