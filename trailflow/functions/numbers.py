"""Numeric range checks, bucketing and rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age groups: under 30, 30 to 49, and 50 or over.
AGE_CUTS = (30, 50)
AGE_LABELS = ("young", "middle", "senior")
ADULT_AGE = 18
# Both bounds are exclusive.
VALID_AGE_RANGE = (0, 120)


def bucketize(
    value: Column, boundaries: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first boundary above ``value``. All other values, including null, get the last label."""
    if len(labels) != len(boundaries) + 1 or list(boundaries) != sorted(
        set(boundaries)
    ):
        raise ValueError(
            "cuts must ascend, and there must be one label more than there are cuts"
        )
    bucket = F.lit(labels[-1])
    for boundary, label in reversed(list(zip(boundaries, labels))):
        bucket = F.when(value < boundary, label).otherwise(bucket)
    return bucket


def strictly_between(value: Column, low: float, high: float) -> Column:
    """Check whether ``low < value < high``. Null input returns null."""
    return (value > low) & (value < high)


def age_group(age: Column) -> Column:
    """Return the age group, or null if the age is outside the valid range."""
    return F.when(
        strictly_between(age, *VALID_AGE_RANGE), bucketize(age, AGE_CUTS, AGE_LABELS)
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(strictly_between(value, float("-inf"), float("inf")), value)


def mean_to_one_decimal(column: Column | str) -> Column:
    """Average an integer column, rounding half up to one place. Uses decimals to avoid floating-point error on ties."""
    return F.round(F.sum(column).cast("decimal(19,0)") / F.count(column), 1).cast(
        "double"
    )


def clip(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(value < -limit, -limit).when(value > limit, limit).otherwise(value)
