"""Age, city and activity metrics for runners and users of the results site."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.functions.numbers import (
    ADULT_AGE,
    AGE_CUTS,
    AGE_LABELS,
    VALID_AGE_RANGE,
    bucketize,
    strictly_between,
)
from trailflow.functions.text import is_integer, parse_integer
from trailflow.operators.summaries import clean_and_summarise, count_in_period

# Column names of a users table.
USER_COLUMNS = ("name", "age_text", "city")


def with_age_bands(
    people_df: DataFrame,
    boundaries: Sequence[int] = AGE_CUTS,
    labels: Sequence[str] = AGE_LABELS,
) -> DataFrame:
    """Add ``is_adult`` and ``age_group`` without validating ``age``."""
    return people_df.withColumns(
        {
            "is_adult": F.col("age") >= ADULT_AGE,
            "age_group": bucketize(F.col("age"), boundaries, labels),
        }
    )


def city_age_stats(people_df: DataFrame) -> DataFrame:
    """Return the total count, mean and maximum age, and count of people over 18 per unnormalized city value."""
    return people_df.groupBy("city").agg(
        F.count("*").alias("total"),
        F.avg("age").alias("avg_age"),
        F.max("age").alias("max_age"),
        F.count_if(F.col("age") > ADULT_AGE).alias("over_18"),
    )


def validate_ages(users_df: DataFrame) -> DataFrame:
    """Validate ``age_text``, adding a ``verdict`` and a parsed ``age`` that is null unless the verdict is ``ok``.

    Invalid values are labeled ``missing_age``, ``bad_age`` (not an integer) or ``out_of_range``.
    """
    parsed_age = parse_integer("age_text")
    valid_age = F.when(strictly_between(parsed_age, *VALID_AGE_RANGE), parsed_age)
    validation_status = (
        F.when(F.isnotnull("age"), "ok")
        .when(F.isnull("age_text"), "missing_age")
        .when(is_integer("age_text"), "out_of_range")
        .otherwise("bad_age")
    )
    return users_df.withColumn("age", valid_age).withColumn(
        "verdict", validation_status
    )


def city_summary(users_df: DataFrame) -> DataFrame:
    """Return the count and mean age of users with a valid ``age`` per normalized city, by descending count."""
    summary_df = clean_and_summarise(users_df, "city", "age", *VALID_AGE_RANGE)
    return summary_df.toDF("city", "user_count", "avg_age").orderBy(
        F.desc("user_count"), "city"
    )


def count_monthly_logins(access_log_df: DataFrame, year: int, month: int) -> DataFrame:
    """Count logins per user in a UTC month, deduplicating redelivered log records by ``log_id``."""
    start = datetime(year, month, 1, tzinfo=UTC)
    end = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=UTC)
    logins_df = access_log_df.filter(F.col("event_name") == "login")
    return count_in_period(
        logins_df, "user_id", "log_id", "logged_at", start, end
    ).toDF("user_id", "login_count")
