"""Summaries of runners, site users and customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.analytics import people
from trailflow.functions.numbers import AGE_CUTS, AGE_LABELS
from trailflow.operators.summaries import join_parents_to_children
from trailflow.sources.csv_documents import read_csv_records, parse_csv_records
from trailflow.sources.tables import read_table, read_uploads
from trailflow.storage import (
    join_path,
    unique_folder_path,
    write_and_read_back,
    write_table,
)


def user_city_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the uploaded user CSVs and write ``city_summary``: user count and mean age per city, largest first."""
    users = parse_csv_records(
        read_uploads(spark, data_dir, "user_csv_files"), people.USER_COLUMNS
    )
    summary = people.city_summary(people.validate_ages(users))
    return write_and_read_back(
        summary, join_path(output or unique_folder_path(spark, "users"), "city_summary")
    )


def csv_folder_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest user CSVs into the ``users`` and ``quarantine`` tables, and write ``city_summary``.

    ``source`` is a CSV file or a folder of CSV files. Records without a valid age are quarantined. Returns the rows of
    both tables with their validation results.
    """
    output = output or unique_folder_path(spark, "users")
    records = people.validate_ages(read_csv_records(spark, source, people.USER_COLUMNS))
    valid_users = write_and_read_back(
        records.filter(F.isnotnull("age")), join_path(output, "users")
    )
    quarantined_users = write_and_read_back(
        records.filter(F.isnull("age")), join_path(output, "quarantine")
    )
    write_table(people.city_summary(valid_users), join_path(output, "city_summary"))
    return valid_users.unionByName(quarantined_users)


def logins_per_user_month(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 11
) -> DataFrame:
    """Count each user's logins to the results site in a given month, defaulting to the month before the race."""
    return people.count_monthly_logins(
        read_table(spark, data_dir, "access_log"), year, month
    )


def runner_age_bands(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[int] = AGE_CUTS,
    labels: Sequence[str] = AGE_LABELS,
) -> DataFrame:
    """Return each registration with an adult flag and an age band."""
    runners = read_table(spark, data_dir, "runners").select(
        "runner_id", "full_name", "city", "age"
    )
    return people.with_age_bands(runners, cuts, labels)


def city_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runner counts and age statistics per city, without normalizing city names."""
    return people.city_age_stats(read_table(spark, data_dir, "runners"))


def customer_orders_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to orders; a customer with no orders gets one row with ``has_order`` set to false."""
    orders = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_custkey", "c_custkey"
    )
    joined = join_parents_to_children(
        read_table(spark, data_dir, "customer"), orders, "c_custkey", "has_order"
    )
    return joined.select(
        "c_custkey", "o_orderkey", "c_name", "o_totalprice", "has_order"
    )
