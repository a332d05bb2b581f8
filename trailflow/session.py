"""Create local or cluster Spark sessions and run independent jobs concurrently within a session."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PROFILES = ("local", "cluster")
MAX_CONCURRENT_JOBS = 8

# Results do not depend on these settings: jobs return the same rows in any session time zone, with ANSI mode on or off.
_COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def default_profile() -> str:
    """Return ``local`` if the ``APP_ENV`` environment variable is ``local``, otherwise ``cluster``."""
    return "local" if os.environ.get("APP_ENV", "").lower() == "local" else "cluster"


def build_session(
    profile: str | None = None,
    *,
    cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session for the given profile.

    ``local`` runs on ``cores`` cores of this machine. ``cluster`` leaves master, sizing and object-store access
    to ``spark-submit``. ``settings`` override the defaults.
    """
    profile = profile or default_profile()
    if profile not in PROFILES:
        raise ValueError(
            f"unknown profile {profile!r}; expected one of {', '.join(PROFILES)}"
        )
    defaults = dict(_COMMON_SETTINGS)
    if profile == "local":
        cores = cores or os.cpu_count() or 1
        defaults |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "1MB",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
        }
    spark = (
        SparkSession.builder.appName("trailflow")
        .config(map=defaults | dict(settings or {}))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN" if profile == "local" else "ERROR")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_size_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a session size setting, such as ``10MB``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently for each item, so small writes can use cores left idle by a large one.

    All jobs finish before the first failure is raised, so no writes are in progress when the caller handles it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
