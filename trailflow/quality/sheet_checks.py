"""Checks for data entry errors in the manual timing sheets.

Silver prefers sheet times over scanner times, so these errors propagate directly to the site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.functions.clock import (
    lenient_reading,
    normalize_time_cell,
    strict_reading,
)
from trailflow.operators.joins import broadcast_if_small, skew_join
from trailflow.race.dimensions import checkpoint_places
from trailflow.race.merge import merge_candidates
from trailflow.race.sheets import runners_with_bib, sheet_times
from trailflow.sources.tables import Race
from trailflow.storage import materialize

_CELL_COLUMNS = ("bib", "tag", "time_text")


def find_conflicting_times(race: Race) -> DataFrame:
    """Find (bib, place) pairs with multiple distinct sheet times, with the time range and the time silver keeps.

    ``kept_at`` and ``time_source`` are null if the bib is unassigned or the place has no checkpoint, because silver
    keeps no time in those cases.
    """
    distinct_times = (
        sheet_times(race)
        .filter(F.isnotnull("bib"))
        .join(broadcast_if_small(race.tag_places), ["sheet", "tag"])
        .groupBy("bib", "place_key", "scanned_at")
        .agg(F.max("priority").alias("priority"), F.count("scanned_at").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    time_stats = {
        "row_count": F.sum("copies"),
        "time_count": F.count("*"),
        "earliest_at": F.min("scanned_at"),
        "latest_at": F.max("scanned_at"),
    }
    extra_aggregates = [aggregate.alias(name) for name, aggregate in time_stats.items()]
    known_bibs = (
        runners_with_bib(race).select("bib", F.lit(True).alias("is_held")).distinct()
    )
    known_places = (
        checkpoint_places(race.stages)
        .select("place_key", F.lit(True).alias("is_staffed"))
        .distinct()
    )
    is_retained = F.col("is_held") & F.col("is_staffed")
    silver_columns = {
        "kept_at": F.when(is_retained, F.col("scanned_at")),
        "time_source": F.when(is_retained, F.col("time_source")),
    }
    return (
        merge_candidates(distinct_times, race, ("bib", "place_key"), extra_aggregates)
        .filter(F.col("time_count") > 1)
        .join(known_bibs, "bib", "left")
        .join(broadcast_if_small(known_places), "place_key", "left")
        .withColumns(silver_columns)
        .select("bib", "place_key", *time_stats, *silver_columns)
    )


def propose_repairs(race: Race) -> DataFrame:
    """Return distinct sheet rows that have an unambiguous fix, with their ``row_count`` and ``repaired_*`` values.

    Bibs are trimmed and stripped of a spreadsheet's trailing ``.0``, and tags are uppercased with spaces removed, but
    only if that turns an unknown value into a known one. A time is normalized if the result is a valid time and
    silver would misparse the original.
    """
    normalized_columns = {
        "tidy_bib": F.regexp_replace(F.trim("bib"), r"\.0\z", ""),
        "tidy_tag": F.upper(F.replace("tag", F.lit(" "))),
        "tidy_time_text": normalize_time_cell(F.col("time_text")),
    }
    dirty_rows = (
        sheet_times(race)
        .withColumns(normalized_columns)
        .filter(F.array(*_CELL_COLUMNS) != F.array(*normalized_columns))
        .groupBy("sheet", *_CELL_COLUMNS, *normalized_columns)
        .agg(F.count("*").alias("row_count"))
    )
    df = materialize(dirty_rows, "untidy-rows")
    known_bibs = runners_with_bib(race).select("bib").distinct()
    for column in ("bib", "tidy_bib"):
        df = skew_join(
            df,
            known_bibs.toDF(column).withColumn(f"known_{column}", F.lit(True)),
            [column],
            "left",
        )
    for column in ("tag", "tidy_tag"):
        tags = race.tag_places.select(
            "sheet", F.col("tag").alias(column), F.lit(True).alias(f"known_{column}")
        )
        df = df.join(broadcast_if_small(tags), ["sheet", column], "left")

    normalized_time = strict_reading(F.col("tidy_time_text"))
    original_time = lenient_reading(F.col("time_text"))
    should_repair = {
        column: F.isnull(f"known_{column}") & F.col(f"known_tidy_{column}")
        for column in ("bib", "tag")
    }
    should_repair["time_text"] = normalized_time.minutes.isNotNull() & (
        F.array(*normalized_time) != F.array(*original_time)
    )
    repaired_columns = {
        f"repaired_{column}": F.coalesce(
            F.when(should_repair[column], F.col(f"tidy_{column}")), column
        )
        for column in _CELL_COLUMNS
    }
    return (
        df.withColumns(repaired_columns)
        .filter(F.array(*_CELL_COLUMNS) != F.array(*repaired_columns))
        .select("sheet", *_CELL_COLUMNS, *repaired_columns, "row_count")
    )
