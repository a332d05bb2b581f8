"""Merge scanner reads and manual timing sheets into one check-in per runner and checkpoint.

Scans are aggregated by runner and checkpoint before the roster join, and sheet rows by bib and tag. This removes
hot keys (a tag left on a reader, or a bib entered a million times) before the large joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailflow.config import ALL_ROUTES, SCANNER, SCANNER_PRIORITY, Sheet
from trailflow.functions.times import timestamp_literal
from trailflow.operators.joins import (
    broadcast_if_small,
    is_small,
    lookup_join,
    skew_join,
    union_all,
)
from trailflow.operators.priority import preaggregate_candidates, merge_by_priority
from trailflow.race.dimensions import build_checkpoint_map, runner_roster
from trailflow.race.scans import (
    corrected_route,
    is_wrong_route,
    parse_scans,
    with_checkpoint,
    wrong_route_note,
)
from trailflow.race.sheets import (
    LENIENT,
    MergeRules,
    runners_with_bib,
    sheet_times,
    tag_checkpoint_mapping,
)
from trailflow.sources.tables import Race
from trailflow.storage import COMPACT_PARQUET, materialize, estimate_partition_count

SILVER_SCHEMA = (
    "runner_id string, bib_number string, checkpoint_id string, sequence_order long, place_key string, "
    "scanned_at timestamp, corrected_route string, route string"
)
SILVER_COLUMNS = tuple(field.split()[0] for field in SILVER_SCHEMA.split(","))
CHECKIN_KEY = ("runner_id", "checkpoint_id")

# Audit note for check-ins sourced from a sheet.
SHEET_NOTE = "Excel Import"


def scanner_candidates(checkins: DataFrame) -> DataFrame:
    """Return every scan as a merge candidate, including scans of unregistered runners."""
    return parse_scans(checkins).withColumns(
        {"priority": F.lit(SCANNER_PRIORITY), "copies": F.lit(1)}
    )


def sheet_candidates(race: Race, rules: MergeRules = LENIENT) -> DataFrame:
    """Return the earliest time per sheet, bib and tag, joined to every matching runner and checkpoint."""
    earliest_times = (
        sheet_times(race, rules)
        .groupBy("bib", "sheet", "tag", "priority")
        .agg(
            F.min("scanned_at").alias("scanned_at"),
            F.count("scanned_at").alias("copies"),
        )
        .filter(F.isnotnull("scanned_at"))
    )
    return (
        skew_join(runners_with_bib(race), earliest_times, ["bib"])
        .join(broadcast_if_small(tag_checkpoint_mapping(race, rules)), ["sheet", "tag"])
        .select(*CHECKIN_KEY, "priority", "scanned_at", "copies")
    )


def merge_candidates(
    candidates: DataFrame,
    race: Race,
    keys: Sequence[str] = CHECKIN_KEY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Select the best candidate per runner and checkpoint, with the output columns of :func:`merge_by_priority`."""
    priorities = {SCANNER: SCANNER_PRIORITY} | {
        sheet.source: sheet.priority for sheet in race.event.sheets
    }
    return merge_by_priority(candidates, keys, "scanned_at", priorities, also)


def merge_times(
    race: Race, rules: MergeRules = LENIENT, also: Sequence[Column] = ()
) -> DataFrame:
    """Merge all time sources. Null checkpoints group as one key; scans of unregistered runners are retained."""
    sheet_dfs = [sheet_candidates(race, rules)] if race.sheets else []
    return merge_candidates(
        union_all([scanner_candidates(race.checkins), *sheet_dfs]), race, also=also
    )


def merge_times_by_runner(race: Race, rules: MergeRules = LENIENT) -> DataFrame:
    """Return the rows of :func:`merge_times`, partitioned by runner to avoid reshuffling them in the roster join."""
    scans = scanner_candidates(race.checkins)
    if not is_small(scans):
        scans = preaggregate_candidates(scans, CHECKIN_KEY, "scanned_at")
    sheet_dfs = [sheet_candidates(race, rules)] if race.sheets else []
    candidates = union_all([scans, *sheet_dfs])
    num_partitions = max(
        estimate_partition_count(candidates), estimate_partition_count(race.runners)
    )
    return merge_candidates(candidates.repartition(num_partitions, "runner_id"), race)


def _merge_times_for_route(
    race: Race, rules: MergeRules, off_route_checkpoints: DataFrame
) -> DataFrame:
    """Merge times, collapsing each runner's candidates at other routes' checkpoints into one ``elsewhere`` row.

    Those candidates only suppress the runner's placeholder row, so their timestamps are not parsed or shuffled.
    """
    off_route = broadcast_if_small(
        off_route_checkpoints.select("checkpoint_id", F.lit(True).alias("elsewhere"))
    )
    masked_columns = {
        name: F.when(F.isnull("elsewhere"), F.col(name))
        for name in ("checkpoint_id", "scanned_at")
    }

    def mask_off_route(rows: DataFrame) -> DataFrame:
        return rows.join(off_route, "checkpoint_id", "left").withColumns(masked_columns)

    sheet_dfs = [mask_off_route(sheet_candidates(race, rules))] if race.sheets else []
    candidates = union_all(
        [scanner_candidates(mask_off_route(race.checkins)), *sheet_dfs]
    )
    return merge_candidates(candidates, race, keys=(*CHECKIN_KEY, "elsewhere"))


def of_known_runners(rows: DataFrame, race: Race) -> DataFrame:
    """Filter to registered runners. The input should already be aggregated to a few rows per runner."""
    return rows.join(race.runners.select("runner_id"), "runner_id")


def is_sheet_time() -> Column:
    """Return whether a merged check-in's time comes from a manual timing sheet."""
    return F.col("priority") > SCANNER_PRIORITY


def correction_reason() -> Column:
    """Return a resolved check-in's correction reason: its source sheet's label, ``wrong_route``, or null."""
    return F.when(is_sheet_time(), F.col("time_source")).when(
        is_wrong_route(), "wrong_route"
    )


def correction_note() -> Column:
    """Return the audit note for a resolved check-in that has a :func:`correction_reason`."""
    return F.when(is_sheet_time(), SHEET_NOTE).otherwise(wrong_route_note())


def _with_corrected_route(checkins: DataFrame, checkpoints: DataFrame) -> DataFrame:
    return with_checkpoint(checkins, checkpoints).withColumn(
        "corrected_route", corrected_route()
    )


def resolve_checkins(
    race: Race, rules: MergeRules = LENIENT, also: Sequence[Column] = ()
) -> DataFrame:
    """Return registered runners' merged check-ins with roster and checkpoint columns and ``corrected_route``."""
    checkins = lookup_join(
        merge_times(race, rules, also),
        runner_roster(race.runners, race.routes),
        ["runner_id"],
    )
    return _with_corrected_route(
        checkins, build_checkpoint_map(race.stages, race.routes)
    )


def roster_checkins(
    race: Race, rules: MergeRules = LENIENT, route: str = ALL_ROUTES
) -> DataFrame:
    """Return :func:`resolve_checkins` for a route. Runners with no check-ins get a row with null ``time_source``."""
    roster = runner_roster(race.runners, race.routes)
    checkpoints = build_checkpoint_map(race.stages, race.routes)
    if route == ALL_ROUTES:
        checkins = roster.join(merge_times(race, rules), "runner_id", "left")
    else:
        merged = _merge_times_for_route(
            race, rules, checkpoints.filter(F.col("checkpoint_route") != route)
        )
        checkins = roster.join(merged, "runner_id", "left").filter(
            F.isnull("elsewhere")
        )
    return filter_by_route(
        _with_corrected_route(checkins, checkpoints), "corrected_route", route
    )


class Run(NamedTuple):
    """Configuration for one silver run: its route filter (or ``ALL``) and its input sheets."""

    route: str
    sheets: Sequence[Sheet]


def build_checkins_by_run(
    race: Race, rules: MergeRules, runs: Mapping[str, Run]
) -> dict[str, DataFrame]:
    """Build :func:`roster_checkins` for each run, with the silver columns, ``time_source`` and a ``corrected`` flag.

    The merge retains the earliest time per source, so with multiple runs the scans are read, merged and joined to
    the roster only once. Each run then selects its sources from the materialized result without another shuffle.
    """
    race = race.with_sheets(
        dict.fromkeys(sheet for run in runs.values() for sheet in run.sheets)
    )
    if len(runs) == 1:
        ((name, run),) = runs.items()
        is_corrected = correction_reason().isNotNull().alias("corrected")
        return {
            name: roster_checkins(race, rules, run.route).select(
                *SILVER_COLUMNS, "time_source", is_corrected
            )
        }

    roster = runner_roster(race.runners, race.routes)
    checkpoints = build_checkpoint_map(race.stages, race.routes)
    merged = _with_corrected_route(
        roster.join(merge_times_by_runner(race, rules), "runner_id", "left"),
        checkpoints,
    )
    selectors = {
        f"share_{index}": _time_source_for_run(run)
        for index, run in enumerate(runs.values())
    }
    sources = [SCANNER, *(sheet.source for sheet in race.sheets)]
    time_columns = [f"{source}_at" for source in sources]
    merged = merged.withColumns(selectors).select(
        *SILVER_COLUMNS, *time_columns, is_wrong_route().alias("moved"), *selectors
    )
    merged = materialize(
        merged.drop("scanned_at").dropna(how="all", subset=list(selectors)),
        "merge",
        **COMPACT_PARQUET,
    )
    return {
        name: _select_source_checkins(merged, F.col(selector), sources)
        for name, selector in zip(runs, selectors)
    }


def _time_source_for_run(run: Run) -> Column:
    """Return a struct selecting a merged row's ``time_source`` for a run, or null if the run excludes the row.

    For a runner with no candidates in the run, one row gets a struct with a null source and becomes the placeholder.
    """
    sources = [
        sheet.source
        for sheet in sorted(run.sheets, key=lambda sheet: sheet.priority, reverse=True)
    ] + [SCANNER]

    def build_selector(source: str | None) -> Column:
        return F.struct(F.lit(source).alias("time_source"))

    def is_on_route(column: str) -> Column:
        return F.lit(True) if run.route == ALL_ROUTES else F.col(column) == run.route

    selectors = [
        F.when(F.col(f"{name}_candidates") > 0, build_selector(name))
        for name in sources
    ]
    num_candidates = sum(F.col(f"{name}_candidates") for name in sources)
    window = Window.partitionBy("runner_id")
    has_no_candidates = F.coalesce(F.max(num_candidates).over(window), F.lit(0)) == 0
    is_max_checkpoint = F.col("checkpoint_id").eqNullSafe(
        F.max("checkpoint_id").over(window)
    )
    placeholder = F.when(
        has_no_candidates & is_max_checkpoint & is_on_route("route"),
        build_selector(None),
    )
    return placeholder.when(is_on_route("corrected_route"), F.coalesce(*selectors))


def _select_source_checkins(
    merged: DataFrame, selector: Column, sources: Sequence[str]
) -> DataFrame:
    is_checkin = selector["time_source"].isNotNull()
    columns = {
        name: F.when(is_checkin, F.col(name))
        for name in ("checkpoint_id", "sequence_order", "place_key")
    }
    source_times = [
        F.when(selector["time_source"] == source, F.col(f"{source}_at"))
        for source in sources
    ]
    columns |= {
        "scanned_at": F.coalesce(*source_times),
        "time_source": selector["time_source"],
    }
    columns["corrected_route"] = F.when(is_checkin, F.col("corrected_route")).otherwise(
        F.col("route")
    )
    columns["corrected"] = is_checkin & (
        (selector["time_source"] != SCANNER) | F.col("moved")
    )
    return (
        merged.filter(selector.isNotNull())
        .withColumns(columns)
        .select(*SILVER_COLUMNS, "time_source", "corrected")
    )


def apply_bib_rule(
    checkins: DataFrame, race: Race, rules: MergeRules, route: str
) -> DataFrame:
    """Convert the output of :func:`roster_checkins` to silver rows with their ``time_source``.

    Results are published by bib, so a runner without one gets a single placeholder row unless ``rules`` overrides it.
    """
    checkins = checkins.select(*SILVER_COLUMNS, "time_source")
    if rules.keep_runners_without_bib:
        return checkins
    without_bib = filter_by_route(
        runner_roster(race.runners, race.routes), "route", route
    ).filter(F.isnull("bib_number"))
    placeholder_rows = without_bib.withColumn("corrected_route", F.col("route"))
    return union_all([checkins.filter(F.isnotnull("bib_number")), placeholder_rows])


def silver_checkins(
    race: Race, rules: MergeRules = LENIENT, route: str = ALL_ROUTES
) -> DataFrame:
    """Build silver check-ins for one route or all routes. With ``ALL``, every runner has at least one row."""
    return apply_bib_rule(roster_checkins(race, rules, route), race, rules, route)


def filter_by_route(rows: DataFrame, column: str, route: str) -> DataFrame:
    """Filter rows by exact route match, or return all rows for ``ALL``."""
    return rows if route == ALL_ROUTES else rows.filter(F.col(column) == route)


def revised_checkins(race: Race, provisional_at: datetime) -> DataFrame:
    """Return the timed check-ins published by the per-route runs, where each route uses only its own sheets.

    ``previous_at`` is the earliest time among scans uploaded before ``provisional_at``, if any. The merge retains
    the earliest time per source, so one pass over the scans covers all routes and both snapshots.
    """
    is_provisional = F.col("created_at") < timestamp_literal(provisional_at)
    by_priority = sorted(
        race.event.sheets, key=lambda sheet: sheet.priority, reverse=True
    )
    overrides = [
        F.when(F.col("corrected_route") == sheet.route, F.col(f"{sheet.source}_at"))
        for sheet in by_priority
    ]
    return (
        resolve_checkins(
            race,
            also=[
                F.min(F.when(is_provisional, F.col("scanned_at"))).alias("previous_at")
            ],
        )
        .withColumn("scanned_at", F.coalesce(*overrides, f"{SCANNER}_at"))
        .filter(F.col("corrected_route").isin(*race.event.routes))
        .dropna(subset=["bib_number", "scanned_at"])
        .select(*SILVER_COLUMNS, "previous_at")
    )
