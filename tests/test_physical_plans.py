"""Tests for the physical plan properties that jobs need to scale to large, skewed tables."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from trailflow.config import DEFAULT_EVENT
from trailflow.operators import joins
from trailflow.queries import audits, ingestion, layers, people, results
from trailflow.race.merge import (
    merge_times_by_runner,
    revised_checkins,
    silver_checkins,
)
from trailflow.sources.tables import Race


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that plans as if all tables that grow with the race were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def silver(spark, data_dir):
    return silver_checkins(Race.from_folder(spark, data_dir))


def silver_of_one_route(spark, data_dir):
    return silver_checkins(Race.from_folder(spark, data_dir), route="10KM")


def provisional_and_final(spark, data_dir):
    return revised_checkins(
        Race.from_folder(spark, data_dir),
        DEFAULT_EVENT.midnight + layers.PROVISIONAL_AT,
    )


def get_downstream_operators(plan: str, table: str) -> list[list[str]]:
    """Return the plan lines from each FileScan of the table up to the root, one list per scan."""
    lines = [(re.search(r"[A-Z]", line).start(), line) for line in plan.splitlines()]
    paths = []
    for index, (depth, line) in enumerate(lines):
        if "FileScan" in line and f"/{table}.parquet" in line:
            paths.append([line])
            for prev_depth, prev_line in reversed(lines[:index]):
                if prev_depth < depth:
                    depth = prev_depth
                    paths[-1].append(prev_line)
    return paths


@pytest.mark.parametrize(
    "job",
    [
        silver,
        silver_of_one_route,
        provisional_and_final,
        audits.correction_report,
        audits.merged_scans_audit,
        audits.source_reconciliation,
        audits.scan_status_matrix,
        audits.missed_checkpoints,
        audits.backward_times,
        audits.route_switchers,
        audits.scan_bursts,
        results.age_group_podiums,
        results.runner_last_seen,
        results.participation_cube,
        results.leg_splits,
        results.split_matrix,
        results.estimated_passages,
        results.course_funnel,
        results.place_throughput,
        results.leg_occupancy,
    ],
)
def test_checkins_are_read_once_and_aggregated_before_first_shuffle(
    large, small_dir, job
):
    plan = get_physical_plan(job(large, small_dir))
    (path,) = get_downstream_operators(plan, "checkins")
    first_shuffle_index = next(
        index for index, line in enumerate(path) if "Exchange" in line
    )
    assert "Aggregate" in path[first_shuffle_index - 1]
    assert "note" not in path[0]
    for large_table in ("checkins", "runners", "excel_10k", "excel_25k"):
        assert not any(
            "BroadcastExchange" in line
            for path in get_downstream_operators(plan, large_table)
            for line in path
        )
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_merge_and_roster_join_shuffle_checkins_once(large, small_dir, monkeypatch):
    monkeypatch.setattr(joins, "DIMENSION_BYTES", 0)
    race = Race.from_folder(large, small_dir)
    (path,) = get_downstream_operators(
        get_physical_plan(
            race.runners.join(merge_times_by_runner(race), "runner_id", "left")
        ),
        "checkins",
    )
    assert re.findall("MapInArrow|Exchange", "".join(path)) == [
        "MapInArrow",
        "Exchange",
    ]


def test_monthly_login_filters_are_pushed_down(large, small_dir):
    ((scan, *_),) = get_downstream_operators(
        get_physical_plan(people.logins_per_user_month(large, small_dir)), "access_log"
    )
    for pushed_filter in (
        "EqualTo(event_name,login)",
        "GreaterThanOrEqual(logged_at",
        "LessThan(logged_at",
    ):
        assert pushed_filter in scan


def test_podiums_apply_window_group_limit_before_shuffle(large, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(results.age_group_podiums(large, small_dir)),
    )


@pytest.mark.parametrize(
    "job", [ingestion.json_checkins_read, ingestion.json_field_census]
)
def test_json_bodies_are_parsed_once(large, small_dir, job):
    assert get_physical_plan(job(large, small_dir)).count("from_json(") == 1


def test_roster_is_broadcast_only_when_small(spark, large, small_dir):
    def broadcasts_roster(session) -> bool:
        (path,) = get_downstream_operators(
            get_physical_plan(layers.corrected_scans(session, small_dir)), "runners"
        )
        return any("BroadcastExchange" in line for line in path)

    assert broadcasts_roster(spark) and not broadcasts_roster(large)
