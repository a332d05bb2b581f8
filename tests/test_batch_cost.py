"""Tests that the read cost of a small batch does not grow with the amount of stored data."""

from __future__ import annotations

import hashlib
from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest

from tests.made_up import RACE_START, make_scan, make_small_course, write_tables
from tests.support import (
    READ_METRICS_CONF,
    assert_same_rows,
    measure_bytes_read,
    measure_rows_read_by_stage,
)
from trailflow.operators.lookups import write_by_key
from trailflow.plans.incremental import IncrementalSilver
from trailflow.session import temporary_settings
from trailflow.sources.tables import Race
from trailflow.streaming.layers import LiveTimelines
from trailflow.streaming.operations import WrongRouteAlerts
from trailflow.streaming.progress import OverdueRunners

RUNNERS = [hashlib.sha1(b"%d" % number).hexdigest() for number in range(100_000)]
LATE_SCANS = [make_scan(-1, RUNNERS[0], "l2", 40), make_scan(-2, RUNNERS[1], "s1", 41)]


@pytest.fixture(scope="module")
def races(spark, tmp_path_factory) -> list[Race]:
    """Return two races, the second with ten times as many runners and scans."""

    def make_race(num_runners: int) -> Race:
        roster = [
            (runner_id, runner_id[:12], "long") for runner_id in RUNNERS[:num_runners]
        ]
        scans = [
            make_scan(checkin_id, *runner_and_stage, 30)
            for checkin_id, runner_and_stage in enumerate(
                product(RUNNERS[:num_runners], ("l1", "s1"))
            )
        ]
        folder = write_tables(
            tmp_path_factory.mktemp("race"),
            **make_small_course() | {"runners": roster},
            checkins=scans,
        )
        race = Race.from_folder(spark, folder)
        write_by_key(race.runners, f"{folder}/by_id", "runner_id")
        return race.with_tables(runners=spark.read.parquet(f"{folder}/by_id"))

    return [make_race(10_000), make_race(100_000)]


def test_silver_upsert_bytes_read_do_not_scale_with_table_size(spark, races, tmp_path):
    def measure_upsert_bytes(index: int, race: Race) -> int:
        silver = IncrementalSilver(spark, str(tmp_path / str(index)))
        silver.start(race)
        return measure_bytes_read(
            spark, lambda: silver.add_scans(race, late_scans_df, batch_no=2)
        )

    late_scans_df = Race.from_folder(
        spark, write_tables(tmp_path / "late", checkins=LATE_SCANS)
    ).checkins
    small_race_bytes, large_race_bytes = (
        measure_upsert_bytes(*indexed_race) for indexed_race in enumerate(races)
    )
    assert large_race_bytes < 2 * small_race_bytes


def test_large_batch_is_not_reread_to_collect_runner_ids(spark, races, tmp_path):
    scans = [
        make_scan(-index, RUNNERS[index % 5000], "l2", 40) for index in range(50_000)
    ]
    late_scans_df = Race.from_folder(
        spark, write_tables(tmp_path / "late", checkins=scans)
    ).checkins
    silver = IncrementalSilver(spark, str(tmp_path / "silver"))
    silver.start(races[0])
    rows_read = measure_rows_read_by_stage(
        spark, lambda: silver.add_scans(races[0], late_scans_df, batch_no=2)
    )
    assert [row_count for row_count in rows_read if row_count >= len(scans)] == [
        len(scans)
    ]
    assert rows_read.count(5000) == 1
    assert silver.table.changes(2).count() == 5000


@pytest.mark.parametrize("repeats", [4093, 4094, 10_000])
def test_lookup_finds_runner_after_many_hot_key_scans(spark, races, tmp_path, repeats):
    scans = [make_scan(1, RUNNERS[0], "l2", 40)] * repeats + [
        make_scan(2, None, "l2", 41),
        make_scan(3, RUNNERS[1], "l2", 42),
    ]
    late_scans_df = Race.from_folder(
        spark, write_tables(tmp_path, checkins=scans)
    ).checkins
    assert_same_rows(
        races[0].for_runners(late_scans_df).runners.select("runner_id"),
        [(RUNNERS[0],), (RUNNERS[1],)],
    )
    assert (
        races[0].for_runners(late_scans_df.filter("checkin_id < 0")).runners.isEmpty()
    )


def test_edge_case_scans_remove_placeholder_rows_only_for_runners_with_new_checkins(
    spark, tmp_path
):
    course = make_small_course()
    course["runners"] += [("ed", None, "long"), ("gone", "12", "long")]
    silver = IncrementalSilver(spark, str(tmp_path / "silver"))
    silver.start(Race.from_folder(spark, write_tables(tmp_path / "first", **course)))

    course["runners"][-2:] = [("ed", "13", "long"), ("bo", "9", "long")]
    scans = [
        make_scan(1, runner_id, "l1", 30)
        for runner_id in ("bo", "bo", "di", "ed", "gone", "stranger", None)
    ]
    scans += [make_scan(2, "ann", None, None), make_scan(3, "cy", None, 30)]
    updated_race = Race.from_folder(
        spark, write_tables(tmp_path / "second", **course, checkins=scans)
    )
    silver.add_scans(updated_race, updated_race.checkins, batch_no=2)
    silver.add_scans(
        updated_race, updated_race.checkins.filter("checkin_id < 0"), batch_no=3
    )
    silver.add_scans(updated_race, updated_race.checkins.limit(0), batch_no=4)

    scan_time = RACE_START + timedelta(minutes=30)
    unchanged_rows = [(runner_id, None, None, 1) for runner_id in ("ann", "di", "gone")]
    assert_same_rows(
        silver.read().select("runner_id", "checkpoint_id", "scanned_at", "batch_no"),
        [
            *unchanged_rows,
            ("bo", "l1", scan_time, 2),
            ("cy", None, scan_time, 2),
            ("ed", "l1", scan_time, 2),
        ],
    )


@pytest.mark.parametrize("job_class", [LiveTimelines, OverdueRunners, WrongRouteAlerts])
def test_micro_batch_bytes_read_do_not_scale_with_table_size(
    spark, races, tmp_path, job_class
):
    def measure_batch_bytes(index: int, race: Race) -> int:
        job = job_class(race, str(tmp_path / str(index)))
        race.checkins.write.parquet(f"{job.folder}/inbox/checkins/backlog")
        with temporary_settings(
            spark, READ_METRICS_CONF | {"spark.sql.shuffle.partitions": "2"}
        ):
            query = job.start(job.open_inbox(f"{job.folder}/inbox"))
        try:
            query.processAllAvailable()
            late_scans_path = Path(
                write_tables(tmp_path / "late", checkins=LATE_SCANS), "checkins.parquet"
            )

            def process_late_scans() -> None:
                late_scans_path.rename(f"{job.folder}/inbox/checkins/late.parquet")
                while not Path(job.folder, "checkpoint/commits/1").exists():
                    query.processAllAvailable()

            return measure_bytes_read(spark, process_late_scans)
        finally:
            query.stop()

    small_race_bytes, large_race_bytes = (
        measure_batch_bytes(*indexed_race) for indexed_race in enumerate(races)
    )
    assert large_race_bytes < 2 * small_race_bytes
