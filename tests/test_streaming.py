"""Tests for streaming jobs: state across micro-batches, failure recovery and out-of-order data."""

from __future__ import annotations

import json
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import (
    RACE_START,
    make_arrow_table,
    make_scan,
    make_small_course,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)
from trailflow.operators.upsert import AppendTable, UpsertTable
from trailflow.queries import live, live_sql
from trailflow.queries.ingestion_sql import JSON_CHECKINS_SQL
from trailflow.session import temporary_settings
from trailflow.sources.tables import Race
from trailflow.streaming.job import LiveJob, read_input_stream
from trailflow.streaming.layers import (
    LiveBronzeCheckins,
    LivePriorityMerge,
    LiveTimelines,
)
from trailflow.streaming.operations import (
    CheckpointLoad,
    DeviceSessions,
    WrongRouteAlerts,
)
from trailflow.streaming.progress import LiveLeaders, OverdueRunners


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def race(spark, tmp_path) -> Race:
    return Race.from_folder(
        spark, write_tables(tmp_path / "tables", **make_small_course())
    )


def write_and_process_batch(job: LiveJob, *scans: tuple, **tables: list[tuple]) -> None:
    """Write a new file to each input directory and run the job until all available data is processed."""
    streams = {}
    for name in job.streamed_tables:
        input_dir = Path(job.folder, "inbox", name)
        input_dir.mkdir(parents=True, exist_ok=True)
        rows = ({"checkins": scans} | tables).get(name, [])
        pq.write_table(
            make_arrow_table(name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        streams[name] = read_input_stream(job.race.spark, str(input_dir), name)
    job.start(streams, availableNow=True).awaitTermination()


def minutes(count: float):
    return RACE_START + timedelta(minutes=count)


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        (LivePriorityMerge, live_sql.PRIORITY_MERGE_SQL),
        (LiveTimelines, live_sql.LIVE_TIMELINES_SQL),
        (CheckpointLoad, live_sql.CHECKPOINT_LOAD_SQL),
        (DeviceSessions, live_sql.DEVICE_SESSIONS_SQL),
        (LiveLeaders, live_sql.LEADERS_SQL),
        (OverdueRunners, live_sql.OVERDUE_PASSAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_matches_sql_after_out_of_order_data_and_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, job_class, statement
):
    job = job_class(Race.from_folder(spark, awkward_dir), str(tmp_path))
    rows = {
        name: [tuple(row.values()) for row in read_table_rows(awkward_dir, name)]
        for name in job.streamed_tables
    }
    write_and_process_batch(job, **{name: table[::2] for name, table in rows.items()})

    original_upsert = UpsertTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("a crash that is made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        write_and_process_batch(
            job, **{name: table[1::2] for name, table in rows.items()}
        )
    write_and_process_batch(job)
    job.close()
    assert_same_rows(job.result(), run_sql(awkward_dir, statement))


def test_bronze_deduplicates_records_and_tracks_source_file(spark, awkward_dir):
    bronze_rows = collect_sorted_rows(live.stream_bronze_checkins(spark, awkward_dir))
    source_rows = {
        (*row[2:6], row[0])
        for row in collect_sorted_rows(run_sql(awkward_dir, JSON_CHECKINS_SQL))
    }
    assert_same_rows([row[:4] for row in bronze_rows], {row[:4] for row in source_rows})
    assert all(row[:5] in source_rows and row[5] is not None for row in bronze_rows)


def test_emits_one_alert_per_wrong_route_runner(spark, awkward_dir):
    candidates = set(
        collect_sorted_rows(run_sql(awkward_dir, live_sql.WRONG_ROUTE_SCANS_SQL))
    )
    alerts = collect_sorted_rows(live.stream_wrong_route_alerts(spark, awkward_dir))
    assert_same_rows([row[:2] for row in alerts], {row[:2] for row in candidates})
    assert set(alerts) <= candidates


def test_wrong_route_alert_is_appended_in_first_matching_batch(race, tmp_path):
    job = WrongRouteAlerts(race, str(tmp_path))
    write_and_process_batch(
        job, make_scan(1, "bo", "s1", None), make_scan(2, "ann", "s1", 5)
    )
    write_and_process_batch(
        job, make_scan(0, "bo", "s1", 3), make_scan(3, "ann", "l2", 9)
    )
    assert [
        collect_sorted_rows(job.alerts.changes(batch_id).select("checkin_id"))
        for batch_id in (0, 1)
    ] == [[(1,)], [(3,)]]


def test_republishes_only_changed_timelines(race, tmp_path):
    job = LiveTimelines(race, str(tmp_path))
    write_and_process_batch(
        job,
        make_scan(1, "ann", "s1", 30),
        make_scan(2, "cy", "s1", 30),
        make_scan(3, "ann", "s0", 0),
    )
    write_and_process_batch(
        job, make_scan(4, "ann", "s1", 20), make_scan(5, "cy", "s1", 40)
    )
    part_files = (tmp_path / "timelines/changes-0000000001").glob("*.json")
    (timeline,) = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert timeline["bib"] == "10" and [
        entry["checkpointAt"][11:16] for entry in timeline["checkpoints"]
    ] == ["07:00", "07:20"]


def test_quarantines_late_scans_without_duplicates(race, tmp_path):
    job = CheckpointLoad(race, str(tmp_path))
    scans = make_scan(1, "ann", "s1", 5, lag=30), make_scan(
        2, "nobody", "s1", 9, lag=31
    )
    write_and_process_batch(job, *scans, scans[1])
    write_and_process_batch(job, *scans)
    assert collect_sorted_rows(
        race.spark.read.parquet(f"{tmp_path}/late_scans/*").select("checkin_id")
    ) == [(2,)]
    assert_same_rows(
        job.result(), [("s1", minutes(start), 1, 1) for start in (-5, 0, 5)]
    )


def test_late_scan_merges_two_sessions(race, tmp_path):
    job = DeviceSessions(race, str(tmp_path))
    write_and_process_batch(
        job, make_scan(1, "ann", "s1", 0), make_scan(2, "ann", "s1", 10)
    )
    assert job.result().count() == 2
    write_and_process_batch(
        job, make_scan(3, "ann", "s1", 4), make_scan(2, "ann", "s1", 10)
    )
    assert collect_sorted_rows(job.result()) == [(1, minutes(0), minutes(10), 3)]


def test_demoted_leader_is_replaced_by_runner_from_earlier_batch(race, tmp_path):
    job = LiveLeaders(race, str(tmp_path), places=1)

    def get_leaders() -> list[tuple]:
        return collect_sorted_rows(job.result().select("runner_id", "elapsed_ms"))

    write_and_process_batch(
        job,
        make_scan(1, "ann", "s0", 10),
        make_scan(2, "ann", "s1", 30),
        make_scan(3, "cy", "s0", 10),
        make_scan(4, "cy", "s1", 35),
    )
    assert get_leaders() == [("ann", 20 * 60_000)]
    write_and_process_batch(job, make_scan(5, "ann", "s0", 0))
    assert get_leaders() == [("cy", 25 * 60_000)]
    write_and_process_batch(
        job, make_scan(6, "ann", "s1", 0), make_scan(7, "cy", "s1", 9)
    )
    assert get_leaders() == []


def test_overdue_alerts_are_raised_on_timeout_and_withdrawn_by_late_scans(
    race, tmp_path
):
    job = OverdueRunners(race, str(tmp_path))

    def get_statuses() -> dict:
        return {
            (runner, stage): status
            for runner, stage, _, _, status in collect_sorted_rows(job.watch.read())
        }

    write_and_process_batch(
        job, make_scan(1, "ann", "s0", 0), make_scan(2, "cy", "s0", 0)
    )
    assert get_statuses() == {("ann", "s0"): "pending", ("cy", "s0"): "pending"}
    write_and_process_batch(job, make_scan(3, "cy", "s1", 120, lag=1))
    assert get_statuses() == {
        ("ann", "s0"): "overdue",
        ("cy", "s0"): "cleared",
        ("cy", "s1"): "pending",
    }
    job.close()
    job.close()
    write_and_process_batch(job, make_scan(4, "ann", "s2", 60, lag=500))
    assert get_statuses() == {
        ("ann", "s0"): "withdrawn",
        ("cy", "s0"): "cleared",
        ("cy", "s1"): "overdue",
    }
    assert collect_sorted_rows(job.result()) == [("cy", "s1", minutes(120), None)]


def test_running_query_raises_alerts_for_runners_absent_from_batch(race, tmp_path):
    job = OverdueRunners(race, str(tmp_path))
    query = job.start(job.open_inbox(str(tmp_path / "inbox")))

    def process_and_get_overdue(*scans: tuple) -> list[tuple]:
        pq.write_table(make_arrow_table("checkins", scans), tmp_path / "upload")
        (tmp_path / "upload").rename(tmp_path / f"inbox/checkins/{scans[0][0]}.parquet")
        query.processAllAvailable()
        return collect_sorted_rows(job.result().select("runner_id"))

    try:
        assert (
            process_and_get_overdue(
                make_scan(1, "ann", "s0", 0), make_scan(2, "cy", "s0", 30)
            )
            == []
        )
        assert process_and_get_overdue(make_scan(3, "bo", "l0", 120)) == []
        assert process_and_get_overdue(make_scan(4, "bo", "l1", 121)) == [("ann",)]
        assert process_and_get_overdue(make_scan(5, "ann", "s2", 100, lag=60)) == [
            ("cy",)
        ]
    finally:
        query.stop()


def test_stream_clock_advances_monotonically_on_any_upload(race, tmp_path):
    def process_and_get_overdue(*scans: tuple) -> list[tuple]:
        job = OverdueRunners(race, str(tmp_path))
        write_and_process_batch(job, *scans)
        return collect_sorted_rows(job.result().select("runner_id"))

    assert process_and_get_overdue(
        make_scan(1, "ann", "s0", 0),
        make_scan(2, "bo", "l0", 100),
        make_scan(3, None, "s1", 121),
    ) == [("ann",)]
    assert process_and_get_overdue(make_scan(4, "cy", "unknown", 221)) == [
        ("ann",),
        ("bo",),
    ]
    assert process_and_get_overdue(make_scan(5, "cy", "s0", 50)) == [
        ("ann",),
        ("bo",),
        ("cy",),
    ]


def test_raises_alerts_while_stream_is_idle(race, tmp_path):
    job = OverdueRunners(race, str(tmp_path))
    write_and_process_batch(
        job, make_scan(1, "ann", "s0", 0), make_scan(2, "cy", "s0", 30)
    )
    job.review(minutes(121).replace(tzinfo=UTC))
    assert collect_sorted_rows(job.result().select("runner_id")) == [("ann",)]

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job.follow,
            job.open_inbox(str(tmp_path / "inbox")),
            "1 second",
            timedelta(seconds=1),
        )
        deadline = time.monotonic() + 120
        while (
            job.result().count() < 2
            and time.monotonic() < deadline
            and not future.done()
        ):
            time.sleep(0.5)
        for query in race.spark.streams.active:
            query.stop()
        future.result()
    assert collect_sorted_rows(job.result().select("runner_id")) == [("ann",), ("cy",)]
    write_and_process_batch(job, make_scan(3, "ann", "s2", 60, lag=500))
    assert collect_sorted_rows(job.result().select("runner_id")) == [("cy",)]


def test_failure_after_append_does_not_duplicate_records(race, tmp_path, monkeypatch):
    job = LiveBronzeCheckins(race, str(tmp_path))
    write_and_process_batch(
        job,
        json_exports=[("a.json", "checkins", RACE_START, '[{"id": 1}, {"id": 1}, {}]')],
    )
    original_append = AppendTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("a crash that is made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(AppendTable, "append", append_then_fail)
        write_and_process_batch(
            job,
            json_exports=[
                ("b.json", "checkins", RACE_START, '[{"id": 1}, {"id": 2}, {}]')
            ],
        )
    write_and_process_batch(
        job, json_exports=[("c.json", "checkins", RACE_START, '{"id": 2}')]
    )
    bronze_df = race.spark.read.parquet(str(tmp_path / "checkins"))
    assert_same_rows(
        bronze_df.select("checkin_id", "source_file"),
        [(None, "a.json"), (1, "a.json"), (2, "b.json")],
    )


def test_rejects_existing_tables_without_checkpoint(race, tmp_path):
    write_and_process_batch(
        DeviceSessions(race, str(tmp_path / "whole")), make_scan(1, "ann", "s1", 0)
    )
    shutil.copytree(tmp_path / "whole/sessions", tmp_path / "partial/sessions")
    with pytest.raises(RuntimeError, match="no checkpoint"):
        write_and_process_batch(
            DeviceSessions(race, str(tmp_path / "partial")),
            make_scan(2, "ann", "s1", 30),
        )


def test_replay_into_same_directory_is_idempotent(spark, awkward_dir, tmp_path):
    live.stream_checkpoint_load(spark, awkward_dir, str(tmp_path))
    replayed_df = live.stream_checkpoint_load(spark, awkward_dir, str(tmp_path))
    assert_same_rows(replayed_df, run_sql(awkward_dir, live_sql.CHECKPOINT_LOAD_SQL))


@pytest.mark.parametrize("files", [2, 8])
def test_replays_partitioned_table_in_place_with_restart(
    spark, awkward_dir, tmp_path, monkeypatch, files
):
    tables = shutil.copytree(
        awkward_dir, tmp_path / "tables", ignore=shutil.ignore_patterns("checkins.*")
    )
    scans = pq.read_table(Path(awkward_dir, "checkins.parquet"))
    scans = scans.append_column("day", pc.bit_wise_and(scans["checkin_id"], files - 1))
    pq.write_to_dataset(scans, tables / "checkins.parquet", partition_cols=["day"])

    def list_batch_logs() -> list[Path]:
        return list((tmp_path / "live/checkpoint/sources/0").glob("[0-9]"))

    def start_spy(*args, **trigger):
        batch_counts_at_start.append(len(list_batch_logs()))
        return original_start(*args, **trigger)

    original_start = LiveJob.start
    batch_counts_at_start = []
    monkeypatch.setattr(LiveJob, "start", start_spy)
    overdue_df = live.stream_overdue_runners(spark, str(tables), str(tmp_path / "live"))
    assert_same_rows(overdue_df, run_sql(awkward_dir, live_sql.OVERDUE_PASSAGES_SQL))
    assert batch_counts_at_start == [0, 1]
    assert len(list_batch_logs()) == min(files, 3) and all(
        str(tables) in path.read_text() for path in list_batch_logs()
    )
