"""Tests for the output of write jobs and their behavior on reruns, interruptions and invalid arguments."""

from __future__ import annotations

import json
import logging
import os
import random
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import trailflow
from tests.made_up import (
    RACE_START,
    make_scan,
    make_small_course,
    make_workbook,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    measure_bytes_read,
    collect_sorted_rows,
    measure_rows_read_by_stage,
    run_sql,
)
from trailflow import cli, storage
from trailflow.config import DEFAULT_EVENT
from trailflow.operators import joins
from trailflow.plans.bronze import Source, ingest, parsed_tables, raw_files
from trailflow.plans.exports import CheckinsByRoute
from trailflow.plans.gold import read_gold
from trailflow.plans.incremental import IncrementalSilver, StoredRoster
from trailflow.plans.lake import Lake, MissingLayerError
from trailflow.plans.silver import build_silver
from trailflow.plans.workflow import Workflow, build_inventory, read_layer_tables
from trailflow.queries import audits_sql, ingestion, layers, layers_sql, people
from trailflow.race.merge import silver_checkins
from trailflow.session import temporary_settings
from trailflow.sources.schemas import COLLECTIONS
from trailflow.sources.tables import Race
from trailflow.storage import materialize, get_shared_folder, create_small_dataframe

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def read_column_in_file_order(folder: Path, column: str) -> list:
    part_files = sorted(folder.glob("*.parquet"))
    assert len(part_files) > 1
    return [
        value
        for path in part_files
        for value in pq.read_table(path)[column].to_pylist()
    ]


@pytest.fixture
def course_dir(tmp_path) -> str:
    scans = [
        make_scan(1, "ann", "s0", 0),
        make_scan(2, "ann", "s1", 30),
        make_scan(3, "bo", "s1", 31),
        make_scan(4, "di", "l1", 32),
    ]
    sheet_rows = [("10", "7.4", "CP1"), ("10", "7.x", "CP1")]
    return write_tables(
        tmp_path / "tables", **make_small_course(), checkins=scans, excel_10k=sheet_rows
    )


def test_cli_builds_gold_timelines_from_raw_files(tmp_path):
    tables = make_small_course() | {
        "checkins": [make_scan(1, "ann", "s0", 0)[:4], make_scan(2, "bo", "s1", 31)[:4]]
    }
    for table, fields in COLLECTIONS.items():
        records = [
            dict(zip((field.raw_name for field in fields), row))
            for row in tables[table]
        ]
        (tmp_path / f"{table}.json").write_text(
            json.dumps(records, indent=2), encoding="utf-8-sig"
        )
    header = ["BIB", "Time", "Tag"]
    sheets = {"10k": [header, [10, 8.5, "CP1"]], "25k": [header, [9, 9.05, "CP2"]]}
    (tmp_path / "times.xlsx").write_bytes(make_workbook(sheets))
    (tmp_path / "tag_places.csv").write_text(
        "\n".join(["sheet,tag,place_key", *map(",".join, tables["tag_places"])])
    )

    # The package is only on the driver's path, so the driver must ship any helpers that tasks need.
    repo_root = str(Path(trailflow.__file__).parents[1])
    launch_script = f"import runpy, sys; sys.path.insert(0, {repo_root!r}); runpy.run_module('trailflow', {{}}, '__main__')"
    command = [
        sys.executable,
        "-c",
        launch_script,
        "WORKFLOW",
        "10km,25KM",
        "--base",
        tmp_path.as_uri(),
        "--single-file",
    ]
    env = {**os.environ, "APP_ENV": "local", "TZ": "America/New_York", "PYTHONPATH": ""}
    result = subprocess.run(
        command, env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr
    assert "gold 10km: 2 timelines" in result.stderr

    def read_timelines(route: str) -> dict:
        (output_file,) = (tmp_path / "gold" / route).glob("*.json")
        timelines = [json.loads(line) for line in output_file.read_text().splitlines()]
        assert all(list(timeline) == ["bib", "checkpoints"] for timeline in timelines)
        return {
            timeline["bib"]: [
                tuple(entry.values()) for entry in timeline["checkpoints"]
            ]
            for timeline in timelines
        }

    assert read_timelines("10km") == {
        "10": [
            ("s0", "2025-12-06T07:00:00+07:00"),
            ("s1", "2025-12-06T08:50:00+07:00"),
        ],
        "9": [("s1", "2025-12-06T07:31:00+07:00")],
    }
    assert read_timelines("25km") == {"9": [("l2", "2025-12-06T09:05:00+07:00")]}


@pytest.mark.parametrize(
    ("call", "cause"),
    [
        ("silver 10km", "missing"),
        ("gold all", "missing"),
        ("publish 10km", "unknown step"),
        ("bronze ..", "folder"),
    ],
)
def test_invalid_cli_call_logs_cause_and_writes_nothing(
    spark, course_dir, tmp_path, caplog, call, cause
):
    lake_dir = tmp_path / "lake"
    options = cli.parse_arguments(
        [
            *call.split(),
            "--base",
            str(lake_dir),
            "--source",
            course_dir,
            "--layout",
            "tables",
        ]
    )
    assert cli.run(spark, options) == 1
    assert all(word in caplog.text for word in (*call.split(), cause))
    assert not lake_dir.exists()


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (("avro", "runners"), "unknown format"),
        (("EXCEL", "excel_10k"), "sheet name"),
        (("json", "prizes"), "no schema"),
    ],
)
def test_invalid_source_raises_value_error(arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        Source("anywhere", *arguments)


def test_bronze_adds_ingestion_metadata_and_reports_counts(spark, tmp_path, caplog):
    (tmp_path / "sheet.csv").write_text('BIB,Time,Tag\n"1""0",8.5,CP1\n007,,\n')
    lake = Lake(spark, str(tmp_path))
    with caplog.at_level(logging.INFO, "trailflow"):
        counts = ingest(
            lake,
            {"10KM": [Source(str(tmp_path / "sheet.csv"), "CSV", "excel_10k")]},
            job_id="night",
        )
    assert (
        counts == {"10KM": {"excel_10k": 2}}
        and "bronze 10km: 2 excel_10k" in caplog.text
    )
    bronze_df = spark.read.parquet(str(tmp_path / "bronze/10km/excel_10k"))
    metadata_columns = (
        F.col("source_file").endswith("/sheet.csv"),
        F.isnotnull("ingested_at"),
        "job_id",
    )
    assert_same_rows(
        bronze_df.select("bib", *metadata_columns),
        [('1"0', True, True, "night"), ("007", True, True, "night")],
    )


def test_workflow_stops_after_failed_layer(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Workflow(Lake(spark, str(tmp_path / "lake")), str(tmp_path), parsed_tables).run(
            ["10km"]
        )
    assert not (tmp_path / "lake").exists()


def test_resume_reruns_only_incomplete_or_stale_layers(spark, course_dir, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    workflow = Workflow(lake, course_dir, parsed_tables)
    first_run = workflow.run(["10km", "25km"])
    mtimes_before = get_file_mtimes(tmp_path / "lake/bronze") | get_file_mtimes(
        tmp_path / "lake/silver/10km"
    )

    lake.begin("silver", "25km")
    with pytest.raises(MissingLayerError):
        workflow.run_layer("gold", ["25km"])
    resumed_run = workflow.run(["10km", "25km"], resume=True)

    assert resumed_run == {
        "bronze": {},
        **{layer: {"25km": first_run[layer]["25km"]} for layer in ("silver", "gold")},
    }
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "lake").items()


def test_lake_tables_open_without_spark_job_and_match_parquet_files(spark, tmp_path):
    scans = [make_scan(1, "ann", "s1", 30)] * 2 + [make_scan(2, None, None, None)]
    data_dir = write_tables(tmp_path / "tables", **make_small_course(), checkins=scans)
    Workflow(Lake(spark, str(tmp_path)), data_dir, parsed_tables, job_id="night").run(
        ["10km"]
    )

    lake = Lake(spark, str(tmp_path))
    assert (
        measure_rows_read_by_stage(spark, lambda: build_inventory(lake, ["10km"])) == []
    )
    for layer in ("bronze", "silver"):
        for table, table_df in read_layer_tables(lake, layer, "10km").items():
            parquet_df = spark.read.parquet(lake.folder(layer, "10km", table))
            assert table_df.schema == parquet_df.schema
            assert_same_rows(table_df, parquet_df)

    lake.finish("bronze", "10km", {"checkins": 3})
    assert (
        lake.read("bronze", "10km", "checkins").filter("job_id = 'night'").count() == 3
    )


@pytest.mark.parametrize("routes", [["ALL"], ["ALL", "10km"]])
def test_silver_writes_three_tables_and_returns_counts(
    spark, awkward_dir, tmp_path, routes
):
    lake = Lake(spark, str(tmp_path))
    counts = build_silver(lake, Race.from_folder(spark, awkward_dir), routes)["ALL"]
    sql_by_table = {
        "runners": layers_sql.RUNNER_ROSTER_SQL,
        "checkpoints": layers_sql.CHECKPOINT_MAP_SQL,
        "checkins": layers_sql.SILVER_ALL_ROUTES_SQL,
    }
    for table, sql in sql_by_table.items():
        expected = run_sql(awkward_dir, sql)
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "silver/all" / table)), expected
        )
        assert counts[table] == expected.num_rows
    assert (
        counts["corrections"]
        == run_sql(awkward_dir, audits_sql.CORRECTION_REPORT_SQL).num_rows
    )


def test_silver_filters_by_route_without_requiring_sheets(spark, course_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    full_race = Race.from_folder(spark, course_dir)
    build_silver(
        lake,
        Race.from_frames({name: full_race.table(name) for name in COLLECTIONS}),
        ["25km"],
    )
    assert collect_sorted_rows(lake.read("silver", "25KM", "runners")) == [
        ("bo", "9", "25KM"),
        ("di", None, "25KM"),
    ]
    assert [
        row[0]
        for row in collect_sorted_rows(lake.read("silver", "25KM", "checkpoints"))
    ] == ["l1", "l2"]
    assert collect_sorted_rows(lake.read("silver", "25KM", "checkins")) == [
        ("di", None, None, None, None, None, "25KM", "25KM")
    ]


def test_multi_route_run_reads_scans_once(spark, tmp_path):
    rng = random.Random(0)
    scans = [(i, "ann", "s1", rng.randbytes(500).hex()) for i in range(3000)]
    data_dir = write_tables(tmp_path, **make_small_course(), checkins=scans)
    file_size = (tmp_path / "checkins.parquet").stat().st_size
    assert (
        0.9 * file_size
        < measure_bytes_read(spark, lambda: layers.gold_timelines(spark, data_dir))
        < 1.5 * file_size
    )


def test_large_shared_merge_matches_per_route_runs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "DIMENSION_BYTES", 0)
    lake = Lake(spark, str(tmp_path))
    build_silver(lake, Race.from_folder(spark, awkward_dir), ["all", "10km", "25km"])
    all_routes_df, route_10km_df, route_25km_df = (
        lake.read("silver", route, "checkins") for route in ("all", "10km", "25km")
    )
    assert_same_rows(
        all_routes_df, run_sql(awkward_dir, layers_sql.SILVER_ALL_ROUTES_SQL)
    )
    assert_same_rows(
        route_10km_df.union(route_25km_df),
        run_sql(awkward_dir, layers_sql.SILVER_BY_ROUTE_SQL),
    )


def test_bronze_output_is_no_larger_than_zstd_source(spark, tmp_path):
    rng = random.Random(0)
    scans = [make_scan(i, rng.randbytes(12).hex(), "s1", i) for i in range(20_000)]
    source_path = Path(
        write_tables(tmp_path / "tables", checkins=scans), "checkins.parquet"
    )
    pq.write_table(pq.read_table(source_path), source_path, compression="zstd")
    sources = [Source(str(source_path), "parquet", "checkins")]
    ingest(Lake(spark, str(tmp_path)), {"10km": sources, "25km": sources})
    for route in ("10km", "25km"):
        table_dir = tmp_path / "bronze" / route / "checkins"
        assert (
            sum(path.stat().st_size for path in table_dir.glob("*.parquet"))
            <= source_path.stat().st_size
        )
        assert_same_rows(
            pq.read_table(table_dir).select(range(4)), [row[:4] for row in scans]
        )


def test_bronze_reads_shared_table_once_for_all_routes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        checkins=[make_scan(i, "ann", "s1", 1) for i in range(1000)],
    )
    sources = dict.fromkeys(
        ["all", "10km", "25km"],
        [Source(f"{data_dir}/checkins.parquet", "parquet", "checkins")],
    )
    assert (
        1000
        <= sum(
            measure_rows_read_by_stage(
                spark, lambda: ingest(Lake(spark, str(tmp_path)), sources)
            )
        )
        < 1100
    )


@pytest.mark.parametrize("refused", [None, "can_open", "try_copy"])
def test_shared_table_is_overwritten_for_every_route_on_any_storage(
    spark, tmp_path, monkeypatch, refused
):
    if refused:
        monkeypatch.setattr(storage, refused, lambda *paths: False)
    lake, routes = Lake(spark, str(tmp_path / "lake")), ["all", "10km", "kids 50%25 #1"]
    edge_case_rows = [
        ("10", "7.4", "CP1"),
        ("10", "7.4", "CP1"),
        (None, None, None),
        ("", " ", None),
    ]
    for i, rows in enumerate([edge_case_rows, edge_case_rows[1:], []]):
        data_dir = write_tables(tmp_path / str(i), excel_10k=rows)
        with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            ingest(
                lake,
                dict.fromkeys(
                    routes,
                    [Source(f"{data_dir}/excel_10k.parquet", "parquet", "excel_10k")],
                ),
            )
        first_route_rows, *other_route_rows = (
            collect_sorted_rows(lake.read("bronze", route, "excel_10k"))
            for route in routes
        )
        assert_same_rows([row[:3] for row in first_route_rows], rows)
        assert other_route_rows == [first_route_rows, first_route_rows]
        assert all(
            Path(lake.folder("bronze", route, "excel_10k"), "_SUCCESS").exists()
            for route in routes
        )


def test_workbook_is_read_once_for_all_sheets(spark, tmp_path):
    sheets = {"10k": [["BIB"], ["1"]], "25k": [["BIB"], ["2"], ["3"]]}
    file_size = (tmp_path / "times.xlsx").write_bytes(
        make_workbook(sheets, parts={"photo": random.Random(0).randbytes(10**6)})
    )
    sources = {"all": raw_files(str(tmp_path), DEFAULT_EVENT.sheets)[-2:]}
    counts = {}
    assert (
        file_size
        <= measure_bytes_read(
            spark, lambda: counts.update(ingest(Lake(spark, str(tmp_path)), sources))
        )
        < 1.5 * file_size
    )
    assert counts == {"all": {"excel_10k": 1, "excel_25k": 2}}


def test_routes_resolve_by_name_and_gold_all_refreshes_each_route(
    spark, tmp_path, caplog
):
    course = make_small_course()
    course["routes"] += [("kids", "Kids Run"), ("late", "kids run")]
    course["runners"] += [("eve", "5", "kids"), ("fay", "6", "late")]
    scans = [
        make_scan(i, runner_id, None, 5)
        for i, runner_id in enumerate(["ann", "eve", "fay"])
    ]
    path_args = [
        "--base",
        str(tmp_path),
        "--source",
        write_tables(tmp_path / "tables", **course, checkins=scans),
    ]
    for step_args in (
        ["bronze", "all,KIDS RUN,10kn"],
        ["silver", "all,KIDS RUN,10kn"],
        ["gold", "ALL"],
    ):
        assert (
            cli.run(
                spark,
                cli.parse_arguments([*step_args, *path_args, "--layout", "tables"]),
            )
            == 0
        )

    lake = Lake(spark, str(tmp_path))
    assert collect_sorted_rows(read_gold(lake, "kids run").select("route", "bib")) == [
        ("Kids Run", "5")
    ]
    assert (
        "no route is named 10kn" in caplog.text
        and lake.read("silver", "10kn", "runners").count() == 6
    )
    assert sorted(folder.name for folder in (tmp_path / "gold").iterdir()) == [
        "all",
        "kids run",
    ]


def test_strict_gold_publishes_separate_timelines_for_runners_without_bib(
    spark, tmp_path
):
    course = make_small_course()
    course["runners"] += [("ed", None, "long")]
    scans = [
        make_scan(1, "di", "l1", 30),
        make_scan(2, "di", "l2", 90),
        make_scan(3, "ed", "l1", 31),
        make_scan(4, "bo", "l1", 32),
    ]
    cli_args = [
        "workflow",
        "25km",
        "--strict",
        "--base",
        write_tables(tmp_path, **course, checkins=scans),
    ]
    assert cli.run(spark, cli.parse_arguments([*cli_args, "--layout", "tables"])) == 0
    gold_df = read_gold(Lake(spark, str(tmp_path)), "25km", with_runner_id=True)
    assert_same_rows(
        gold_df.select("bib", "runner_id", "checkpoints.checkpointId"),
        [("9", None, ("l1",)), (None, "di", ("l1", "l2")), (None, "ed", ("l1",))],
    )


def test_strict_silver_writes_rejected_times(spark, course_dir, tmp_path):
    layers.silver_strict(spark, course_dir, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "silver/all/rejected_times"))
    ) == [("10k", "10", "7.x", "CP1")]


def test_replace_route_leaves_other_partitions_untouched(spark, course_dir, tmp_path):
    race = Race.from_folder(spark, course_dir)
    table_dir = tmp_path / "checkins"
    table = CheckinsByRoute(spark, str(table_dir))
    table.replace_all(silver_checkins(race.with_sheets([])))
    mtimes_before = get_file_mtimes(table_dir / "corrected_route=25KM")

    table.replace_route(silver_checkins(race), "10KM")
    assert (
        table.read().filter("runner_id = 'ann' AND checkpoint_id = 's1'").count() == 1
    )
    table.replace_route(silver_checkins(race).filter("runner_id = 'di'"), "10KM")
    assert collect_sorted_rows(table.read().select("runner_id")) == [("di",)]
    assert (
        mtimes_before
        and get_file_mtimes(table_dir / "corrected_route=25KM") == mtimes_before
    )


def test_exports_are_globally_sorted_in_file_name_order(spark, small_dir, tmp_path):
    with temporary_settings(spark, NO_COALESCE_CONF):
        row_count = layers.silver_sorted_export(spark, small_dir, str(tmp_path)).count()
        people.user_city_summary(spark, small_dir, str(tmp_path))
    assert read_column_in_file_order(tmp_path / "checkins", "row_no") == list(
        range(1, row_count + 1)
    )
    user_counts = read_column_in_file_order(tmp_path / "city_summary", "user_count")
    assert user_counts == sorted(user_counts, reverse=True)


def test_roster_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        ingestion.roster_upsert(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(ingestion.roster_upsert(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )


def test_reverted_runner_update_counts_as_unchanged(spark, course_dir, tmp_path):
    roster = StoredRoster(spark, str(tmp_path / "roster"))
    roster.start(Race.from_folder(spark, course_dir).runners)

    def upsert_and_get_changes(**bibs: int) -> dict[str, str]:
        body = json.dumps(
            [
                {"id": runner_id, "bibNumber": bib, "route": "short"}
                for runner_id, bib in bibs.items()
            ]
        )
        roster.apply(
            create_small_dataframe(
                spark,
                [("a", RACE_START, body)],
                "file_path string, uploaded_at timestamp, body string",
            )
        )
        return {
            runner_id: change_type
            for runner_id, *_, change_type in collect_sorted_rows(roster.read())
            if change_type != "unchanged"
        }

    assert upsert_and_get_changes(ann=77, cy=11, late=5) == {
        "ann": "updated",
        "late": "inserted",
    }
    assert upsert_and_get_changes(ann=10, late=6) == {"late": "inserted"}


def test_incremental_batch_writes_only_changed_rows(spark, course_dir, tmp_path):
    race = Race.from_folder(spark, course_dir)
    silver = IncrementalSilver(spark, str(tmp_path / "silver"))
    silver.start(race)
    late_scans = [
        make_scan(5, "ann", "s1", 1),
        make_scan(6, "ann", "s0", 5),
        make_scan(7, "bo", "s1", 20),
        make_scan(8, "cy", "s0", None),
    ]
    batch_df = Race.from_folder(
        spark, write_tables(tmp_path / "late", checkins=late_scans)
    ).checkins

    silver.add_scans(race, batch_df, batch_no=2)
    assert_same_rows(
        silver.table.changes(2).select("runner_id", "checkpoint_id", "scanned_at"),
        [
            ("bo", "s1", RACE_START + timedelta(minutes=20)),
            ("cy", "s0", None),
            ("cy", None, None),
        ],
    )
    assert silver.read().filter("runner_id = 'cy'").count() == 1
    silver.add_scans(race, batch_df, batch_no=3)
    assert silver.table.changes(3).count() == 0


def test_materialize_writes_to_session_shared_folder(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )
