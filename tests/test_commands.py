"""Tests for the CLI commands that run a single batch or streaming job, and for the race configuration options."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.made_up import make_arrow_table, make_scan, make_small_course, write_tables
from tests.support import collect_sorted_rows
from trailflow import cli
from trailflow.config import Event, Sheet
from trailflow.queries import __main__ as job_command
from trailflow.session import temporary_settings
from trailflow.sources.tables import Race
from trailflow.streaming import __main__ as live_command
from trailflow.streaming.progress import OverdueRunners


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        **make_small_course(),
        checkins=[make_scan(1, "bo", "s1", 31)],
    )


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        job_command.parse_arguments(["--help"])
    assert "age_group_podiums\n      The prize list" in capsys.readouterr().out


def test_prints_schema_and_untruncated_result(spark, data_dir, capsys):
    job_command.run(
        spark, job_command.parse_arguments(["correction_report", "--data", data_dir])
    )
    stdout = capsys.readouterr().out
    assert (
        "correction_note: string" in stdout
        and "CORRECTED:registered=25KM,scanned=10KM,checkpoint=CP1: Ford" in stdout
    )


def test_workflow_preview_prints_corrections(spark, data_dir, tmp_path, capsys):
    argv = [
        "workflow",
        "10km",
        "--source",
        data_dir,
        "--layout",
        "tables",
        "--base",
        str(tmp_path),
        "--preview",
        "5",
    ]
    assert cli.run(spark, cli.parse_arguments(argv)) == 0
    assert (
        "CORRECTED:registered=25KM,scanned=10KM,checkpoint=CP1: Ford"
        in capsys.readouterr().out
    )


def test_saves_result_without_overwriting_existing_output(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "roster")
    options = job_command.parse_arguments(
        ["runner_roster", "--data", data_dir, "--save", output_dir, "--format", "csv"]
    )
    job_command.run(spark, options)
    assert collect_sorted_rows(
        spark.read.csv(output_dir, header=True).filter("runner_id = 'bo'")
    ) == [("bo", "9", "25KM")]
    with pytest.raises(AnalysisException, match="already exists"):
        job_command.run(spark, options)


def test_only_jobs_that_write_tables_accept_output_option(
    spark, data_dir, tmp_path, capsys
):
    argv = ["--data", data_dir, "--output", str(tmp_path)]
    job_command.run(spark, job_command.parse_arguments(["sheet_rejects", *argv]))
    assert (tmp_path / "quarantine").is_dir()
    with pytest.raises(SystemExit):
        job_command.parse_arguments(["runner_roster", *argv])
    assert "writes no tables" in capsys.readouterr().err


def test_streaming_job_processes_backlog_resumes_and_finalises(
    spark, data_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "live")
    argv = [
        "overdue_runners",
        "--data",
        data_dir,
        "--inbox",
        str(inbox),
        "--output",
        output_dir,
    ]
    (inbox / "checkins").mkdir(parents=True)

    def run_overdue_job(scan: tuple, *flags: str) -> list[tuple]:
        pq.write_table(
            make_arrow_table("checkins", [scan]), inbox / f"checkins/{scan[0]}.parquet"
        )
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            live_command.run(spark, live_command.parse_arguments([*argv, *flags]))
        return collect_sorted_rows(
            OverdueRunners(Race.from_folder(spark, data_dir), output_dir)
            .result()
            .select("stage_id")
        )

    assert run_overdue_job(make_scan(1, "ann", "s0", 0)) == []
    assert run_overdue_job(make_scan(2, "ann", "s1", 30), "--final") == [("s1",)]


def test_parses_sheet_times_with_configured_date_and_timezone(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, **make_small_course(), excel_10k=[("10", "8.5", "CP1")]
    )
    argv = ["--data", data_dir, "--day", "2026-07-04", "--zone", "Europe/Berlin"]
    job_command.run(spark, job_command.parse_arguments(["sheet_clock_times", *argv]))
    assert "2026-07-04 06:50:00" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        job_command.parse_arguments(["city_age_stats", *argv])


def test_options_configure_event_and_spark_session():
    command_line = "--base lake --day 2026-03-29 --zone Europe/Berlin --sheet half=21KM --sheet full=42KM --conf a.b=c=d"
    options = cli.parse_arguments(command_line.split())
    sheets = Sheet("half", "21KM", 1), Sheet("full", "42KM", 2)
    assert cli.build_event(options) == Event(date(2026, 3, 29), "Europe/Berlin", sheets)
    assert options.conf == [("a.b", "c=d")]
