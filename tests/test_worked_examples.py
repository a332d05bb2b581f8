"""Tests on small races with hand-computed expected results. Each race starts at 07:00 local time."""

from __future__ import annotations

import json
from datetime import timedelta

from tests.made_up import RACE_START, make_scan, make_small_course, write_tables
from tests.support import assert_same_rows
from trailflow.queries import audits, ingestion, layers, results


def minutes(count: float):
    return RACE_START + timedelta(minutes=count)


def test_silver_by_route_uses_each_routes_own_sheet_and_checkpoint_scans(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        **make_small_course(),
        checkins=[
            make_scan(1, "ann", "s1", 30),
            make_scan(2, "bo", "s1", 35),
            make_scan(3, "bo", "s1", 31),
            make_scan(4, "di", "l1", 32),
        ],
        excel_10k=[("10", "7.4", "CP1")],
        excel_25k=[("10", "7.5", "CP1")],
    )
    assert_same_rows(
        layers.silver_by_route(spark, data_dir).select(
            "runner_id", "checkpoint_id", "scanned_at", "corrected_route"
        ),
        [
            ("ann", "s1", minutes(40), "10KM"),
            ("ann", "l1", minutes(50), "25KM"),
            ("bo", "s1", minutes(31), "10KM"),
            ("cy", None, None, "10KM"),
            ("di", None, None, "25KM"),
        ],
    )


def test_republishes_timeline_only_if_serialized_content_changes(spark, tmp_path):
    runners = [
        ("a", "shared", "short"),
        ("b", "shared", "short"),
        ("c", "split", "short"),
        ("d", "late", "short"),
    ]
    early_reads = [("a", 30), ("c", 30.01)]
    late_reads = [("a", 20), ("b", 30), ("c", 30.005), ("d", 40)]
    scans = [
        make_scan(n, runner, "s1", minute)
        for n, (runner, minute) in enumerate(early_reads)
    ]
    scans += [
        make_scan(n, runner, "s1", minute, lag=600)
        for n, (runner, minute) in enumerate(late_reads, len(early_reads))
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        **make_small_course() | {"runners": runners},
        checkins=scans,
    )

    changes_df = layers.timeline_changes(spark, data_dir, str(tmp_path))
    assert_same_rows(
        changes_df, [("10KM", "shared", "changed", 1, 0), ("10KM", "late", "new", 1, 0)]
    )
    part_files = (tmp_path / "changed_timelines").glob("*.json")
    timelines = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    published = {
        timeline["bib"]: [
            entry["checkpointAt"][11:16] for entry in timeline["checkpoints"]
        ]
        for timeline in timelines
    }
    assert published == {"shared": ["07:20", "07:30"], "late": ["07:40"]}


def test_repairs_only_unambiguous_data_entry_errors(spark, tmp_path):
    # Synthetic, intentionally malformed cell values.
    repairs = {
        ("10.0", "7.3", "CP1"): ("10", "7.3", "CP1"),
        (" 11 ", "7:30", "cp 1"): ("11", "7.30", "CP1"),
        ("99.0", "830", "cp7"): ("99.0", "8.30", "cp7"),
        (None, "๗.๑๐", None): (None, "7.10", None),
        ("10", " 9.1 ", "CP1"): ("10", "9.1", "CP1"),
    }
    unchanged_rows = [
        ("10", " 9.10 ", "CP1"),
        ("10", "DNF", "CP1"),
        ("99.0", "25:99", "cp2"),
        (None, None, None),
    ]
    data_dir = write_tables(
        tmp_path, **make_small_course(), excel_10k=[*repairs, *repairs, *unchanged_rows]
    )
    sheet_cols = ("bib", "time_text", "tag")
    repairs_df = audits.sheet_repairs(spark, data_dir).select(
        *sheet_cols, *(f"repaired_{c}" for c in sheet_cols), "row_count"
    )
    assert_same_rows(
        repairs_df, [(*raw, *repaired, 2) for raw, repaired in repairs.items()]
    )


def test_sheet_conflict_requires_distinct_times_at_same_place(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **make_small_course(),
        excel_10k=[
            ("10", "7.1", "CP1"),
            ("10", "7.10", "CP1"),
            ("11", "7.2", "CP1"),
            ("11", "7.x", "CP1"),
        ],
        excel_25k=[
            ("10", "7.3", "CP1"),
            ("10", "8.3", "CP1"),
            ("11", "7.2", "CP1"),
            ("11", "9", "CP2"),
        ],
    )
    expected_conflict = (
        "10",
        "Ford",
        4,
        3,
        minutes(10),
        minutes(90),
        minutes(30),
        "sheet_25k",
    )
    assert_same_rows(audits.sheet_conflicts(spark, data_dir), [expected_conflict])


def test_corrects_all_scans_from_scanner_with_clock_skew(spark, tmp_path):
    runners = [(f"r{n}", str(n), "short") for n in range(10)]
    scans = [
        make_scan(n, f"r{n}", "s1", 30 + n + (7 if n % 2 else 0), device=n % 2)
        for n in range(10)
    ]
    data_dir = write_tables(
        tmp_path,
        **make_small_course() | {"runners": runners},
        checkins=[
            *scans,
            scans[1],
            make_scan(10, "stranger", "s1", 47),
            make_scan(11, "r1", "s1", None),
        ],
        excel_10k=[(str(n), f"7.{30 + n}", "CP1") for n in range(10)],
    )
    adjusted_df = audits.clock_adjusted_scans(spark, data_dir).select(
        "checkin_id", "adjusted_at"
    )
    assert_same_rows(adjusted_df, [(n, minutes(30 + n)) for n in (1, 3, 5, 7, 9, 10)])


def test_sheet_conflict_has_null_kept_at_without_silver_match(spark, tmp_path):
    course = make_small_course()
    course["tag_places"] += [("10k", "CP9", "Nowhere")]
    sheet_rows = [
        (bib, time_text, tag)
        for bib, tag in (("?", "CP1"), ("10", "CP9"))
        for time_text in ("7.1", "7.2")
    ]
    conflicts_df = audits.sheet_conflicts(
        spark, write_tables(tmp_path, **course, excel_10k=sheet_rows)
    )
    assert_same_rows(
        conflicts_df.select("bib", "kept_at", "time_source"),
        [("?", None, None), ("10", None, None)],
    )


def test_clock_skew_correction_is_unbiased_and_falls_back_to_server_time(
    spark, tmp_path
):
    # Each runner passes 30 seconds after the minute recorded on the sheet, and upload latency is six seconds.
    device_configs = {
        0: (0, "s1"),
        1: (7, "s1"),
        2: (420, "s2"),
        3: (-25 * 365 * 1440, "s2"),
    }
    scans = [
        make_scan(
            n,
            f"r{n}",
            stage,
            30.5 + n + skew_minutes,
            device=n % 4,
            lag=0.1 - skew_minutes,
        )
        for n in range(20)
        for skew_minutes, stage in [device_configs[n % 4]]
    ]
    data_dir = write_tables(
        tmp_path,
        **make_small_course()
        | {"runners": [(f"r{n}", str(n), "short") for n in range(20)]},
        checkins=[*scans, make_scan(99, "r0", "s2", 90, device=9, lag=3 * 1440)],
        excel_10k=[(str(n), f"7.{30 + n}", "CP1") for n in range(20)],
    )
    adjusted_df = audits.clock_adjusted_scans(spark, data_dir).select(
        "checkin_id", "adjusted_at", "evidence"
    )
    evidence_by_device = {1: "sheets", 2: "server", 3: "server"}
    assert_same_rows(
        adjusted_df,
        [(n, minutes(30.5 + n), evidence_by_device[n % 4]) for n in range(20) if n % 4],
    )


def test_duplicate_sheet_rows_each_produce_checkins(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **make_small_course(),
        excel_10k=[("10", "7.1", "CP1")] * 513 + [("11", "8", "CP1")],
    )
    counts_df = (
        layers.sheet_scans(spark, data_dir)
        .groupBy("runner_id", "checkpoint_id")
        .count()
    )
    assert_same_rows(
        counts_df,
        [("ann", "s1", 513), ("ann", "l1", 513), ("cy", "s1", 1), ("cy", "l1", 1)],
    )


def test_source_reconciliation_accounts_for_every_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **make_small_course(),
        checkins=[
            make_scan(1, "ann", "s0", 0),
            make_scan(2, "ann", "s1", 30),
            make_scan(3, "di", "l1", 32),
            make_scan(4, "who", "s1", 9),
        ],
        excel_10k=[("10", "7.4", "CP1"), ("11", "7.4", "CP1"), ("10", "7.x", "CP1")],
        excel_25k=[("10", "7.5", "CP1"), ("77", "7.5", "CP2")],
    )
    assert_same_rows(
        audits.source_reconciliation(spark, data_dir),
        [
            ("scanner", 4, 1, 3, 1, 1, 1),
            ("sheet_10k", 3, 1, 4, 2, 0, 2),
            ("sheet_25k", 2, 1, 2, 0, 0, 2),
        ],
    )


def test_mistyped_bib_matches_nearest_scan_of_similar_bib(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **make_small_course(),
        checkins=[
            make_scan(1, "ann", "s1", 32),
            make_scan(2, "cy", "l1", 29.5),
            make_scan(3, "bo", "s1", 30),
        ],
        excel_10k=[
            ("12", "7.3", "CP1"),
            ("12", "7.35", "CP1"),
            ("10", "7.3", "CP1"),
            ("345", "7.3", "CP1"),
        ],
    )
    expected_suggestion = ("10k", "12", "CP1", "7.3", "cy", "11", 30_000, 2)
    assert_same_rows(
        audits.sheet_bib_suggestions(spark, data_dir), [expected_suggestion]
    )


def test_interpolates_missing_passages_by_distance(spark, tmp_path):
    scans = [
        make_scan(1, "bo", "l0", 0),
        make_scan(2, "bo", "l3", 250),
        make_scan(3, "ann", "s0", 9),
        make_scan(4, "ann", "s2", 9),
    ]
    assert_same_rows(
        results.estimated_passages(
            spark, write_tables(tmp_path, **make_small_course(), checkins=scans)
        ),
        [
            ("bo", "l1", "l0", "l3", RACE_START, 40 * 60_000.0),
            ("bo", "l2", "l0", "l3", RACE_START, 150 * 60_000.0),
        ],
    )


def test_route_switch_requires_two_stages_and_no_tie(spark, tmp_path):
    stages_by_runner = {
        "ann": ["s0", "l1", "l2"],
        "bo": ["s1", "s1"],
        "cy": ["s0", "s1", "l1", "l2"],
    }
    reads = [
        (runner, stage)
        for runner, stages in stages_by_runner.items()
        for stage in stages
    ]
    data_dir = write_tables(
        tmp_path,
        **make_small_course(),
        checkins=[make_scan(n, *read, n) for n, read in enumerate(reads)],
    )
    assert_same_rows(
        audits.route_switchers(spark, data_dir), [("ann", "short", "long", 2, 1)]
    )


def test_funnel_counts_runner_at_all_stages_up_to_furthest(spark, tmp_path):
    scans = [
        make_scan(1, "ann", "s0", 0),
        make_scan(2, "ann", "s2", 70),
        make_scan(3, "cy", "s1", 30),
        make_scan(4, "bo", "l0", None),
    ]
    funnel_df = results.course_funnel(
        spark, write_tables(tmp_path, **make_small_course(), checkins=scans)
    )
    short_route_rows = [
        ("s0", 2, 1, 2, 0, 0.5),
        ("s1", 2, 1, 2, 1, 0.5),
        ("s2", 2, 1, 1, 1, 1.0),
    ]
    assert_same_rows(
        funnel_df.drop("route_id", "sequence_order"),
        short_route_rows + [(f"l{n}", 2, 0, 0, 0, None) for n in range(4)],
    )


def test_split_matrix_formats_merged_times_as_utc_plus_7_in_any_year(spark, tmp_path):
    scans = [
        make_scan(1, "ann", "s1", 30),
        make_scan(2, "bo", "l2", 90.5),
        (3, "cy", "s1", "1900-01-01T00:00:00.000Z"),
    ]
    data_dir = write_tables(
        tmp_path,
        **make_small_course(),
        checkins=scans,
        excel_10k=[("10", "7.4", "CP1")],
    )
    assert_same_rows(
        results.split_matrix(spark, data_dir).select("runner_id", "cp1", "cp2"),
        [
            ("ann", "07:40:00", None),
            ("bo", None, "08:30:30"),
            ("cy", "07:00:00", None),
            ("di", None, None),
        ],
    )


def test_cutoff_breach_requires_net_time_strictly_over_limit(spark, tmp_path):
    reads = [("ann", "s0", 10), ("ann", "s1", 70), ("cy", "s1", 99)]
    reads += [("bo", "l0", 0), ("bo", "l1", 61), ("bo", "l3", 376)]
    data_dir = write_tables(
        tmp_path,
        **make_small_course(),
        checkins=[make_scan(n, *read) for n, read in enumerate(reads)],
    )
    assert_same_rows(
        audits.cutoff_breaches(spark, data_dir).drop("runner_id", "bib_number"),
        [
            ("l1", minutes(61), 3600, 60_000, True, True),
            ("l3", minutes(376), 22_500, 60_000, False, False),
        ],
    )


def test_scan_joins_to_roster_version_effective_at_scan_time(spark, tmp_path):
    uploads = [("a", 10, 10), ("b", 20, 76), ("c", 20, 77), ("d", 40, 10)]
    files = [
        (
            name,
            "runners",
            minutes(minute),
            json.dumps({"id": "ann", "bibNumber": bib, "route": "short"}),
        )
        for name, minute, bib in uploads
    ]
    scans = [
        make_scan(1, "ann", "s0", 19),
        make_scan(2, "ann", None, 20),
        make_scan(3, "ann", "s1", 39),
        make_scan(4, "ann", "s1", None),
    ]
    data_dir = write_tables(
        tmp_path, **make_small_course(), checkins=scans * 2, json_exports=files
    )
    assert_same_rows(
        ingestion.roster_history(spark, data_dir)
        .filter("runner_id = 'ann'")
        .drop("runner_id", "route_id"),
        [
            (1, "10", None, minutes(20), None, 1),
            (2, "77", minutes(20), minutes(40), "c", 2),
            (3, "10", minutes(40), None, "d", 0),
        ],
    )
