"""Tests that sketch-based jobs match the exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.made_up import make_arrow_table
from tests.support import collect_sorted_rows, run_sql, read_table_rows
from trailflow.queries import audits, results
from trailflow.queries.results_sql import EXACT_PLACE_VISITORS_SQL, SORTED_LEG_TIMES_SQL


@pytest.fixture(params=["race_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_visitor_counts_per_place_and_hour_are_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in collect_sorted_rows(run_sql(data_dir, EXACT_PLACE_VISITORS_SQL))
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(results.approx_place_visitors(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_leg_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in collect_sorted_rows(run_sql(data_dir, SORTED_LEG_TIMES_SQL))
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(results.approx_leg_percentiles(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for leg, times in exact.items():
        assert list(estimated[leg]) == sorted(estimated[leg])
        rank_tolerance = 0.005 * len(times) + 1
        for quantile, time in zip((0.1, 0.5, 0.9, 0.99), estimated[leg]):
            assert time in times
            assert (
                bisect_left(times, time) + 1 - rank_tolerance
                <= quantile * len(times)
                <= bisect_right(times, time) + rank_tolerance
            )


def test_detects_all_hot_keys_and_excludes_rare_keys(spark, data_dir):
    scans = read_table_rows(data_dir, "checkins")
    columns = ("runner_id", "checkpoint_id", "device_id")
    exact = Counter(
        (column, str(row[column]))
        for row in scans
        for column in columns
        if row[column] is not None
    )
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_rows(audits.approx_hot_scan_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * len(scans)
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert exact[key] >= 0.005 * len(scans) and abs(
            estimate - exact[key]
        ) <= 0.002 * len(scans)


def test_string_column_profile_is_within_tolerance(spark, data_dir):
    exact = {}
    for table in ("runners", "checkins", "excel_10k", "excel_25k"):
        rows = read_table_rows(data_dir, table)
        for column in (
            field.name
            for field in make_arrow_table(table, []).schema
            if field.type == "string"
        ):
            values = [row[column] for row in rows if row[column] is not None]
            blank_count = sum(not value.strip(" ") for value in values)
            max_length = max(map(len, values), default=None)
            exact[
                table,
                column,
                len(rows),
                len(rows) - len(values),
                blank_count,
                max_length,
            ] = len(set(values))
    estimated = {
        row[:6]: row[6]
        for row in collect_sorted_rows(audits.approx_bronze_profile(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03)
