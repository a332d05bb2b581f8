"""Tests for held-out model quality and for leakage of a runner's own label into their score."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.made_up import make_scan, make_small_course, write_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from trailflow.models.forecasts import forecast_dropouts, forecast_finish_times
from trailflow.models.suspicion import _compute_lockstep
from trailflow.queries import learning
from trailflow.queries.learning_sql import (
    FORECAST_OUTCOMES_SQL,
    LEG_SHARES_SQL,
    SHADOWING_SQL,
)
from trailflow.sources.tables import Race
from trailflow.storage import create_small_dataframe


def test_finish_forecast_beats_route_median_baseline(spark, race_dir):
    forecast = forecast_finish_times(Race.from_folder(spark, race_dir))
    starters = run_sql(race_dir, FORECAST_OUTCOMES_SQL)
    scores = forecast.scores.toArrow()
    assert_same_rows(
        scores.select(["runner_id", "actual_ms"]),
        starters.select(["runner_id", "actual_ms"]),
    )

    pdf = (
        starters.to_pandas()
        .merge(scores.drop_columns("actual_ms").to_pandas())
        .dropna()
    )
    error = (abs(pdf.predicted_ms - pdf.actual_ms) / pdf.actual_ms).median()
    baseline_error = (
        abs(pdf.groupby("route_id").actual_ms.transform("median") - pdf.actual_ms)
        / pdf.actual_ms
    ).median()
    assert error <= 0.75 * baseline_error
    assert forecast.quality == pytest.approx(
        {"error": error, "baseline_error": baseline_error}, abs=0.01
    )


def test_dropout_risk_meets_auc_threshold_and_is_calibrated(spark, race_dir):
    forecast = forecast_dropouts(Race.from_folder(spark, race_dir))
    scores = forecast.scores.toArrow()
    starters = run_sql(race_dir, FORECAST_OUTCOMES_SQL)
    assert_same_rows(
        scores.drop_columns("risk"), starters.select(["runner_id", "dropped_out"])
    )

    pdf = scores.to_pandas()
    concordance = np.sign(
        np.subtract.outer(
            pdf.risk[pdf.dropped_out].to_numpy(), pdf.risk[~pdf.dropped_out].to_numpy()
        )
    )
    auc = (concordance.mean() + 1) / 2
    assert auc >= 0.7 and forecast.quality["area_under_roc"] == pytest.approx(
        auc, abs=0.002
    )
    assert pdf.risk.mean() == pytest.approx(pdf.dropped_out.mean(), abs=0.01)


@pytest.mark.parametrize("forecast", [forecast_finish_times, forecast_dropouts])
def test_forecast_scores_edge_case_runners_without_label_leakage(
    spark, awkward_dir, forecast
):
    race = Race.from_folder(spark, awkward_dir)
    starters = collect_sorted_rows(run_sql(awkward_dir, FORECAST_OUTCOMES_SQL))
    finisher = next(runner for runner, _, actual_ms, _ in starters if actual_ms)
    is_own_finish_scan = F.equal_null("runner_id", F.lit(finisher)) & F.col(
        "checkpoint_id"
    ).endswith("finish")

    scores = {row[0]: row[2] for row in collect_sorted_rows(forecast(race).scores)}
    masked_race = race.with_tables(checkins=race.checkins.where(~is_own_finish_scan))
    masked_scores = {
        row[0]: row[2] for row in collect_sorted_rows(forecast(masked_race).scores)
    }
    assert scores.keys() == {row[0] for row in starters}
    assert all(0 < score < float("inf") for score in scores.values())
    assert masked_scores[finisher] == pytest.approx(
        scores[finisher], rel=1e-6
    ) and masked_scores != pytest.approx(scores, rel=1e-6)


@pytest.mark.parametrize("forecast", [forecast_finish_times, forecast_dropouts])
def test_forecast_scores_race_with_no_finishers(spark, tmp_path, forecast):
    scans = [
        make_scan(0, runner, stage, minute)
        for runner in ("ann", "cy")
        for stage, minute in (("s0", 0), ("s1", 30))
    ]
    scans += [make_scan(1, "bo", "l0", 0), make_scan(2, "bo", "l1", 20)]
    scores = collect_sorted_rows(
        forecast(
            Race.from_folder(
                spark, write_tables(tmp_path, **make_small_course(), checkins=scans)
            )
        ).scores
    )
    assert len(scores) == 3 and all(0 < row[2] < float("inf") for row in scores)


def test_pacing_clusters_have_low_within_cluster_variance(spark, race_dir):
    rows = collect_sorted_rows(learning.pacing_clusters(spark, race_dir))
    assert_same_rows([row[:2] for row in rows], run_sql(race_dir, LEG_SHARES_SQL))

    shares = np.array([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.65 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_pacing_clusters_handle_duplicate_route_names(spark, awkward_dir):
    rows = collect_sorted_rows(learning.pacing_clusters(spark, awkward_dir))
    assert_same_rows([row[:2] for row in rows], run_sql(awkward_dir, LEG_SHARES_SQL))
    assert len({len(row[1]) for row in rows}) == 2 and {row[2] for row in rows} <= {
        0,
        1,
        2,
        3,
    }


def test_injected_anomalies_rank_above_legitimate_fast_runner(spark, tmp_path):
    rng = random.Random(0)
    course = [(f"p{n}", "long", "checkpoint", f"Place {n}", n) for n in range(7)]
    times_by_runner = {}
    for runner in [
        *(f"plain{n}" for n in range(200)),
        "champion",
        "shortcut",
        "skipper",
        "stray",
        "carrier",
    ]:
        pace = 0.4 if runner == "champion" else rng.uniform(0.8, 1.3)
        times_by_runner[runner] = np.cumsum(
            [
                rng.uniform(0, 60),
                *(30 * pace * rng.uniform(0.95, 1.05) for _ in course[1:]),
            ]
        )
    times_by_runner["shortcut"][3:] -= 20
    times_by_runner["carried"] = times_by_runner["carrier"] + 0.002
    scans = [
        (runner, stage[0], minute)
        for runner, times in times_by_runner.items()
        for stage, minute in zip(course, times)
    ]
    scans = [
        scan for scan in scans if scan[:2] not in (("skipper", "p2"), ("skipper", "p3"))
    ] + [("stray", "s1", 9)]
    data_dir = write_tables(
        tmp_path,
        routes=make_small_course()["routes"],
        stages=[*course, ("s1", "short", "checkpoint", "Ford", 1)],
        runners=[(runner, runner, "long") for runner in times_by_runner],
        checkins=[make_scan(index, *scan) for index, scan in enumerate(scans)],
    )
    ranking = (
        learning.suspicious_runner_scores(spark, data_dir)
        .toPandas()
        .set_index("runner_id")
    )
    assert ranking[ranking.review_rank <= 5].main_sign.to_dict() == {
        "shortcut": "fast_leg",
        "skipper": "missed_stages",
        "stray": "wrong_route_scans",
        "carrier": "shadowing",
        "carried": "shadowing",
    }
    assert len(ranking) == len(times_by_runner)


def score_runners(spark, output_dir, times_by_runner: dict[str, dict[int, float]]):
    scans = [
        (runner, f"p{stage}", minute)
        for runner, times in times_by_runner.items()
        for stage, minute in times.items()
    ]
    data_dir = write_tables(
        output_dir,
        routes=make_small_course()["routes"],
        stages=[(f"p{n}", "long", "checkpoint", f"Place {n}", n) for n in range(7)],
        runners=[(runner, runner, "long") for runner in times_by_runner],
        checkins=[make_scan(index, *scan) for index, scan in enumerate(scans)],
    )
    return (
        learning.suspicious_runner_scores(spark, data_dir)
        .toPandas()
        .set_index("runner_id")
    )


def test_course_cutting_scores_much_higher_than_missed_scan(spark, tmp_path):
    rng, times_by_runner = random.Random(0), {}
    for runner in [*(f"plain{n}" for n in range(200)), "cutter", "unread"]:
        times_by_runner[runner] = dict(
            enumerate(
                np.cumsum(
                    [rng.uniform(0, 600), *(rng.uniform(28, 32) for _ in range(6))]
                )
            )
        )
    del times_by_runner["cutter"][3], times_by_runner["unread"][3]
    times_by_runner["cutter"] |= {
        stage: times_by_runner["cutter"][stage] - 55 for stage in (4, 5, 6)
    }
    ranking = score_runners(spark, tmp_path, times_by_runner)
    assert (
        ranking.review_rank["cutter"] == 1
        and ranking.score["cutter"] > 2 * ranking.score["unread"]
    )


def test_detects_carried_bib_in_pack_of_300(spark, tmp_path):
    rng = random.Random(0)
    times_by_runner = {
        f"r{n}": {stage: 30 * stage + rng.uniform(0, 4) / 60 for stage in range(7)}
        for n in range(299)
    }
    times_by_runner["carried"] = {
        stage: minute + rng.uniform(0, 0.1) / 60
        for stage, minute in times_by_runner["r0"].items()
    }
    ranking = score_runners(spark, tmp_path, times_by_runner)
    assert ranking[ranking.review_rank <= 2].main_sign.to_dict() == {
        "r0": "lockstep",
        "carried": "lockstep",
    }
    assert list(ranking.shadowing.unique()) == [1 / 299]


def test_lockstep_handles_intervening_scans_ties_and_minute_boundaries(spark):
    times_by_runner = {
        "ahead": [1000] * 3,
        "behind": [1400] * 3,
        "before": [59_950] * 3,
        "after": [60_050] * 3,
    }
    times_by_runner |= {
        f"between{n}": [1100 + n, 100_000 + 1000 * n, 100_000 + 1000 * n]
        for n in range(60)
    }
    times_by_runner |= {f"tied{n}": [10_000] * 3 for n in range(60)}
    times_by_runner |= {
        "steady": [20_000] * 5,
        "once_apart": [20_050] * 4 + [20_500],
        "twice_apart": [20_000] * 3 + [25_000] * 2,
    }
    scans = [
        (runner, f"p{n}", "gate", 1_800_000 * n + ms)
        for runner, times in times_by_runner.items()
        for n, ms in enumerate(times)
    ]
    sightings_df = create_small_dataframe(
        spark, scans, "member string, site string, sensor string, ms long"
    )
    expected = {
        "ahead": 0.2,
        "behind": 0.2,
        "before": 0.8,
        "after": 0.8,
        "steady": 0.9,
        "once_apart": 0.9,
    }
    assert dict(collect_sorted_rows(_compute_lockstep(sightings_df))) == expected | {
        f"tied{n}": 1 for n in range(60)
    }


def test_every_scanned_runner_gets_suspicion_score(spark, awkward_dir):
    ranking = learning.suspicious_runner_scores(spark, awkward_dir).toPandas()
    expected_shadowing = dict(collect_sorted_rows(run_sql(awkward_dir, SHADOWING_SQL)))
    assert sorted(ranking.runner_id) == sorted(expected_shadowing) and any(
        expected_shadowing.values()
    )
    assert dict(zip(ranking.runner_id, ranking.shadowing)) == pytest.approx(
        expected_shadowing
    )
    expected_rank = ranking.groupby("route", dropna=False).score.rank(
        method="min", ascending=False
    )
    assert (ranking.score >= 0).all() and (ranking.review_rank == expected_rank).all()
