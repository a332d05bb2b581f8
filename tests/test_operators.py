"""Test generic operators against brute-force results. Low thresholds make small inputs use the large-data code paths."""

from __future__ import annotations

import random
import re
import statistics
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from trailflow import storage
from trailflow.operators import proximity
from trailflow.operators.components import connected_components
from trailflow.operators.intervals import merge_spans, peak_overlap, sessionize
from trailflow.operators.inversions import count_inversions, count_weighted_inversions
from trailflow.operators.joins import broadcast_if_small, lookup_join, skew_join
from trailflow.operators.lookups import prune_by_keys, write_by_key
from trailflow.operators.near_match import find_one_edit_pairs
from trailflow.operators.priority import preaggregate_candidates, merge_by_priority
from trailflow.operators.proximity import (
    ProximityConfig,
    find_close_links,
    find_close_pairs,
)
from trailflow.operators.ranking import exact_median, number_rows, with_rank
from trailflow.operators.upsert import AppendTable, UpsertTable
from trailflow.session import temporary_settings
from trailflow.storage import create_small_dataframe

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(ms: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def compute_expected_components(edges) -> list[tuple]:
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 50)
    skewed_df = spark.range(3000, numPartitions=12).withColumn("key", key)
    lookup_df = create_small_dataframe(
        spark, [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key long, label string"
    )
    with temporary_settings(spark, NO_BROADCAST_CONF):
        joined_df = skew_join(skewed_df, lookup_df, ["key"], how, hot_rows=200)
        assert "_salt" in get_physical_plan(joined_df)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_skew_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=16).select(
        F.when(F.col("id") >= 0, 7).alias("key")
    )
    with temporary_settings(spark, NO_BROADCAST_CONF):
        joined_df = skew_join(
            duplicates_df,
            create_small_dataframe(spark, [(7,)], "key int"),
            ["key"],
            hot_rows=200,
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 1500


def test_skew_join_distributes_single_partition_and_scales_salts_by_key_frequency(
    spark,
):
    single_partition_df = spark.range(4000, numPartitions=1).withColumn(
        "key", F.when(F.col("id") >= 0, 7)
    )
    with temporary_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "50"}
    ):
        joined_df = skew_join(
            single_partition_df,
            create_small_dataframe(spark, [(7,)], "key int"),
            ["key"],
            hot_rows=1000,
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 4000
        and max(partition_sizes) <= 1000
        and len(partition_sizes) <= 20
    )


def test_skew_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="repeat"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_only_small_dimensions_are_broadcast(spark):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        plans = [
            get_physical_plan(
                spark.range(9).join(broadcast_if_small(spark.range(n)), "id")
            )
            for n in (100, 10**9)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize(
    ("row_count", "lookup_count", "join"),
    [
        (10**9, 9, "BuildRight"),
        (9, 10**9, "BuildLeft"),
        (10**9, 10**9, "SortMergeJoin"),
    ],
)
def test_lookup_join_broadcasts_small_side(spark, row_count, lookup_count, join):
    assert join in get_physical_plan(
        lookup_join(spark.range(row_count), spark.range(lookup_count), ["id"])
    )


@pytest.fixture(scope="module")
def measurements() -> list[tuple]:
    rng = random.Random(0)
    edge_values = [0, 0, 0, -1, 65535, 65536, -65536, -65537, 2**50, None]
    keys = ["hot", "hot", "b", None]
    rows = [
        (rng.choice(keys), rng.choice([*edge_values, rng.randrange(-(10**6), 10**6)]))
        for _ in range(400)
    ]
    return rows + [("one", 5), ("apart", -70000), ("apart", 70001), ("nulls", None)]


def test_with_rank_counts_smaller_values_in_group(spark, measurements):
    groups = group_by_key(row for row in measurements if None not in row)
    expected = [
        (
            key,
            value,
            (
                None
                if None in (key, value)
                else 1 + sum(other < value for other in groups[key])
            ),
        )
        for key, value in measurements
    ]
    df = create_small_dataframe(spark, measurements, "key string, value long")
    assert_same_rows(with_rank(df, ["key"], "value", "rank"), expected)


def test_medians_are_exact(spark, measurements):
    groups = group_by_key(row for row in measurements if None not in row)
    expected = [
        (key, float(statistics.median(values)), len(values))
        for key, values in groups.items()
    ]
    df = create_small_dataframe(spark, measurements, "key string, value long")
    assert_same_rows(exact_median(df, ["key"], "value"), expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    texts = [str(number) for number in range(500)]
    with temporary_settings(spark, NO_BROADCAST_CONF):
        numbered_df = number_rows(
            create_small_dataframe(
                spark, [(text,) for text in [*texts, None]], "text string"
            ),
            ["text"],
            "n",
        )
        assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
        assert [tuple(row) for row in numbered_df.collect()] == list(
            enumerate([None, *sorted(texts)], 1)
        )


def test_merge_selects_highest_priority_then_earliest_time(spark):
    candidates_df = create_small_dataframe(
        spark,
        [
            ("a", 0, 1, 2),
            ("a", 5, 9, 1),
            ("a", 5, 8, 1),
            ("b", 0, None, 1),
            ("b", 0, 4, 1),
            (None, 0, None, 3),
        ],
        "key string, priority int, time long, copies long",
    )
    merged_df = merge_by_priority(candidates_df, ["key"], "time", {"low": 0, "high": 5})
    assert_same_rows(
        merged_df.select(
            "key", "time_source", "time", "low_at", "low_candidates", "high_candidates"
        ),
        [
            ("a", "high", 8, 1, 2, 2),
            ("b", "low", 4, 4, 2, 0),
            (None, "low", None, None, 3, 0),
        ],
    )


def test_preaggregation_reduces_hot_key_without_shuffle_and_preserves_merge_result(
    spark,
):
    rows = [("hot", 0, 1000 - number, 1) for number in range(1000)]
    rows += [
        ("hot", 5, None, 2),
        ("b", 0, None, 1),
        ("b", 0, 4, 1),
        (None, 0, 7, 3),
        (None, 0, 6, 1),
    ]
    candidates_df = create_small_dataframe(
        spark, rows, "key string, priority int, time long, copies int"
    ).coalesce(1)
    preaggregated_df = preaggregate_candidates(candidates_df, ["key"], "time")
    priorities = {"low": 0, "high": 5}
    assert preaggregated_df.count() == 4 and "Exchange" not in get_physical_plan(
        preaggregated_df
    )
    assert_same_rows(
        *(
            merge_by_priority(df, ["key"], "time", priorities)
            for df in (preaggregated_df, candidates_df)
        )
    )


def test_sessionize_splits_only_when_max_gap_is_exceeded(spark):
    times = [-61, -31, -1, -1, 29, 60, 200, *range(1000, 2000, 30)]
    events = [("k", at(ms)) for ms in times] + [("k", None), ("idle", None)]
    expected_sessions = [(-61, 29, 5), (60, 60, 1), (200, 200, 1), (1000, 1990, 34)]
    assert_same_rows(
        sessionize(
            create_small_dataframe(spark, events, "key string, t timestamp"),
            ["key"],
            "t",
            max_gap_ms=30,
        ),
        [("k", at(first), at(last), count) for first, last, count in expected_sessions],
    )


def test_merges_nested_duplicate_and_nearby_spans(spark):
    spans = [
        (0, 100, 3),
        (10, 20, 2),
        (10, 20, 2),
        (130, 130, 1),
        (161, 170, 4),
        (161, 170, 5),
        (300, 300, 1),
    ]
    sessions = [(0, 130, 8), (161, 170, 9), (300, 300, 1)]
    rows, expected = (
        [(key, at(a), at(b), n) for key in ("k", None) for a, b, n in intervals]
        for intervals in (spans, sessions)
    )
    schema = "key string, first_at timestamp, last_at timestamp, event_count long"
    merged_df = merge_spans(
        create_small_dataframe(spark, rows, schema), ["key"], max_gap_ms=30
    )
    assert "Aggregate" not in get_physical_plan(merged_df)
    assert_same_rows(merged_df, expected)


def test_sessionize_scales_partition_count_with_input_size(
    spark, tmp_path, monkeypatch
):
    def get_max_sessions_per_partition(size: int) -> int:
        sessions_df = sessionize(events_by_size[size], ["key"], "t", max_gap_ms=30)
        assert collect_sorted_rows(sessions_df.groupBy("event_count").count()) == [
            (2, size // 2)
        ]
        return max(
            count
            for _, count in sessions_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )

    def materialize_events(size: int):
        columns = F.xxhash64(F.col("id") % (size // 2)).alias(
            "key"
        ), F.timestamp_millis(F.col("id") % 7).alias("t")
        return storage.write_and_read_back(
            spark.range(size, numPartitions=2).select(*columns),
            str(tmp_path / str(size)),
        )

    events_by_size = {size: materialize_events(size) for size in (10_000, 40_000)}
    partition_bytes = (
        storage.estimate_source_bytes(events_by_size[10_000])
        // spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(storage, "_PARTITION_BYTES", partition_bytes)
    assert get_max_sessions_per_partition(40_000) < 2 * get_max_sessions_per_partition(
        10_000
    )


def test_peak_overlap_includes_start_and_excludes_end(spark):
    rng = random.Random(0)
    starts = [(rng.choice("aab"), rng.randrange(-20, 20) * 100_000) for _ in range(200)]
    spans = [
        (key, (start, start + rng.randrange(1, 9) * 100_000)) for key, start in starts
    ]
    spans += [("relay", (0, 5)), ("relay", (5, 9))]
    expected = []
    for key, group in group_by_key(spans).items():
        peak, negated_start = max(
            (sum(low <= start < high for low, high in group), -start)
            for start, _ in group
        )
        expected.append((key, len(group), peak, at(-negated_start)))
    rows = [(key, *map(at, span)) for key, span in spans]
    intervals_df = create_small_dataframe(
        spark, rows, "key string, a timestamp, b timestamp"
    )
    assert_same_rows(peak_overlap(intervals_df, ["key"], "a", "b"), expected)


@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(0, 9), st.integers(1, 5)), max_size=70
    )
)
@settings(database=None, deadline=None)
def test_count_weighted_inversions_matches_brute_force(points):
    passed, passed_by = count_weighted_inversions(
        *np.array(points, np.int64).reshape(-1, 3).T
    )
    assert list(passed) == [
        sum(w for x, y, w in points if x < a and y > b) for a, b, _ in points
    ]
    assert list(passed_by) == [
        sum(w for x, y, w in points if x > a and y < b) for a, b, _ in points
    ]


@pytest.mark.parametrize("strip_rows", [10_000, 8])
def test_count_inversions_across_buckets_with_many_ties(spark, strip_rows):
    rng = random.Random(0)
    points = [
        (
            rng.choice("aaaab"),
            n,
            rng.choice([5, rng.randrange(40)]),
            rng.choice([9, rng.randrange(40)]),
        )
        for n in range(1500)
    ]
    expected = [
        (
            *point,
            sum(
                key == point[0] and x < point[2] and y > point[3]
                for key, _, x, y in points
            ),
            sum(
                key == point[0] and x > point[2] and y < point[3]
                for key, _, x, y in points
            ),
        )
        for point in points
    ]
    df = create_small_dataframe(spark, points, "key string, id long, x long, y long")
    assert_same_rows(
        count_inversions(df, ["key"], "id", "x", "y", strip_rows=strip_rows), expected
    )


@pytest.mark.parametrize("remainder_links", [10_000, 0])
def test_connected_components_on_chain_star_and_random_graphs(spark, remainder_links):
    rng = random.Random(0)
    edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(60)] + [
        ("hub", f"s{n}") for n in range(100)
    ]
    edges += [(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(50)]
    edges += [("", "x"), ("x", ""), ("y", "y")]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a string, b string"),
        remainder_links=remainder_links,
    )
    assert_same_rows(components_df, compute_expected_components(edges))


def test_find_one_edit_pairs_matches_brute_force(spark):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product("1 \U0001f3c3", repeat=size)
    ]

    def is_one_edit(a: str, b: str) -> bool:
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    df = create_small_dataframe(
        spark, [(text,) for text in [*texts, *texts[:9], None]], "a string"
    )
    expected = [pair for pair in product(texts, texts) if is_one_edit(*pair)]
    assert_same_rows(find_one_edit_pairs(df, "a", df.toDF("b"), "b"), expected)


@pytest.fixture(scope="module")
def sightings() -> list[tuple]:
    rng = random.Random(0)
    sensors = [1, 1, 1, 2, None]
    random_sightings = [
        (
            f"m{member:03}",
            site,
            rng.choice(sensors),
            rng.choice([rng.randrange(-9, 9), rng.randrange(-40, 40)]),
        )
        for member in range(150)
        for site in "abcde"
        if rng.random() < 0.9
    ]
    return random_sightings + [
        (f"copy{member}", site, 1, 3) for member in range(25) for site in "abc"
    ]


def brute_force_pairs(sightings: list[tuple], config: ProximityConfig) -> list[tuple]:
    sites_by_member = {
        member: dict(sites)
        for member, sites in group_by_key(
            (row[0], (row[1], row[2:])) for row in sightings
        ).items()
    }
    pairs = []
    for a, b in combinations(sorted(sites_by_member), 2):
        shared = [
            (*sites_by_member[a][site], *sites_by_member[b][site])
            for site in sites_by_member[a].keys() & sites_by_member[b].keys()
        ]
        gaps = [
            abs(x - y)
            for s, x, t, y in shared
            if s is not None and s == t and abs(x - y) <= config.within_ms
        ]
        if len(gaps) >= config.min_sites:
            pairs.append((a, b, len(gaps), len(shared), max(gaps)))
    return pairs


@pytest.mark.parametrize(
    ("min_sites", "crowd_size"), [(3, 1000), (3, 8), (3, 0), (2, 8)]
)
def test_proximity_results_are_independent_of_crowd_size(
    spark, sightings, min_sites, crowd_size
):
    config = ProximityConfig(
        within_ms=2 * min_sites - 2, min_sites=min_sites, crowd_size=crowd_size
    )
    expected = brute_force_pairs(sightings, config)
    df = create_small_dataframe(
        spark, sightings, "member string, site string, sensor long, ms long"
    )
    assert_same_rows(find_close_pairs(df, config), expected)
    assert_same_rows(
        compute_expected_components(collect_sorted_rows(find_close_links(df, config))),
        compute_expected_components(pair[:2] for pair in expected),
    )


def test_find_close_links_connects_dense_group_without_all_pairs(spark):
    dense_sightings = [
        (f"m{member:03}", site, 1, (member + ord(site)) % 7)
        for member in range(400)
        for site in "abc"
    ]
    df = create_small_dataframe(
        spark, dense_sightings, "member string, site string, sensor long, ms long"
    )
    edges = collect_sorted_rows(
        find_close_links(df, ProximityConfig(within_ms=5, min_sites=3))
    )
    assert len(edges) < 450
    assert_same_rows(
        compute_expected_components(edges),
        compute_expected_components(
            pair[:2]
            for pair in brute_force_pairs(dense_sightings, ProximityConfig(5, 3))
        ),
    )


def test_dense_group_across_eight_sites_yields_one_candidate_per_pair(
    spark, monkeypatch
):
    dense_sightings = [
        (f"m{member:02}", site, 1, member * ord(site) % 4000)
        for member in range(60)
        for site in "abcdefgh"
    ]
    original_fn = proximity.crowd_candidates
    captured_dfs = []
    monkeypatch.setattr(
        proximity,
        "crowd_candidates",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[-1],
    )
    df = create_small_dataframe(
        spark, dense_sightings, "member string, site string, sensor long, ms long"
    )
    assert (
        find_close_pairs(df, ProximityConfig(5000, 3)).count()
        == captured_dfs[0].count()
        == 60 * 59 // 2
    )


@pytest.mark.parametrize("wanted", [[], [None, 5], range(0, 300_000, 400), range(2000)])
def test_prune_by_keys_retains_all_requested_keys(spark, tmp_path, wanted):
    write_by_key(
        spark.range(300_000).select(F.nullif("id", F.lit(1)).alias("key")),
        str(tmp_path),
        "key",
    )
    table_df = spark.read.parquet(str(tmp_path))
    keys_df = create_small_dataframe(spark, [(key,) for key in wanted], "key long")
    assert prune_by_keys(table_df, keys_df, "key").count() == (
        len(wanted) if len(wanted) < 2000 else 300_000
    )


class TestUpsertTable:
    SCHEMA = "key string, value long"

    def upsert(self, table: UpsertTable, batch_no: int, *rows: tuple) -> None:
        table.upsert(create_small_dataframe(table.spark, rows, self.SCHEMA), batch_no)

    @pytest.mark.parametrize("file_format", ["parquet", "json"])
    def test_upsert_replaces_all_existing_rows_for_key(
        self, spark, tmp_path, file_format
    ):
        table = UpsertTable(spark, str(tmp_path), self.SCHEMA, ["key"], file_format)
        assert table.read().count() == 0
        self.upsert(table, 0, ("a", 1), ("a", 2), ("b", 1), (None, 1))
        self.upsert(table, 1, ("a", 3), (None, 2), (None, 3))
        self.upsert(table, 1, ("a", 99))
        self.upsert(table, 0, ("b", 99))
        assert_same_rows(table.read(), [("a", 3), ("b", 1), (None, 2), (None, 3)])
        assert_same_rows(
            table.read(create_small_dataframe(spark, [(None,), (None,)], "key string")),
            [(None, 2), (None, 3)],
        )

    def test_uncommitted_batch_is_ignored_and_can_be_retried(self, spark, tmp_path):
        table = UpsertTable(spark, str(tmp_path), self.SCHEMA, ["key"])
        self.upsert(table, 0, ("a", 1))
        writer = create_small_dataframe(
            spark, [("a", 99), ("b", 99)], self.SCHEMA
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(f"{tmp_path}/changes-0000000001")
        assert_same_rows(table.read(), [("a", 1)])
        self.upsert(table, 1, ("a", 2))
        assert_same_rows(table.read(), [("a", 2)])

    def test_read_starts_from_latest_snapshot(self, spark, tmp_path):
        table = UpsertTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], snapshot_every=2
        )
        for batch_no in range(4):
            self.upsert(table, batch_no, ("same", batch_no), (f"k{batch_no}", batch_no))
        assert_same_rows(table.read(), [("same", 3), *((f"k{n}", n) for n in range(4))])
        input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
        assert input_dirs == {"snapshot-0000000002", "changes-0000000003"}

    def test_small_batches_do_not_rewrite_or_shuffle_large_table(self, spark, tmp_path):
        table = UpsertTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], snapshot_every=3
        )
        expected = {f"k{number}": number for number in range(5000)} | {None: 0}
        self.upsert(table, 0, *expected.items())
        for batch_no in range(1, 7):
            changes = dict.fromkeys([None, f"k{batch_no}", f"new{batch_no}"], -batch_no)
            self.upsert(table, batch_no, *changes.items())
            expected |= changes
        assert_same_rows(table.read(), expected.items())
        input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
        assert "changes-0000000000" in input_dirs and len(input_dirs) <= 3
        assert re.search(
            "BroadcastHashJoin .* LeftAnti", get_physical_plan(table.read())
        )

    def test_preferred_row_is_retained_across_upserts_and_snapshots(
        self, spark, tmp_path
    ):
        ascending_order = [F.asc_nulls_last("value")]
        table = UpsertTable(
            spark,
            str(tmp_path),
            self.SCHEMA,
            ["key"],
            snapshot_every=2,
            prefer=ascending_order,
        )
        for batch_no, values in enumerate(
            [(5, None, 1), (3, 7, 1), (4, None, 1), (None, 8, 1)]
        ):
            self.upsert(table, batch_no, *zip(["a", "b", None], values))
        assert_same_rows(table.read(), [("a", 3), ("b", 7), (None, 1)])

    def test_incoming_rows_are_outer_joined_with_latest_stored_rows(
        self, spark, tmp_path
    ):
        table = UpsertTable(spark, str(tmp_path), self.SCHEMA, ["key"])
        self.upsert(table, 0, ("both", 1), ("stored", 1), (None, 1))
        self.upsert(table, 1, ("both", 2), ("stored", 2), (None, None))
        paired_df = table.paired_with(
            create_small_dataframe(
                spark, [("both", 3), ("offered", 3), (None, None)], self.SCHEMA
            )
        )
        assert_same_rows(
            paired_df.select("key", "value", "stored_value", "is_offered", "is_stored"),
            [
                ("both", 3, 2, True, True),
                ("stored", None, 2, False, True),
                ("offered", 3, None, True, False),
                (None, None, None, True, True),
            ],
        )


def test_retried_append_overwrites_same_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "log"), "value long")
    assert table.read().count() == 0
    for batch_no, value in [(0, 1), (1, 2), (1, 3)]:
        table.append(create_small_dataframe(spark, [(value,)], "value long"), batch_no)
    assert collect_sorted_rows(table.read()) == [(1,), (3,)]
