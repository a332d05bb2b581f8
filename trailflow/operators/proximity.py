"""Exact, skew-tolerant proximity joins that find members seen close together at several sites.

A sighting has a ``member``, a ``site``, a ``sensor`` and a timestamp ``ms``; a member has one sighting per site. Two
members match at a site if the same sensor saw them at most ``within_ms`` apart.

In sparse time cells, a self-join on the cell yields a bounded number of matches per sighting. In dense cells that
join would be nearly quadratic, so those sightings are joined on two sites at once. Sites are hashed into
``min_sites - 1`` buckets (``colour``). By the pigeonhole principle, a close pair matches at two sites in the same
bucket, so only those site pairs need a join key. Each row carries the member's full ``run`` (array of sightings), and
a pair is emitted once, at its first matching key.

The sightings are scanned several times, so they should come from a materialized table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailflow.operators.components import connected_components
from trailflow.operators.joins import skew_join
from trailflow.storage import materialize, materialize_and_count

# Put the most selective column first, because Spark's fast prefix comparison only covers the first sort key.
_CELL_KEY = ("cell", "sensor", "site")
# Join cost is quadratic in the size of a dense cell, so the hot key threshold is much lower than the default.
_HOT_CELL_ROWS = 1000


@dataclass(frozen=True)
class ProximityConfig:
    """Proximity thresholds: members are close if they match within ``within_ms`` at ``min_sites`` or more sites.

    A time cell with more than ``crowd_size`` sightings is dense. This affects the join strategy, never the result.
    """

    within_ms: int
    min_sites: int
    crowd_size: int = 48


def find_close_pairs(sightings: DataFrame, closeness: ProximityConfig) -> DataFrame:
    """Return one row per close pair ``a`` < ``b``, with ``sites_together``, ``sites_shared`` and ``max_gap_ms``."""
    sightings, has_dense_cells = _flag_dense_cells(sightings, closeness)
    runs = _collect_runs(sightings, closeness)
    candidates = _with_runs(
        _sparse_cell_candidates(sightings, closeness, has_dense_cells), runs
    )
    if has_dense_cells:
        is_dense_pair = _is_close_in_dense_cells(closeness)
        dense_candidates = crowd_candidates(runs, closeness).filter(is_dense_pair)
        candidates = candidates.filter(~is_dense_pair).unionByName(dense_candidates)
    return _verify_candidates(candidates, closeness)


def find_close_links(sightings: DataFrame, closeness: ProximityConfig) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as :func:`find_close_pairs`.

    This avoids enumerating every pair within a dense cluster.
    """
    sightings, has_dense_cells = _flag_dense_cells(sightings, closeness)
    candidates = _sparse_cell_candidates(sightings, closeness, has_dense_cells)
    if not has_dense_cells:
        return candidates
    runs = _collect_runs(sightings, closeness)
    verified = _verify_candidates(_with_runs(candidates, runs), closeness).select(
        "a", "b"
    )
    dense_runs = runs.withColumn(
        "run", F.filter("run", lambda sighting: sighting["crowded"])
    )
    dense_runs = dense_runs.filter(F.size("run") >= closeness.min_sites)
    return (
        verified
        if dense_runs.isEmpty()
        else verified.union(_dense_cell_links(dense_runs, closeness))
    )


def _cell(ms: Column, closeness: ProximityConfig) -> Column:
    """Return the time cell of ``ms``. Cells are sized so that ``ms`` +/- ``within_ms`` spans at most two."""
    return F.floor(ms / (2 * closeness.within_ms + 1))


def _flag_dense_cells(
    sightings: DataFrame, closeness: ProximityConfig
) -> tuple[DataFrame, bool]:
    """Add ``cell``, ``crowded`` and the per-member ``crowded_sites`` count, and report whether any cell is dense."""
    sightings = sightings.withColumn("cell", _cell(F.col("ms"), closeness))
    cell_sizes = (
        sightings.filter(F.col("sensor").isNotNull()).groupBy(*_CELL_KEY).count()
    )
    dense_cells, dense_count = materialize_and_count(
        cell_sizes.filter(F.col("count") > closeness.crowd_size), "crowds"
    )
    if not dense_count or closeness.min_sites < 2:
        return (
            sightings.withColumns({"crowded": F.lit(False), "crowded_sites": F.lit(0)}),
            False,
        )
    flagged = (
        skew_join(sightings, dense_cells, _CELL_KEY, "left")
        .withColumn("crowded", F.col("count").isNotNull())
        .withColumn(
            "crowded_sites", F.count_if("crowded").over(Window.partitionBy("member"))
        )
    )
    return materialize(flagged.drop("count"), "sightings"), True


def _ordered_pair_columns() -> list[Column]:
    return [
        F.least("member", "other").alias("a"),
        F.greatest("member", "other").alias("b"),
    ]


def _sparse_cell_candidates(
    sightings: DataFrame, closeness: ProximityConfig, has_dense_cells: bool
) -> DataFrame:
    """Return pairs that match in sparse cells and would reach ``min_sites`` given every possible dense-cell match.

    Sightings in sparse cells probe forward by ``within_ms``. They probe backward only for sightings in dense cells,
    which are never on the probe side.
    """
    with_sensor = sightings.filter(F.col("sensor").isNotNull())
    signs = (-1 if has_dense_cells else 0, 1)
    probe_cells = F.sequence(
        *(_cell(F.col("ms") + sign * closeness.within_ms, closeness) for sign in signs)
    )
    sparse_probes = with_sensor.filter(~F.col("crowded")).select(
        "site",
        "sensor",
        F.explode(probe_cells).alias("cell"),
        F.col("member").alias("other"),
        F.col("ms").alias("other_ms"),
        F.col("crowded_sites").alias("other_crowded_sites"),
    )
    delta_ms = F.col("ms") - F.col("other_ms")
    dedup_filter = (
        F.col("crowded")
        | (delta_ms > 0)
        | ((delta_ms == 0) & (F.col("member") < F.col("other")))
    )
    return (
        skew_join(with_sensor, sparse_probes, _CELL_KEY)
        .filter(dedup_filter & (F.abs(delta_ms) <= closeness.within_ms))
        .groupBy(*_ordered_pair_columns())
        .agg(
            (
                F.count("*") + F.max(F.least("crowded_sites", "other_crowded_sites"))
            ).alias("at_most")
        )
        .filter(F.col("at_most") >= closeness.min_sites)
        .select("a", "b")
    )


def _collect_runs(sightings: DataFrame, closeness: ProximityConfig) -> DataFrame:
    """Collect each member's sightings into a ``run`` array, consistently sorted by site bucket and site."""
    site_bucket = F.pmod(
        F.xxhash64("site"), F.lit(max(1, closeness.min_sites - 1))
    ).alias("colour")
    run = F.sort_array(
        F.collect_list(F.struct(site_bucket, "site", "sensor", "ms", "crowded"))
    )
    runs = sightings.repartition("member").groupBy("member").agg(run.alias("run"))
    return materialize(runs.filter(F.size("run") >= closeness.min_sites), "runs")


def _run_by_site() -> Column:
    return F.map_from_arrays("run.site", "run").alias("theirs")


def _with_runs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the sightings of ``a`` as ``run`` and those of ``b`` as ``theirs``, a map keyed by site."""
    pairs = materialize(pairs, "close-candidates")
    return pairs.join(runs.toDF("a", "run"), "a").join(
        runs.select(F.col("member").alias("b"), _run_by_site()), "b"
    )


def _meeting_gap(sighting: Column, closeness: ProximityConfig) -> Column:
    """Return the gap in ms to the sighting in ``theirs`` at the same site, or null if the two do not match."""
    other = F.col("theirs")[sighting["site"]]
    gap = F.abs(sighting["ms"] - other["ms"])
    return F.when(
        (gap <= closeness.within_ms) & (sighting["sensor"] == other["sensor"]), gap
    )


def _dense_cell_meetings(sightings: Column | str, closeness: ProximityConfig) -> Column:
    def is_dense_match(s: Column) -> Column:
        return (
            s["crowded"]
            & _meeting_gap(s, closeness).isNotNull()
            & F.col("theirs")[s["site"]]["crowded"]
        )

    return F.filter(sightings, is_dense_match)


def _is_close_in_dense_cells(closeness: ProximityConfig) -> Column:
    return F.size(_dense_cell_meetings("run", closeness)) >= closeness.min_sites


def _verify_candidates(candidates: DataFrame, closeness: ProximityConfig) -> DataFrame:
    """Compare the two runs in each row at every site they share, and keep the close pairs."""
    gaps = F.array_compact(
        F.transform("run", lambda sighting: _meeting_gap(sighting, closeness))
    )
    pair_stats = candidates.withColumn("gaps", gaps).select(
        "a",
        "b",
        F.size("gaps").cast("long").alias("sites_together"),
        F.size(F.array_intersect("run.site", F.map_keys("theirs")))
        .cast("long")
        .alias("sites_shared"),
        F.array_max("gaps").alias("max_gap_ms"),
    )
    return pair_stats.filter(F.col("sites_together") >= closeness.min_sites)


def _build_join_sides(
    runs: DataFrame, closeness: ProximityConfig
) -> tuple[DataFrame, DataFrame]:
    """Build the probe and lookup sides of the dense-cell join.

    The join ``key`` combines the time cells, sites and sensors of two dense-cell sightings in the same site bucket.
    The lookup side (``b``) is keyed by its own cells. The probe side (``a``) is exploded over all cells within
    ``within_ms`` and carries ``before``, the sightings that precede the second one in its run.
    """
    first, second = F.col("first"), F.col("second")
    pairs = (
        runs.filter(
            F.size(F.filter("run", lambda sighting: sighting["crowded"]))
            >= closeness.min_sites
        )
        .select("*", F.posexplode("run").alias("index", "second"))
        .withColumn("before", F.slice("run", 1, F.col("index")))
        .withColumn("first", F.explode("before"))
        .filter(
            first["crowded"] & second["crowded"] & (first["colour"] == second["colour"])
        )
    )

    def build_key(cells: list[Column]) -> Column:
        parts = [
            *cells,
            *(
                sighting[name]
                for sighting in (first, second)
                for name in ("site", "sensor")
            ),
        ]
        return F.struct(
            *(part.alias(f"part_{index}") for index, part in enumerate(parts))
        )

    def get_cells(*signs: int) -> list[Column]:
        return [
            _cell(s["ms"] + sign * closeness.within_ms, closeness)
            for s, sign in zip((first, second), signs)
        ]

    keys = F.array_distinct(
        F.array(*(build_key(get_cells(*signs)) for signs in product((-1, 1), repeat=2)))
    )
    probes = pairs.select(
        F.col("member").alias("a"),
        "run",
        "before",
        first,
        second,
        F.explode(keys).alias("key"),
    )
    return probes, pairs.select(
        F.col("member").alias("b"),
        _run_by_site(),
        build_key(get_cells(0, 0)).alias("key"),
    )


def crowd_candidates(runs: DataFrame, closeness: ProximityConfig) -> DataFrame:
    """Return exactly one row per pair that matches in dense cells at two or more sites in the same site bucket."""
    probes, lookup = _build_join_sides(runs, closeness)
    lookup = materialize(lookup, "crowd-keys")
    matches_at_key = (
        F.size(_dense_cell_meetings(F.array("first", "second"), closeness)) == 2
    )
    prior_buckets = F.array(_dense_cell_meetings("before", closeness)["colour"])
    is_first_key = F.forall(
        prior_buckets, lambda buckets: F.array_distinct(buckets) == buckets
    )
    joined = skew_join(probes, lookup, ["key"], hot_rows=_HOT_CELL_ROWS)
    return joined.filter(
        (F.col("a") < F.col("b")) & is_first_key & matches_at_key
    ).select("a", "b", "run", "theirs")


def _dense_cell_links(runs: DataFrame, closeness: ProximityConfig) -> DataFrame:
    """Build edges by clustering members that are guaranteed to be close, then comparing only across clusters."""
    clusters = materialize(
        connected_components(_guaranteed_links(runs, closeness)).toDF(
            "member", "pack", "size"
        ),
        "packs",
    )
    cluster_runs = runs.join(clusters, "member", "left").select(
        F.coalesce("pack", "member").alias("member"), "run"
    )
    probes, lookup = _build_join_sides(
        materialize(cluster_runs.distinct(), "pack-runs"), closeness
    )
    candidates = skew_join(
        probes, lookup.select("key", "b").distinct(), ["key"]
    ).filter(F.col("a") < F.col("b"))
    join_condition = (F.col("key") == F.col("their_key")) & (
        F.col("b") == F.col("their_pack")
    )
    lookup = lookup.withColumnsRenamed({"key": "their_key", "b": "their_pack"})
    inter_cluster_edges = candidates.join(
        lookup, join_condition & _is_close_in_dense_cells(closeness), "left_semi"
    )
    intra_cluster_edges = clusters.filter(F.col("pack") != F.col("member")).select(
        "pack", "member"
    )
    return inter_cluster_edges.select("a", "b").distinct().union(intra_cluster_edges)


def _guaranteed_links(runs: DataFrame, closeness: ProximityConfig) -> DataFrame:
    """Link members that share a sensor and time bin at ``min_sites`` consecutive sites to one representative.

    Such members are guaranteed to be close. A second set of bins, offset by half the bin width, reconnects clusters
    that are split by a bin boundary.
    """
    bin_ms = closeness.within_ms + 1

    def assign_bin(s: Column) -> Column:
        return F.struct(
            F.floor((s["ms"] + F.col("shift")) / bin_ms).alias("step"),
            s["site"],
            s["sensor"],
        )

    blocks = (
        runs.withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.size("run") - closeness.min_sites + 1)),
        )
        .withColumn("shift", F.explode(F.lit([0, bin_ms // 2])))
        .select(
            "member",
            "shift",
            F.transform(
                F.slice("run", F.col("start"), closeness.min_sites), assign_bin
            ).alias("box"),
        )
    )
    hubs = blocks.groupBy("box", "shift").agg(F.min("member").alias("hub"))
    return (
        skew_join(blocks, materialize(hubs, "crowd-hubs"), ["box", "shift"])
        .select("hub", "member")
        .distinct()
    )
