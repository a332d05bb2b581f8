"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node to a supernode: the node with the smallest hash among itself and its neighbours.
This shrinks any graph, from a long chain to a large star, by a roughly constant factor, using only aggregations
and joins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.operators.joins import skew_join
from trailflow.storage import materialize, materialize_and_count

MAX_REMAINING_EDGES = 200_000


def connected_components(
    links: DataFrame, *, remainder_links: int = MAX_REMAINING_EDGES
) -> DataFrame:
    """Return one row per linked ``node`` with its ``component`` (the smallest node id in it) and component ``size``.

    ``links`` is a two-column undirected edge list and may contain duplicates. The graph is contracted until at
    most ``remainder_links`` edges remain between supernodes, and a single task resolves the remaining graph.
    """
    links = links.toDF("a", "b")
    edges = materialize(links.where(F.col("a") != F.col("b")), "links")
    mappings: list[DataFrame] = []
    while True:
        mappings.append(
            materialize(_assign_supernodes(edges, seed=len(mappings)), "parts")
        )
        edges, edge_count = materialize_and_count(
            _contract_edges(edges, mappings[-1]), "links"
        )
        if edge_count <= remainder_links:
            break
    if edge_count:
        mappings.append(
            edges.groupBy().applyInPandas(resolve_remainder, mappings[-1].schema)
        )

    assignments = mappings.pop()
    for mapping in reversed(mappings):
        merged = skew_join(
            mapping, assignments.toDF("part", "_merged"), ["part"], "left"
        )
        assignments = materialize(
            merged.select("node", F.coalesce("_merged", "part").alias("part")), "parts"
        )
    components = assignments.groupBy("part").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(assignments, components, ["part"]).select(
        "node", "component", "size"
    )


def _assign_supernodes(links: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(col, F.lit(seed)).alias("hash"), F.col(col).alias("node"))
        for col in ("a", "b")
    ]
    candidates = links.select(
        F.least(*endpoints).alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("part"))


def _contract_edges(links: DataFrame, assignments: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        links = skew_join(
            links, assignments.toDF(endpoint, f"part_{endpoint}"), [endpoint]
        )
    return (
        links.where(F.col("part_a") != F.col("part_b"))
        .select(
            F.least("part_a", "part_b").alias("a"),
            F.greatest("part_a", "part_b").alias("b"),
        )
        .distinct()
    )


def resolve_remainder(links: pd.DataFrame) -> pd.DataFrame:
    """Label each node of a small graph with its component (``part``), using union-find with path compression."""
    endpoints, nodes = pd.factorize(pd.concat([links["a"], links["b"]]))
    a, b = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pd.DataFrame({"node": nodes, "part": nodes[parent]})
