"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element has a weight-by-rank plane with a unit-rate Poisson process of points, called darts. Darts are derived
from hashes, so they are consistent across sets. A dart hits a set if it lies below the set's weight for the element.
Each dart maps to one signature position, which stores the minimum-rank hit. The probability that two signatures
match at a position equals the weighted Jaccard similarity of their sets.

Only low-rank darts can be minima, so the cost per set is its size plus about ``k log k`` darts, not their product.
"""

from __future__ import annotations

import math

import numpy as np

from trailflow.llm.arrays import hash_to_bucket, expand_runs, mix_hashes

# CDF of the number of darts per unit area: Poisson with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def compute_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Compute a signature of ``num_hashes`` 64-bit values per weighted set. All empty sets get the same signature.

    For each i, set ``set_ids[i]`` contains the element with hash ``elements[i]`` and positive weight ``weights[i]``.
    """
    total_weights = np.bincount(set_ids, weights, num_sets)
    entry_idx, strip_idx = expand_runs(
        1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    )
    regions = (
        set_ids[entry_idx],
        mix_hashes(elements[entry_idx], strip_idx),
        weights[entry_idx],
        strip_idx,
    )
    min_ranks = np.full((num_sets, num_hashes), np.inf)
    target_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(regions[0]):
        hit_set_ids, ranks, dart_hashes = _generate_darts(
            *regions, target_darts / total_weights[regions[0]]
        )
        np.minimum.at(
            min_ranks.ravel(),
            hit_set_ids * num_hashes + hash_to_bucket(dart_hashes, num_hashes),
            ranks,
        )
        is_incomplete = np.isinf(min_ranks).any(axis=1)[regions[0]]
        regions = tuple(column[is_incomplete] for column in regions)
        target_darts *= 2
    # A rank has 53 random bits, so it also serves as the dart's fingerprint.
    return min_ranks.view(np.uint64)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53


def _generate_darts(
    set_ids: np.ndarray,
    region_hashes: np.ndarray,
    weights: np.ndarray,
    strip_idx: np.ndarray,
    rank_limits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set id, rank and hash of every dart that hits a set below its rank limit.

    A region is one strip of an element's weight axis: 0 to 1, 1 to 2, 2 to 4 and so on. It is divided along the rank
    axis into unit-area cells, and each cell's hash determines the number and positions of its darts.
    """
    widths = np.exp2(np.maximum(strip_idx - 1, 0))
    coverage = (weights - np.where(strip_idx > 0, widths, 0)) / widths
    region_idx, level = expand_runs(np.ceil(rank_limits * widths).astype(np.int64))
    cell_hashes = mix_hashes(region_hashes[region_idx], level)
    cell_idx, dart_idx = expand_runs(
        np.searchsorted(_POISSON_CDF, _hash_to_uniform(cell_hashes))
    )
    dart_hashes = mix_hashes(cell_hashes[cell_idx], dart_idx)
    region_idx = region_idx[cell_idx]
    ranks = (level[cell_idx] + _hash_to_uniform(dart_hashes)) / widths[region_idx]
    dart_hashes = mix_hashes(dart_hashes, 0)
    hits = np.flatnonzero(
        (ranks < rank_limits[region_idx])
        & (_hash_to_uniform(dart_hashes) < coverage[region_idx])
    )
    return set_ids[region_idx[hits]], ranks[hits], dart_hashes[hits]
