"""Test memory-mapped table lookups and model shard counts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from trailflow.llm import hash_arrays
from trailflow.llm.hash_arrays import MemoryMappedTable, partition_by_shard, write_shard
from trailflow.llm.kneser_ney import SHARD_TOKENS, compute_shard_count

PROC_MAPS_PATH = Path("/proc/self/maps")


@pytest.mark.skipif(
    not PROC_MAPS_PATH.exists(), reason="only Linux lists the mappings of a process"
)
def test_lookup_finds_all_rows_when_shards_exceed_mmap_cache_size(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "KEPT_MAPPINGS", 3)
    stored_keys, missing_keys = np.random.default_rng(0).integers(
        0, 2**64, (2, 5000), np.uint64
    )
    counts = np.arange(1, 5001)
    for shard, indexes in partition_by_shard(stored_keys, 20):
        write_shard(
            str(tmp_path), shard, stored_keys[indexes], [counts[indexes]], np.uint64
        )

    table = MemoryMappedTable(str(tmp_path), shards=20, width=1)
    assert (table.lookup(stored_keys)[:, 0] == counts).all() and not table.lookup(
        missing_keys
    ).any()
    assert PROC_MAPS_PATH.read_text().count(str(tmp_path)) == 3


def test_high_parallelism_does_not_overshard_model():
    assert compute_shard_count(200_000_000, tasks=20_000) <= 256
    assert compute_shard_count(3_000_000, tasks=8) == 8
    assert compute_shard_count(0, tasks=20_000) == 1


@pytest.mark.parametrize("tokens", [1, 10**7, 10**9 + 1, 10**13])
def test_shard_size_stays_within_token_limit(tokens):
    assert tokens / compute_shard_count(tokens, tasks=1) <= SHARD_TOKENS
