"""A read-only map from 64-bit hashes to rows of counts, stored as sorted arrays in files that workers memory-map.

Each shard is one Arrow file of sorted hashes. A prefix index narrows the binary search to a bucket of about a dozen
keys, so a lookup touches about three pages. Rows of counts are dictionary-encoded because most are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from trailflow.llm.arrays import downcast_unsigned, lengths_to_offsets, sort_rows
from trailflow.task_files import new_file

# Linux limits a process to 65,530 memory mappings by default, and a model has several tables.
KEPT_MAPPINGS = 8192

_NEIGHBOUR_BITS = 4
# An odd multiplier makes shard assignment depend on all hash bits, not just those used by the prefix index.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def partition_by_shard(
    hashes: np.ndarray, shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID of each non-empty shard and the indexes of its hashes, in ascending order."""
    shard_ids = downcast_unsigned(
        (hashes * _HASH_MULTIPLIER >> np.uint64(32)) * np.uint64(shards)
        >> np.uint64(32)
    )
    order = np.argsort(shard_ids, kind="stable")
    for indexes in np.split(order, np.flatnonzero(np.diff(shard_ids.take(order))) + 1):
        if len(indexes):
            yield int(shard_ids[indexes[0]]), indexes


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.arrow"


def _split_hashes(
    hashes: np.ndarray, prefix_bits: int, key_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a prefix (its leading bits) and a key (the following bits that fit in ``key_type``)."""
    keys = hashes << np.uint64(prefix_bits) >> np.uint64(64 - 8 * key_type.itemsize)
    return (hashes >> np.uint64(64 - prefix_bits)).view(np.int64), keys.astype(key_type)


def write_shard(
    folder: str,
    shard: int,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    key_type: type,
) -> None:
    """Write distinct ``hashes`` and their counts. 32-bit keys have a false positive rate of about 1 in 300 million."""
    order, is_first = sort_rows(columns)
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    rows = np.column_stack(
        [column[order[is_first]].astype(np.int64) for column in columns]
    )

    order, _ = sort_rows([hashes])
    prefix_bits = max(1, len(hashes).bit_length() - _NEIGHBOUR_BITS)
    prefixes, keys = _split_hashes(hashes.take(order), prefix_bits, np.dtype(key_type))
    offsets = lengths_to_offsets(np.bincount(prefixes, minlength=1 << prefix_bits))
    arrays = {
        "directory": downcast_unsigned(offsets),
        "keys": keys,
        "codes": downcast_unsigned(codes).take(order),
        "rows": rows.ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    with new_file(_shard_path(folder, shard)) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


class MemoryMappedTable:
    """A sharded lookup table backed by files in a local folder.

    Shards are memory-mapped lazily. The first ``KEPT_MAPPINGS`` are cached; the rest are remapped on each access.
    """

    def __init__(self, folder: str, shards: int, width: int) -> None:
        self.folder = folder
        self.shards = shards
        self.width = width
        self._mapped: dict[int, tuple[np.ndarray, ...]] = {}

    def _shard(self, shard: int) -> tuple[np.ndarray, ...]:
        if shard in self._mapped:
            return self._mapped[shard]
        with pa.memory_map(_shard_path(self.folder, shard)) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        offsets, keys, codes, rows = (
            column.values.to_numpy() for column in batch.columns
        )
        arrays = offsets, keys, codes, rows.reshape(-1, self.width)
        if len(self._mapped) < KEPT_MAPPINGS:
            self._mapped[shard] = arrays
        return arrays

    def histogram(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct rows of counts in a shard and the number of hashes that map to each."""
        _, _, codes, rows = self._shard(shard)
        return rows, np.bincount(codes, minlength=len(rows))

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is not found."""
        result = np.zeros((len(hashes), self.width), np.int64)
        for shard, indexes in partition_by_shard(hashes, self.shards):
            offsets, keys, codes, rows = self._shard(shard)
            if not len(keys):
                continue
            prefixes, query_keys = _split_hashes(
                hashes.take(indexes), (len(offsets) - 2).bit_length(), keys.dtype
            )
            first = offsets.take(prefixes).astype(np.int64)
            last = offsets[1:].take(prefixes).astype(np.int64) - 1
            low = first - 1
            for bit in reversed(range(int((last - first).max(initial=0)).bit_length())):
                low += (keys.take(np.minimum(low + (1 << bit), last)) < query_keys) * (
                    1 << bit
                )
            positions = np.minimum(low + 1, last)
            hits = np.flatnonzero(
                (positions >= first) & (keys.take(positions) == query_keys)
            )
            _as_records(result).put(
                indexes.take(hits),
                _as_records(rows).take(codes.take(positions.take(hits))),
            )
        return result


def _as_records(rows: np.ndarray) -> np.ndarray:
    """View each row as one fixed-size record, which NumPy copies much faster than individual elements."""
    return rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel()
