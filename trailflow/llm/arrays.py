"""Hashing, grouping and ragged layouts for the numpy arrays that a task holds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Extend 64-bit ``hashes`` by one more value each. The order in which values are added matters."""
    mixed = hashes * _GOLDEN_RATIO_64
    mixed += np.asarray(values).astype(np.uint64, copy=False)
    mixed += _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(columns: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    """One 64-bit hash for each row of equally long integer columns."""
    hashes = np.full(len(columns[0]), seed, np.uint64)
    for column in columns:
        hashes = mix_hashes(hashes, column)
    return hashes


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """An index below ``buckets`` for each hash."""
    return (hashes % np.uint64(buckets)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of runs with these lengths: the index of its run, and its position in the run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Integers from zero up, in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def sort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows of integers from zero up, and which rows in that order differ from the one before.

    Plain numbers sort far faster than indexes do. So a row's leading bits and its index are sorted as one number,
    and only rows that tie in those bits are sorted again, by the bits that did not fit.
    """
    size = len(columns[0])
    index_bits = size.bit_length()
    key = np.zeros(size, np.uint64)
    free_bits = 64 - index_bits
    rest = []
    for column in columns:
        bits = int(column.max(initial=0)).bit_length()
        left_out = max(0, bits - free_bits)
        key <<= np.uint64(bits - left_out)
        key |= (column >> left_out).astype(np.uint64)
        free_bits -= bits - left_out
        if left_out:
            rest.append(column & ((1 << left_out) - 1))
    key <<= np.uint64(index_bits)
    key |= np.arange(size, dtype=np.uint64)
    key.sort()
    order = (key & np.uint64((1 << index_bits) - 1)).view(np.int64)
    key >>= np.uint64(index_bits)
    is_first = np.ones(size, bool)
    is_first[1:] = key[1:] != key[:-1]
    if rest:
        tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        rows = order.take(tied)
        among_ties, is_first[tied] = sort_rows(
            [is_first[tied].cumsum(), *(column.take(rows) for column in rest)]
        )
        order[tied] = rows.take(among_ties)
    return order, is_first


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as one Arrow binary value each, without copying them."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
