"""Word shingle multisets, and exact Jaccard matching of the multisets within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailflow.llm.arrays import (
    to_binary_array,
    expand_runs,
    hash_rows,
    mix_hashes,
    lengths_to_offsets,
)
from trailflow.llm.words import TokenizedTexts


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles and their frequencies, grouped by text. ``totals`` holds the shingle count per text."""

    text_of: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build lowercase shingles of ``width`` words. Shorter texts are padded so each has at least one shingle."""
        words = TokenizedTexts.split(pc.utf8_lower(texts))
        padding = np.maximum(width - words.counts, 0)
        padded = np.insert(
            words.hashes(), np.repeat(np.cumsum(words.counts), padding), 0
        )
        windows = hash_rows(
            [
                padded[offset : len(padded) - width + 1 + offset]
                for offset in range(width)
            ]
        )
        totals = words.counts + padding - width + 1
        starts = lengths_to_offsets(words.counts + padding)
        hashes = np.concatenate(
            [
                np.sort(windows[start : start + total])
                for start, total in zip(starts, totals)
            ]
        )
        is_first = hashes != np.roll(hashes, 1)
        is_first[lengths_to_offsets(totals)[:-1]] = True
        run_starts = np.flatnonzero(is_first)
        text_indices = np.repeat(np.arange(len(texts)), totals)[run_starts]
        return cls(
            text_indices,
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            totals,
        )

    def fingerprints(self) -> pa.Array:
        """Return a 16-byte fingerprint per text. Equal multisets have equal fingerprints."""
        starts = np.flatnonzero(np.diff(self.text_of, prepend=-1))
        entry_hashes = mix_hashes(self.hashes, self.weights)
        hash_sums = np.column_stack(
            [
                np.add.reduceat(entry_hashes, starts),
                np.add.reduceat(mix_hashes(entry_hashes, 1), starts),
            ]
        )
        return to_binary_array(hash_sums.ravel(), np.full(len(starts), 2))

    def as_sets(self) -> list[np.ndarray]:
        """Convert multisets to sets by numbering occurrences, so set Jaccard similarity equals weighted Jaccard."""
        entry_indices, occurrences = expand_runs(self.weights)
        return np.split(
            mix_hashes(self.hashes[entry_indices], occurrences),
            np.cumsum(self.totals)[:-1],
        )


def spanning_links(
    cluster_ids: Sequence[int], sets: Sequence[np.ndarray], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between ``cluster_ids`` whose sets have Jaccard similarity >= ``threshold``.

    Connected components are traversed one at a time, and each set is compared only with unvisited sets, so a large
    group of near-duplicates costs little more than one pass.
    """
    cluster_ids, sizes = np.array(cluster_ids), np.array(
        [len(members) for members in sets]
    )
    _, codes, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[codes] > 1
    codes = codes[is_shared]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    shared_sizes = np.bincount(set_indices, minlength=len(sets))
    shared_codes = np.split(codes, np.cumsum(shared_sizes)[:-1])
    is_pending = shared_sizes / sizes >= threshold
    in_probe = np.zeros(len(doc_freqs), bool)
    stack: list[int] = []

    while is_pending.any():
        if stack:
            probe = stack.pop()
            in_probe[shared_codes[probe]] = True
            overlap = np.bincount(set_indices[in_probe[codes]], minlength=len(sets))
            in_probe[shared_codes[probe]] = False
            next_clusters = np.unique(
                cluster_ids[overlap / (sizes + sizes[probe] - overlap) >= threshold]
            )
            yield from (
                (int(cluster_ids[probe]), neighbour)
                for neighbour in next_clusters.tolist()
            )
        else:
            next_clusters = cluster_ids[is_pending][:1]
        if len(next_clusters):
            discovered = np.flatnonzero(
                is_pending & np.isin(cluster_ids, next_clusters)
            )
            is_pending[discovered] = False
            stack += discovered.tolist()
            codes = codes[is_pending[set_indices]]
            set_indices = set_indices[is_pending[set_indices]]
