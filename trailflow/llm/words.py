"""Task-local text processing: split batches into size-bounded blocks and dictionary-encode their words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trailflow.llm.arrays import lengths_to_offsets

BLOCK_BYTES = 2 << 20

# Minimum size counted per row, since some operators hold a few hundred values even for an empty text.
_ROW_BYTES = 1024


def split_text_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``block_bytes`` of ``text``. An oversized row is never split."""
    for batch in batches:
        offsets = lengths_to_offsets(
            np.maximum(pc.binary_length(batch["text"]).to_numpy(), _ROW_BYTES)
        )[:-1]
        block_starts = np.flatnonzero(np.diff(offsets // block_bytes, prepend=-1))
        for start, end in pairwise([*block_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded words of a batch of texts. Words are delimited by ASCII whitespace."""

    distinct: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts`` into words.

        For each word, ``codes`` holds its index in the vocabulary ``distinct`` and ``text_of`` the index of its
        source text. ``counts`` holds the word count of each text.
        """
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(texts)), tokens.value_lengths().to_numpy()
        )
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        text_indices = text_indices[is_word]
        return cls(
            encoded.dictionary,
            codes[is_word],
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word occurrence, in order."""
        return self.distinct_hashes()[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that does not cross a text boundary."""
        end_text_indices = self.text_of[width - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_indices)] == end_text_indices)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.text_of, values, len(self.counts)).astype(
            np.float64, copy=False
        )
