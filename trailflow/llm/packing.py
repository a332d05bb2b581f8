"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document of 4,096 + 512 + 8 tokens becomes three sequences of those lengths. Sequences are bucketed by length and
each batch is sampled from one bucket, so no padding is needed and no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailflow.llm.arrays import to_binary_array, expand_runs, lengths_to_offsets
from trailflow.llm.corpus import read_vocabulary, select_texts
from trailflow.llm.words import TokenizedTexts, split_text_batches
from trailflow.operators.ranking import number_rows
from trailflow.storage import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_LENGTH = 4096
END_ID = 2

_SEQUENCE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_BLOCK_BYTES = 5 << 20
_MAX_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 4096


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and split documents into one row per sequence, with a power-of-two ``length`` up to ``max_length``.

    Each document gets ``end_id`` appended, for a total of ``doc_tokens``, and is split longest sequence first.
    ``start`` is the token offset in the document. ``ids`` holds the token ids as little-endian uint32 values and
    ``ids_crc32`` is their checksum. ``sequence_id`` runs from 0 across buckets, longest first. Each bucket is
    shuffled using ``seed``, so any contiguous range of sequence ids within it is a well-mixed batch.

    A null or empty text produces the single token ``end_id``. Every row is packed, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns no rows. Long texts skew most tokens into
    the longest bucket, so rows are numbered by range rather than by moving each bucket to a single partition.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    # Each worker deserializes a broadcast once, so the encoder cached here by its first task is reused by later tasks.
    worker_cache = docs.sparkSession.sparkContext.broadcast(
        {"definition": read_vocabulary(tokenizer_file, TOKENIZER_FILE)}
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = _Encoder(worker_cache.value["definition"])
        encoder = worker_cache.value["encoder"]
        for block in split_text_batches(batches, _BLOCK_BYTES):
            token_ids, token_counts = encoder.encode(block["text"])
            doc_tokens = token_counts + 1
            row_indices, starts, lengths = split_into_powers_of_two(
                doc_tokens, max_length
            )
            token_ids = to_binary_array(
                np.insert(token_ids, np.cumsum(token_counts), end_id), lengths
            )
            columns = [
                block["doc_id"].take(row_indices),
                starts,
                lengths,
                doc_tokens[row_indices],
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    sequences = select_texts(docs).mapInArrow(tokenize_and_split, _SEQUENCE_SCHEMA)
    sequences = sequences.withColumns(
        {"ids_crc32": F.crc32("ids"), "piece": F.monotonically_increasing_id()}
    )
    sequences = materialize(sequences, "pieces")
    sort_keys = [
        F.desc("length"),
        F.xxhash64("doc_id", "start", F.lit(seed)),
        "doc_id",
        "start",
        "ids_crc32",
        "piece",
    ]
    row_numbers = number_rows(sequences.drop("ids", "doc_tokens"), sort_keys, "number")
    numbered = sequences.join(
        row_numbers.select("piece", (F.col("number") - 1).alias("sequence_id")), "piece"
    )
    return numbered.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "ids"
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet to a new ``path``, partitioned by length for a data loader to batch from."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)


def split_into_powers_of_two(
    totals: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each total into power-of-two chunks, longest first, and return their row indices, offsets and lengths."""
    sizes = max_length >> np.arange(max_length.bit_length())
    chunk_counts = totals[:, None] // sizes
    chunk_counts[:, 1:] &= 1
    row_indices, size_indices = np.divmod(
        expand_runs(chunk_counts.ravel())[0], len(sizes)
    )
    lengths = sizes[size_indices]
    return (
        row_indices,
        lengths_to_offsets(lengths)[:-1] - lengths_to_offsets(totals)[row_indices],
        lengths,
    )


class _Encoder:
    """Tokenizer wrapper that caches token ids per word when an end-of-word suffix ensures no token spans whitespace.

    On overflow, the cache is cut to half its limit, keeping the earliest words, which tend to include frequent ones.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not getattr(self.tokenizer.model, "end_of_word_suffix", None):
            encoded = [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(encoded), np.uint32), np.array(
                [len(ids) for ids in encoded]
            )
        if len(self.known) > _MAX_CACHED_WORDS:
            self.known, self.known_ids = (
                self.known[: _MAX_CACHED_WORDS // 2],
                self.known_ids[: _MAX_CACHED_WORDS // 2],
            )
        words = TokenizedTexts.split(texts.cast(pa.string()))
        cache_indices = np.full(len(words.distinct), -1)
        cache_hits = pc.index_in(self.known, words.distinct)
        cache_indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self.known) + np.arange(is_cache_miss.sum())
        self._learn(words.distinct.filter(is_cache_miss))
        ids = self.known_ids.take(cache_indices[words.codes])
        return ids.flatten().to_numpy(), words.sum_by_text(
            ids.value_lengths().to_numpy()
        ).astype(np.int64)

    def _learn(self, words: pa.Array) -> None:
        id_arrays = [self.known_ids]
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            id_arrays.append(
                pa.LargeListArray.from_arrays(
                    lengths_to_offsets(lengths), np.array(encoding.ids, np.uint32)
                )
            )
        self.known, self.known_ids = pa.concat_arrays(
            [self.known, words]
        ), pa.concat_arrays(id_arrays)
