"""Train an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) and compute text perplexity.

Tokens are the ASCII-lowercased words of a text plus one end-of-sequence (EOS) token. All training n-grams are counted,
without pruning. Tasks pre-aggregate their n-grams and hash-partition them into shards as compressed runs, so frequent
words and bigrams do not cause skew. Each shard writes its n-grams and emits counts for the next lower order, which
takes one more shuffle. Scoring needs no shuffle because workers memory-map the shards.
"""

from __future__ import annotations

import json
import math
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from trailflow.llm.arrays import (
    expand_runs,
    hash_rows,
    mix_hashes,
    downcast_unsigned,
    sort_rows,
)
from trailflow.llm.corpus import select_texts
from trailflow.llm.hash_arrays import MemoryMappedTable, partition_by_shard, write_shard
from trailflow.llm.words import BLOCK_BYTES, TokenizedTexts, split_text_batches
from trailflow.session import shuffle_partitions
from trailflow.storage import (
    folder_bytes,
    join_path,
    materialize,
    qualify_path,
    read_text,
    create_scratch_folder,
    write_text,
)
from trailflow.task_files import mounted_path

ORDER = 3
SHARD_TOKENS = 4_000_000
MAX_DISTRIBUTED_BYTES = 64 << 30

_METADATA_FILE = "model.json"
_RUN_SCHEMA = "shard int, run binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)
_COUNT_BLOCK_BYTES = 6 << 20
# Each text block incurs a fixed overhead per shard. The overhead is small up to this many shards.
_SHARD_COUNT_THRESHOLD = 256
# Words never contain a space, so the hash of a space can represent the EOS token.
_END_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" "))
# ID 0 is reserved for out-of-vocabulary words and ID 1 for the beginning-of-sequence (BOS) token.
_START_ID = 1
# Discounts for n-grams with counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# A lower-order n-gram stores its count, then its context statistics: the total count of its successors and the
# number of successors with counts of 1, 2 and 3+.
_CONTEXT_WIDTH = 5


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: the location of the shards and the parameters shared by all of them."""

    folder: str
    run_id: str
    order: int
    shards: int
    train_tokens: int
    vocabulary_size: int
    discounts: Sequence[Sequence[float]] = ()
    empty_context: Sequence[int] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load the model that :func:`train_model` saved to ``folder``."""
        metadata_json = read_text(spark, join_path(folder, _METADATA_FILE))
        if metadata_json is None:
            raise FileNotFoundError(f"{folder} holds no finished model")
        return cls(
            **json.loads(metadata_json) | {"folder": qualify_path(spark, folder)}
        )

    def table(self, length: int) -> MemoryMappedTable:
        """Open the n-gram table for ``length`` from within a task. Length 0 is the vocabulary (word IDs and counts)."""
        table_folder = self.part_folder(length)
        local_path = mounted_path(table_folder) or SparkFiles.get(
            posixpath.basename(table_folder)
        )
        return MemoryMappedTable(
            local_path, self.shards, {0: 2, self.order: 1}.get(length, _CONTEXT_WIDTH)
        )

    def part_folder(self, length: int) -> str:
        """Return a table's folder. Spark distributes folders by basename, so the basename must be unique per model."""
        return join_path(self.folder, f"{length}-grams-{self.run_id}")


def train_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
) -> NgramModel:
    """Train a model on ``docs`` and save it to ``folder``, or to a scratch folder kept until the application ends.

    A null or empty text counts as a single EOS token, and rows are not deduplicated. IDs and other columns are ignored.
    Empty input produces a model with no vocabulary that scores every text as 0. Each shard is sorted by one task, and
    there is at least one shard per ``shard_tokens`` tokens; fewer, larger shards make scoring cheaper.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    word_counts = (
        texts.mapInArrow(_count_words, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    word_counts = materialize(word_counts, "vocabulary")
    num_tokens, vocabulary_size = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    num_shards = compute_shard_count(
        num_tokens, shuffle_partitions(spark), shard_tokens
    )
    folder = qualify_path(spark, folder or create_scratch_folder(spark, "ngrams"))
    model = NgramModel(
        folder, uuid.uuid4().hex, order, num_shards, num_tokens, vocabulary_size
    )

    _write_vocabulary(word_counts, model)
    _distribute_shards(spark, model, [0])
    runs = texts.mapInArrow(lambda batches: _count_ngrams(batches, model), _RUN_SCHEMA)
    for length in range(order, 0, -1):
        runs = _write_ngrams(runs, model, length)
    runs.write.format("noop").mode("append").save()

    _distribute_shards(spark, model, range(order + 1))
    model = _with_discounts(spark, model)
    write_text(
        spark, join_path(model.folder, _METADATA_FILE), json.dumps(asdict(model))
    )
    return model


def compute_shard_count(
    num_tokens: int, tasks: int, shard_tokens: int = SHARD_TOKENS
) -> int:
    """Return the shard count, favouring small shards to keep ``tasks`` busy until the count reaches the threshold."""
    min_shards = num_tokens / shard_tokens
    preferred_shards = max(4 * min_shards, min(tasks, 400 * min_shards), 1)
    return math.ceil(max(min_shards, min(preferred_shards, _SHARD_COUNT_THRESHOLD)))


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Compute the log10 probability (``score``) and ``perplexity`` of each text in ``docs``.

    ``n_known`` is how many of the ``n_tokens`` are in the vocabulary; the rest map to a single unknown token.
    ``unigram_score`` is the log10 probability under an add-one smoothed unigram model, a baseline for the gain from
    context. A null or empty text counts as a single EOS token. Rows with null or duplicate IDs are preserved, and
    other columns are ignored.
    """
    _distribute_shards(docs.sparkSession, model, range(model.order + 1))
    block_bytes = BLOCK_BYTES * min(4, math.ceil(model.shards / _SHARD_COUNT_THRESHOLD))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, *tables = (model.table(length) for length in range(model.order + 1))
        for block in split_text_batches(batches, block_bytes):
            vocab_rows, tokens, lengths = _lookup_tokens(block["text"], vocabulary)
            doc_indexes, positions = expand_runs(lengths)
            unigram_probabilities = (vocab_rows[:, 1] + 1) / (
                model.train_tokens + model.vocabulary_size + 1
            )
            probabilities = _compute_probabilities(
                vocab_rows[:, 0], tokens, positions, model, tables
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": lengths,
                    "n_known": np.bincount(
                        doc_indexes[(vocab_rows[:, 1] > 0).take(tokens)],
                        minlength=len(lengths),
                    ),
                    "unigram_score": np.bincount(
                        doc_indexes, np.log10(unigram_probabilities).take(tokens)
                    ),
                    "score": np.bincount(doc_indexes, np.log10(probabilities)),
                }
            )

    scores = select_texts(docs).mapInArrow(score_batches, _SCORE_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _compute_probabilities(
    ids: np.ndarray,
    tokens: np.ndarray,
    positions: np.ndarray,
    model: NgramModel,
    tables: Sequence[MemoryMappedTable],
) -> np.ndarray:
    """Return each token's conditional probability, interpolating from the uniform distribution up through each order.

    ``tokens`` are indexes into the distinct ``ids``.
    """
    # Append a row of BOS tokens to serve as the context for the first token of each text.
    history = [
        np.append(column, _START_ID)
        for column in _build_ngrams(
            downcast_unsigned(ids).take(tokens), positions, model
        )
    ]
    prev_indexes = np.where(positions > 0, np.arange(len(tokens)) - 1, len(tokens))
    probability = np.full(len(tokens), 1 / (model.vocabulary_size + 1))
    contexts, context_indexes = np.array([model.empty_context]), 0

    tokens, hashes = np.append(tokens, len(ids)), hash_rows([np.append(ids, _START_ID)])
    stats = tables[0].lookup(hashes).take(tokens, axis=0)
    hashes = hashes.take(tokens)
    for lag, discounts in enumerate(model.discounts):
        if lag:
            contexts, context_indexes, hashes = (
                stats[:, 1:],
                prev_indexes,
                mix_hashes(hashes, history[lag]),
            )
            stats = tables[lag].lookup(hashes)
        count = stats[:-1, 0].copy()
        total = contexts[:, 0].take(context_indexes)
        discounted = count - np.array([0, *discounts]).take(count, mode="clip")
        backoff_mass = sum(
            discount * contexts[:, i] for i, discount in enumerate(discounts, start=1)
        ).take(context_indexes)
        probability = np.where(
            total > 0,
            (discounted + backoff_mass * probability) / np.maximum(total, 1),
            probability,
        )
    return probability


def _distribute_shards(
    spark: SparkSession, model: NgramModel, lengths: Iterable[int]
) -> None:
    """Copy the tables to every worker node, unless the folder is mounted and can be memory-mapped in place."""
    if mounted_path(model.folder) is None:
        if folder_bytes(spark, model.folder) > MAX_DISTRIBUTED_BYTES:
            raise ValueError(
                f"{model.folder} is too large to copy to every machine; keep it in a mounted folder"
            )
        for length in lengths:
            spark.sparkContext.addFile(model.part_folder(length), recursive=True)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_text_batches(batches, _COUNT_BLOCK_BYTES):
        words = TokenizedTexts.split(pc.ascii_lower(block["text"]))
        hashes = np.append(words.distinct_hashes(), _END_HASH)
        counts = np.append(
            np.bincount(words.codes, minlength=len(words.distinct)), block.num_rows
        )
        yield pa.record_batch(
            {"hash": hashes[counts > 0].view(np.int64), "count": counts[counts > 0]}
        )


def _write_vocabulary(word_counts: DataFrame, model: NgramModel) -> None:
    """Write the vocabulary, assigning word IDs round-robin across shards.

    Within a shard, the most frequent words get the smallest IDs, which helps runs compress well.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes = (
                batch[name].to_numpy().view(np.uint64) for name in ("count", "hash")
            )
            yield _encode_shard_runs([counts, hashes], hashes, model.shards)

    def write_group(group: pa.Table) -> pa.Table:
        shard, (counts, hashes) = group["shard"][0].as_py(), _decode_shard_runs(
            group, 2
        )
        order = np.lexsort([hashes, counts])[::-1]
        ids = _START_ID + 1 + shard + model.shards * np.arange(len(order))
        write_shard(
            model.part_folder(0),
            shard,
            hashes[order].astype(np.uint64),
            [ids, counts[order]],
            np.uint64,
        )
        return group.slice(0, 0)

    runs = word_counts.mapInArrow(encode_batches, _RUN_SCHEMA)
    _group_by_shard(runs, model).applyInArrow(write_group, _RUN_SCHEMA).write.format(
        "noop"
    ).mode("append").save()


def _lookup_tokens(
    texts: pa.Array, vocabulary: MemoryMappedTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (ID, count) rows for distinct tokens (0 if unknown), each token's row index, and tokens per text."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    vocab_rows = vocabulary.lookup(np.append(words.distinct_hashes(), _END_HASH))
    return (
        vocab_rows,
        np.insert(words.codes, np.cumsum(words.counts), len(vocab_rows) - 1),
        words.counts + 1,
    )


def _build_ngrams(
    ids: np.ndarray, positions: np.ndarray, model: NgramModel
) -> list[np.ndarray]:
    """Build the n-gram ending at each token as columns of word IDs, last word first."""
    return [
        downcast_unsigned(np.where(positions < lag, _START_ID, np.roll(ids, lag)))
        for lag in range(model.order)
    ]


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], model: NgramModel
) -> Iterator[pa.RecordBatch]:
    vocabulary = model.table(0)
    for block in split_text_batches(batches, _COUNT_BLOCK_BYTES):
        vocab_rows, tokens, lengths = _lookup_tokens(block["text"], vocabulary)
        ids = downcast_unsigned(vocab_rows[:, 0]).take(tokens)
        ngrams, counts = _aggregate_counts(
            _build_ngrams(ids, expand_runs(lengths)[1], model),
            [np.ones(len(ids), np.uint8)],
        )
        yield _encode_shard_runs([*ngrams, *counts], hash_rows(ngrams), model.shards)


def _write_ngrams(runs: DataFrame, model: NgramModel, length: int) -> DataFrame:
    """Aggregate and write the n-grams of the given length, and return the runs for the next lower order."""

    def write_group(group: pa.Table) -> pa.Table:
        columns = _decode_shard_runs(
            group, length + (1 if length == model.order else _CONTEXT_WIDTH)
        )
        ngrams, counts = _aggregate_counts(columns[:length], columns[length:])
        write_shard(
            model.part_folder(length),
            group["shard"][0].as_py(),
            hash_rows(ngrams),
            counts,
            np.uint32,
        )
        if length == 1:
            return group.slice(0, 0)
        lower_order = _derive_lower_order_counts(ngrams, counts[0])
        return pa.Table.from_batches(
            [
                _encode_shard_runs([*ids, *sums], hash_rows(ids), model.shards)
                for ids, sums in lower_order
            ]
        )

    return _group_by_shard(runs, model).applyInArrow(write_group, _RUN_SCHEMA)


def _derive_lower_order_counts(
    ngrams: Sequence[np.ndarray], count: np.ndarray
) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Yield continuation counts for suffixes (one per distinct n-gram), then successor statistics for contexts."""
    ngrams, count = [column[count > 0] for column in ngrams], count[count > 0]
    zeros = np.zeros(len(count), np.uint8)
    ones = np.ones(len(count), np.uint8)
    yield _aggregate_counts(ngrams[:-1], [ones, zeros, zeros, zeros, zeros])
    yield _aggregate_counts(
        ngrams[1:], [zeros, count, count == 1, count == 2, count > 2]
    )


def _aggregate_counts(
    ngrams: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the distinct n-grams in ascending order with their summed counts."""
    order, is_first = sort_rows(ngrams)
    group_ends = np.flatnonzero(np.roll(is_first, -1))

    def sum_by_group(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return np.zeros(len(group_ends), np.uint8)
        return downcast_unsigned(
            np.diff(
                column.take(order).astype(np.int64).cumsum().take(group_ends), prepend=0
            )
        )

    last_indexes = order.take(group_ends)
    return [column.take(last_indexes) for column in ngrams], [
        sum_by_group(column) for column in counts
    ]


def _group_by_shard(runs: DataFrame, model: NgramModel) -> GroupedData:
    """Group runs by shard. Every shard gets a group, so a missing file is always an error."""
    all_shards = runs.sparkSession.range(model.shards).select(
        F.col("id").cast("int").alias("shard")
    )
    runs = runs.unionByName(all_shards, allowMissingColumns=True)
    return runs.repartitionById(model.shards, "shard").groupBy("shard")


def _encode_shard_runs(
    columns: Sequence[np.ndarray], hashes: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Hash-partition rows into one compressed run per shard.

    The first column is delta-encoded, and values are split into byte planes before compression.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    shard_ids, runs = [], []
    for shard, indexes in partition_by_shard(hashes, num_shards):
        rows = np.stack([column.take(indexes) for column in columns])
        rows[0, 1:] = np.diff(rows[0])
        byte_planes = rows.view(np.uint8).reshape(-1, rows.itemsize).T
        shard_ids.append(shard)
        runs.append(bytes([rows.itemsize]) + compressor.compress(np.stack(byte_planes)))
    return pa.record_batch(
        {"shard": pa.array(shard_ids, pa.int32()), "run": pa.array(runs, pa.binary())}
    )


def _decode_shard_runs(group: pa.Table, num_columns: int) -> list[np.ndarray]:
    """Decode one shard's runs from :func:`_encode_shard_runs` and concatenate them into ``num_columns`` columns."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.empty((num_columns, 0), np.uint8)]
    for run in group["run"].drop_null().to_pylist():
        byte_planes = np.frombuffer(decompressor.decompress(run[1:]), np.uint8).reshape(
            run[0], -1
        )
        rows = np.stack(byte_planes, axis=1).view(f"u{run[0]}").reshape(num_columns, -1)
        np.cumsum(rows[0], dtype=rows.dtype, out=rows[0])
        chunks.append(rows)
    return [downcast_unsigned(np.concatenate(column)) for column in zip(*chunks)]


def _with_discounts(spark: SparkSession, model: NgramModel) -> NgramModel:
    """Estimate three discounts per order from the number of n-grams with counts of 1, 2, 3 and 4."""

    def compute_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for length in range(1, model.order + 1):
                rows, num_ngrams = model.table(length).histogram(shard)
                yield pa.record_batch(
                    {
                        "length": np.full(len(rows), length),
                        "count": rows[:, 0],
                        "grams": num_ngrams,
                    }
                )

    histogram = (
        spark.range(model.shards)
        .mapInArrow(compute_histograms, "length long, count long, grams long")
        .groupBy("length", F.least("count", F.lit(5)))
        .agg(F.sum("grams"), F.sum(F.col("count") * F.col("grams")))
        .collect()
    )
    count_freqs = np.zeros((model.order, 6), np.int64)
    for length, count, num_ngrams, _ in histogram:
        count_freqs[length - 1, count] = num_ngrams
    unigram_total = sum(total for length, _, _, total in histogram if length == 1)
    empty_context = [
        unigram_total,
        *count_freqs[0, 1:3].tolist(),
        int(count_freqs[0, 3:].sum()),
    ]
    return replace(
        model,
        discounts=[_estimate_discounts(row) for row in count_freqs.tolist()],
        empty_context=empty_context,
    )


def _estimate_discounts(count_freqs: Sequence[int]) -> list[float]:
    if not all(count_freqs[1:5]):
        return _FALLBACK_DISCOUNTS
    base_discount = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
    estimates = [
        k - (k + 1) * base_discount * count_freqs[k + 1] / count_freqs[k]
        for k in (1, 2, 3)
    ]
    return [
        estimate if estimate > 0 else fallback
        for estimate, fallback in zip(estimates, _FALLBACK_DISCOUNTS)
    ]
