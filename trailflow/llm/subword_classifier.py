"""A text classifier using learned subword embeddings (Joulin et al., EACL 2017), trained with SGD in NumPy.

Words, word bigrams and character n-grams are hashed to rows of a shared embedding table. A text is represented by
its mean embedding, which a softmax layer maps to class probabilities. Training runs on the executors: in each
cycle, a few replicas train from the current weights on their own partitions, and their updates are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.llm.arrays import (
    hash_to_bucket,
    expand_runs,
    mix_hashes,
    lengths_to_offsets,
)
from trailflow.llm.corpus import SLICE_SCHEMA, sum_slices, slice_array, select_texts
from trailflow.llm.words import TokenizedTexts, split_text_batches
from trailflow.operators.joins import broadcast_if_small
from trailflow.storage import materialize, materialize_and_count

# Averaging dilutes updates made by only one replica, so each should have roughly this many examples or more.
_EXAMPLES_PER_REPLICA = 1000
_GROUP_BYTES = 4 << 20
_TRAINING_BLOCK_BYTES = 256 << 10
# Reserved embedding rows: one for end-of-text, and one for a word that repeats the previous word.
_END_ROW, _ECHO_ROW = 0, 1


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters. Training uses at most ``max_examples`` labelled documents."""

    classes: int = 2
    buckets: int = 1 << 18
    dimensions: int = 8
    shortest_ngram: int = 3
    longest_ngram: int = 5
    max_examples: int = 20_000
    max_replicas: int = 6
    cycles: int = 3
    epochs_per_cycle: int = 3
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """A trained model. ``weights`` holds one embedding row per bucket, then one softmax layer row per class."""

    settings: ClassifierConfig
    weights: np.ndarray


def train_classifier(
    docs: DataFrame, labels: DataFrame, settings: ClassifierConfig = ClassifierConfig()
) -> Classifier:
    """Train a classifier to predict ``labels`` (``doc_id``, zero-based ``label``) from only the full text of ``docs``.

    If there are more than ``max_examples`` labelled ids, those with the smallest hashes are sampled. Labels that are
    null, out of range or missing an id are ignored, and the largest label is used if an id has several. Every row with
    a sampled id is a training example. With no examples, the model predicts uniform probabilities for every text.
    """
    labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").between(0, settings.classes - 1)
    )
    labels = labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = _sample_labels(labels, settings)
    examples, n_examples = materialize_and_count(
        select_texts(docs).join(broadcast_if_small(sampled_labels), "doc_id"),
        "examples",
    )

    rng = np.random.default_rng(settings.seed)
    weights = np.zeros(
        (settings.buckets + settings.classes, settings.dimensions), np.float32
    )
    weights[settings.buckets :] = rng.normal(
        0, settings.dimensions**-0.5, (settings.classes, settings.dimensions)
    )
    if n_examples:
        n_replicas = min(settings.max_replicas, 1 + n_examples // _EXAMPLES_PER_REPLICA)
        examples = examples.repartitionById(
            n_replicas, F.pmod("draw", F.lit(n_replicas)).cast("int")
        )
        examples = examples.sortWithinPartitions("draw", "text").checkpoint()
        for cycle in range(settings.cycles):
            weights = _train_cycle(examples, n_examples, weights, settings, cycle)
    return Classifier(settings, weights)


def classify(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return ``doc_id`` and class ``probabilities`` for every row, without truncating the text.

    Null or empty texts are scored using only the end-of-text embedding. Null and duplicate ids pass through,
    other columns are ignored, and empty input returns no rows. No shuffle is needed.
    """
    settings = classifier.settings
    embeddings, output_weights = np.split(classifier.weights, [settings.buckets])
    # The output layer is linear, so precompute logits per embedding instead of projecting each text's mean in a task.
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(
        output_weights @ embeddings.T
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            features = _Features(block["text"], settings)
            logits = np.column_stack(
                [
                    features.sum_by_text(class_logits)
                    for class_logits in broadcast_logits.value
                ]
            )
            probabilities = _softmax(logits / features.counts()[:, None])
            offsets = np.arange(block.num_rows + 1) * settings.classes
            probability_lists = pa.ListArray.from_arrays(offsets, probabilities.ravel())
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "probabilities": probability_lists}
            )

    return select_texts(docs).mapInArrow(
        score_partition, "doc_id long, probabilities array<double>"
    )


def _sample_labels(labels: DataFrame, settings: ClassifierConfig) -> DataFrame:
    """Sample the labels with the smallest id hashes, prefiltering by hash so few rows reach the final top-k task."""
    labels, n_labels = materialize_and_count(
        labels.withColumn("draw", F.xxhash64("doc_id", F.lit(settings.seed))), "draws"
    )
    prefilter_fraction = (2 * settings.max_examples + 1000) / max(n_labels, 1)
    candidates = labels.filter(F.col("draw") / 2.0**64 + 0.5 <= prefilter_fraction)
    return materialize(
        candidates.orderBy("draw", "doc_id").limit(settings.max_examples), "labels"
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_cycle(
    examples: DataFrame,
    n_examples: int,
    weights: np.ndarray,
    settings: ClassifierConfig,
    cycle: int,
) -> np.ndarray:
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)
    learning_rate = settings.learning_rate * (1 - cycle / settings.cycles)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train one replica, holding features for one group of examples at a time and running all epochs on it."""
        local_weights = broadcast_weights.value.copy()
        n_seen = 0
        embeddings, output_weights = np.split(local_weights, [settings.buckets])
        rng = np.random.default_rng([settings.seed, cycle])
        for group in split_text_batches(batches, _GROUP_BYTES):
            blocks = split_text_batches([group], _TRAINING_BLOCK_BYTES)
            bags = [
                bag
                for block in blocks
                for bag in _Features(block["text"], settings).bags()
            ]
            labels = group["label"].to_numpy()
            n_seen = n_seen + len(bags)
            for _ in range(settings.epochs_per_cycle):
                for index in rng.permutation(len(bags)):
                    _sgd_step(
                        embeddings,
                        output_weights,
                        *bags[index],
                        labels[index],
                        learning_rate,
                    )
        yield slice_array(
            ((local_weights - broadcast_weights.value) * (n_seen / n_examples)).astype(
                np.float16
            )
        )

    deltas = sum_slices(
        examples.mapInArrow(train_partition, SLICE_SCHEMA),
        weights.size,
        np.float16,
        np.float32,
    )
    broadcast_weights.destroy()
    return weights + deltas.reshape(weights.shape)


def _sgd_step(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    rows: np.ndarray,
    freqs: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Apply one cross-entropy SGD step for a text, scaled so its mean embedding's update is independent of length."""
    vectors = embeddings.take(rows, axis=0)
    mean = freqs @ vectors
    error = _softmax(output_weights @ mean)
    error[label] -= 1
    embeddings[rows] = vectors - np.outer(
        freqs * (learning_rate / (freqs @ freqs)), error @ output_weights
    )
    output_weights -= np.outer(error, mean) * (learning_rate / (1 + mean @ mean))


class _Features:
    """Embedding row indices for a batch of texts. Word features are computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: ClassifierConfig) -> None:
        self.words = words = TokenizedTexts.split(texts)
        self.buckets = settings.buckets
        word_hashes = words.distinct_hashes()
        ngrams, ngram_word_indices = _character_ngrams(
            words.distinct, settings.shortest_ngram, settings.longest_ngram
        )
        self.word_rows = self._rows(np.concatenate([word_hashes, *ngrams]))
        self.word_of = np.concatenate(
            [np.arange(len(word_hashes)), *ngram_word_indices]
        )
        self.rows_per_word = np.bincount(self.word_of, minlength=len(word_hashes))

        starts = words.window_starts(2)
        first = words.codes[starts]
        second = words.codes[starts + 1]
        bigram_rows = np.where(
            first == second,
            _ECHO_ROW,
            self._rows(mix_hashes(word_hashes[first], word_hashes[second])),
        )
        self.other_rows = np.concatenate([bigram_rows, np.full(len(texts), _END_ROW)])
        self.text_of = np.concatenate([words.text_of[starts], np.arange(len(texts))])

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return 2 + hash_to_bucket(hashes, self.buckets - 2)

    def counts(self) -> np.ndarray:
        """Return the number of features in each text."""
        return self.words.sum_by_text(
            self.rows_per_word[self.words.codes]
        ) + np.bincount(self.text_of)

    def sum_by_text(self, row_values: np.ndarray) -> np.ndarray:
        """Sum ``row_values`` (one value per embedding row) over the features of each text."""
        word_sums = np.bincount(
            self.word_of, row_values[self.word_rows], len(self.rows_per_word)
        )
        return self.words.sum_by_text(word_sums[self.words.codes]) + np.bincount(
            self.text_of, row_values[self.other_rows]
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct embedding row indices and their relative frequencies."""
        word_rows = self.word_rows[np.argsort(self.word_of, kind="stable")]
        starts = lengths_to_offsets(self.rows_per_word)
        other_rows_by_text = self.other_rows[np.argsort(self.text_of, kind="stable")]
        other_rows_by_text = np.split(
            other_rows_by_text, np.cumsum(np.bincount(self.text_of))[:-1]
        )
        for codes, other_rows in zip(
            np.split(self.words.codes, np.cumsum(self.words.counts)[:-1]),
            other_rows_by_text,
        ):
            codes, word_counts = np.unique(codes, return_counts=True)
            word_indices, offsets = expand_runs(self.rows_per_word[codes])
            feature_rows = np.concatenate(
                [word_rows[starts[codes][word_indices] + offsets], other_rows]
            )
            rows, inverse = np.unique(feature_rows, return_inverse=True)
            counts = np.bincount(
                inverse,
                np.concatenate([word_counts[word_indices], np.ones(len(other_rows))]),
            )
            yield rows.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _character_ngrams(
    words: pa.Array, min_length: int, max_length: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return n-gram hashes and their word indices for each length, padding each word with a space on both sides."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
    )
    hashes = np.zeros(len(code_points), np.uint64)
    ngrams = []
    ngram_word_indices = []
    for length in range(1, max_length + 1):
        last_chars = code_points[length - 1 :]
        hashes = mix_hashes(hashes[: len(last_chars)], last_chars)
        if length >= min_length:
            valid_starts = np.flatnonzero(
                word_indices[: len(last_chars)] == word_indices[length - 1 :]
            )
            ngrams.append(hashes[valid_starts])
            ngram_word_indices.append(word_indices[valid_starts])
    return ngrams, ngram_word_indices
