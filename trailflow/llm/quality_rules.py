"""Quality filtering by the log-likelihood ratio of hashed n-grams (features from Xie et al., NeurIPS 2023).

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is fitted on
trusted texts and another on the full raw corpus. A text's score is its mean log ratio per n-gram: near zero or
positive for ordinary prose, and strongly negative for content that is common in the corpus but rare in trusted texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.llm.arrays import hash_to_bucket, expand_runs, mix_hashes, sort_rows
from trailflow.llm.corpus import SLICE_SCHEMA, sum_slices, slice_array, sanitize_text
from trailflow.llm.words import TokenizedTexts, split_text_batches

BUCKETS = 1 << 18
SMOOTHING = 20.0

# Regex character class for the symbols counted in n_symbols.
_SYMBOLS = "[#*$%&|<>]"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(f"{name} long" for name in _COUNTS) + ", log_ratio double"


@dataclass(frozen=True)
class Thresholds:
    """Limits on word count, percentage of words in repeated phrases, and mean log ratio that a text must meet.

    The log ratio threshold is negative so that it drops nothing from a corpus as good as the trusted texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.2


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    *,
    buckets: int = BUCKETS,
    smoothing: float = SMOOTHING,
) -> np.ndarray:
    """Return ln(trusted probability / raw probability) per bucket, fitted on the ``text`` column of both inputs.

    Trusted counts are scaled to the raw total and ``smoothing`` is added to both, which shrinks the log ratio of
    rare buckets towards zero. If either input has no words, there is no evidence and all log ratios are zero.
    """
    trusted_counts = _count_ngrams_by_bucket(trusted_df, buckets)
    raw_counts = _count_ngrams_by_bucket(raw_df, buckets)
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(buckets)
    scaled_counts = trusted_counts * (raw_counts.sum() / trusted_counts.sum())
    return np.log((scaled_counts + smoothing) / (raw_counts + smoothing))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return full-text quality metrics and a ``kept`` flag for each row of ``docs``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` words in repeated trigrams. ``base_failed`` flags texts that are too short or too
    repetitive; any other text is kept if its ``log_ratio`` is greater than or equal to the threshold.

    Null or empty texts have all-zero metrics and fail; there is no maximum length. Null and duplicate ids pass
    through, other columns are ignored, and empty input returns no rows. This is deterministic and needs no shuffle.
    """
    metrics_df = docs.select(
        F.col("doc_id").cast("long"),
        _compute_metrics(docs, log_ratios).alias("measures"),
    )
    base_failed, is_kept = _apply_thresholds(F.col("measures"), thresholds)
    count_columns = [f"measures.{name}" for name in _COUNTS]
    flag_columns = [base_failed.alias("base_failed"), is_kept.alias("kept")]
    return metrics_df.select(
        "doc_id", *count_columns, *flag_columns, "measures.log_ratio"
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with all their columns unchanged."""
    return docs.filter(
        _apply_thresholds(_compute_metrics(docs, log_ratios), thresholds)[1]
    )


def _apply_thresholds(metrics: Column, thresholds: Thresholds) -> tuple[Column, Column]:
    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    return base_failed, ~base_failed & (
        metrics["log_ratio"] >= thresholds.min_log_ratio
    )


def _hash_ngrams(words: TokenizedTexts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of every unigram and bigram."""
    hashes = words.hashes()
    bigram_starts = words.window_starts(2)
    ngrams = np.concatenate(
        [hashes, mix_hashes(hashes[bigram_starts], hashes[bigram_starts + 1])]
    )
    return hash_to_bucket(ngrams, buckets), np.concatenate(
        [words.text_of, words.text_of[bigram_starts]]
    )


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for block in split_text_batches(batches):
            counts += np.bincount(
                _hash_ngrams(TokenizedTexts.split(block["text"]), buckets)[0],
                minlength=buckets,
            )
        yield slice_array(counts)

    slices = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition_ngrams, SLICE_SCHEMA
    )
    return sum_slices(slices, buckets, np.int64, np.int64)


def _compute_metrics(docs: DataFrame, log_ratios: np.ndarray) -> Column:
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        blocks = split_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _compute_block_metrics(block["text"], broadcast_ratios.value)
                for block in blocks
            ]
        )

    return F.arrow_udf(compute_batch_metrics, _METRICS_SCHEMA)(sanitize_text())


def _compute_block_metrics(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    words = TokenizedTexts.split(texts)
    counts = [
        words.counts,
        words.sum_by_text(pc.utf8_length(words.distinct).to_numpy()[words.codes]),
        words.sum_by_text(
            pc.count_substring_regex(words.distinct, _SYMBOLS).to_numpy()[words.codes]
        ),
        _count_duplicate_lines(texts),
        words.sum_by_text(_flag_repeated_windows(words, 3)),
    ]
    bucket_ids, text_indices = _hash_ngrams(words, len(log_ratios))
    mean_ratio = np.bincount(
        text_indices, log_ratios[bucket_ids], len(texts)
    ) / np.maximum(2 * words.counts - 1, 1)
    columns = [*(count.astype(np.int64) for count in counts), mean_ratio]
    return pa.StructArray.from_arrays(columns, [*_COUNTS, "log_ratio"])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    text_indices = expand_runs(lines.value_lengths().to_numpy())[0]
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    order, is_first = sort_rows([text_indices, codes])
    duplicates = order[~is_first]
    return np.bincount(
        text_indices[duplicates[has_word[codes[duplicates]]]], minlength=len(texts)
    )


def _flag_repeated_windows(words: TokenizedTexts, width: int) -> np.ndarray:
    starts = words.window_starts(width)
    order, is_first = sort_rows(
        [
            words.text_of[starts],
            *(words.codes[starts + offset] for offset in range(width)),
        ]
    )
    is_unique = is_first & np.roll(is_first, -1)
    repeated_starts = starts[order[~is_unique]]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(width):
        is_covered[repeated_starts + offset] = True
    return is_covered
