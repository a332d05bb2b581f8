"""Test the sharded Kneser-Ney model against a recursive, dictionary-based reference implementation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import get_physical_plan, collect_sorted_rows
from trailflow.llm.hash_arrays import MemoryMappedTable, partition_by_shard, write_shard
from trailflow.llm.kneser_ney import NgramModel, score_texts, train_model

END, START = "end", "start"


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + (text or "").encode().lower().split() + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int) -> None:
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1.0, 1.5]
            if all(count_freqs[count] for count in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = {
                    count: count
                    - (count + 1) * y * count_freqs[count + 1] / count_freqs[count]
                    for count in (1, 2, 3)
                }
                self.discounts[length][1:] = [
                    value if value > 0 else count / 2
                    for count, value in estimates.items()
                ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: sum(next_counts.values())
            for context, next_counts in self.followers.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in next_counts.values()
            )
            for context, next_counts in self.followers.items()
        }

    def probability(self, ngram: tuple) -> float:
        context = ngram[:-1]
        backoff_prob = (
            self.probability(ngram[1:])
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.totals:
            return backoff_prob
        count = self.followers[context].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * backoff_prob
        ) / self.totals[context]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_for_seen_and_unseen_texts(spark, tmp_path, order):
    train_model(
        make_docs_df(spark, EDGE_CASE_DOCS),
        str(tmp_path),
        order=order,
        shard_tokens=7000,
    )
    reference = ReferenceKneserNey([text for _, text in EDGE_CASE_DOCS], order)
    eval_rows = [
        *EDGE_CASE_DOCS,
        (30, generate_text(30, 500)),
        (31, "never SEEN baba ONE"),
    ]

    scores_df = score_texts(
        make_docs_df(spark, eval_rows), NgramModel.load(spark, str(tmp_path))
    )
    expected = [
        (
            doc_id,
            len(doc_ngrams),
            sum(math.log10(reference.probability(ngram)) for ngram in doc_ngrams),
        )
        for doc_id, doc_ngrams in (
            (doc_id, ngrams(text, order)) for doc_id, text in eval_rows
        )
    ]
    actual = collect_sorted_rows(scores_df.select("doc_id", "n_tokens", "score"))
    assert actual == [
        (doc_id, n_tokens, pytest.approx(score))
        for doc_id, n_tokens, score in collect_sorted_rows(expected)
    ]
    assert "Exchange" not in get_physical_plan(scores_df)


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey([generate_text(0, 3000), "", generate_text(1, 5)], 3)
    for context in [
        (START, START),
        (b"baba", b"bade"),
        (b"unknown", b"baba"),
        (b"baba", b"unknown"),
    ]:
        vocabulary = [*reference.followers[()], b"unknown"]
        assert sum(
            reference.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_model_trained_on_empty_input_scores_zero(spark):
    model = train_model(make_docs_df(spark, []))
    assert collect_sorted_rows(
        score_texts(make_docs_df(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert score_texts(make_docs_df(spark, []), model).count() == 0


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        NgramModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_memory_mapped_lookup_matches_only_stored_keys(tmp_path, key_type, size):
    rng = np.random.default_rng(0)
    stored_keys = np.append(
        rng.integers(1, 2**64 - 1, size, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    counts = np.column_stack(
        [rng.integers(1, 4, len(stored_keys)), rng.integers(0, 2**40, len(stored_keys))]
    )
    indexes_by_shard = dict(partition_by_shard(stored_keys, 3))
    for shard in range(3):
        indexes = indexes_by_shard.get(shard, np.array([], int))
        write_shard(
            str(tmp_path),
            shard,
            stored_keys[indexes],
            list(counts[indexes].T),
            key_type,
        )
    table = MemoryMappedTable(str(tmp_path), shards=3, width=2)
    assert (table.lookup(stored_keys) == counts).all()
    assert not table.lookup(rng.integers(0, 2**64, 10_000, np.uint64)).any()
