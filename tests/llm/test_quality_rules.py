"""Test quality metrics against a pure Python reference, and log ratios against unhashed n-gram counts."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from trailflow.llm.quality_rules import (
    Thresholds,
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    )


def test_metrics_match_reference_for_edge_cases_and_threshold_boundaries(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    boundary_texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(25) + " a" * 25,
        make_distinct_words(25) + " a" * 26,
        "a a a",
        "a a a a $|#",
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate(boundary_texts, 100)]
    results_df = evaluate_quality(
        make_docs_df(spark, rows), np.full(8, -0.25), Thresholds(min_log_ratio=-0.25)
    )
    expected = [
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        results_df.drop("log_ratio"), [(*row, not row[-1]) for row in expected]
    )
    assert "Exchange" not in get_physical_plan(results_df)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(*texts: str) -> list:
        return [
            ngram
            for text in texts
            for ngram in (*text.split(), *pairwise(text.split()))
        ]

    trusted = ["a b c", "a b"]
    raw = ["a b c", "a b", "x x x x", "c a"]
    log_ratios = fit_log_ratios(
        make_docs_df(spark, enumerate(trusted)),
        make_docs_df(spark, enumerate(raw)),
        smoothing=1,
    )
    trusted_counts = Counter(extract_ngrams(*trusted))
    raw_counts = Counter(extract_ngrams(*raw))
    scale = raw_counts.total() / trusted_counts.total()
    log_ratio_by_ngram = {
        ngram: math.log((scale * trusted_counts[ngram] + 1) / (count + 1))
        for ngram, count in raw_counts.items()
    }
    expected = [
        (doc_id, fmean(log_ratio_by_ngram[ngram] for ngram in extract_ngrams(text)))
        for doc_id, text in enumerate(raw)
    ]
    assert_same_rows(
        evaluate_quality(make_docs_df(spark, enumerate(raw)), log_ratios).select(
            "doc_id", "log_ratio"
        ),
        expected,
    )


def test_drops_low_quality_docs_and_keeps_good_docs_outside_trusted_set(spark):
    high_quality_rows = [
        (doc_id, generate_text(doc_id, 60 + doc_id)) for doc_id in range(150)
    ]
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 200).upper().replace(" ", "!! "))
        for doc_id in range(150, 190)
    ]
    docs = make_docs_df(spark, [*high_quality_rows, *low_quality_rows, (None, None)])
    filtered_df = filter_by_quality(
        docs, fit_log_ratios(make_docs_df(spark, high_quality_rows[::3]), docs)
    )
    assert_same_rows(filtered_df, make_docs_df(spark, high_quality_rows))
    assert get_physical_plan(filtered_df).count("measure(") == 1


def test_applies_only_heuristic_rules_when_trusted_set_is_empty(spark):
    docs = make_docs_df(spark, [(1, generate_text(1, 90)), (2, "short")])
    empty_df = make_docs_df(spark, [])
    assert collect_sorted_rows(
        filter_by_quality(docs, fit_log_ratios(empty_df, docs)).select("doc_id")
    ) == [(1,)]
    assert (
        fit_log_ratios(empty_df, empty_df) == pytest.approx(0)
        and evaluate_quality(empty_df, np.zeros(8)).count() == 0
    )
