"""Test the subword classifier on unseen texts and out-of-vocabulary words."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_DOCS, make_docs_df
from tests.support import get_physical_plan, collect_sorted_rows
from trailflow.llm.subword_classifier import (
    ClassifierConfig,
    classify,
    train_classifier,
)
from trailflow.storage import create_small_dataframe

SMALL_SETTINGS = ClassifierConfig(classes=3, buckets=1 << 15, cycles=2)
CLASS_SUFFIXES = ("ung", "ción", "ment")


def generate_class_text(doc_id: int) -> str:
    """Generate random words that rarely repeat, so only their suffix predicts the class."""
    rng = random.Random(doc_id)
    return " ".join(
        "".join(rng.choices("bcdfghklpqrsvwxz", k=6)) + CLASS_SUFFIXES[doc_id % 3]
        for _ in range(20)
    )


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs_df(
        spark, [(doc_id, generate_class_text(doc_id)) for doc_id in range(300)]
    )


def test_classifies_unseen_words_from_subword_features(spark, docs):
    classifier = train_classifier(
        docs,
        make_labels_df(spark, [(doc_id, doc_id % 3) for doc_id in range(200)]),
        SMALL_SETTINGS,
    )
    predictions_df = classify(docs.filter("doc_id >= 200"), classifier)
    assert all(
        probabilities[doc_id % 3] > 0.5
        for doc_id, probabilities in collect_sorted_rows(predictions_df)
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, docs):
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 3) for doc_id in range(1000)])
    config = replace(SMALL_SETTINGS, max_examples=2)
    weights, repartitioned_weights = (
        train_classifier(df, labels_df, config).weights
        for df in (docs, docs.repartition(7))
    )
    assert (weights == repartitioned_weights).all()
    assert 400 < weights.any(axis=1).sum() < 1300


def test_probabilities_sum_to_one_for_edge_case_docs_and_labels(spark):
    labels_df = make_labels_df(
        spark,
        [
            (0, 0),
            (1, 0),
            (8, 1),
            (22, 0),
            (22, 1),
            (3, None),
            (4, 7),
            (None, 1),
            (999, 1),
        ],
    )
    docs = make_docs_df(spark, EDGE_CASE_DOCS)
    predictions = collect_sorted_rows(
        classify(
            docs, train_classifier(docs, labels_df, replace(SMALL_SETTINGS, classes=2))
        )
    )
    assert [doc_id for doc_id, _ in predictions] == [
        doc_id for doc_id, _ in collect_sorted_rows(EDGE_CASE_DOCS)
    ]
    assert np.sum(
        [probabilities for _, probabilities in predictions], axis=1
    ) == pytest.approx(1)
    probs_by_id = dict(predictions)
    assert (
        probs_by_id[0] == probs_by_id[1] == probs_by_id[2]
        and probs_by_id[0][1] < 0.5 < probs_by_id[22][1]
    )


def test_empty_training_set_yields_uniform_probabilities(spark):
    empty_df = make_docs_df(spark, [])
    classifier = train_classifier(
        empty_df, make_labels_df(spark, []), replace(SMALL_SETTINGS, classes=2)
    )
    assert collect_sorted_rows(
        classify(make_docs_df(spark, [(1, "a"), (2, None)]), classifier)
    ) == [(1, (0.5, 0.5)), (2, (0.5, 0.5))]
    assert classify(empty_df, classifier).count() == 0
