"""Test MinHash signatures against weighted Jaccard similarity, and clusters against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import assert_same_rows
from trailflow.llm.dart_minhash import compute_signatures
from trailflow.llm.near_dedup import (
    Settings,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def compute_expected_clusters(rows) -> list[tuple]:
    def count_shingles(text: str | None) -> Counter:
        words = (text or "").lower().encode().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )

    doc_shingles = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    cluster_by_doc = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, counts_a, size_a), (id_b, counts_b, size_b) in combinations(
        [(*doc, doc[1].total()) for doc in doc_shingles], 2
    ):
        overlap = sum(
            min(counts_a[shingle], counts_b[shingle])
            for shingle in counts_a.keys() & counts_b.keys()
        )
        if 5 * overlap >= 4 * (size_a + size_b - overlap):
            merged = cluster_by_doc[id_a] | cluster_by_doc[id_b]
            cluster_by_doc |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in cluster_by_doc.items()
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("scale", [0.01, 1, 3000])
def test_signatures_estimate_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**64, 40, np.uint64)
    weights_a = rng.exponential(scale, 40)
    weights_b = weights_a * rng.uniform(0.3, 2, 40)
    signatures = compute_signatures(
        np.repeat([0, 1], 40),
        np.tile(elements, 2),
        np.append(weights_a, weights_b),
        2,
        4000,
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.025
    )
    assert (
        compute_signatures(np.zeros(40, int), elements[::-1], weights_a[::-1], 1, 4000)[
            0
        ]
        == signatures[0]
    ).all()


def test_clusters_edge_cases_transitive_chains_and_pairs_at_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    chain = [generate_text(7, 200)]
    for step in range(6):
        chain.append(apply_random_edits(chain[-1], step, 3))
    rows = [
        *EDGE_CASE_DOCS,
        *enumerate(chain, 30),
        *(
            (40, " ".join(words)),
            (41, " ".join(words[:84]).upper()),
            (42, "\n".join(words[21:])),
        ),
        *(
            (50, "la " * 100),
            (51, "la " * 90),
            (52, "la " * 40),
            (53, "ONE"),
            (54, apply_random_edits(EDGE_CASE_DOCS[8][1], 0, 50)),
        ),
        *(
            (60, generate_text(60, 90)),
            (61, generate_text(61, 90)),
            (62, generate_text(60, 90)),
            (62, apply_random_edits(generate_text(61, 90), 0, 1)),
        ),
    ]
    expected = compute_expected_clusters(rows)
    assert {
        (36, 30, 7, False),
        (41, 40, 2, False),
        (42, 42, 1, True),
        (52, 52, 1, True),
    } <= set(expected)
    assert_same_rows(
        cluster_near_duplicates(make_docs_df(spark, rows)).drop("row_count"), expected
    )


def test_large_buckets_spanning_many_tiles_preserve_connectivity(spark):
    base_text = generate_text(0, 120)
    shared_prefix = generate_text(1, 100)
    outliers = [apply_random_edits(base_text, seed, 4) for seed in range(40)]
    texts = [
        *(
            apply_random_edits(base_text, seed, 1 + seed % 3)
            for seed in range(100, 200)
        ),
        *outliers,
        *(
            apply_random_edits(outlier, seed, 2)
            for seed, outlier in enumerate(outliers, 300)
        ),
        *(
            f"{shared_prefix} {generate_text(seed, 10 + seed % 30)}"
            for seed in range(400, 480)
        ),
        *[base_text] * 50,
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    clusters_df = cluster_near_duplicates(
        make_docs_df(spark, rows), Settings(tile_shingles=4096)
    )
    assert_same_rows(clusters_df.drop("row_count"), compute_expected_clusters(rows))


def test_large_cluster_stays_connected_when_anchors_are_outliers(spark):
    base_text = generate_text(0, 200)
    outliers = [apply_random_edits(base_text, seed, 6) for seed in range(20)]
    rows = list(enumerate([*outliers, *(f"{base_text} tail{i}" for i in range(300))]))
    expected = compute_expected_clusters(rows)
    assert (
        max(size for _, _, size, _ in expected) >= 300
        and sum(is_kept for *_, is_kept in expected) > 10
    )
    clusters_df = cluster_near_duplicates(
        make_docs_df(spark, rows), Settings(tile_shingles=16_384)
    )
    assert_same_rows(clusters_df.drop("row_count"), expected)


def test_keeps_one_full_row_per_cluster(spark):
    text = generate_text(0, 100)
    expected = [
        (1, text),
        (3, generate_text(3, 100)),
        (4, None),
        (None, "x"),
        (None, "y"),
    ]
    docs = make_docs_df(
        spark,
        [
            *expected,
            expected[1],
            expected[-1],
            (2, apply_random_edits(text, 0, 1)),
            (5, " "),
        ],
    )
    assert_same_rows(drop_near_duplicates(docs), make_docs_df(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).count() == 0
