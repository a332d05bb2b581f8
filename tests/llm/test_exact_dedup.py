"""Test exact deduplication against a dictionary-based reference, including digest collisions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import EDGE_CASE_DOCS, make_docs_df
from tests.support import assert_same_rows
from trailflow.llm.exact_dedup import (
    DedupHistory,
    build_history,
    drop_exact_duplicates,
    extend_history,
    find_exact_duplicates,
    sha256,
)
from trailflow.llm.perfect_hash import PerfectHash

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "row_count")
ROWS = (
    *EDGE_CASE_DOCS,
    *(
        (-9, "Same"),
        (30, "sAME"),
        (None, "same"),
        (-8, "Old"),
        (-7, "old"),
        (31, "É"),
        (32, "é"),
        (31, "other text"),
    ),
    *((doc_id, "the hot text") for doc_id in range(-150, -100)),
)


def length_digest(text):
    """Hash only the text length, forcing collisions between texts of equal length."""
    return sha256(F.length(text).cast("string"))


def compute_expected_results(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    return [
        (doc_id, keep_id, len(ids), doc_id == keep_id, row_count)
        for ids in ids_by_text.values()
        for keep_id in [
            max((doc_id for doc_id in ids if doc_id is not None), default=None)
        ]
        for doc_id, row_count in Counter(ids).items()
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 30_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(0).integers(0, 2**64, (size, 4), np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 3.5 * size + 200


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros((2, 4), np.uint64))


@pytest.mark.parametrize("digest", [sha256, length_digest])
def test_keeps_largest_id_per_text_regardless_of_digest(spark, digest):
    results = find_exact_duplicates(make_docs_df(spark, ROWS), digest=digest).toArrow()
    assert_same_rows(results.select(RESULT_COLUMNS), compute_expected_results(ROWS))
    assert set(results["in_history"].to_pylist()) == {True, False}


@pytest.mark.parametrize("digest", [sha256, length_digest])
def test_reuses_keep_ids_from_history_and_groups_new_texts_separately(
    spark, tmp_path, digest
):
    historical_df = make_docs_df(spark, [(1, "abc"), (2, "ABC"), (3, None)])
    build_history(historical_df, str(tmp_path / "index"), digest=digest)
    batch_df = make_docs_df(
        spark, [(10, "Abc"), (11, "xyz"), (12, "xyz"), (13, ""), (14, "new one")]
    )
    results_df = find_exact_duplicates(
        batch_df,
        DedupHistory.load(str(tmp_path / "index"), historical_df),
        digest=digest,
    )
    assert_same_rows(
        results_df.select("doc_id", "keep_id", "group_size", "in_history"),
        [
            (10, 2, 1, True),
            (11, 12, 2, False),
            (12, 12, 2, False),
            (13, 3, 1, True),
            (14, 14, 1, False),
        ],
    )


def test_incremental_history_updates_preserve_original_keep_ids(spark, tmp_path):
    history = build_history(make_docs_df(spark, []), str(tmp_path / "0"))
    batches = [
        [(1, "abc"), (2, "ABC"), (None, "no id")],
        [],
        [(10, "Abc"), (11, "xyz"), (12, "xyz"), (13, None)],
    ]
    for batch_id, batch in enumerate(batches, start=1):
        history = extend_history(
            history, make_docs_df(spark, batch), str(tmp_path / str(batch_id))
        )
    latest_df = make_docs_df(
        spark, [(20, "abc"), (21, "XYZ"), (22, ""), (23, "no id"), (24, "new")]
    )
    assert_same_rows(
        find_exact_duplicates(latest_df, history).select(
            "doc_id", "keep_id", "in_history"
        ),
        [
            (20, 2, True),
            (21, 12, True),
            (22, 13, True),
            (23, None, True),
            (24, 24, False),
        ],
    )


def test_null_ids_do_not_cause_join_fan_out(spark):
    row_id = F.col("id")
    docs = (
        spark.range(40_000)
        .select(F.when(row_id % 2 == 0, row_id), F.shiftright(row_id, 1))
        .toDF("doc_id", "text")
    )
    assert_same_rows(
        find_exact_duplicates(docs).groupBy("kept", "group_size").count(),
        [(True, 2, 20_000), (False, 2, 20_000)],
    )


def test_keeps_one_full_row_per_text(spark):
    docs = make_docs_df(
        spark,
        [
            (1, "A"),
            (2, "a"),
            (3, "b"),
            (3, "b"),
            (None, "c"),
            (None, "c"),
            (4, None),
            (1, "d"),
        ],
    )
    assert_same_rows(
        drop_exact_duplicates(docs),
        make_docs_df(spark, [(2, "a"), (3, "b"), (None, "c"), (4, None), (1, "d")]),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_docs_df(spark, [])).count() == 0
