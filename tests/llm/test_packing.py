"""Test sequence packing against direct tokenization of full documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows
from trailflow.llm.corpus import read_vocabulary
from trailflow.llm.packing import (
    TOKENIZER_FILE,
    split_into_powers_of_two,
    pack,
    write_buckets,
)


def compute_expected_sequences(rows, tokenizer_json: str) -> list[tuple]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    sequences = []
    for doc_id, text in rows:
        ids, start = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        while start < len(ids):
            length = max(
                2**power for power in range(13) if start + 2**power <= len(ids)
            )
            packed_ids = np.array(ids[start : start + length], "<u4").tobytes()
            sequences.append(
                (doc_id, start, length, zlib.crc32(packed_ids), len(ids), packed_ids)
            )
            start += length
    return sequences


def test_splits_lengths_by_binary_decomposition():
    segments = zip(
        *split_into_powers_of_two(np.array([2 * 8 + 4 + 1, 8, 1]), max_length=8)
    )
    assert list(segments) == [
        (0, 0, 8),
        (0, 8, 8),
        (0, 16, 4),
        (0, 20, 1),
        (1, 0, 8),
        (2, 0, 1),
    ]


@pytest.mark.parametrize("tokenizer_file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packs_each_token_into_exactly_one_sequence(spark, tmp_path, tokenizer_file):
    tokenizer_json = read_vocabulary(None, tokenizer_file)
    (tmp_path / "tokenizer.json").write_text(tokenizer_json, encoding="utf-8")
    sequences = pack(
        make_docs_df(spark, EDGE_CASE_DOCS), str(tmp_path / "tokenizer.json")
    ).toArrow()
    assert_same_rows(
        sequences.drop_columns("sequence_id"),
        compute_expected_sequences(EDGE_CASE_DOCS, tokenizer_json),
    )

    sorted_sequences = sequences.sort_by("sequence_id").to_pydict()
    assert sorted_sequences["sequence_id"] == list(range(sequences.num_rows))
    assert sorted_sequences["length"] == sorted(
        sorted_sequences["length"], reverse=True
    )


def test_sequence_ids_ignore_input_partitioning_and_output_is_partitioned_by_length(
    spark, tmp_path
):
    docs = make_docs_df(
        spark, [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(40)]
    )
    sequences_df = pack(docs.repartition(5), max_length=16)
    assert_same_rows(sequences_df, pack(docs.coalesce(1), max_length=16))

    write_buckets(sequences_df, str(tmp_path / "buckets"))
    max_length_df = spark.read.parquet(str(tmp_path / "buckets/length=16"))
    assert {
        len(ids) for (ids,) in collect_sorted_rows(max_length_df.select("ids"))
    } == {4 * 16}


def test_empty_input_returns_no_sequences(spark):
    assert pack(make_docs_df(spark, [])).count() == 0


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(make_docs_df(spark, []), max_length=1000)
