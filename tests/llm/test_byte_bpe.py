"""Test byte-level BPE against tiktoken on unchunked text, and verify encode/decode round trips."""

from __future__ import annotations

import base64

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import EDGE_CASE_DOCS, make_docs_df
from tests.support import assert_same_rows, get_physical_plan
from trailflow.llm.byte_bpe import (
    RANK_FILE,
    SPLIT_PATTERN,
    decode,
    encode,
    merge_long_piece,
    split_into_chunks,
)
from trailflow.llm.corpus import read_vocabulary
from trailflow.storage import create_small_dataframe


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = map(str.split, read_vocabulary(None, RANK_FILE).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def whole(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("chunk_chars", [3, 8192])
def test_edge_cases_match_tiktoken_and_round_trip(spark, whole, chunk_chars):
    tokens_df = decode(
        encode(make_docs_df(spark, EDGE_CASE_DOCS), chunk_chars=chunk_chars)
    )
    expected = [
        (doc_id, whole(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        tokens_df,
        [
            (doc_id, len(ids), np.array(ids, "<u4").tobytes(), raw)
            for doc_id, ids, raw in expected
        ],
    )
    assert "Exchange" not in get_physical_plan(tokens_df)


@given(st.text("ab's7.  \n\t\r \x1c\x85 é中"), st.integers(1, 5))
@settings(database=None, deadline=None, max_examples=500)
def test_chunking_preserves_tokenization(whole, text, chunk_chars):
    assert [
        token
        for chunk in split_into_chunks(text, chunk_chars)
        for token in whole(chunk)
    ] == whole(text)


@given(st.text("aabeht中", min_size=1, max_size=200))
@settings(database=None, deadline=None)
def test_heap_merge_matches_tiktoken(whole, ranks, word):
    assert merge_long_piece(word.encode(), ranks) == whole(word)


def test_long_whitespace_run_round_trips(spark):
    text = " " * 1_000_000 + "end"
    assert_same_rows(
        decode(encode(make_docs_df(spark, [(1, text)]))).select("decoded"),
        [(text.encode(),)],
    )


def test_decodes_partial_utf8_to_raw_bytes_and_invalid_ids_to_null(spark, ranks):
    partial_char_ids = np.array([ranks[b"\xe4"]], "<u4").tobytes()
    rows = [
        (partial_char_ids, "old"),
        (None, "old"),
        (b"odd", "old"),
        (b"\xff\xff\xff\x00", "old"),
    ]
    decoded_df = decode(
        create_small_dataframe(spark, rows, "ids binary, decoded string")
    )
    assert_same_rows(
        decoded_df, [(partial_char_ids, b"\xe4"), *((ids, None) for ids, _ in rows[1:])]
    )


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(make_docs_df(spark, []))).count() == 0
