"""Byte-level BPE using tiktoken and a local rank file: encode text to token ids and decode ids to raw bytes.

Ids are packed into one binary value of little-endian uint32s, the layout that training data loaders memory-map.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from trailflow.llm.arrays import to_binary_array
from trailflow.llm.corpus import read_vocabulary, select_texts
from trailflow.llm.words import split_text_batches

RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 8192

# The pre-tokenization pattern used to build the rank files. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRETOKEN_PATTERN = regex.compile(SPLIT_PATTERN)
# Splitting where whitespace begins is safe: a pre-token always ends there, and no lookaround crosses that point.
_CHUNK_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)[ \t\r\n]")


def encode(
    docs: DataFrame, rank_file: str | None = None, *, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id``, ``n_tokens`` and ``ids`` for each row of ``docs``.

    Long texts are split at safe boundaries into chunks of about ``chunk_chars``, so the result matches tiktoken on
    the full text. No special tokens are used. Null or empty text yields no tokens. Rows with a null or duplicate
    ``doc_id`` are preserved, other columns are ignored, and empty input returns no rows. Requires no shuffle.
    """
    broadcast_ranks = _broadcast_ranks(docs, rank_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = broadcast_ranks.value
        encoding = _build_encoding(ranks)
        for batch in split_text_batches(batches):
            encoded = [
                _encode_text(text, encoding, ranks, chunk_chars)
                for text in batch["text"].to_pylist()
            ]
            token_counts = np.array([len(ids) for ids in encoded], np.int64)
            ids = to_binary_array(np.concatenate(encoded), token_counts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": token_counts, "ids": ids}
            )

    return select_texts(docs).mapInArrow(
        encode_batches, "doc_id long, n_tokens long, ids binary"
    )


def decode(df: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The output is raw bytes because a token sequence may start or end mid-character. It is null if ``ids`` is null,
    is not a multiple of 4 bytes long, or contains an id missing from the rank file.
    """
    broadcast_ranks = _broadcast_ranks(df, rank_file)
    df = df.drop("decoded")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _build_encoding(broadcast_ranks.value)
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(max_chunksize=512):
                decoded = [
                    _decode_ids(ids, encoding) for ids in sub_batch["ids"].to_pylist()
                ]
                yield sub_batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return df.mapInArrow(
        decode_batches, StructType(list(df.schema)).add("decoded", BinaryType())
    )


def _broadcast_ranks(df: DataFrame, rank_file: str | None) -> Broadcast:
    lines = (
        line.split()
        for line in read_vocabulary(rank_file, RANK_FILE).splitlines()
        if line
    )
    return df.sparkSession.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def _build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _decode_ids(ids: bytes | None, encoding: tiktoken.Encoding) -> bytes | None:
    if ids is None or len(ids) % 4:
        return None
    try:
        return encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())
    except KeyError:
        return None


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := _CHUNK_BOUNDARY_PATTERN.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_text(
    text: str, encoding: tiktoken.Encoding, ranks: Mapping[bytes, int], chunk_chars: int
) -> np.ndarray:
    parts = []
    for chunk in split_into_chunks(text, chunk_chars):
        if len(chunk) <= 2 * chunk_chars:
            ids = encoding.encode_ordinary(chunk)
        else:
            # With no safe boundary nearby, a pre-token may be so long that tiktoken takes quadratic time or overflows.
            ids = []
            for piece in _PRETOKEN_PATTERN.findall(chunk):
                is_long = len(piece) > chunk_chars
                ids += (
                    merge_long_piece(piece.encode(), ranks)
                    if is_long
                    else encoding.encode_ordinary(piece)
                )
        parts.append(np.array(ids, "<u4"))
    return np.concatenate(parts)


def merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token to ids with heap-based BPE, merging the leftmost lowest-rank pair first."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        if start >= 0 and token_ends[start] < size:
            end = token_ends[token_ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, end))

    for start in range(size):
        push_pair(start)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        right_start = token_ends[start]
        if 0 < right_start < size and token_ends[right_start] == end:
            token_ends[start], token_ends[right_start], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[piece[start:end]] for start, end in enumerate(token_ends) if end]
