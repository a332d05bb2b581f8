"""Write pages as WARC, make single-stream gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start. Normalisation
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of offsets. Tasks can
then read the archive in parallel and skip unwanted records by filtering the index.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trailflow.llm.corpus import sanitize_text
from trailflow.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    format_record,
    parse_fields,
    extract_payload,
    read_block,
    read_header,
)
from trailflow.operators.joins import broadcast_if_small, join_null_safe, skew_join
from trailflow.session import shuffle_partitions
from trailflow.storage import (
    make_folder,
    materialize,
    materialize_and_count,
    qualify_path,
)
from trailflow.task_files import new_file, open_file

MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".idx"

_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_RANGE_BITS = 22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages``, one gzip stream per partition, and return each archive's ``path``.

    The payload is the UTF-8 encoded ``html``, with null treated as empty. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the smallest ``page_id`` (nulls last) is written as a response and the rest as
    revisits of it. Rows tied for the smallest id are all responses, and duplicate rows each get a record. A null
    ``url`` becomes ``about:blank``. Payloads are never truncated. Other columns are ignored, and empty input
    produces no archive.
    """
    folder = qualify_path(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = F.coalesce(
        F.nullif(sanitize_text("url"), F.lit("")), F.lit("about:blank")
    ).alias("url")
    pages = pages.select(
        F.col("page_id").cast("long"),
        url,
        sanitize_text("html").cast("binary").alias("payload"),
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    revisits = broadcast_if_small(
        _find_revisits(pages.where(F.length("payload") >= min_revisit_bytes))
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in pa.table(batch).to_batches(256)
            for row in chunk.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        compressor = zlib.compressobj(1, wbits=_GZIP_FRAMING)
        with new_file(path) as archive:
            for page in chain([first_row], rows):
                archive.write(compressor.compress(_format_page_record(page, warc_date)))
            archive.write(compressor.flush())
        yield pa.record_batch({"path": [path]})

    records = join_null_safe(pages, revisits, ["page_id", "digest"], "left")
    return materialize(records.mapInArrow(write_partition, "path string"), "archives")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file under ``folder``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, *, level: int = 6
) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder`` with one gzip member per record, and index it.

    Record headers and blocks are preserved byte for byte. The index is a JSON Lines sidecar file. Archives are
    streamed, so a task buffers one compressed record regardless of file size. Null paths are dropped and duplicate
    paths are processed once.

    Returns one row per ``source`` with the output ``path``, the number of ``records``, and ``damage``: the
    corruption error that stopped the read, or null. Complete records before the corruption are kept.
    """
    spark = archives.sparkSession
    folder = qualify_path(spark, folder)
    make_folder(spark, folder)
    sources, source_count = materialize_and_count(
        archives.select("path").dropna().distinct(), "sources"
    )

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(source, folder, level)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    sources = sources.repartition(
        max(1, min(source_count, 4 * shuffle_partitions(spark)))
    )
    return materialize(
        sources.mapInArrow(normalise_partition, from_arrow_schema(_REPORT_SCHEMA)),
        "normalised",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: each record's ``archive``, ``offset``, ``length``, id, type and ``url``."""
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder)
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the ``fields`` and ``payload`` of the records referenced by rows of :func:`read_index`.

    Field names are lowercased. Reads are split into ranges of a few megabytes to parallelise large archives.
    """
    spark = index.sparkSession
    folder = qualify_path(spark, folder)

    def read_range(entries: pa.Table) -> pa.Table:
        archive_name = entries["archive"][0].as_py()
        records = []
        with open_file(f"{folder}/{archive_name}") as archive:
            for offset, length in sorted(
                zip(entries["offset"].to_pylist(), entries["length"].to_pylist())
            ):
                record = io.BytesIO(
                    zlib.decompress(archive.read_at(length, offset), _GZIP_FRAMING)
                )
                fields = parse_fields(read_header(record))
                payload = extract_payload(fields, b"".join(read_block(record, fields)))
                records.append(
                    {
                        "archive": archive_name,
                        "offset": offset,
                        "fields": fields,
                        "payload": payload,
                    }
                )
        return pa.Table.from_pylist(records, _RECORD)

    ranges = index.select(
        "archive",
        "offset",
        "length",
        F.shiftright("offset", _RANGE_BITS).alias("range"),
    )
    ranges = ranges.repartition(shuffle_partitions(spark), "archive", "range").groupBy(
        "archive", "range"
    )
    return ranges.applyInArrow(read_range, from_arrow_schema(_RECORD))


def describe_captures(records: DataFrame) -> DataFrame:
    """Compute the full payload size and SHA-256 of every response and revisit from the bytes actually read.

    A revisit gets both values, and ``refers_to``, from the response it references. They are null if that response
    is missing from ``records``.
    """

    def get_field(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name))

    payload_cols = ["payload_bytes", "payload_digest"]
    captures = records.select(
        get_field("warc-page-id").try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        get_field("warc-type").alias("record_type"),
        F.coalesce(get_field("warc-refers-to"), get_field("warc-record-id")).alias(
            "original"
        ),
    )
    captures = materialize(captures, "captures")
    responses = captures.where(F.col("record_type") == "response")
    originals = responses.select(
        "original", F.col("page_id").alias("refers_to"), *payload_cols
    ).distinct()
    revisits = captures.where(F.col("record_type") == "revisit").drop(*payload_cols)
    revisits = skew_join(revisits, originals, ["original"], "left")
    return responses.unionByName(revisits, allowMissingColumns=True).drop("original")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``. Only ids, URLs and digests are shuffled."""
    pages = materialize(pages.select("page_id", "url", "digest"), "payloads")
    original = F.min(
        F.struct(F.col("page_id").isNull().alias("is_last"), "page_id", "url")
    ).alias("original")
    originals = materialize(
        pages.groupBy("digest").agg(original, F.count("*").alias("n")).where("n > 1"),
        "originals",
    )
    revisits = skew_join(pages, originals, ["digest"]).where(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    )
    return materialize(
        revisits.select("page_id", "digest", "original").distinct(), "revisits"
    )


def _record_id(page: dict, digest: str, warc_date: str) -> str:
    name = json.dumps([page["url"], page["page_id"], digest, warc_date])
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])


def _format_page_record(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(fields, headers.encode() + (b"" if original else payload))


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    # Append a hash of the source path, since archives in different folders can share a file name.
    stem = re.sub(
        r"[^A-Za-z0-9]+", "-", posixpath.basename(source).removesuffix(".warc.gz")
    )
    archive_name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {
        "source": source,
        "path": f"{folder}/{archive_name}",
        "records": 0,
        "damage": None,
    }
    # Close the index after the archive so that it never appears before the archive does.
    with open_file(source) as raw, new_file(
        report["path"] + INDEX_SUFFIX
    ) as index, new_file(report["path"]) as target:
        stream, offset = gzip.GzipFile(fileobj=raw, mode="rb"), 0
        try:
            while header := read_header(stream):
                fields = parse_fields(header)
                compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
                parts = [
                    compressor.compress(part)
                    for part in chain(
                        [header], read_block(stream, fields), [RECORD_END]
                    )
                ]
                member = b"".join([*parts, compressor.flush()])
                target.write(member)
                index.write(
                    _format_index_line(archive_name, offset, len(member), fields)
                )
                offset += len(member)
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            report["damage"] = str(exc)
    return report


def _format_index_line(
    archive_name: str, offset: int, length: int, fields: dict[str, str]
) -> bytes:
    entry = {
        "archive": archive_name,
        "offset": offset,
        "length": length,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }
    return json.dumps(entry).encode() + b"\n"
