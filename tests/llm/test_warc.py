"""Round-trip tests for WARC archives: pages to gzip streams to seekable members and back. All corruption is synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json
import random
import zlib
from pathlib import Path

import pytest

from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from trailflow.llm import warc
from trailflow.llm.warc_records import format_record
from trailflow.storage import create_small_dataframe

LONG_TEXT = "é" * 50
TEXT_WITH_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + "x" * 3_000_000
)


def round_trip(spark, folder: Path, pages: list[tuple]):
    pages = with_conflicting_columns(
        create_small_dataframe(spark, pages, "page_id long, url string, html string")
    )
    seekable_dir = str(folder / "seekable")
    warc.normalise_archives(
        warc.write_archives(pages, str(folder / "streams")), seekable_dir
    )
    return warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir)


def test_edge_case_pages_round_trip_and_long_duplicate_payloads_become_revisits(
    spark, tmp_path
):
    pages_with_original_ids = [
        ((5, "http://a.example/", LONG_TEXT), 3),
        ((3, "http://b.example/x y\r\nWARC-Type: forged", LONG_TEXT), None),
        ((None, None, LONG_TEXT), 3),
        *[((7, "", LONG_TEXT), 3)] * 2,
        *[((8, "u", TEXT_WITH_WARC_HEADER), None)] * 2,
        *(
            ((page_id, "u", html), None)
            for page_id, html in ((10, "x" * 99), (11, "x" * 99), (12, None), (13, ""))
        ),
    ]
    records_df = round_trip(
        spark, tmp_path, [page for page, _ in pages_with_original_ids]
    )
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in pages_with_original_ids
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(warc.describe_captures(records_df), expected)
    assert {
        row.payload
        for row in records_df.filter("fields['warc-type'] = 'revisit'").collect()
    } == {b""}
    for stream_path in (tmp_path / "streams").glob("*.warc.gz"):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(stream_path.read_bytes())
            and decompressor.eof
            and not decompressor.unused_data
        )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.describe_captures(round_trip(spark, tmp_path, [])).count() == 0


@pytest.fixture(scope="module")
def records() -> list[bytes]:
    blocks = [random.Random(seed).randbytes(200_000) for seed in range(5)]
    return [
        format_record({"WARC-Type": "resource", "warc-target-uri": f"u{n}"}, block)
        for n, block in enumerate(blocks)
    ]


def test_writes_each_record_as_indexed_gzip_member(spark, tmp_path, records):
    for folder in ("in/a", "in/b c"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "crawl.warc.gz").write_bytes(
            gzip.compress(b"".join(records))
        )
    output_dir = str(tmp_path / "out")
    reports_df = warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path / "in")), output_dir
    )
    assert (
        collect_sorted_rows(reports_df.select("records", "damage")) == [(5, None)] * 2
    )

    archives = list(Path(output_dir).glob("*.warc.gz"))
    assert len(archives) == 2
    for archive in archives:
        index_entries = map(
            json.loads, Path(f"{archive}{warc.INDEX_SUFFIX}").read_text().splitlines()
        )
        content = archive.read_bytes()
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in index_entries
        ] == records
        assert gzip.decompress(content) == b"".join(records)
    filtered_df = warc.read_records(
        warc.read_index(spark, output_dir).filter("url = 'u3'"), output_dir
    )
    assert (
        collect_sorted_rows(filtered_df.select("payload"))
        == [(random.Random(3).randbytes(200_000),)] * 2
    )


def test_recovers_complete_records_before_corruption(spark, tmp_path, records):
    warc_bytes = b"".join(records)
    cases = {
        "cut-stream": (gzip.compress(warc_bytes)[:500_000], 2, True),
        "cut-record": (gzip.compress(warc_bytes[:300_000]), 1, True),
        "junk-inside": (gzip.compress(records[0] + b"junk\r\n" + records[1]), 1, True),
        "no-length": (
            gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\n\r\n"),
            0,
            True,
        ),
        "not-gzip": (warc_bytes, 0, True),
        "empty": (b"", 0, False),
        "members-anywhere": (
            gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:]),
            5,
            False,
        ),
    }
    for name, (content, *_) in cases.items():
        (tmp_path / name).write_bytes(content)
    paths = [(str(tmp_path / name),) for name in cases] * 2 + [(None,)]
    reports = warc.normalise_archives(
        create_small_dataframe(spark, paths, "path string"), str(tmp_path / "out")
    ).collect()
    actual = [
        (Path(report.source).name, report.records, report.damage is not None)
        for report in reports
    ]
    assert_same_rows(
        actual,
        [(name, count, is_corrupt) for name, (_, count, is_corrupt) in cases.items()],
    )
    assert (
        warc.read_records(
            warc.read_index(spark, str(tmp_path / "out")), str(tmp_path / "out")
        ).count()
        == 9
    )
