"""Test the source readers against Python's own parsers and generated files. All corrupt content is synthetic."""

from __future__ import annotations

import html
import io
import json
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.made_up import RACE_START, make_workbook, write_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)
from trailflow.plans.bronze import ingest, raw_files
from trailflow.plans.lake import Lake
from trailflow.queries import ingestion, people, workflows
from trailflow.queries.layers_sql import GOLD_TIMELINES_SQL
from trailflow.session import temporary_settings
from trailflow.sources.csv_documents import parse_csv_records
from trailflow.sources.json_documents import (
    explode_json_fields,
    read_json_files,
    json_records,
    with_readable_flag,
)
from trailflow.sources.json_text import read_records, split_array
from trailflow.sources.tables import read_uploads
from trailflow.sources.xlsx import format_number, read_rows
from trailflow.storage import create_small_dataframe

HEADERS = ("BIB", "Time", "Tag")
CELL_PATTERN = re.compile(r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>', re.S)


@pytest.fixture(params=["race_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_files_df(spark, *bodies):
    files = [(body, RACE_START, body) for body in bodies]
    return create_small_dataframe(
        spark, files, "file_path string, uploaded_at timestamp, body string"
    )


def parse_json_records(body: str | None) -> list[dict] | None:
    try:
        document = json.loads(body or "")
    except ValueError:
        return None
    items = document if isinstance(document, list) else [document]
    return items if all(isinstance(item, dict) for item in items) else None


def parse_workbook_with_regex(content: bytes | None) -> list[tuple] | None:
    """Parse a workbook with regexes as an independent reference. Only supports the simple XML in the test files."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    xml_parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    shared_strings = re.findall(
        r"<t[^>]*>(.*?)</t>", xml_parts.get("sharedStrings.xml", ""), re.S
    )
    target_by_rel_id = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="([^"]+)"', xml_parts["_rels/workbook.xml.rels"]
        )
    )
    rows = []
    for sheet, rel_id in re.findall(
        r'<sheet name="(10k|25k)"[^>]*r:id="(\w+)"', xml_parts["workbook.xml"]
    ):
        cells = {}
        for column, row_no, cell_type, xml in CELL_PATTERN.findall(
            xml_parts[target_by_rel_id[rel_id]]
        ):
            text = re.sub(r"<[^>]*>", "", xml)
            if cell_type == "s":
                text = shared_strings[int(text)]
            elif not cell_type:
                text = np.format_float_positional(float(text), trim="-")
            cells[int(row_no), column] = html.unescape(text) or None
        column_by_header = {
            text: column for (row_no, column), text in cells.items() if row_no == 1
        }
        for row_no in {row_no for row_no, _ in cells} - {1}:
            rows.append(
                (
                    sheet,
                    row_no,
                    *(
                        cells.get((row_no, column_by_header.get(header)))
                        for header in HEADERS
                    ),
                )
            )
    return [row for row in rows if any(row[2:])]


def read_in_upload_order(data_dir: str, table: str) -> list[dict]:
    return sorted(
        read_table_rows(data_dir, table),
        key=lambda file: (file["uploaded_at"], file["file_path"]),
    )


def test_only_single_json_object_or_array_of_objects_is_readable(spark):
    readable = [
        "{}",
        "[]",
        ' \r\n{"id": [1, {"a": null}]}\n',
        '[{"id": 1, "id": 2}, {"id": "\\u0e01"}]',
    ]
    unreadable = [
        *(
            None,
            "",
            " ",
            "null",
            "3",
            '"text"',
            "[[{}]]",
            '[{}, ""]',
            "[{}, 3]",
            "[{}, null]",
        ),
        *(
            "[{}",
            '[{"id": 1}, {"id": "cut',
            "[{}]]",
            "[{}] tail",
            "{} {}",
            "{},{}",
            "[{}],[{}]",
            '[{}]],"bytes":1}',
        ),
        *(
            "[{},]",
            "{'id': 1}",
            "{id: 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": "\\x"}',
            '{"a": "\t"}',
            "/* */ {}",
        ),
        *(
            '[{"id": "x", "runner": "\\x"}]',
            '[{"id": "\t"}]',
            '[{"id": 1x}]',
            '[{"id": "x"}, 3]',
            '[{"id": nul}, {}]',
        ),
    ]
    actual = dict(
        collect_sorted_rows(
            with_readable_flag(make_files_df(spark, *readable, *unreadable)).select(
                "body", "readable"
            )
        )
    )
    assert actual == dict.fromkeys(readable, True) | dict.fromkeys(unreadable, False)
    assert json_records(make_files_df(spark, *unreadable), "checkins").count() == 0


def test_type_mismatch_nulls_only_affected_field(spark):
    values = [
        "7",
        '"7"',
        "7.0",
        "1e3",
        "true",
        "null",
        '{"a": 1}',
        "[7]",
        "9" * 20,
        '{"a": 1, "a": 2}',
    ]
    body = (
        "["
        + ",".join(
            f'{{"age": {value}, "id": "r", "bibNumber": 120, "Route": "x"}}'
            for value in values
        )
        + "]"
    )
    columns = ("record_no", "age", "runner_id", "bib_number", "route_id")
    records_df = json_records(make_files_df(spark, body), "runners").select(*columns)
    assert_same_rows(
        records_df,
        [
            (n, 7 if n == 1 else None, "r", "120", None)
            for n in range(1, len(values) + 1)
        ],
    )


def test_naive_upload_timestamp_is_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        "2025-12-06T00:00:00.000Z",
        "2025-12-06T07:00:00+07:00",
        "2025-12-06 00:00:00",
        "soon",
    ]
    files_df = make_files_df(
        spark, json.dumps([{"createdAt": timestamp} for timestamp in timestamps])
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_same_rows(
            json_records(files_df, "checkins").select("created_at"),
            [(RACE_START,)] * 3 + [(None,)],
        )


def test_duplicate_json_key_keeps_last_value(spark):
    fields_df = explode_json_fields(
        make_files_df(
            spark,
            '{"a": 1, "b": 1.5, "a": "x", "A": null, "": [], "c": {"d": true}, "e": false}',
        )
    )
    expected = {
        "a": "string",
        "b": "number",
        "A": "null",
        "": "array",
        "c": "object",
        "e": "boolean",
    }
    assert_same_rows(fields_df, expected.items())


def test_duplicate_key_in_nested_object_does_not_drop_file(spark):
    session = spark.newSession()
    conf_before = session.conf.getAll
    fields_df = explode_json_fields(
        make_files_df(session, '[{"kit": {"size": "S", "size": "M"}}, {"id": 1}]')
    )
    assert_same_rows(fields_df, [("kit", "object"), ("id", "number")])
    assert session.conf.getAll == conf_before


def test_all_readers_accept_oversized_and_deeply_nested_json(spark, tmp_path):
    long_string = json.dumps("x" * 20_000_001)
    nested_array = "[" * 50_000 + "]" * 50_000
    oversized_fields = {
        "note": long_string,
        "deep": nested_array,
        "big": "9" * 5000,
        "n" * 50_001: "1",
    }
    files = [
        (
            f"{i}.json",
            "checkins",
            RACE_START,
            f'[{{"id": 1, "{name}": {value}}}, {{"id": 2}}]',
        )
        for i, (name, value) in enumerate(oversized_fields.items())
    ]
    data_dir = write_tables(tmp_path / "tables", json_exports=files)

    rescued_df = ingestion.bronze_rescued_values(spark, data_dir, str(tmp_path))
    assert_same_rows(
        rescued_df.select("field_name", "value_json"),
        list(oversized_fields.items())[1:],
    )
    bronze_df = Lake(spark, str(tmp_path)).read("bronze", "all", "checkins")
    assert bronze_df.agg(F.count("checkin_id"), F.max(F.length("note"))).first() == (
        8,
        20_000_001,
    )
    assert (
        collect_sorted_rows(
            ingestion.source_file_quarantine(spark, data_dir).select("verdict")
        )
        == [("ok",)] * 4
    )
    field_counts_df = ingestion.json_field_census(spark, data_dir).select(
        "field_name", "json_type", "record_count"
    )
    assert_same_rows(
        field_counts_df,
        [
            ("id", "number", 8),
            *zip(oversized_fields, ("string", "array", "number", "number"), [1] * 4),
        ],
    )


def test_parses_values_around_jvm_nesting_depth_limit(spark):
    depths = (500, 995, 996, 997, 1001)
    files_df = make_files_df(
        spark, *('{"note":' * depth + "1" + "}" * depth for depth in depths)
    )
    assert collect_sorted_rows(
        json_records(files_df, "checkins").select("rescued.reason")
    ) == [(("wrong_type",),)] * len(depths)
    assert collect_sorted_rows(explode_json_fields(files_df)) == [
        ("note", "object")
    ] * len(depths)


JSON_FRAGMENTS = [
    *"[]{},: ",
    '"a"',
    '"\\\\"',
    '"\\",]"',
    '{"a":',
    "{}",
    "{},",
    "1",
    "-0.5e1",
    "01",
    "null",
    '"',
]
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(',"\\[]{}é'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(',"\\]a'), children, max_size=3),
)
json_bodies = (
    st.lists(
        st.dictionaries(st.text(',"\\]a'), json_values, max_size=3), max_size=5
    ).map(json.dumps)
    | json_values.map(json.dumps)
    | st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map(
        lambda fragments: f"[{''.join(fragments)}]"
    )
)


@given(json_bodies, st.integers(1, 9))
@settings(database=None, deadline=None, max_examples=600)
def test_tokenized_and_chunked_parsing_match_stdlib_json(body, chunk_bytes):
    expected = parse_json_records(body)
    actual = read_records(body)
    assert expected == (
        actual
        and [
            {k: v[1:] if v[0] == '"' else json.loads(v) for k, v in record.items()}
            for record in actual
        ]
    )
    chunks = split_array(io.BytesIO(body.encode()), chunk_bytes)
    chunks = [
        (record_offset, parse_json_records(chunk.decode()))
        for record_offset, chunk in chunks
    ]
    if expected is None:
        assert any(records is None for _, records in chunks)
    else:
        assert [
            item
            for record_offset, records in chunks
            for item in enumerate(records, record_offset)
        ] == list(enumerate(expected))


def test_large_files_are_read_in_chunks_and_dropped_entirely_if_truncated(
    spark, tmp_path
):
    body = json.dumps([{"id": i, "note": '},{"\\'} for i in range(1, 301)], indent=1)
    for name, text in {
        "large one.json": body,
        "cut.json": body[:-40],
        "small.json": '{"id": 1}',
    }.items():
        (tmp_path / name).write_text(text, encoding="utf-8-sig")
    files_df = read_json_files(spark, str(tmp_path), whole_file_bytes=1000)
    assert files_df.agg(F.max(F.length("body"))).first()[0] < 1100
    file_name = F.substring_index("source_file", "/", -1)
    records_df = json_records(files_df, "checkins").select(
        file_name, "record_no", "checkin_id"
    )
    assert_same_rows(
        records_df,
        [("small.json", 1, 1), *(("large one.json", i, i) for i in range(1, 301))],
    )


def test_ingests_collection_from_multiple_files_and_folders(spark, tmp_path):
    (tmp_path / "runners/late").mkdir(parents=True)
    for name in (
        "runners.json",
        "runners-2.json",
        "runners/late/3.json",
        "routes.json",
    ):
        (tmp_path / name).write_text('{"id": "x"}')
    counts = ingest(
        Lake(spark, str(tmp_path)), {"all": raw_files(str(tmp_path), [])[:2]}
    )
    assert counts == {"all": {"runners": 3, "routes": 1}}


def test_numeric_bib_is_normalized_to_plain_decimal_string(spark):
    expected_bibs = {
        "12345678.0": "12345678",
        "1.2E2": "120",
        "100.00": "100",
        "7.50": "7.5",
        "1e-7": "0.0000001",
    }
    expected_bibs |= {'"1.0"': "1.0", "9" * 45: "9" * 45}
    files_df = make_files_df(
        spark, *(f'{{"bibNumber": {raw_bib}}}' for raw_bib in expected_bibs)
    )
    assert_same_rows(
        json_records(files_df, "runners").select("bib_number"),
        [(bib,) for bib in expected_bibs.values()],
    )


def test_bronze_rescues_values_that_do_not_match_schema(spark, tmp_path):
    runners_json = '[{"age": 7, "bibNumber": 1.5}, {"id": 5, "age": "7", "kit": {"n": [1]}, "Age": null}, {"age": 7.0}]'
    stage_json = '{"id": "s", "distanceKm": "[4]", "x": 1, "x": 2}'
    sheet_rows = [
        ["BIB", "Remark", None, "Remark"],
        [10, "old", 2.5, 'said "hi"'],
        [None, "no data row"],
    ]
    data_dir = write_tables(
        tmp_path,
        json_exports=[
            ("r.json", "runners", RACE_START, runners_json),
            ("s.json", "stages", RACE_START, stage_json),
        ],
        workbooks=[("w.xlsx", RACE_START, make_workbook({"25k": sheet_rows}))],
    )
    assert_same_rows(
        ingestion.bronze_rescued_values(spark, data_dir),
        [
            ("runners", "r.json", 2, "id", "wrong_type", "5"),
            ("runners", "r.json", 2, "age", "wrong_type", '"7"'),
            ("runners", "r.json", 2, "kit", "undeclared", '{"n":[1]}'),
            ("runners", "r.json", 2, "Age", "undeclared", "null"),
            ("runners", "r.json", 3, "age", "wrong_type", "7.0"),
            ("stages", "s.json", 1, "distanceKm", "wrong_type", '"[4]"'),
            ("stages", "s.json", 1, "x", "undeclared", "2"),
            ("excel_25k", "w.xlsx", 2, "C", "undeclared", '"2.5"'),
            ("excel_25k", "w.xlsx", 2, "Remark", "undeclared", '"said \\"hi\\""'),
        ],
    )


def test_uploads_are_repartitioned_only_with_too_few_input_splits(spark, tmp_path):
    rng = random.Random(0)
    folder = write_tables(
        tmp_path,
        workbooks=[(f"{n}.xlsx", RACE_START, rng.randbytes(20_000)) for n in range(40)],
    )
    assert (
        read_uploads(spark, folder, "workbooks")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert "Exchange" not in get_physical_plan(
            read_uploads(spark, folder, "workbooks")
        )


def test_csv_parser_handles_quotes_blank_lines_and_ragged_rows(spark):
    body = 'a,b\r\n"x, ""y""",1\r\n\r\nshort\n"",\n#3,back\\,surplus\n'
    expected = [('x, "y"', "1"), ("short", None), (None, None), ("#3", "back\\")]
    assert_same_rows(
        parse_csv_records(make_files_df(spark, body, None, ""), ("a", "b")), expected
    )


def test_csv_parser_keeps_rows_with_many_extra_fields_and_quotes(spark):
    extra_fields = ",x" * 21_000
    escaped_quotes = '""' * 50_000
    body = f'a,b\n1,2{extra_fields}\n"{escaped_quotes}",4{extra_fields}\n"open,5'
    assert_same_rows(
        parse_csv_records(make_files_df(spark, body), ("a", "b")),
        [("1", "2"), ('"' * 50_000, "4"), ('"open', "5")],
    )


def test_csv_ingest_reads_input_splits_and_validates_each_row(spark, tmp_path):
    (tmp_path / "in/a b+").mkdir(parents=True)
    (tmp_path / "in/long.csv").write_text("name,age,city\n" + "Al,30,Lake\n" * 300)
    lines = [
        "name,age,city",
        '"Bo, Jr.", +41 , LAKE ',
        "  ",
        "name,age,city",
        "Cy",
        f"Di,{'9' * 30},Hill",
        "Ed,0",
    ]
    (tmp_path / "in/a b+/x.csv").write_bytes("\r\n".join(lines).encode())
    edge_case_rows = [
        ("Bo, Jr.", " +41 ", " LAKE ", 41, "ok"),
        ("name", "age", "city", None, "bad_age"),
        ("Cy", None, None, None, "missing_age"),
        ("Di", "9" * 30, "Hill", None, "out_of_range"),
        ("Ed", "0", None, None, "out_of_range"),
    ]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        ingested_df = people.csv_folder_ingest(
            spark, str(tmp_path / "in"), str(tmp_path)
        )
    assert_same_rows(
        ingested_df,
        [("long.csv", "Al", "30", "Lake", 30, "ok")] * 300
        + [("a b+/x.csv", *row) for row in edge_case_rows],
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "city_summary"))) == [
        ("lake", 301, 30.0)
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 4
    single_file_df = people.csv_folder_ingest(spark, str(tmp_path / "in/long.csv"))
    assert collect_sorted_rows(single_file_df.groupBy("source_file").count()) == [
        ("long.csv", 300)
    ]


cell_texts = st.text(
    st.characters(exclude_categories=["Cc", "Cs", "Cn"], exclude_characters="_"),
    max_size=6,
)


@given(
    st.lists(st.lists(st.none() | cell_texts, min_size=3, max_size=3)), st.booleans()
)
@settings(database=None, deadline=None)
def test_text_cells_round_trip(rows, use_shared_strings):
    content = make_workbook(
        {"other": [["BIB"], ["1"]], "10k": [list(HEADERS), *rows]},
        shared=use_shared_strings,
    )
    expected = [
        ("10k", n, [cell or None for cell in row], {})
        for n, row in enumerate(rows, 2)
        if any(row)
    ]
    assert read_rows(content, ["10k"], HEADERS) == expected


@given(st.floats(allow_nan=False, allow_infinity=False))
@settings(database=None, deadline=None)
def test_format_number_returns_plain_decimal_that_round_trips(value):
    text = format_number(value)
    assert float(text) == value and re.fullmatch(r"-?\d+(\.\d*[1-9])?", text)


def test_read_rows_resolves_columns_by_header_and_preserves_row_numbers():
    rows = [
        None,
        ["CP1", "ignored", 8.45, "ignored"],
        [None, "only here"],
        [None, None, 120],
    ]
    sheets = {
        "10k": [["Tag", "time", "BIB", "BIB"], *rows],
        "25k": [None, list(HEADERS), ["no header in row 1"]],
    }
    actual = read_rows(make_workbook(sheets), ["10k", "25k"], HEADERS)
    assert [row[:3] for row in actual] == [
        ("10k", 3, ["8.45", None, "CP1"]),
        ("10k", 5, ["120", None, None]),
    ]
    assert [row[3] for row in actual] == [{"time": "ignored", "BIB": "ignored"}, {}]


def test_reads_rich_text_formula_and_boolean_cells():
    header_xml = "".join(f'<c t="str"><v>{header}</v></c>' for header in HEADERS)
    rich_text_cell = '<c t="inlineStr"><is><r><t>1</t></r><r><t>2_x000D_</t></r><rPh><t>aid</t></rPh></is></c>'
    xml = f'<worksheet><row>{header_xml}</row><row>{rich_text_cell}<c><f>A1</f><v>1E-7</v></c><c t="b"><v>1</v></c></row></worksheet>'
    content = make_workbook({"10k": []}, parts={"xl/worksheets/sheet1.xml": xml})
    assert read_rows(content, ["10k"], HEADERS) == [
        ("10k", 2, ["12\r", "0.0000001", "TRUE"], {})
    ]


@pytest.mark.parametrize(
    "part", ["xl/workbook.xml", "xl/sharedStrings.xml", "xl/worksheets/sheet1.xml"]
)
@pytest.mark.parametrize("damage", [None, "<cut"])
def test_corrupt_part_makes_entire_workbook_unreadable(part, damage):
    content = make_workbook(
        {"10k": [["BIB"], ["1"]], "other": [["x"]]}, shared=True, parts={part: damage}
    )
    assert read_rows(content, ["10k"], HEADERS) is None


@given(st.data())
@settings(database=None, deadline=None, max_examples=300)
def test_read_rows_never_raises_on_corrupt_bytes(data):
    content = bytearray(make_workbook({"10k": [["BIB"], ["1"]]}, shared=True))
    for offset in data.draw(st.lists(st.integers(0, len(content) - 1), max_size=4)):
        content[offset] = data.draw(st.integers(0, 255))
    assert read_rows(bytes(content), ["10k"], ["BIB"]) in (
        None,
        [("10k", 2, ["1"], {})],
    )


def test_workbook_rows_match_reference_parser(spark, data_dir):
    files = read_table_rows(data_dir, "workbooks")
    expected = [
        (file["file_path"], *row)
        for file in files
        for row in parse_workbook_with_regex(file["file_bytes"]) or []
    ]
    assert expected
    assert_same_rows(ingestion.workbook_sheet_rows(spark, data_dir), expected)


def test_bronze_ingests_every_record_and_sheet_row(spark, data_dir):
    expected_counts = Counter()
    for file in read_table_rows(data_dir, "json_exports"):
        if file["target_table"] in ("runners", "routes", "stages", "checkins"):
            for route in ("10km", "25km"):
                expected_counts[route, file["target_table"], file["file_path"]] = len(
                    parse_json_records(file["body"]) or []
                )
    for file in read_table_rows(data_dir, "workbooks"):
        for sheet, *_ in parse_workbook_with_regex(file["file_bytes"]) or []:
            expected_counts[f"{sheet}m", f"excel_{sheet}", file["file_path"]] += 1

    summary_rows = collect_sorted_rows(ingestion.bronze_ingest(spark, data_dir))
    assert {row[:3]: row[3] for row in summary_rows} == +expected_counts
    ingestion_times = {
        (route, table, ingested_at) for route, table, _, _, ingested_at in summary_rows
    }
    assert len(ingestion_times) == 10 and all(entry[2] for entry in ingestion_times)


def test_quarantine_stores_every_rejected_file_with_content(spark, data_dir, tmp_path):
    files = [
        ("json", file, (file["body"] or "").encode(), parse_json_records(file["body"]))
        for file in read_in_upload_order(data_dir, "json_exports")
    ] + [
        (
            "excel",
            file,
            file["file_bytes"] or b"",
            parse_workbook_with_regex(file["file_bytes"]),
        )
        for file in read_in_upload_order(data_dir, "workbooks")
    ]
    first_path_by_content = {}
    expected = []
    rejected_files = []
    for file_format, file, content, records in files:
        path = file["file_path"]
        first_path = first_path_by_content.setdefault(
            (file_format, file.get("target_table"), content), path
        )
        verdict = (
            "empty"
            if not content
            else (
                "unreadable"
                if records is None
                else "ok" if first_path == path else "duplicate"
            )
        )
        expected.append(
            (
                file_format,
                path,
                len(content),
                verdict,
                first_path if verdict == "duplicate" else None,
            )
        )
        rejected_files += [(path, verdict, content)] * (verdict != "ok")

    assert_same_rows(
        ingestion.source_file_quarantine(spark, data_dir, str(tmp_path)), expected
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "file_path", "verdict", "content"
    )
    assert_same_rows(
        [
            (path, verdict, content or b"")
            for path, verdict, content in collect_sorted_rows(quarantine_df)
        ],
        rejected_files,
    )


def test_raw_files_and_parsed_tables_produce_same_timelines(spark, data_dir, tmp_path):
    def parse_table(table: str, *keys: str) -> list[tuple]:
        files = [
            file
            for file in read_in_upload_order(data_dir, "json_exports")
            if file["target_table"] == table
        ]
        return [
            tuple(map(record.get, keys))
            for file in files
            for record in parse_json_records(file["body"]) or []
        ]

    def get_latest_by_id(rows: list[tuple]) -> list[tuple]:
        return list({row[0]: row for row in rows if row[0] is not None}.values())

    workbooks = read_table_rows(data_dir, "workbooks")
    sheet_rows = [
        row
        for file in workbooks
        for row in parse_workbook_with_regex(file["file_bytes"]) or []
    ]
    runners = get_latest_by_id(parse_table("runners", "id", "bibNumber", "route"))
    tables_dir = write_tables(
        tmp_path,
        routes=get_latest_by_id(parse_table("routes", "id", "name")),
        stages=get_latest_by_id(
            parse_table("stages", "id", "route", "type", "name", "sequenceOrder")
        ),
        runners=[
            (runner_id, bib if bib is None else str(bib), route_id)
            for runner_id, bib, route_id in runners
        ],
        checkins=[
            (0, *row)
            for row in parse_table("checkins", "runner", "checkpoint", "scannedAt")
        ],
        excel_10k=[row[2:] for row in sheet_rows if row[0] == "10k"],
        excel_25k=[row[2:] for row in sheet_rows if row[0] == "25k"],
        tag_places=[
            tuple(row.values()) for row in read_table_rows(data_dir, "tag_places")
        ],
    )
    expected = run_sql(tables_dir, GOLD_TIMELINES_SQL)
    assert expected.num_rows
    assert_same_rows(workflows.medallion_from_files(spark, data_dir), expected)
