"""Input that is made up for the tests. All people, addresses and damaged files in here are invented."""

from __future__ import annotations

import io
import json
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from trailflow.sources.schemas import table_schema

TABLES = (
    "routes stages tag_places runners checkins excel_10k excel_25k json_exports workbooks user_csv_files access_log "
    "customer orders"
).split()
RACE_START = datetime(2025, 12, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
    "binary": pa.binary(),
}


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows in schema column order, padding short rows with nulls."""
    fields = [field.split() for field in table_schema(table_name).split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def format_scan_time(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def make_scan(
    checkin_id: int,
    runner_id: str,
    stage_id: str | None,
    minute: float | None,
    device: int | None = 1,
    lag: float = 0,
):
    """Build a scan taken ``minute`` minutes after the race start and received ``lag`` minutes later.

    If ``minute`` is ``None``, the scan has an invalid timestamp.
    """
    scan_time = RACE_START + timedelta(minutes=minute or 0)
    raw_scan_time = "Invalid Date" if minute is None else format_scan_time(scan_time)
    return (
        checkin_id,
        runner_id,
        stage_id,
        raw_scan_time,
        device,
        scan_time + timedelta(minutes=lag),
    )


def make_small_course() -> dict[str, list[tuple]]:
    """Build tables for two routes that share the location Ford, and four runners, one without a bib."""
    return {
        "routes": [("short", "10KM"), ("long", "25KM")],
        "stages": [
            ("s0", "short", "start", "Village", 0, 0.0),
            ("s1", "short", "checkpoint", "CP1: Ford", 1, 4.0),
            ("s2", "short", "finish", "Village", 2, 10.0),
            ("l0", "long", "start", "Village", 0, 0.0),
            ("l1", "long", "checkpoint", " Ford ", 1, 4.0),
            ("l2", "long", "checkpoint", "CP2: Ridge", 2, 15.0),
            ("l3", "long", "finish", "Village", 3, 25.0),
        ],
        "tag_places": [
            ("10k", "CP1", "Ford"),
            ("25k", "CP1", "Ford"),
            ("25k", "CP2", "Ridge"),
        ],
        "runners": [
            ("ann", "10", "short"),
            ("bo", "9", "long"),
            ("cy", "11", "short"),
            ("di", None, "long"),
        ],
    }


def make_workbook(
    sheets: dict[str, list[list | None]],
    *,
    shared: bool = False,
    parts: dict | None = None,
) -> bytes:
    """Build an .xlsx file, omitting cells and rows that are ``None``.

    ``parts`` overrides package parts by name; a value of ``None`` removes the part.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value:.17g}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(65 + column_index)}{row_number}", value)
            for column_index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def render_relationships(targets: list[tuple[str, str]]) -> str:
        relationships = (
            f'<Relationship Id="r{n}" Type="{office_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{"".join(relationships)}</Relationships>'

    files, targets = {}, []
    for index, rows in enumerate(sheets.values()):
        targets.append(("worksheet", f"worksheets/sheet{len(sheets) - index}.xml"))
        sheet_data = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, 1)
            if values is not None
        )
        files[f"xl/{targets[-1][1]}"] = (
            f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>"
        )
    if shared:
        targets.append(("sharedStrings", "/xl/sharedStrings.xml"))
        files["xl/sharedStrings.xml"] = (
            f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n + 1}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    files["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{office_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    files["xl/_rels/workbook.xml.rels"] = render_relationships(targets)
    files["_rels/.rels"] = render_relationships([("officeDocument", "xl/workbook.xml")])

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in (files | (parts or {})).items():
            if xml is not None:
                archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


_BAD_TIMES = (
    None,
    "",
    "2025-12-06T01:50:00Z",
    "2025-12-06T24:00:00.000Z",
    "2025-02-30T01:00:00.000Z",
    "2025-12-06T01:50:60.000Z",
    "2025-12-06T01:50:00.000Z\n",
    " 2025-12-06T01:50:00.000Z",
    "2025-12-06T01:50:00.000+07:00",
    "1969-12-31T23:59:59.999Z",
    "2025-03-08T19:30:00.500Z",
    "2025-12-05T17:00:00.000Z",
    "2025-12-06T17:00:00.000Z",
)
_BAD_CELLS = (
    None,
    "",
    "DNF",
    "7:30",
    "7.x",
    " 9.1 ",
    "7.123",
    "25.99",
    "-1.30",
    "830",
    "๗.๑๐",
    "8.",
    "9.-5",
    "23.6",
)
_PARTIALLY_VALID_BODIES = (
    '[{"id": "x"}, null]',
    '[{"id": "x"}, {"id"',
    '{"id": "x"} tail',
)
_BAD_BODIES = (None, "", " ", "null", "7", "[1]", *_PARTIALLY_VALID_BODIES, "[]")


def generate_edge_case_race(seed: int) -> dict[str, list[tuple]]:
    """Generate a small race with many nulls, ties, boundary values, duplicates, dangling foreign keys and hot keys."""
    rng = random.Random(seed)
    tables = _generate_edge_case_course(rng)
    tables["runners"] = _generate_edge_case_runners(rng)
    tables["checkins"] = _generate_edge_case_scans(
        rng, tables["runners"], tables["stages"]
    )
    tables |= {
        f"excel_{sheet}": _generate_edge_case_sheet(rng, sheet, tables)
        for sheet in ("10k", "25k")
    }
    return (
        tables
        | _generate_edge_case_uploads(rng, tables)
        | _generate_edge_case_site_tables(rng)
    )


def _generate_edge_case_course(rng: random.Random) -> dict[str, list[tuple]]:
    routes = [
        ("a", "10KM"),
        ("b", "25KM"),
        ("c", "10km"),
        ("d", None),
        ("e", ""),
        ("f", "25KM"),
        ("unused", "a/b=%"),
    ]
    stage_names = ["CP1: Ford", "x:y: Ridge ", "ป่า", "Ford", "end:", None, "ford"]
    stages = [
        ("loose", None, "checkpoint", "Ford", 1),
        ("roving", "b", "checkpoint", "Ridge"),
        ("wave", "a", "start"),
    ]
    for route_id, num_checkpoints in zip(
        [*"abcdef", "unused", "deleted"], (2, 4, 3, 6, 7, 1, 1, 3)
    ):
        stages.append((f"{route_id}-start", route_id, "start", "Village", 0, 0.0))
        stages.append((f"{route_id}-finish", route_id, "finish", "Village", 99, 30.0))
        for index in range(num_checkpoints):
            stage_type = rng.choice(["checkpoint"] * 10 + ["Checkpoint", None])
            distance = rng.choice(
                [index + 1.5] * 8 + [None, float("nan"), float("inf"), 1.5]
            )
            stages.append(
                (
                    f"{route_id}-{index}",
                    route_id,
                    stage_type,
                    stage_names[index],
                    max(1, index),
                    distance,
                )
            )
    tags = [
        ("10k", "CP1", "Ford"),
        ("10k", "CP6", "Ridge"),
        ("25k", "CP1", "Ford"),
        ("25k", "CP2", "Ridge"),
    ]
    tags += [
        ("25k", "CP3", "ป่า"),
        ("25k", "CP4", "Nowhere"),
        ("25k", "CP5", ""),
        ("25k", "CP6", "Ridge"),
    ]
    return {"routes": routes, "stages": stages, "tag_places": tags}


def _generate_edge_case_runners(rng: random.Random) -> list[tuple]:
    runner_ids = [
        "tag",
        "",
        "Z",
        "\U0001f3c3",
        "ｚ",
        *(f"r{number}" for number in range(150)),
    ]
    return [
        (
            runner_id,
            (
                "0"
                if runner_id == "tag"
                else rng.choice(
                    [str(100 + index)] * 16 + [None, "", "7", "7", "071", "71 ", "๗1"]
                )
            ),
            (
                "b"
                if runner_id == "tag"
                else rng.choice([*"aaaabbbbcdef", None, "deleted", "gone"])
            ),
            rng.choice(["Someone", None]),
            rng.choice(
                [
                    None,
                    "",
                    "  ",
                    "7",
                    f" U{rng.randrange(25)}@X.example",
                    f"u{rng.randrange(25)}@x.example",
                ]
            ),
            rng.choice(["F", "F", "M", "M", "f", "", None]),
            rng.choice([None, -1, 0, 17, 18, 19, 29, 30, 49, 50, 119, 120, 999]),
            rng.choice([None, "", "Lake", "lake ", "Lake\xa0"]),
        )
        for index, runner_id in enumerate(runner_ids)
    ]


def _generate_edge_case_scans(
    rng: random.Random, runners: list[tuple], stages: list[tuple]
) -> list[tuple]:
    candidate_stage_ids = [stage[0] for stage in stages] + [None, None, "", "unknown"]
    events = []
    for runner_id, _, route_id, *_ in runners:
        route_id = route_id if rng.random() < 0.85 else rng.choice("abc")
        route_stages = sorted(
            (stage for stage in stages if stage[1] == route_id and len(stage) > 4),
            key=lambda stage: stage[4],
        )
        minute, leg_minutes = rng.choice([0, 0, 55, 250]), rng.choice([10, 30, 30, 120])
        for stage in route_stages[: rng.choice([0, 2, 3] + [99] * 7)]:
            if rng.random() < 0.88:
                events += [(runner_id, stage[0], minute)] * rng.choice([1, 1, 2, 3])
            minute += rng.choice([leg_minutes] * 9 + [0, -10, 4])
        events += [
            (runner_id, rng.choice([None, rng.choice(candidate_stage_ids)]), minute)
            for _ in range(rng.choice([0, 0, 1, 2]))
        ]
    noise_runner_ids = ["tag"] * 12 + [None, "stranger"]
    events += [
        (
            rng.choice(noise_runner_ids),
            rng.choice(candidate_stage_ids),
            rng.randrange(40) / 2,
        )
        for _ in range(len(events) // 2)
    ]

    scans = []
    for checkin_id, (runner_id, stage, minute) in enumerate(
        rng.sample(events, len(events))
    ):
        scan_time = RACE_START + timedelta(
            minutes=minute,
            milliseconds=rng.choice([0, 0, 0, 1, 999, 5000, 5001, 30000, 30001]),
        )
        lag = timedelta(
            minutes=rng.choice([0, 0, -1, 10, 30, 200, 2000]),
            microseconds=rng.choice([0, 0, 1]),
        )
        raw_scan_time = (
            format_scan_time(scan_time)
            if rng.random() < (0.92 if stage else 0.4)
            else rng.choice(_BAD_TIMES)
        )
        device = rng.choice([1, 1, 1, 1, 2, 2**40, None])
        row = (
            checkin_id,
            runner_id,
            stage,
            raw_scan_time,
            device,
            scan_time + lag,
            rng.choice([None, " "]),
        )
        scans += [row] * rng.choice([1] * 9 + [3])
    return rng.sample(scans, len(scans))


def _generate_edge_case_sheet(
    rng: random.Random, sheet: str, tables: dict[str, list[tuple]]
) -> list[tuple]:
    tags = [tag for name, tag, _ in tables["tag_places"] if name == sheet] * 5 + [
        "cp1",
        "CP7",
        None,
    ]
    rows = []
    for _ in range(170):
        bib = rng.choice(tables["runners"][:100])[1]
        if bib and rng.random() < 0.35:
            bib = rng.choice(
                [
                    bib + "x",
                    " " + bib,
                    bib[1:],
                    bib[:-1] + "\U0001f3c3",
                    bib + ".0",
                    "?",
                ]
            )
        clock_time = rng.choice(
            [
                "7",
                "7.1",
                "7.08",
                "7.12",
                "7.13",
                "7.3",
                "7.28",
                "8",
                "9.0",
                rng.choice(_BAD_CELLS),
            ]
        )
        rows += [
            (
                bib,
                rng.choice([clock_time] * 4 + [rng.choice(_BAD_CELLS)]),
                rng.choice(tags),
            )
        ] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_edge_case_uploads(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    runner_updates = [
        (row[0], rng.choice([row[1], 7, None]), rng.choice([row[2], "a"]))
        for row in tables["runners"][::3]
    ]
    registrations = (
        tables["runners"]
        + runner_updates * 2
        + [("late", 5, "a"), (None, 6), ("bare",)]
    )
    scans = tables["checkins"] + [("8", "tag"), (1.5,), (True,), ()]
    collections = {
        "routes": (("id", "name"), tables["routes"] + [(None, "10KM"), ("c", "10KM")]),
        "stages": (("id", "route", "type", "name", "sequenceOrder"), tables["stages"]),
        "runners": (("id", "bibNumber", "route"), registrations),
        "checkins": (("id", "runner", "checkpoint", "scannedAt"), scans),
        "Checkins": (("id", "ID", "kit", "flags"), [(1, 2, {"size": "S"}, ["retry"])]),
    }
    bodies = []
    for table, (keys, rows) in collections.items():
        records = [dict(zip(keys, row)) for row in rng.sample(rows, len(rows))]
        documents = [
            records[0],
            *(records[start : start + 120] for start in range(1, len(records), 120)),
        ]
        json_strings = [
            json.dumps(
                document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
            )
            for document in documents
        ]
        bodies += [
            (table, body)
            for body in [
                *json_strings,
                json_strings[-1],
                *_BAD_BODIES,
                *_BAD_BODIES[-2:],
            ]
        ]

    def make_sheet(name: str, part: int) -> list[list]:
        rows = tables[f"excel_{name}"][part::2]
        return [
            ["Tag", "Remark", "BIB", "Time"],
            *([tag, "-", bib, time] for bib, time, tag in rows),
        ]

    workbooks = [
        make_workbook(
            {name: make_sheet(name, part) for name in ("25k", "10k")}, shared=not part
        )
        for part in (0, 1)
    ]
    workbooks += [
        workbooks[0],
        workbooks[0][:-30],
        b"BIB,Time,Tag",
        b"",
        None,
        make_workbook({"10K": make_sheet("10k", 0)}),
    ]

    def generate_upload_time() -> datetime:
        return RACE_START + timedelta(hours=rng.randrange(4))

    return {
        "json_exports": [
            (f"drop/{n}.json", table, generate_upload_time(), body)
            for n, (table, body) in enumerate(bodies)
        ],
        "workbooks": [
            (f"drop/{n}.xlsx", generate_upload_time(), content)
            for n, content in enumerate(workbooks)
        ],
    }


def _generate_edge_case_site_tables(rng: random.Random) -> dict[str, list[tuple]]:
    edge_case_ages = ["", " 31 ", "31.5", "+40", "-3", "n/a", '"22"', "๓๐", "9" * 25]
    city_suffixes = [
        ",Lake",
        ", LAKE ",
        ",Lake\xa0",
        ',"Ñu, Upper"',
        ",ÉTÉ",
        ",",
        ',""',
        ", ",
        "",
        ",Hill,surplus",
    ]

    def generate_user_line() -> str:
        name = rng.choice(
            ["Someone", '"One, Some"', '"A ""B"", C"', "", "#1", "back\\"]
        )
        age = rng.choice([str(rng.randrange(125))] * 5 + edge_case_ages)
        city_suffix = rng.choice(city_suffixes)
        return rng.choice([f"{name},{age}{city_suffix}"] * 12 + ["", "short"])

    csv_bodies = [
        newline.join(["name,age,city", *(generate_user_line() for _ in range(150))])
        + newline
        for newline in ("\n", "\r\n")
    ]
    month_boundaries = [
        datetime(2025, month, 1) + timedelta(microseconds=offset)
        for month in (11, 12)
        for offset in (-1, 0)
    ]
    user_ids = [1, 1, 2, 3, None]
    event_types = ["login", "login", "LOGIN", None]
    log_rows = [
        (
            line,
            rng.choice(user_ids),
            rng.choice(event_types),
            rng.choice([*month_boundaries, None]),
        )
        for line in range(200)
    ]
    return {
        "user_csv_files": [
            (f"users/{n}.csv", RACE_START, body)
            for n, body in enumerate([*csv_bodies, None, "", "name,age,city"])
        ],
        "access_log": log_rows + log_rows[::4],
        "customer": [(1, "Same"), (2, "Same"), (3, None), (4, "Idle")],
        "orders": [
            (order_id, rng.choice([1, 1, 1, 2, 3, 9, None]), rng.choice([1.5, None]))
            for order_id in range(40)
        ],
    }
