"""Declared schemas for all inputs, and the mapping from columns to field names in the raw files."""

from __future__ import annotations

from typing import NamedTuple


class Field(NamedTuple):
    """A column's name, Spark type, and source name (JSON key or sheet header).

    ``takes_numbers`` marks a string column that is also commonly exported as a number.
    """

    column: str
    type: str
    raw_name: str
    takes_numbers: bool = False


# Reason codes and column type for rescued data: raw values that do not match the declared schema.
UNDECLARED = "undeclared"
WRONG_TYPE = "wrong_type"
RESCUED_TYPE = "array<struct<field_name: string, reason: string, value_json: string>>"

# Collections exported by the registration and scanner system. The first field of each is its ID.
COLLECTIONS = {
    "runners": (
        Field("runner_id", "string", "id"),
        Field("bib_number", "string", "bibNumber", takes_numbers=True),
        Field("route_id", "string", "route"),
        Field("full_name", "string", "name"),
        Field("email", "string", "email"),
        Field("gender", "string", "gender"),
        Field("age", "long", "age"),
        Field("city", "string", "city"),
    ),
    "routes": (
        Field("route_id", "string", "id"),
        Field("route_name", "string", "name"),
        Field("distance_km", "double", "distanceKm"),
    ),
    "stages": (
        Field("stage_id", "string", "id"),
        Field("route_id", "string", "route"),
        Field("stage_type", "string", "type"),
        Field("stage_name", "string", "name"),
        Field("sequence_order", "long", "sequenceOrder"),
        Field("distance_km", "double", "distanceKm"),
    ),
    "checkins": (
        Field("checkin_id", "long", "id"),
        Field("runner_id", "string", "runner"),
        Field("checkpoint_id", "string", "checkpoint"),
        Field("scanned_at", "string", "scannedAt"),
        Field("device_id", "long", "device"),
        Field("created_at", "timestamp", "createdAt"),
        Field("note", "string", "note"),
    ),
}

# Columns of a manually maintained sheet.
SHEET_FIELDS = (
    Field("bib", "string", "BIB"),
    Field("time_text", "string", "Time"),
    Field("tag", "string", "Tag"),
)


def fields_to_ddl(fields: tuple[Field, ...]) -> str:
    """Build a DDL schema string from ``fields``."""
    return ", ".join(f"{field.column} {field.type}" for field in fields)


def table_fields(table: str) -> tuple[Field, ...]:
    """Return the declared fields of a collection or sheet table."""
    if table.startswith("excel_"):
        return SHEET_FIELDS
    if table not in COLLECTIONS:
        raise ValueError(f"no schema is declared for table {table!r}")
    return COLLECTIONS[table]


_OTHER_TABLES = {
    "tag_places": "sheet string, tag string, place_key string",
    "json_exports": "file_path string, target_table string, uploaded_at timestamp, body string",
    "workbooks": "file_path string, uploaded_at timestamp, file_bytes binary",
    "user_csv_files": "file_path string, uploaded_at timestamp, body string",
    "access_log": "log_id long, user_id long, event_name string, logged_at timestamp",
    "customer": "c_custkey long, c_name string",
    "orders": "o_orderkey long, o_custkey long, o_totalprice double",
}


def table_schema(table: str) -> str:
    """Return the DDL schema of any input table. Timestamps stored without a time zone are read as UTC."""
    return _OTHER_TABLES.get(table) or fields_to_ddl(table_fields(table))
