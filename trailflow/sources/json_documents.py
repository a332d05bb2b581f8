"""Readers for whole-file JSON exports.

A body is readable if it is exactly one JSON object or one array of objects; each object is a record. Any other
body produces no records, so a truncated upload is never partially ingested.

All readers share the parsing logic in :func:`_with_records`, so they agree on what is readable. They work with
*raw values*: a string is represented as a double quote followed by its decoded text, and any other value as JSON.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.operators.joins import broadcast_if_small, union_all
from trailflow.sources.files import read_binary_files
from trailflow.sources.json_text import read_records, split_array
from trailflow.sources.schemas import UNDECLARED, WRONG_TYPE, Field, table_fields
from trailflow.storage import materialize
from trailflow.task_files import open_file

MAX_WHOLE_FILE_BYTES = 64 << 20

_CHUNK_BYTES = 1 << 20
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Matches numbers that would lose precision as a variant: those with an exponent or too many digits for a decimal.
_INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?(?:[0-9.]{39}|[0-9.]++[eE][+-]?[0-9])"
_ZONE_SUFFIX_PATTERN = r":.*(Z|[+-][0-9:]+)\z"
# Maps a value's first character to its JSON type; any other character indicates a number.
_JSON_TYPES = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def read_json_files(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Load the UTF-8 files under a path or glob as input for the readers in this module.

    A file larger than ``whole_file_bytes`` is not loaded into memory at once. One task streams it and splits it at
    record boundaries, and the chunks are parsed in parallel. If any chunk is unreadable, the whole file is dropped.
    """
    files_df = read_binary_files(spark, path)
    is_large = F.col("length") > whole_file_bytes
    body = F.regexp_replace(F.col("file_bytes").cast("string"), r"\A\x{FEFF}", "")
    small_files_df = files_df.filter(~is_large).select(
        "file_path", "uploaded_at", body.alias("body")
    )
    large_files_df = files_df.filter(is_large).select("file_path", "uploaded_at")
    if not (large_file_count := large_files_df.count()):
        return small_files_df

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            with open_file(file_row["file_path"][0].as_py()) as stream:
                for record_offset, chunk in split_array(
                    stream, min(whole_file_bytes, _CHUNK_BYTES)
                ):
                    yield file_row.append_column(
                        "records_before", [record_offset]
                    ).append_column("body", [chunk])

    schema = "file_path string, uploaded_at timestamp, records_before long, body binary"
    chunks_df = (
        large_files_df.repartition(large_file_count)
        .mapInArrow(split_files, schema)
        .withColumn("body", F.col("body").cast("string"))
    )
    chunks_df = materialize(chunks_df, "json-pieces")
    corrupt_files_df = materialize(
        with_readable_flag(chunks_df)
        .filter(~F.col("readable"))
        .select("file_path")
        .distinct(),
        "broken",
    )
    return union_all(
        [
            small_files_df,
            chunks_df.join(
                broadcast_if_small(corrupt_files_df), "file_path", "left_anti"
            ),
        ]
    )


def _with_records(files_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``parsed`` (variants) or ``recovered`` (maps). Both are null if the body is unreadable.

    ``from_json`` stops after the first value and ignores trailing content. The body is therefore wrapped in an
    envelope and accepted only if it is the envelope's single part and the parser reaches the end of the envelope.

    Spark's parser also rejects valid JSON with very long or deeply nested values, or with duplicate keys. Only bodies
    that it rejects, or whose numbers it would round, fall back to the Python parser, which has no such limits.
    """

    def parse_in_python(bodies: pa.Array) -> pa.Array:
        records = [read_records(body) if body else None for body in bodies.to_pylist()]
        return pa.array(records, pa.list_(pa.map_(pa.string(), pa.string())))

    def build_result(parsed: Column, rejected_body: Column) -> Column:
        return F.struct(parsed.alias("parsed"), rejected_body.alias("refused"))

    body = F.col("body")
    is_single_object = F.col("_lone_object")
    array_body = F.when(
        is_single_object, F.concat(F.lit("["), body, F.lit("]"))
    ).otherwise(body)
    envelope = F.concat(
        F.lit('{"parts":['),
        array_body,
        F.lit('],"bytes":'),
        F.octet_length(body),
        F.lit("}"),
    )
    envelope = F.from_json(
        envelope,
        "parts array<array<variant>>, bytes long, broken string",
        _STRICT_JSON_OPTIONS,
    )

    records = F.get("_envelope.parts", 0)
    is_accepted = (
        F.isnull("_envelope.broken")
        & (F.col("_envelope.bytes") == F.octet_length(body))
        & (F.size("_envelope.parts") == 1)
        & (~is_single_object | (F.size(records) == 1))
        & F.forall(
            records,
            lambda record: F.try_variant_get(
                record, "$", "struct<id: variant>"
            ).isNotNull(),
        )
        & ~body.rlike(_INEXACT_NUMBER_PATTERN)
    )
    # The JVM buffers rows until the Python UDF returns. Using one struct keeps accepted bodies out of that buffer.
    parse_result = F.when(is_accepted, build_result(records, F.lit(None))).otherwise(
        build_result(F.lit(None), F.make_valid_utf8(body))
    )
    recovered = F.arrow_udf(parse_in_python, "array<map<string, string>>")(
        "_outcome.refused"
    )
    return (
        files_df.withColumn("_lone_object", body.rlike(r"\A[ \t\r\n]*+\{"))
        .withColumn("_envelope", envelope)
        .withColumn("_outcome", parse_result)
        .select(*files_df.columns, "_outcome.parsed", recovered.alias("recovered"))
    )


def with_readable_flag(files_df: DataFrame) -> DataFrame:
    """Add a ``readable`` column indicating whether ``body`` can be parsed into records."""
    is_readable = F.isnotnull("parsed") | F.isnotnull("recovered")
    return _with_records(files_df).select(
        *files_df.columns, is_readable.alias("readable")
    )


def filter_exports_by_table(exports_df: DataFrame, table: str) -> DataFrame:
    """Return the exports whose ``target_table`` is ``table``."""
    return exports_df.filter(F.col("target_table") == table)


def json_type(raw_value: Column) -> Column:
    """Infer ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null`` from a value's first character."""
    type_map = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPES.items() for part in entry)
    )
    return F.coalesce(
        F.try_element_at(type_map, F.substring(raw_value, 1, 1)), F.lit("number")
    )


def json_records(
    files_df: DataFrame, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse readable files into one row per record, with the table's declared columns or only ``columns``.

    ``source_file``, ``uploaded_at`` and the 1-based ``record_no`` identify each record's source. Missing fields, JSON
    nulls and non-numeric values in numeric fields become null. Other non-string values in string fields are kept as
    JSON text, and numeric bibs use plain decimal notation. Timestamps without a time zone are treated as UTC.

    If ``columns`` is omitted, a ``rescued`` column holds the ``field_name``, ``reason`` and ``value_json`` of every
    field that is undeclared or does not match its declared type.
    """
    fields = [
        field
        for field in table_fields(table)
        if columns is None or field.column in columns
    ]
    record_offset = (
        F.coalesce("records_before", F.lit(0))
        if "records_before" in files_df.columns
        else F.lit(0)
    )
    records_df = _explode_records(
        files_df.withColumn("first_no", record_offset + 1),
        "file_path",
        "uploaded_at",
        "first_no",
    )
    return records_df.withColumns(
        {field.column: _raw_field(field.raw_name) for field in fields}
    ).select(
        *map(_cast_field, fields),
        F.col("file_path").alias("source_file"),
        "uploaded_at",
        (F.col("first_no") + F.col("index")).cast("long").alias("record_no"),
        *([_rescued_fields(fields).alias("rescued")] if columns is None else []),
    )


def explode_json_fields(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per top-level field of each record, with ``field_name``, ``json_type`` and ``passthrough_cols``.

    If a record has duplicate keys, the last value is used, as in :func:`json_records`.
    """
    fields_df = _explode_records(files_df, *passthrough_cols).select(
        *passthrough_cols, F.explode(_raw_fields_except([]))
    )
    return fields_df.select(
        *passthrough_cols,
        F.col("key").alias("field_name"),
        json_type(F.col("value")).alias("json_type"),
    )


def _explode_records(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Outer-explode the records. An inner explode would make Spark infer a filter that parses every body again."""
    records = F.arrays_zip(
        *(F.coalesce(name, F.array()).alias(name) for name in ("parsed", "recovered"))
    )
    exploded_df = _with_records(files_df).select(
        *passthrough_cols, F.posexplode_outer(records).alias("index", "record")
    )
    return exploded_df.filter(F.isnotnull("index"))


def _variant_to_raw_value(value: Column) -> Column:
    """Convert a variant to a raw value. Variants print ``7.0`` as ``7``, so ``.0`` is restored for non-integer types.

    The type is checked only for values that print as integers, since inferring the schema of a deeply nested value
    overflows the stack.
    """
    text = F.to_json(value)
    number_text = F.when(F.schema_of_variant(value) == "BIGINT", text).otherwise(
        F.concat(text, F.lit(".0"))
    )
    return (
        F.when(text.startswith('"'), F.concat(F.lit('"'), value.cast("string")))
        .when(text.try_cast("long").isNotNull(), number_text)
        .otherwise(text)
    )


def _raw_field(name: str) -> Column:
    """Return the raw value of a field in ``record``. A missing field is treated as JSON ``null``."""
    parsed = _variant_to_raw_value(
        F.variant_get("record.parsed", f"$.{name}", "variant")
    )
    return F.coalesce(F.col("record.recovered")[name], parsed, F.lit("null"))


def _raw_fields_except(excluded_names: Sequence[str]) -> Column:
    """Return a map of field name to raw value for ``record``, omitting ``excluded_names``."""

    def drop_excluded(fields: Column) -> Column:
        return (
            F.map_filter(fields, lambda name, _: ~name.isin(*excluded_names))
            if excluded_names
            else fields
        )

    parsed = drop_excluded(F.col("record.parsed").cast("map<string, variant>"))
    return F.coalesce(
        drop_excluded(F.col("record.recovered")),
        F.transform_values(parsed, lambda _, value: _variant_to_raw_value(value)),
    )


def _cast_field(field: Field) -> Column:
    """Cast a raw value to its declared type. The leading quote prevents JSON strings from being cast to numbers."""
    value = F.col(field.column)
    if field.type in ("string", "timestamp"):
        non_string_text = (
            F.regexp_replace(value, r"\.0\z", "") if field.takes_numbers else value
        )
        value = F.when(value.startswith('"'), F.substr(value, F.lit(2))).when(
            value != "null", non_string_text
        )
    if field.type == "timestamp":
        value = F.when(value.rlike(_ZONE_SUFFIX_PATTERN), value).otherwise(
            F.concat(value, F.lit("Z"))
        )
    return value.try_cast(field.type).alias(field.column)


def _matches_declared_type(field: Field) -> Column:
    value = F.col(field.column)
    if field.type in ("long", "double"):
        return (value == "null") | value.try_cast(field.type).isNotNull()
    return value.rlike(r'\A(null|"|[-0-9])' if field.takes_numbers else r'\A(null|")')


def _rescued_fields(fields: Sequence[Field]) -> Column:
    def build_entry(name: Column, reason: str, raw_value: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(F.substr(raw_value, F.lit(2)))), F.lit("[]"))
        value_json = F.when(raw_value.startswith('"'), quoted).otherwise(raw_value)
        return F.struct(
            name.alias("field_name"),
            F.lit(reason).alias("reason"),
            value_json.alias("value_json"),
        )

    type_mismatches = [
        F.when(
            ~_matches_declared_type(field),
            build_entry(F.lit(field.raw_name), WRONG_TYPE, F.col(field.column)),
        )
        for field in fields
    ]
    extra_fields = F.map_entries(
        _raw_fields_except([field.raw_name for field in fields])
    )
    undeclared = F.transform(
        extra_fields,
        lambda entry: build_entry(entry["key"], UNDECLARED, entry["value"]),
    )
    return F.concat(F.array_compact(F.array(*type_mismatches)), undeclared)
