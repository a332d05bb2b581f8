"""Parse sheets from .xlsx workbooks into rows. Workbooks are not splittable, so work is parallelized by file."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.sources.schemas import (
    RESCUED_TYPE,
    SHEET_FIELDS,
    UNDECLARED,
    Field,
    fields_to_ddl,
)
from trailflow.sources.xlsx import read_rows

_ROWS_PER_BATCH = 50_000
_RESCUED_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("field_name", "reason", "value_json"), pa.string()))
)


def parse_workbook_rows(
    files_df: DataFrame, sheets: Sequence[str], fields: tuple[Field, ...] = SHEET_FIELDS
) -> DataFrame:
    """Return each sheet row below the header that has a value in any of ``fields``, which are matched by header name.

    ``source_file``, ``uploaded_at``, ``sheet`` and ``row_no`` (the spreadsheet row number) identify each row's source.
    Numeric cells become their shortest decimal string and empty cells become null. Missing sheets and unreadable
    files produce no rows. ``rescued`` holds cells from undeclared columns, as it does for undeclared JSON fields.
    """
    headers = [field.raw_name for field in fields]
    column_names = [
        "source_file",
        "uploaded_at",
        "sheet",
        "row_no",
        *(field.column for field in fields),
        "rescued",
    ]

    def to_record_batch(
        source_batch: pa.RecordBatch, rows: list[tuple]
    ) -> pa.RecordBatch:
        file_indexes, sheet_names, row_numbers, *field_values, extra_cells = zip(*rows)
        rescued = [
            [(name, UNDECLARED, json.dumps(text)) for name, text in row.items()]
            for row in extra_cells
        ]
        columns = [
            *source_batch.select(["file_path", "uploaded_at"])
            .take(pa.array(file_indexes))
            .columns,
            pa.array(sheet_names, pa.string()),
            pa.array(row_numbers, pa.int64()),
            *(pa.array(values, pa.string()) for values in field_values),
            pa.array(rescued, _RESCUED_ARROW_TYPE),
        ]
        return pa.RecordBatch.from_arrays(columns, column_names)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for index, content in enumerate(batch["file_bytes"]):
                sheet_rows = read_rows(content.as_py(), sheets, headers) or []
                rows += [
                    (index, sheet, row_no, *cells, extra_cells)
                    for sheet, row_no, cells, extra_cells in sheet_rows
                ]
                if rows and (
                    len(rows) >= _ROWS_PER_BATCH or index == batch.num_rows - 1
                ):
                    yield to_record_batch(batch, rows)
                    rows = []

    metadata_schema = (
        "source_file string, uploaded_at timestamp, sheet string, row_no long"
    )
    schema = f"{metadata_schema}, {fields_to_ddl(fields)}, rescued {RESCUED_TYPE}"
    return files_df.select("file_path", "uploaded_at", "file_bytes").mapInArrow(
        parse_batches, schema
    )


def is_workbook(content: Column | str, sheets: Sequence[str]) -> Column:
    """Check whether ``content`` is a complete workbook, reading ``sheets`` as :func:`parse_workbook_rows` does."""

    def validate_workbooks(contents: pa.Array) -> pa.Array:
        return pa.array(
            [read_rows(item.as_py(), sheets, ()) is not None for item in contents],
            pa.bool_(),
        )

    return F.arrow_udf(validate_workbooks, "boolean")(content)
