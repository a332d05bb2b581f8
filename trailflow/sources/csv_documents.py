"""Parse CSV from files or from a DataFrame with one document per row.

The first line of each file is its header. Lines end in LF or CRLF, and multiline fields are not supported. Lines
containing only spaces are skipped, empty and missing fields become null, and extra fields are ignored without parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.operators.joins import broadcast_if_small
from trailflow.storage import materialize, qualify_path

# Quotes inside a quoted field are escaped by doubling them.
CSV_OPTIONS = {"escape": '"'}

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?>{_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"


def parse_csv_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each ``body`` into one row of string ``columns`` per line, skipping the header."""
    lines = files.select(F.posexplode(F.split("body", r"\r?\n")).alias("index", "line"))
    return _parse_csv_lines(lines.filter(F.col("index") > 0), columns)


def read_csv_records(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read CSV records from a file or recursively from a directory, adding the relative path as ``source_file``.

    Files are read as splittable text, so they can be of any size.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        "_metadata.file_path",
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    lines = materialize(lines, "csv-lines")
    headers = (
        lines.filter("in_first_split")
        .groupBy("file_path")
        .agg(F.min("line_id").alias("line_id"))
    )
    headers = materialize(headers.select("line_id"), "csv-headers")

    prefix = qualify_path(spark, path) + "/"
    file_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    relative_path = F.when(
        file_path.startswith(prefix), F.substr(file_path, F.lit(len(prefix) + 1))
    )
    source_file = relative_path.otherwise(F.substring_index(file_path, "/", -1)).alias(
        "source_file"
    )
    return _parse_csv_lines(
        lines.join(broadcast_if_small(headers), "line_id", "left_anti"),
        columns,
        source_file,
    )


def _parse_csv_lines(
    lines: DataFrame, columns: Sequence[str], *passthrough_columns: Column
) -> DataFrame:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped
        ).otherwise(field)

    patterns = [
        rf"\A(?:{_FIELD_PATTERN},){{{index}}}({_FIELD_PATTERN})"
        for index in range(len(columns))
    ]
    regex_fields = F.transform(
        F.array(*(F.regexp_extract("line", pattern, 1) for pattern in patterns)),
        unquote,
    )
    fields = F.when(F.col("line").contains('"'), regex_fields).otherwise(
        F.split("line", ",", len(columns) + 1)
    )
    parsed_columns = [
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        lines.filter(F.trim("line") != "")
        .withColumn("fields", fields)
        .select(*passthrough_columns, *parsed_columns)
    )
