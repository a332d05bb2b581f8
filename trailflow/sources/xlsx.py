"""Executor-side parser that extracts cell text from a single .xlsx workbook."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator, Sequence
from decimal import Decimal
from lzma import LZMAError
from xml.etree import ElementTree
from xml.parsers import expat

SheetRow = tuple[str, int, list[str | None], dict[str, str]]

# Errors raised by ZIP, XML and number parsing for truncated, corrupt, encrypted or non-XLSX files.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    LZMAError,
    ElementTree.ParseError,
    expat.ExpatError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# XML forbids most control characters, so workbooks escape them (e.g. _x000D_). _x005F_ escapes a literal underscore.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def read_rows(
    content: bytes | None, sheets: Collection[str], headers: Sequence[str]
) -> list[SheetRow] | None:
    """Return (sheet, row number, values, extra cells) for each row of ``sheets`` with a value under any of ``headers``.

    Row 1 is the header. Extra cells are keyed by header name, falling back to column letters. Returns ``None``
    unless ``content`` is a complete workbook. Sheets that are not requested are only checked for well-formed XML.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            workbook_part = dict(_read_relationships(archive, "").values())[
                "officeDocument"
            ]
            relationships = _read_relationships(archive, workbook_part)
            strings_part = dict(relationships.values()).get("sharedStrings")
            shared_strings = (
                [
                    _string_item_text(item)
                    for item in _iter_elements(archive, strings_part, "si")
                ]
                if strings_part
                else []
            )
            sheet_rows = []
            for sheet in _iter_elements(archive, workbook_part, "sheet"):
                attributes = {
                    _local_name(key): value for key, value in sheet.attrib.items()
                }
                name, part = attributes["name"], relationships[attributes["id"]][1]
                if name in sheets:
                    sheet_rows += [
                        (name, *row)
                        for row in _map_cells_to_headings(
                            _rows(archive, part, shared_strings), headers
                        )
                    ]
                else:
                    with archive.open(part) as xml:
                        expat.ParserCreate().ParseFile(xml)
            return sheet_rows
    except _CORRUPT_WORKBOOK_ERRORS:
        return None


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given local name from an XML part, clearing each after use."""
    suffix = "}" + name
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix) or element.tag == name:
                yield element
                element.clear()


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each of a part's relationships, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        relationship.attrib["Id"]: (
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/"),
        )
        for relationship in _iter_elements(
            archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        )
    }


def _rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (row number, cell text by column number). A row or cell without an address takes the next position."""
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        column, cells = 0, {}
        for cell in row:
            column = (
                _column_number(cell.attrib["r"]) if "r" in cell.attrib else column + 1
            )
            cells[column] = _cell_text(cell, shared_strings)
        yield row_no, cells


def _map_cells_to_headings(
    rows: Iterator[tuple[int, dict[int, str]]], headers: Sequence[str]
) -> Iterator[tuple[int, list[str | None], dict[str, str]]]:
    header_row, columns = {}, []
    for row_no, cells in rows:
        if row_no == 1:
            first_column_by_header = {
                text: column for column, text in sorted(cells.items(), reverse=True)
            }
            header_row, columns = cells, [
                first_column_by_header.get(header) for header in headers
            ]
        elif any(values := [cells.get(column) or None for column in columns]):
            extra_cells = [
                (column, text)
                for column, text in sorted(cells.items())
                if text and column not in columns
            ]
            yield row_no, values, {
                header_row.get(column) or _column_letters(column): text
                for column, text in extra_cells
            }


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _column_letters(number: int) -> str:
    return (
        _column_letters((number - 1) // 26) + chr(ord("A") + (number - 1) % 26)
        if number > 0
        else ""
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    for child in cell:
        name = _local_name(child.tag)
        if name == "is":
            return _string_item_text(child)
        if name == "v" and child.text:
            if cell_type == "s":
                return shared_strings[int(child.text)]
            if cell_type == "n":
                return format_number(float(child.text))
            if cell_type == "b":
                return "TRUE" if child.text == "1" else "FALSE"
            return child.text
    return ""


def _string_item_text(item: ElementTree.Element) -> str:
    """Return a string item's text, including rich text runs but excluding phonetic hints."""
    parents = [item, *(run for run in item if _local_name(run.tag) == "r")]
    text = "".join(
        child.text or ""
        for parent in parents
        for child in parent
        if _local_name(child.tag) == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def format_number(value: float) -> str:
    """Format a number as its shortest round-trip decimal string, without an exponent or trailing ``.0``."""
    text = repr(value)
    return (format(Decimal(text), "f") if "e" in text else text).removesuffix(".0")
