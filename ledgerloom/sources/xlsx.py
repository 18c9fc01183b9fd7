"""Decode an xlsx worksheet into rows of strings. This is the only per-file work done in Python."""

import posixpath
import zlib
from collections.abc import Iterator
from io import BytesIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

HEADER_ROW = 1
UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"

_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_ROWS_PER_BATCH = 5_000

# Exceptions raised by the zip and XML libraries on truncated, encrypted or corrupt files.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)

Cells = list[str | None]


def read_sheet(content: bytes, sheet: str) -> tuple[dict[int, Cells], str | None]:
    """Return the sheet's non-empty rows by row number, or no rows and a failure reason."""
    try:
        with ZipFile(BytesIO(content)) as archive:
            sheet_part, strings_part = _locate(archive, sheet)
            if sheet_part is None:
                return {}, NO_SHEET
            items = _iter_elements(archive, strings_part, "si") if strings_part else ()
            return (
                dict(
                    _rows(archive, sheet_part, [_extract_text(item) for item in items])
                ),
                None,
            )
    except _CORRUPT_FILE_ERRORS:
        return {}, UNREADABLE


def decode_files(
    files: Iterator[pa.RecordBatch], sheet: str
) -> Iterator[pa.RecordBatch]:
    """Decode each file's `content` into sheet rows, always emitting a header row per file."""
    for batch in files:
        metadata = batch.drop_columns("content")
        buffer = []
        for index, content in enumerate(batch["content"]):
            rows, error = read_sheet(content.as_py(), sheet)
            header = rows.setdefault(HEADER_ROW, [])
            buffer += [
                (index, error, row_no, header, cells) for row_no, cells in rows.items()
            ]
            if len(buffer) >= _ROWS_PER_BATCH or index == len(batch) - 1:
                for start in range(0, len(buffer), _ROWS_PER_BATCH):
                    yield _to_batch(metadata, buffer[start : start + _ROWS_PER_BATCH])
                buffer = []


def _to_batch(files: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    indexes, errors, row_numbers, headers, cells = zip(*rows)
    return (
        files.take(pa.array(indexes))
        .append_column("problem", pa.array(errors, pa.string()))
        .append_column("row_no", pa.array(row_numbers, pa.int32()))
        .append_column("header", pa.array(headers, pa.list_(pa.string())))
        .append_column("cells", pa.array(cells, pa.list_(pa.string())))
    )


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the elements of an XML part that match `tag`, ignoring namespaces."""
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _locate(archive: ZipFile, sheet: str) -> tuple[str | None, str | None]:
    """Return the archive paths of the named sheet and the shared strings table."""
    parts, strings_part = {}, None
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = part
        if rel.attrib["Type"].endswith("/sharedStrings"):
            strings_part = part
    for entry in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in entry.items()}
        if attributes["name"] == sheet:
            return parts[attributes["id"]], strings_part
    return None, None


def _rows(
    archive: ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, Cells]]:
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        # A row or cell without an `r` attribute defaults to the next position.
        row_no = int(row.get("r", row_no + 1))
        values, column_no = {}, 0
        for cell in row.iterfind("{*}c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if value := _read_cell_value(cell, shared_strings):
                values[column_no] = value
        if values:
            if not (
                1 <= row_no <= _MAX_ROWS
                and 1 <= min(values) <= max(values) <= _MAX_COLUMNS
            ):
                raise ValueError("A cell lies outside the sheet")
            yield row_no, [
                values.get(position) for position in range(1, max(values) + 1)
            ]


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_cell_value(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "e":
        return None
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    raw_value = cell.findtext("{*}v")
    return (
        shared_strings[int(raw_value)] if cell_type == "s" and raw_value else raw_value
    )


def _extract_text(item: Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    return "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
