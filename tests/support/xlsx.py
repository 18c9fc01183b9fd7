"""A minimal xlsx writer."""

from dataclasses import dataclass
from datetime import datetime
from io import BytesIO
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'

PLAN_HEADER = ["ID", "Statement", "AccountNumberPCG", "Description"]


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML content and type attribute."""

    content: str
    kind: str = "n"


def workbook(sheets: dict[str, list[list]], shared: bool = True) -> bytes:
    """Build a workbook. Cells are strings (shared or inline), numbers, `RawCell`s, or None if empty."""
    shared_strings: list[str] = []

    def render_cell(value, address: str) -> str:
        if isinstance(value, str) and shared:
            shared_strings.append(value)
            value = RawCell(f"<v>{len(shared_strings) - 1}</v>", "s")
        elif isinstance(value, str):
            value = RawCell(f"<is>{_text_xml(value)}</is>", "inlineStr")
        elif not isinstance(value, RawCell):
            value = RawCell(f"<v>{value}</v>")
        return f'<c r="{address}" t="{value.kind}">{value.content}</c>'

    def render_row(row_no: int, values: list) -> str:
        cells = [
            render_cell(value, f"{_column_letters(column_no)}{row_no}")
            for column_no, value in enumerate(values, start=1)
            if value is not None
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>' if cells else ""

    parts = {}
    relationships = [_relationship_xml("strings", "sharedStrings", "sharedStrings.xml")]
    sheet_entries = []
    for sheet_id, (name, rows) in enumerate(sheets.items(), start=7):
        sheet_data = "".join(
            render_row(*numbered_row) for numbered_row in enumerate(rows, start=1)
        )
        part = f"worksheets/sheet{sheet_id}.xml"
        parts[part] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>"
        )
        relationships.append(_relationship_xml(f"rId{sheet_id}", "worksheet", part))
        sheet_entries.append(
            f'<sheet name="{name}" sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
    shared_strings_xml = "".join(
        f"<si>{_text_xml(text)}</si>" for text in shared_strings
    )
    return make_archive(
        {
            **parts,
            "sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
            "_rels/workbook.xml.rels": (
                f"<Relationships {_PACKAGE_XMLNS}>{''.join(relationships)}</Relationships>"
            ),
            "workbook.xml": (
                f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
                f"<sheets>{''.join(sheet_entries)}</sheets></workbook>"
            ),
        }
    )


def make_archive(parts: dict[str, str]) -> bytes:
    """Build a zip archive with the given parts in its `xl` directory."""
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def make_workbook_row(file_id: int, path: str, day: int, content: bytes) -> dict:
    """Build a row of the workbooks table, modified on the given day of January 2025."""
    modified_at = datetime(2025, 1, day)
    return {
        "file_id": file_id,
        "path": path,
        "modified_at": modified_at,
        "content": content,
    }


def plan(periods: list, *rows: list) -> bytes:
    """Build a plan workbook with the standard header."""
    return workbook({"Compilation": [PLAN_HEADER + periods, *rows]})


def _relationship_xml(rel_id: str, rel_type: str, target: str) -> str:
    return f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'


def _text_xml(text: str) -> str:
    return f'<t xml:space="preserve">{escape(text)}</t>'


def _column_letters(column_no: int) -> str:
    quotient, remainder = divmod(column_no - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)
