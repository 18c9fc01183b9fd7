"""Pure-Python reference implementation of the workbook rules, sharing no code with the library."""

import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from io import BytesIO
from typing import NamedTuple
from xml.sax.saxutils import unescape
from zipfile import BadZipFile, ZipFile

from tests.support.xlsx import PLAN_HEADER

Sheet = dict[tuple[int, int], str]

_MAPPING_HEADER = [
    "AccountNumberPCG",
    "Statement",
    "Category",
    "Sub_Category",
    "Description",
    "Sorting key",
]


class PlanCell(NamedTuple):
    file_id: int
    row_no: int
    column_no: int
    path: str
    version: str
    id: str | None
    account_number: int | None
    account_name: str | None
    date: date
    balance: Decimal | None


def read(content: bytes, sheet_name: str = "Compilation") -> Sheet | str:
    """Return non-empty cells keyed by (row, column), or an error status if the sheet can't be read."""
    try:
        with ZipFile(BytesIO(content)) as archive:
            parts = {part: archive.read(part).decode() for part in archive.namelist()}
    except BadZipFile:
        return "unreadable"
    sheet_match = re.search(
        f'<sheet name="{sheet_name}"[^>]* r:id="(.*?)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return "no_sheet"
    part = re.search(
        f'Id="{sheet_match[1]}"[^>]* Target="(.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    sheet = {}
    cell_pattern = r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
    for letters, row_no, attributes, xml in re.findall(
        cell_pattern, parts[f"xl/{part}"], re.S
    ):
        if 't="s"' in attributes:
            xml = shared_strings[int(re.sub("<.*?>", "", xml))]
        text = unescape("".join(re.findall(r"<[tv]\b[^>]*>(.*?)</[tv]>", xml, re.S)))
        column_no = sum(
            (ord(letter) - 64) * 26**n for n, letter in enumerate(letters[::-1])
        )
        if text and 't="e"' not in attributes:
            sheet[int(row_no), column_no] = text
    return sheet


def get_header(sheet: Sheet) -> dict[int, str]:
    return {column: text for (row, column), text in sorted(sheet.items()) if row == 1}


def get_data_row_numbers(sheet: Sheet) -> list[int]:
    return sorted({row for row, _ in sheet if row > 1})


def get_cell_by_header(
    sheet: Sheet, header: dict[int, str], row: int, column_name: str
) -> str | None:
    values = [
        sheet.get((row, column))
        for column, text in header.items()
        if text == column_name
    ]
    return next(filter(None, values), None)


def number(text: str | None) -> Decimal | None:
    if text and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text):
        return Decimal(text) if Decimal(text).copy_abs() < 10**13 else None
    return None


def parse_int(text: str | None) -> int | None:
    return None if number(text) is None else int(number(text))


def period(text: str) -> date | None:
    if re.fullmatch("[0-9]{5}", text):
        return date(1899, 12, 30) + timedelta(int(text))
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def version(file: dict) -> str | None:
    name_match = re.search(r"/(budget|forecast)\.xlsx$", file["path"])
    return name_match and name_match[1].title()


def get_file_status(file: dict) -> str:
    sheet = read(file["content"])
    if isinstance(sheet, str):
        return sheet
    header = get_header(sheet)
    if any(list(header.values()).count(name) != 1 for name in PLAN_HEADER):
        return "bad_columns"
    period_columns = {
        column for _, column in sheet if header.get(column) not in PLAN_HEADER
    }
    if not all(period(header.get(column, "")) for column in period_columns):
        return "bad_period"
    for (row, column), text in sheet.items():
        is_numeric = column in period_columns or header[column] == "AccountNumberPCG"
        if row > 1 and is_numeric and number(text) is None:
            return "bad_number"
    return "ok"


def usable(files: list[dict]) -> list[dict]:
    """Return the valid plan files, oldest first."""
    valid_files = [
        file for file in files if version(file) and get_file_status(file) == "ok"
    ]
    return sorted(valid_files, key=lambda file: (file["modified_at"], file["file_id"]))


def get_latest_revisions(files: list[dict]) -> list[dict]:
    return list({file["path"]: file for file in usable(files)}.values())


def plan_cells(files: list[dict]) -> list[PlanCell]:
    cells = []
    for file in files:
        sheet = read(file["content"])
        header = get_header(sheet)
        for row in get_data_row_numbers(sheet):
            line_id, _, account_number, account_name = (
                get_cell_by_header(sheet, header, row, name) for name in PLAN_HEADER
            )
            line_fields = (
                file["path"],
                version(file),
                line_id,
                parse_int(account_number),
                account_name,
            )
            for column, text in header.items():
                if text not in PLAN_HEADER:
                    amount = number(sheet.get((row, column)))
                    amount = amount and amount.quantize(
                        Decimal("0.0001"), ROUND_HALF_UP
                    )
                    cell_key = (file["file_id"], row, column)
                    cells.append(
                        PlanCell(*cell_key, *line_fields, period(text), amount)
                    )
    return cells


def mapping(files: list[dict]) -> list[tuple]:
    revisions = [file for file in files if file["path"] == "Dimensions.xlsx"]
    if not revisions:
        return []
    latest_revision = max(
        revisions, key=lambda file: (file["modified_at"], file["file_id"])
    )
    sheet = read(latest_revision["content"], "Mapping")
    header, rows_by_account = get_header(sheet), {}
    for row in get_data_row_numbers(sheet):
        account_number, *labels, sorting_key = (
            get_cell_by_header(sheet, header, row, name) for name in _MAPPING_HEADER
        )
        rows_by_account[parse_int(account_number)] = (
            parse_int(account_number),
            *labels,
            parse_int(sorting_key),
        )
    return [
        row
        for account_number, row in rows_by_account.items()
        if account_number is not None
    ]
