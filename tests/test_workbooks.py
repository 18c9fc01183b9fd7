"""Tests for reading, auditing and consolidating workbooks."""

import os
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from ledgerloom.functions.cells import parse_cell_number
from ledgerloom.plans.queries import plan_revision_merge
from ledgerloom.schemas import MONEY
from ledgerloom.sources.xlsx import read_sheet
from tests.support import plain_workbooks as plain
from tests.support.tables import read_rows
from tests.support.xlsx import RawCell, make_archive, plan, workbook


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(data_dir) -> list[dict]:
    return read_rows(data_dir, "workbooks")


def get_readable_sheets(files):
    sheets = [(file, plain.read(file["content"])) for file in files]
    return [(file, sheet) for file, sheet in sheets if isinstance(sheet, dict)]


def compute_reference_merge(files):
    latest_by_key = {}
    file_ids_by_key = defaultdict(set)
    for cell in plain.plan_cells(plain.usable(files)):
        if cell.id is not None:
            key = (cell.path, cell.id, cell.date)
            latest_by_key[key] = (
                cell.version,
                cell.account_number,
                cell.balance,
                cell.file_id,
            )
            file_ids_by_key[key].add(cell.file_id)
    return [
        (*key, *value, len(file_ids_by_key[key]))
        for key, value in latest_by_key.items()
    ]


class TestDecoding:
    @given(
        st.lists(
            st.lists(st.text(st.characters(categories=["L", "N", "P", "S", "Zs"])))
        ),
        st.booleans(),
    )
    def test_text_round_trips_as_shared_or_inline_strings(
        self, grid, use_shared_strings
    ):
        rows, error = read_sheet(
            workbook({"Other": [["x"]], "Sheet": grid}, use_shared_strings), "Sheet"
        )

        def get_non_empty_cells(numbered_rows):
            return {
                (y, x): text
                for y, row in numbered_rows
                for x, text in enumerate(row)
                if text
            }

        assert error is None
        assert get_non_empty_cells(rows.items()) == get_non_empty_cells(
            enumerate(grid, start=1)
        )

    def test_reads_formula_error_and_rich_text_cells(self):
        rich_text_xml = (
            "<is><r><t>Ré</t></r><r><t> gie</t></r><rPh><t>hint</t></rPh></is>"
        )
        cells = [
            RawCell("<f>1+1</f><v>2.50</v>"),
            RawCell("<f>A1</f><v>text</v>", "str"),
            RawCell("<f>1/0</f><v>#DIV/0!</v>", "e"),
            RawCell("<f>A1</f>"),
            RawCell(rich_text_xml, "inlineStr"),
        ]
        rows, _ = read_sheet(workbook({"Sheet": [cells]}), "Sheet")
        assert rows == {1: ["2.50", "text", None, None, "Ré gie"]}

    def test_handles_absolute_part_names_and_missing_cell_references(self):
        content = make_archive(
            {
                "workbook.xml": '<workbook xmlns:r="r"><sheet name="S" r:id="a"/></workbook>',
                "_rels/workbook.xml.rels": '<r><Relationship Id="a" Type="w" Target="/xl/s"/></r>',
                "s": '<d><row/><row><c r="B2"><v>1</v></c><c><v>2</v></c></row></d>',
            }
        )
        assert read_sheet(content, "S") == ({2: [None, "1", "2"]}, None)

    @given(st.integers(0, 10_000), st.binary(max_size=4))
    def test_corrupt_workbook_does_not_raise(self, offset, random_bytes):
        # Build a valid workbook, then deliberately corrupt it.
        content = plan(["2025-01-01"], [1, None, 60, "Achats", 5])
        offset %= len(content)
        corrupted = (
            content[:offset] + random_bytes + content[offset + len(random_bytes) :]
        )
        rows, error = read_sheet(corrupted, "Compilation")
        assert bool(rows) != bool(error)


def test_numbers_of_any_length_are_truncated_or_rounded_only_once(spark):
    nines = "9" * 60
    expected = {
        f"605.{nines}": (605, 606),
        f"-6.05{nines}E+2": (-605, -606),
        f"605{nines}e-60": (605, 606),
        f"0.00004{nines}": (0, 0),
        f"4.{nines}e-5": (0, 0),
        "-0005e-5": (0, Decimal("-0.0001")),
        f"9999999999999.{nines}": (10**13 - 1, 10**13),
        f"0.0{nines}e14": (10**13 - 1, 10**13),
        f"0e{nines}": (0, 0),
        f"7e-{nines}": (0, 0),
        "10000000000000": (None, None),
        f"1e{nines}": (None, None),
    }
    number_col = parse_cell_number(col("text"))
    text_df = spark.createDataFrame(zip(expected), "text string")
    parsed_df = text_df.select(
        "text", number_col.cast("bigint"), number_col.cast(MONEY)
    )
    assert {text: tuple(values) for text, *values in parsed_df.collect()} == expected
