"""Helpers for writing small Parquet input tables from dicts. Omitted columns are null."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.schemas import LABELS, MONEY, PLAN_SHEET
from ledgerloom.sources.tables import INPUT_TABLES

# Extraction date of the sample and generated datasets, and the as-of date of their SQL reports.
AS_OF = date(2025, 7, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    MONEY: pa.decimal128(18, 4),
}


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows using an input table's schema. Extra columns in a plan sheet are treated as periods."""
    schema = INPUT_TABLES[table]
    if schema is PLAN_SHEET:
        period_columns = [
            name for row in rows for name in row if name not in schema
        ] or ["p_2024_01_01"]
        schema = {**schema, **dict.fromkeys(period_columns, MONEY)}

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if dtype == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({name: build_column(name, dtype) for name, dtype in schema.items()}),
        path,
    )


def write_input_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables and return the directory. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_parquet_mtimes(directory) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(directory)).rglob("*.parquet")
    }


def line(
    line_id: int,
    code: str | None,
    balance,
    date: str | None = "2024-01-15",
    **overrides,
) -> dict:
    """Build a journal line. Unless overridden, it has its own journal entry and posts to account 1."""
    return {
        "id": line_id,
        "date": date,
        "account_id": 1,
        "account_code": code,
        "balance": balance,
        "move_id": line_id,
        "write_date": datetime(2024, 1, 31),
        **overrides,
    }


def make_change(change_id: int, op: str, line_id: int, day: int, **line_fields) -> dict:
    """Build a CDC record for the given day of July 2025."""
    changed_at = datetime(2025, 7, day)
    return {
        "change_id": change_id,
        "op": op,
        "id": line_id,
        "changed_at": changed_at,
        **line_fields,
    }


def mapping_sheet(*rows: tuple) -> list[dict]:
    """Build the mapping sheet from (account number, *labels) tuples, given in sheet order."""
    return [
        {
            "sheet_row": row_no,
            "sorting_key": row_no,
            **dict(zip(("account_number", *LABELS), row)),
        }
        for row_no, row in enumerate(rows, start=1)
    ]
