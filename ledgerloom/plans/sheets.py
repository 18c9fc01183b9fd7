"""Unpivot wide plan sheets, with one column per period, into ledger-style rows."""

import re
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.errors import SchemaError
from ledgerloom.functions.money import round_to_cents
from ledgerloom.mapping.labelling import label_by_number
from ledgerloom.schemas import LABELS, MONEY, PLAN_SHEET

_PERIOD_COLUMN_PATTERN = re.compile(r"p_\d{4}_\d\d_\d\d|\d{4}-\d\d-\d\d", re.ASCII)


def parse_period_columns(sheet: DataFrame) -> dict[str, date]:
    """Map each column outside PLAN_SHEET to its date. Names such as `Total` raise SchemaError."""
    return {
        name: _parse_period_date(name)
        for name in sheet.columns
        if name not in PLAN_SHEET
    }


def _parse_period_date(column: str) -> date:
    if _PERIOD_COLUMN_PATTERN.fullmatch(column):
        with suppress(ValueError):
            return date.fromisoformat(column.removeprefix("p_").replace("_", "-"))
    raise SchemaError(
        f"Plan column {column!r} is no period: expected p_yyyy_mm_dd or yyyy-mm-dd"
    )


def build_period_cells_sql(sheet: DataFrame) -> str:
    """Build SQL for a row's array of (date, balance) structs. Non-numeric cells fail the cast."""
    entries = ", ".join(
        f"named_struct('date', DATE '{period_date}', 'balance', CAST(`{name}` AS {MONEY}))"
        for name, period_date in parse_period_columns(sheet).items()
    )
    return f"CAST(array({entries}) AS array<struct<date: date, balance: {MONEY}>>)"


def unpivot_periods(sheet: DataFrame, version: str) -> DataFrame:
    """Return one row per sheet row and period, keeping nulls and ignoring the statement column."""
    return sheet.selectExpr(
        "id",
        "account_number",
        "description AS account_name",
        f"inline({build_period_cells_sql(sheet)})",
    ).withColumn("version", lit(version))


def label_cells(cells: DataFrame, mapping: DataFrame) -> DataFrame:
    """Label plan cells by exact account number and apply the ledger's column names.

    There is no fallback to account prefixes. Unmatched cells keep null labels.
    `name` starts with '00-' so that plan rows sort before journal line names.
    """
    return label_by_number(cells, mapping).selectExpr(
        "id",
        "date",
        "'00-' || version AS name",
        "account_name",
        "string(account_number) AS account_code",
        "balance",
        *LABELS,
        "version",
    )


def normalize_plan(sheet: DataFrame, mapping: DataFrame, version: str) -> DataFrame:
    """Unpivot a wide budget or forecast sheet into dated, labelled rows tagged with `version`."""
    return label_cells(unpivot_periods(sheet, version), mapping)


def round_plans(plans: DataFrame) -> DataFrame:
    """Round `balance` to cents, half to even, and record the difference in `rounding`.

    Precision increases by one digit because the largest amounts round up to a power of ten.
    """
    rounded = round_to_cents("balance", "decimal(19,4)")
    return plans.withColumns(
        {"balance": rounded, "rounding": (rounded - col("balance")).cast(MONEY)}
    )
