"""Constants shared by all jobs: monetary types, versions, statement names and table schemas."""

MONEY = "decimal(18,4)"
TOTAL = "decimal(28,4)"

# Values of the `version` column.
ACTUALS = "Actuals"
BUDGET = "Budget"
FORECAST = "Forecast"

# Values of the `statement` label that route a ledger row to a statement table.
PROFIT_AND_LOSS = "Compte de résultats"
CASH_FLOW = "Trésorerie"
CUMULATIVE_DEBT = "Dette cumulée"
BALANCE_SHEET = "Bilan"

STATEMENT_TABLES = {
    "profit_and_loss": PROFIT_AND_LOSS,
    "cash_flow": CASH_FLOW,
    "cumulative_debt": CUMULATIVE_DEBT,
    "balance_sheet": BALANCE_SHEET,
}

LABELS = ("statement", "category", "sub_category", "description")


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


_LABEL_FIELDS = dict.fromkeys(LABELS, "string")

JOURNAL_FIELDS = {
    "id": "bigint",
    "date": "string",
    "name": "string",
    "account_id": "bigint",
    "account_name": "string",
    "account_code": "string",
    "debit": MONEY,
    "credit": MONEY,
    "balance": MONEY,
}

JOURNAL_LINES = {**JOURNAL_FIELDS, "move_id": "bigint", "write_date": "timestamp_ntz"}

JOURNAL_CHANGES = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
    "id": "bigint",
    "date": "string",
    "name": "string",
    "account_id": "bigint",
    "debit": MONEY,
    "credit": MONEY,
    "balance": MONEY,
    "move_id": "bigint",
}

ERP_ACCOUNTS = {"id": "bigint", "name": "string", "code": "string"}

ERP_EXPORTS = {
    "export_id": "bigint",
    "row_no": "bigint",
    "model": "string",
    "cells": "array<string>",
}

ACCOUNT_TEMPLATES = {
    "id": "bigint",
    "name": "string",
    "account_type": "string",
    "chart_template_id": "bigint",
    "code": "string",
}

ACCOUNT_MAP = {
    "sheet_row": "bigint",
    "account_number": "double",
    **_LABEL_FIELDS,
    "sorting_key": "bigint",
}

MAPPING = {"account_number": "bigint", **_LABEL_FIELDS, "sorting_key": "bigint"}

MAP_EDITS = {
    "edit_id": "bigint",
    "effective_date": "date",
    "account_number": "bigint",
    **_LABEL_FIELDS,
}

# The fixed columns of a budget or forecast sheet. All its other columns are periods.
PLAN_SHEET = {
    "id": "string",
    "statement": "string",
    "account_number": "bigint",
    "description": "string",
}

WORKBOOKS = {
    "file_id": "bigint",
    "path": "string",
    "modified_at": "timestamp_ntz",
    "content": "binary",
}

LEDGER = {
    **JOURNAL_FIELDS,
    "id": "string",
    "date": "date",
    **_LABEL_FIELDS,
    "version": "string",
}

STATEMENT = {
    **{
        "budget" if name == "balance" else name: dtype for name, dtype in LEDGER.items()
    },
    "actuals_forecast": MONEY,
}

# Tables published by a refresh, in write order.
REPORTING_TABLES = {
    "accounts": ACCOUNT_TEMPLATES,
    "ledger": LEDGER,
    **dict.fromkeys(STATEMENT_TABLES, STATEMENT),
}
