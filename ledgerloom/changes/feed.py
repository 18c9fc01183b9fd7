"""Change feed helpers. Each change holds the full row, so only the latest per line is needed."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerloom.operators.ranking import get_latest_records
from ledgerloom.schemas import JOURNAL_LINES
from ledgerloom.sources.erp import with_account

# Changes can arrive late or duplicated, so they are ordered by these columns, not by arrival.
CHANGE_ORDER = ("changed_at", "change_id")

# A journal line as of a given change. The CHANGE_ORDER columns are null if it was never changed.
LINE_STATE_SCHEMA = {
    **JOURNAL_LINES,
    "changed_at": "timestamp_ntz",
    "change_id": "bigint",
    "deleted": "boolean",
}
NULL_CHANGE_COLUMNS = [
    f"CAST(NULL AS {LINE_STATE_SCHEMA[name]}) AS {name}" for name in CHANGE_ORDER
]


def is_delete() -> Column:
    return col("op") == "delete"


def get_latest_line_states(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the latest state of each changed line, conforming to LINE_STATE_SCHEMA."""
    latest_changes = with_account(
        get_latest_records(changes, key=["id"], by=CHANGE_ORDER), accounts
    )
    derived_columns = {"write_date": col("changed_at"), "deleted": is_delete()}
    return latest_changes.withColumns(derived_columns).select(*LINE_STATE_SCHEMA)


def get_active_lines(
    states: DataFrame, columns: Collection[str] = JOURNAL_LINES
) -> DataFrame:
    """Filter out deleted lines and select the given columns."""
    return states.filter("NOT deleted").select(*columns)
