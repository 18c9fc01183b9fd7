"""A persisted copy of the journal, kept up to date from the change feed."""

from pyspark.sql import DataFrame

from ledgerloom.changes.feed import (
    CHANGE_ORDER,
    LINE_STATE_SCHEMA,
    NULL_CHANGE_COLUMNS,
    get_active_lines,
)
from ledgerloom.schemas import JOURNAL_LINES
from ledgerloom.storage.store import TableStore
from ledgerloom.storage.versioned import VersionedTable


class StoredJournal:
    """Journal table keyed by line id. Deletes leave tombstones, so late changes cannot undo them.

    Merges only append the changed lines and never rewrite data, regardless of the journal's size.
    """

    def __init__(self, table: VersionedTable):
        self._table = table

    @classmethod
    def open(cls, store: TableStore, extract: DataFrame) -> "StoredJournal":
        """Open the journal in `store`, initialising it from `extract` if it does not exist."""
        table = VersionedTable(store, "journal", LINE_STATE_SCHEMA, CHANGE_ORDER)
        if not table.exists():
            lines = extract.select(*JOURNAL_LINES).distinct()
            table.load(
                lines.selectExpr("*", *NULL_CHANGE_COLUMNS, "false AS deleted"),
                extract.count(),
            )
        return cls(table)

    def merge(self, states: DataFrame, found: DataFrame | None = None) -> None:
        """Upsert the line states that are newer than the stored ones.

        If the `states_of` result for these lines is available, pass it as `found` to skip a read.
        """
        self._table.merge(states, found)

    def states_of(self, ids: DataFrame) -> DataFrame:
        """Return the stored states for the given line ids, including tombstones."""
        return self._table.find(ids)

    def read(self) -> DataFrame:
        return get_active_lines(self._table.read())
