"""Streaming totals per statement, category and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ledgerloom.books import LedgerDataset
from ledgerloom.changes.feed import (
    CHANGE_ORDER,
    get_latest_line_states,
    get_active_lines,
)
from ledgerloom.changes.journal import StoredJournal
from ledgerloom.functions.dates import month_of
from ledgerloom.functions.money import total
from ledgerloom.ledger.actuals import classify_actuals
from ledgerloom.operators.ranking import get_latest_records
from ledgerloom.schemas import TOTAL
from ledgerloom.storage.keyed import KeyedTable
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.store import TableStore
from ledgerloom.streaming.duplicates import deduplicate_arrivals
from ledgerloom.streaming.job import LARGE_STATE_SETTINGS, StreamJob

_TOTALS_KEY = {"statement": "string", "category": "string", "month": "date"}


class MonthlyTotals(StreamJob):
    """Aggregates incoming journal lines, deduplicating by id so redelivered lines count once.

    Deduplication requires a state entry for every line id ever seen.
    """

    name = "monthly_totals"
    reads = "journal_lines"
    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    _LAYOUT = {
        **_TOTALS_KEY,
        "line_count": "bigint",
        **dict.fromkeys(("debit", "credit", "amount"), TOTAL),
        "last_written": "timestamp_ntz",
    }

    def __init__(self, store: TableStore, books: LedgerDataset):
        super().__init__(store, books)
        year_partition = expr("nvl(year(month), 0)")
        self._totals = KeyedTable(
            store, self.name, self._LAYOUT, tuple(_TOTALS_KEY), year_partition
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        required_cols = (
            "id",
            "date",
            "account_code",
            "debit",
            "credit",
            "balance",
            "write_date",
        )
        lines_df = deduplicate_arrivals(stream_df.select(*required_cols), key=["id"])
        return (
            classify_actuals(lines_df, self.mapping)
            .groupBy("statement", "category", month_of())
            .agg(
                count("*").alias("line_count"),
                total("debit").alias("debit"),
                total("credit").alias("credit"),
                total("balance").alias("amount"),
                F.max("write_date").alias("last_written"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._totals.read()


class ChangeTotals(StreamJob):
    """Maintains totals from the change feed as lines are created, corrected, moved and deleted.

    A stored journal holds each changed line's previous state so its contribution can be retracted.
    Each batch commits its new totals to one of two alternating tables before updating the journal.
    A replayed batch finds its commit marker and does not recompute the totals.
    """

    name = "change_totals"
    reads = "journal_changes"

    _LAYOUT = {**_TOTALS_KEY, "line_count": "bigint", "amount": TOTAL}
    # Columns that determine a line's contribution to the totals.
    _COUNTED = ("date", "account_code", "balance")

    def __init__(self, store: TableStore, books: LedgerDataset):
        """Open the job's tables, initializing them from `books.journal` on first use."""
        super().__init__(store, books)
        self._journal = StoredJournal.open(self.state, books.journal)
        if not (self.state.root / "opened").exists():
            initial_df = store.replace(
                self.name,
                _merge_partial_totals(self._contribution(self._journal.read())),
            )
            self.state.replace(_get_totals_table_name(0), initial_df)
            (self.state.root / "opened").create()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(
            get_latest_line_states(batch_df, self.books.accounts), self.store.spark
        )
        required_cols = ("id", *self._COUNTED, *CHANGE_ORDER, "deleted")
        # Read the journal once and reuse it for the retractions, new contributions and merge.
        before_df = materialize(
            self._journal.states_of(updates_df).select(*required_cols)
        )
        previous_table = _get_totals_table_name(batch_id)
        current_table = _get_totals_table_name(batch_id + 1)
        commit_marker = self.state.root / current_table / f"_batch_{batch_id}"
        if not commit_marker.exists():
            after_df = get_latest_records(
                before_df.unionByName(updates_df.select(*required_cols)),
                key=["id"],
                by=CHANGE_ORDER,
            )
            partial_totals_df = (
                self.state.read(previous_table, self._LAYOUT)
                .union(
                    self._contribution(
                        get_active_lines(before_df, self._COUNTED), sign=-1
                    )
                )
                .union(self._contribution(get_active_lines(after_df, self._COUNTED)))
            )
            self.state.replace(current_table, _merge_partial_totals(partial_totals_df))
            commit_marker.create()
        self._journal.merge(updates_df, found=before_df)
        self.store.replace(self.name, self.state.read(current_table, self._LAYOUT))

    def read(self) -> DataFrame:
        return self.store.read(self.name, self._LAYOUT)

    def _contribution(self, lines_df: DataFrame, sign: int = 1) -> DataFrame:
        return classify_actuals(lines_df, self.mapping).select(
            "statement",
            "category",
            month_of(),
            lit(sign).alias("line_count"),
            (sign * col("balance")).alias("amount"),
        )


def _get_totals_table_name(batch_count: int) -> str:
    return f"totals/after_{'odd' if batch_count % 2 else 'even'}_batches"


def _merge_partial_totals(partial_totals_df: DataFrame) -> DataFrame:
    return (
        partial_totals_df.groupBy(*_TOTALS_KEY)
        .agg(F.sum("line_count").alias("line_count"), total("amount").alias("amount"))
        .filter("line_count > 0")
    )
