"""Streaming ingestion of budget and forecast workbooks into the consolidated plan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from ledgerloom.books import LedgerDataset
from ledgerloom.functions.dates import month_of
from ledgerloom.functions.labels import blank_if_null
from ledgerloom.functions.money import total
from ledgerloom.mapping.labelling import label_by_number
from ledgerloom.plans.workbooks import PLAN_CELLS, REVISION_ORDER, PlanWorkbooks
from ledgerloom.storage.keyed import KeyedTable, hash_bucket
from ledgerloom.storage.quarantine import quarantine_rejects
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.store import TableStore
from ledgerloom.streaming.job import StreamJob

_REVISION_SCHEMA = {
    "path": "string",
    "modified_at": "timestamp_ntz",
    "file_id": "bigint",
}


class WorkbookIntake(StreamJob):
    """Stores the cells of each path's latest valid revision and quarantines invalid files.

    A separate table tracks each path's current revision, since a revision may contain no cells.
    """

    name = "plan_cells"
    reads = "workbooks"

    def __init__(self, store: TableStore, books: LedgerDataset):
        super().__init__(store, books)
        bucket = hash_bucket(store, self.name, "path")
        self._cells = KeyedTable(store, self.name, PLAN_CELLS, ("path",), bucket)
        self._current = KeyedTable(
            store, "current_revisions", _REVISION_SCHEMA, ("path",), bucket
        )
        self._first_mapping = self.mapping

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        workbooks = PlanWorkbooks(batch_df)
        quarantine_rejects(
            self.store, {f"arriving_workbooks/batch={batch_id}": workbooks.rejected}
        )
        self._current.keep_newest(workbooks.usable, by=REVISION_ORDER)
        current_revisions_df = self._current.find(workbooks.usable)
        new_revisions_df = materialize(
            current_revisions_df.join(workbooks.usable, "file_id", "semi")
        )
        self._cells.replace_keys(new_revisions_df, workbooks.cells(new_revisions_df))

    def cells(self) -> DataFrame:
        return self._cells.read()

    def read(self) -> DataFrame:
        """Aggregate cells mapped to a statement by version, statement, category and month."""
        return (
            label_by_number(self.cells(), self._first_mapping)
            .filter("statement IS NOT NULL")
            .groupBy("version", "statement", blank_if_null("category"), month_of())
            .agg(
                count("*").alias("cell_count"),
                count_distinct("file_id").alias("file_count"),
                total("balance").alias("amount"),
            )
        )
