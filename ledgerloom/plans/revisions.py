"""A shared plan store for resubmitted budgets and rolling forecasts.

A rolling forecast drops its oldest month with every revision. Merging at cell level retains the
last submitted values for those months.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, max_by, struct

from ledgerloom.operators.ranking import get_latest_records
from ledgerloom.plans.workbooks import REVISION_ORDER, PlanWorkbooks
from ledgerloom.schemas import MONEY
from ledgerloom.storage.keyed import KeyedTable, hash_bucket
from ledgerloom.storage.quarantine import quarantine_rejects
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.store import TableStore

_CELL_KEY = {"path": "string", "id": "string", "date": "date"}
_CELL_VALUE = {
    "version": "string",
    "account_number": "bigint",
    "balance": MONEY,
    "file_id": "bigint",
}
_REVISIONS_SCHEMA = {**_CELL_KEY, **_CELL_VALUE, "modified_at": "timestamp_ntz"}
_PLAN_SCHEMA = {**_CELL_KEY, **_CELL_VALUE, "revisions": "bigint"}


class PlanStore:
    """Store the latest value of each cell in `plan` and its history in `plan_revisions`.

    Revision counts are derived from the history table rather than incremented, which makes
    merging a file idempotent.
    """

    def __init__(self, store: TableStore):
        self._store = store
        bucket = hash_bucket(store, "plan", "path")
        file_key = ("path", "file_id")
        cell_key = tuple(_CELL_KEY)
        self._revisions = KeyedTable(
            store, "plan_revisions", _REVISIONS_SCHEMA, file_key, bucket
        )
        self._plan = KeyedTable(store, "plan", _PLAN_SCHEMA, cell_key, bucket)

    def merge(self, workbooks: DataFrame) -> None:
        """Merge valid files, in any order, and quarantine invalid files and rows without an ID."""
        submitted = PlanWorkbooks(workbooks)
        cells = submitted.cells(submitted.usable)
        rejected_cells = cells.filter("id IS NULL").withColumn("reason", lit("no_id"))
        quarantine_rejects(
            self._store,
            {"plan_workbooks": submitted.rejected, "plan_cells": rejected_cells},
        )

        valid_cells = cells.filter("id IS NOT NULL")
        deduplicated = get_latest_records(
            valid_cells, [*_CELL_KEY, "file_id"], by=["row_no", "column_no"]
        )
        affected_buckets = self._revisions.upsert(materialize(deduplicated))
        latest = max_by(struct(*_CELL_VALUE), struct(*REVISION_ORDER))
        plan = (
            self._revisions.read(affected_buckets)
            .groupBy(*_CELL_KEY)
            .agg(latest.alias("latest"), count("*").alias("revisions"))
            .select(*_CELL_KEY, "latest.*", "revisions")
        )
        self._plan.replace_buckets(affected_buckets, plan)

    def read(self) -> DataFrame:
        return self._plan.read()
