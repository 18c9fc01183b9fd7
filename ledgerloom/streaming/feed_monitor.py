"""Hourly change feed metrics for detecting spikes in deletes and backdated changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window, year

from ledgerloom.books import LedgerDataset
from ledgerloom.functions.dates import month_of, parse_date
from ledgerloom.storage.keyed import KeyedTable
from ledgerloom.storage.store import TableStore
from ledgerloom.streaming.duplicates import deduplicate_arrivals
from ledgerloom.streaming.job import LARGE_STATE_SETTINGS, StreamJob

# Maps each count column to the predicate selecting the fact rows it counts.
_COUNT_CONDITIONS = {
    "change_count": "fact = 'change'",
    "creates": "op = 'create'",
    "updates": "op = 'update'",
    "deletes": "op = 'delete'",
    "line_count": "fact = 'line'",
    "backdated": "is_backdated",
}


class FeedMonitor(StreamJob):
    """Computes exact counts of changes and distinct changed lines per one-hour tumbling window.

    Streams support deduplication but not exact distinct counts. Each change is therefore expanded
    into two fact rows, keyed by change id and by line id, which are deduplicated within each hour.
    """

    name = "feed_by_hour"
    reads = "journal_changes"
    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, store: TableStore, books: LedgerDataset):
        super().__init__(store, books)
        schema = {
            "hour_start": "timestamp_ntz",
            **dict.fromkeys(_COUNT_CONDITIONS, "bigint"),
        }
        self._hours = KeyedTable(
            store, self.name, schema, ("hour_start",), year("hour_start")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes_df = stream_df.withColumn(
            "is_backdated", parse_date("date") < month_of("changed_at")
        )
        facts_df = changes_df.select(
            window("changed_at", "1 hour")["start"].alias("hour_start"),
            expr(
                """stack(2, 'change', change_id, op, is_backdated, 'line', id, NULL, NULL)
                   AS (fact, subject, op, is_backdated)"""
            ),
        )
        return (
            deduplicate_arrivals(facts_df, key=["hour_start", "fact", "subject"])
            .groupBy("hour_start")
            .agg(
                *[
                    expr(f"count_if({condition}) AS {name}")
                    for name, condition in _COUNT_CONDITIONS.items()
                ]
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._hours.read()
