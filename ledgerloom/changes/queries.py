"""Built-in jobs that apply the change feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import LedgerDataset
from ledgerloom.changes.diff import diff_actuals
from ledgerloom.changes.feed import get_latest_line_states
from ledgerloom.changes.journal import StoredJournal
from ledgerloom.changes.monthly_ledger import MonthlyLedger
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.store import TableStore


def journal_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored journal, initialised from the extract on first run."""
    dataset = LedgerDataset(spark, data_dir)
    journal = StoredJournal.open(TableStore(spark, target), dataset.journal)
    journal.merge(_stage_line_states(dataset))
    return journal.read()


def ledger_incremental_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed to a ledger partitioned by month, rewriting only affected months."""
    dataset = LedgerDataset(spark, data_dir)
    ledger = MonthlyLedger(TableStore(spark, target), dataset.mapping)
    if not ledger.exists():
        ledger.load(dataset.journal, dataset.plans())
    return ledger.totals(rewritten=ledger.apply(_stage_line_states(dataset)))


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show a line-level diff of the reported actuals before and after applying the change feed."""
    dataset = LedgerDataset(spark, data_dir)
    return diff_actuals(dataset.journal, _stage_line_states(dataset), dataset.mapping)


def _stage_line_states(dataset: LedgerDataset) -> DataFrame:
    return materialize(get_latest_line_states(dataset.changes, dataset.accounts))
