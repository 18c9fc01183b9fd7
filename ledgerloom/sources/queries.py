"""Predefined scans of the raw input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import LedgerDataset
from ledgerloom.changes.feed import is_delete
from ledgerloom.schemas import JOURNAL_FIELDS
from ledgerloom.sources import workbooks
from ledgerloom.storage.quarantine import quarantine_rejects
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.store import TableStore


def journal_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nine reporting columns of all journal lines, regardless of date or state."""
    return LedgerDataset(spark, data_dir).journal.select(*JOURNAL_FIELDS)


def account_template_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five reporting columns of all account templates, across all charts of accounts."""
    return LedgerDataset(spark, data_dir).table("account_templates")
