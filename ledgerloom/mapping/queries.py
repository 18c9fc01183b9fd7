"""Predefined queries on the account mapping in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import LedgerDataset
from ledgerloom.ledger.actuals import as_actuals
from ledgerloom.mapping import dimension, history, labelling
from ledgerloom.storage.quarantine import quarantine_rejects
from ledgerloom.storage.store import TableStore


def load_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the mapping sheet as one row per account number and quarantine rejected rows."""
    dataset = LedgerDataset(spark, data_dir)
    rejected = dimension.find_rejected_rows(dataset.table("account_map"))
    quarantine_rejects(TableStore(spark, target), {"account_map": rejected}, strict)
    return dataset.mapping


def label_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the mapping row matched by each of an account code's four prefixes."""
    dataset = LedgerDataset(spark, data_dir)
    return labelling.trace_labels(dataset.journal, dataset.mapping)


def map_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge effective-dated edits into the stored history of each account number's labels."""
    dataset = LedgerDataset(spark, data_dir)
    return history.merge_edits(
        TableStore(spark, target), dataset.mapping, dataset.table("map_edits")
    )


def labels_as_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each journal line using the mapping in effect on its date."""
    dataset = LedgerDataset(spark, data_dir)
    lines = as_actuals(dataset.journal).select("id", "date", "account_code", "balance")
    return labelling.label_by_effective_date(lines, dataset.mapping_history)


def remap_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the amounts that would be reclassified if all mapping edits applied retroactively."""
    dataset = LedgerDataset(spark, data_dir)
    return history.compute_restatement(dataset.actuals, dataset.mapping_history)
