"""Predefined control queries for the ledger dataset in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import LedgerDataset
from ledgerloom.controls import (
    accruals,
    coverage,
    integrity,
    postings,
    reclassifications,
    reconciliation,
    sampling,
    templates,
    validation,
)
from ledgerloom.schemas import FORECAST
from ledgerloom.storage.store import TableStore


def input_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the input rows that fail each validation rule and write them to quarantine."""
    return validation.validate(
        LedgerDataset(spark, data_dir), TableStore(spark, target)
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all journal lines and plan cells to their destinations using control totals."""
    dataset = LedgerDataset(spark, data_dir)
    return reconciliation.reconcile(dataset.actuals, dataset.plans())


def forecast_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a statement counts both actuals and forecast."""
    return reconciliation.find_forecast_overlap(
        LedgerDataset(spark, data_dir).ledger(FORECAST)
    )


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List account codes not mapped to any statement, with the affected amounts."""
    return coverage.find_unmapped_accounts(LedgerDataset(spark, data_dir).actuals)


def dropped_plan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List plan account numbers dropped from the ledger, with the nearest mapped prefix."""
    dataset = LedgerDataset(spark, data_dir)
    return coverage.find_dropped_plan_lines(dataset.sheets, dataset.mapping)


def map_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each mapping row matches and labels, to identify unused rows."""
    dataset = LedgerDataset(spark, data_dir)
    return coverage.count_mapping_usage(
        dataset.journal, dataset.sheets, dataset.mapping
    )


def plan_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose plan rows and actuals would be assigned different labels."""
    dataset = LedgerDataset(spark, data_dir)
    return coverage.find_plan_label_conflicts(dataset.plans(), dataset.mapping)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label spelling variants that split a total, with the amount for each variant."""
    return coverage.find_label_variants(LedgerDataset(spark, data_dir).ledger())


def numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in entry and line numbering, which suggest deleted or missing records."""
    return integrity.find_numbering_gaps(LedgerDataset(spark, data_dir).journal)


def account_list_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are unknown, unused, or have a different code or name in the journal."""
    dataset = LedgerDataset(spark, data_dir)
    return integrity.find_account_list_mismatches(dataset.journal, dataset.accounts)


def date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the journal's date string formats and show which ones fail to parse."""
    return integrity.profile_date_formats(LedgerDataset(spark, data_dir).journal)


def template_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ERP account to its closest template and flag those in no chart of accounts."""
    dataset = LedgerDataset(spark, data_dir)
    return templates.match_templates(
        dataset.accounts, dataset.table("account_templates")
    )


def unbalanced_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose lines do not sum to zero."""
    return postings.find_unbalanced_entries(LedgerDataset(spark, data_dir).journal)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate lines: same account, amount and description within three days."""
    return postings.find_duplicate_postings(LedgerDataset(spark, data_dir).journal)


def posting_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines whose absolute amount is far above the account median."""
    return postings.find_posting_outliers(LedgerDataset(spark, data_dir).journal)


def accrual_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match accruals in both journals to their reversals, and list unreversed accruals."""
    dataset = LedgerDataset(spark, data_dir)
    journal_tables = ("journal_lines", "subsidiary_lines")
    return accruals.pair_reversals(
        {name: dataset.table(name) for name in journal_tables}
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary-unit sample of journal lines."""
    return sampling.monetary_unit_sample(LedgerDataset(spark, data_dir).journal)


def reclass_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group profit-and-loss accounts linked by reclassification entries."""
    return reclassifications.group_linked_accounts(
        LedgerDataset(spark, data_dir).actuals
    )
