"""Predefined queries on the budgets and forecasts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import LedgerDataset
from ledgerloom.plans import drift, rephasing, sheets
from ledgerloom.plans.revisions import PlanStore
from ledgerloom.schemas import BUDGET, FORECAST
from ledgerloom.storage.quarantine import quarantine_rejects
from ledgerloom.storage.store import TableStore


def plan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot both plan sheets into one dated cell per row, without applying labels."""
    return LedgerDataset(spark, data_dir).plan_cells()


def normalize_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the wide budget sheet into dated, labelled rows."""
    return LedgerDataset(spark, data_dir).plans(BUDGET)


def normalize_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the wide forecast sheet into dated, labelled rows."""
    return LedgerDataset(spark, data_dir).plans(FORECAST)


def combined_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the forecast and budget into one long-format plan table."""
    return LedgerDataset(spark, data_dir).plans()


def rounded_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round plan amounts to cents, half to even, and include the rounding difference."""
    return sheets.round_plans(LedgerDataset(spark, data_dir).plans()).select(
        "version", "id", "account_code", "date", "statement", "balance", "rounding"
    )


def plan_revision_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge all valid workbook revisions into the stored plan at cell level."""
    plan_store = PlanStore(TableStore(spark, target))
    plan_store.merge(LedgerDataset(spark, data_dir).workbooks)
    return plan_store.read()


def budget_rephasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute each account's annual budget to match its category's actual seasonality."""
    return rephasing.rephase_budget(LedgerDataset(spark, data_dir).ledger(BUDGET))
