"""Predefined queries that build the ledger and statement tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import LedgerDataset
from ledgerloom.ledger.actuals import find_invalid_codes
from ledgerloom.ledger.closing import close_years
from ledgerloom.ledger.statements import (
    split_measures,
    statement_lines,
    drop_past_forecasts,
)
from ledgerloom.schemas import LEDGER, STATEMENT_TABLES
from ledgerloom.storage.quarantine import quarantine_rejects
from ledgerloom.storage.store import TableStore


def classified_actuals(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Label every journal line by account code prefix and record invalid codes in quarantine."""
    dataset = LedgerDataset(spark, data_dir)
    quarantine_rejects(
        TableStore(spark, target),
        {"journal_lines": find_invalid_codes(dataset.journal)},
        strict,
    )
    return dataset.actuals.select(*LEDGER)


def ledger(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite the ledger table with the union of actuals, budget and forecast."""
    return TableStore(spark, target).replace(
        "ledger", LedgerDataset(spark, data_dir).ledger()
    )


def scenario_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ledger row's amount into a budget and an actuals-or-forecast measure."""
    return split_measures(LedgerDataset(spark, data_dir).ledger())


def profit_and_loss(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the line-level profit-and-loss table."""
    return _replace_statement(spark, data_dir, target, "profit_and_loss")


def cash_flow(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the line-level cash-flow table. Cash inflows are negative."""
    return _replace_statement(spark, data_dir, target, "cash_flow")


def cumulative_debt(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the line-level table of debt movements. `debt_rollforward` computes the totals."""
    return _replace_statement(spark, data_dir, target, "cumulative_debt")


def balance_sheet(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the line-level table of balance-sheet movements."""
    return _replace_statement(spark, data_dir, target, "balance_sheet")


def forecast_cutoff(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build the four statements, excluding forecasts for past periods."""
    return drop_past_forecasts(
        statement_lines(LedgerDataset(spark, data_dir).ledger()), as_of
    )


def year_end_close(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Close each completed year: zero the P&L, carry balances forward and write the entries."""
    return close_years(
        TableStore(spark, target), LedgerDataset(spark, data_dir).actuals, as_of
    )


def _replace_statement(
    spark: SparkSession, data_dir: str, target: str | None, table: str
) -> DataFrame:
    lines = statement_lines(
        LedgerDataset(spark, data_dir).ledger(), STATEMENT_TABLES[table]
    )
    return TableStore(spark, target).replace(table, lines)
