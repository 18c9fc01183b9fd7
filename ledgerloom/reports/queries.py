"""Predefined reports on the ledger dataset in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import LedgerDataset
from ledgerloom.reports import (
    accounts,
    activity,
    balances,
    cash,
    settlement,
    statements,
    variance,
)
from ledgerloom.schemas import BUDGET, FORECAST
from ledgerloom.storage.store import TableStore


def statement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four statements by version and month, with category subtotals."""
    return statements.rollup(LedgerDataset(spark, data_dir).ledger())


def pnl_by_month_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the profit and loss to one column per month, with the mapping's sort order."""
    dataset = LedgerDataset(spark, data_dir)
    return statements.pnl_by_month(dataset.ledger(), dataset.mapping)


def pnl_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly actuals month over month and year over year."""
    return statements.pnl_period_comparison(LedgerDataset(spark, data_dir).actuals)


def pnl_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, costs, result and margin per version and quarter."""
    return statements.pnl_margins(LedgerDataset(spark, data_dir).ledger())


def top_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from each monthly statement figure to its ten largest journal lines."""
    return statements.top_postings(LedgerDataset(spark, data_dir).actuals)


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare profit-and-loss actuals with budget, by month and for the year to date."""
    return variance.budget_variance(LedgerDataset(spark, data_dir).ledger(BUDGET))


def variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sub-categories with the largest budget variance in each month."""
    return variance.largest_variances(LedgerDataset(spark, data_dir).ledger(BUDGET))


def full_year_outlook(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare each year's actuals to date plus the remaining forecast with the budget."""
    return variance.full_year_outlook(LedgerDataset(spark, data_dir).ledger(), as_of)


def forecast_accuracy(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Measure budget and forecast accuracy against actuals for closed months."""
    return variance.plan_accuracy(LedgerDataset(spark, data_dir).ledger(), as_of)


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's opening balance, debits, credits and closing balance per month."""
    return accounts.trial_balance(LedgerDataset(spark, data_dir).journal)


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal line with its account's running balance."""
    return accounts.running_balance(LedgerDataset(spark, data_dir).journal)


def account_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the journal by year at every level of the account code hierarchy."""
    dataset = LedgerDataset(spark, data_dir)
    return accounts.prefix_rollup(dataset.journal, dataset.mapping)


def expense_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cost accounts per year and flag those that make up the top 80 percent of spending."""
    return accounts.expense_pareto(LedgerDataset(spark, data_dir).actuals)


def receivables_ageing(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Split each customer's outstanding balance into ageing bands, applying payments FIFO."""
    return accounts.receivables_ageing(LedgerDataset(spark, data_dir).journal, as_of)


def payables_ageing(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Split the balance owed to each supplier into ageing bands, applying payments FIFO."""
    return accounts.payables_ageing(LedgerDataset(spark, data_dir).journal, as_of)


def payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate customer and supplier payments to invoices in FIFO order."""
    return settlement.match_payments(LedgerDataset(spark, data_dir).journal)


def daily_cash_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflow, outflow and closing cash per cash category and day."""
    return balances.daily_cash_position(LedgerDataset(spark, data_dir).actuals)


def debt_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening, borrowed, repaid and closing debt per category and month."""
    return balances.debt_rollforward(LedgerDataset(spark, data_dir).actuals)


def month_end_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll balance-sheet movements forward into month-end balances."""
    return balances.month_end_balance_sheet(LedgerDataset(spark, data_dir).actuals)


def cash_by_counterpart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down cash movements by the counterpart categories of each cash entry."""
    return cash.cash_by_counterpart(LedgerDataset(spark, data_dir).actuals)


def cash_projection(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Project cash month by month from the balance and the forecast, with interest."""
    return cash.cash_projection(LedgerDataset(spark, data_dir).ledger(FORECAST), as_of)


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each month's actuals changed after month-end close."""
    return activity.late_postings(LedgerDataset(spark, data_dir).actuals)


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of absolute posting amounts per category, for review thresholds."""
    return activity.amount_quantiles(LedgerDataset(spark, data_dir).actuals)


def distinct_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct accounts and entries per period."""
    monthly = activity.monthly_activity(LedgerDataset(spark, data_dir).actuals)
    stored = TableStore(spark, target).replace("monthly_activity", monthly)
    return activity.activity_by_period(stored)


def frequent_line_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent journal line names, as candidates for booking rules."""
    return activity.frequent_wordings(LedgerDataset(spark, data_dir).journal)
