"""Redistribute an annual budget across months using iterative proportional fitting."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from ledgerloom.functions.dates import month_of, year_of
from ledgerloom.functions.labels import is_dated_in_statement
from ledgerloom.functions.money import ratio, total
from ledgerloom.ledger.statements import get_report_rows
from ledgerloom.schemas import ACTUALS, BUDGET, PROFIT_AND_LOSS, TOTAL

_REPHASED_SCHEMA = f"category string, account_code string, month date, original {TOTAL}, rephased double"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rephase_budget(ledger: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit each category's budget to its actual seasonality, preserving annual account totals.

    Ledger rows are aggregated before fitting. A budgeted account code is always a mapped number,
    so each (category, year) group has at most twelve rows per mapping row at any ledger size.
    """
    pnl_rows = get_report_rows(ledger, is_dated_in_statement(PROFIT_AND_LOSS))
    abs_total = total(F.abs("balance"))
    budget_cells = (
        pnl_rows.where(col("version") == BUDGET)
        .groupBy("category", "account_code", month_of())
        .agg(abs_total.alias("original"))
        .where("original > 0")
        .select("*", year_of("month"), month("month").alias("month_no"))
    )
    category_total = F.sum("size").over(Window.partitionBy("category"))
    seasonality = (
        pnl_rows.where(col("version") == ACTUALS)
        .groupBy("category", month("date").alias("month_no"))
        .agg(abs_total.alias("size"))
        .select("category", "month_no", ratio("size", category_total).alias("share"))
    )
    return (
        budget_cells.join(seasonality, ["category", "month_no"], "left")
        .groupBy("category", "year")
        .applyInPandas(
            lambda pdf: _fit_proportionally(pdf, iterations), _REPHASED_SCHEMA
        )
    )


def _fit_proportionally(pdf: pd.DataFrame, iterations: int) -> pd.DataFrame:
    """Alternately scale the amounts to match the monthly targets and the account totals."""
    pdf = pdf.sort_values(["account_code", "month_no"])
    month_idx = pd.factorize(pdf["month_no"])[0]
    account_idx = pd.factorize(pdf["account_code"])[0]
    amounts = pdf["original"].to_numpy(dtype=float)
    month_target = amounts.sum() * pdf["share"].fillna(0).to_numpy()
    account_target = np.bincount(account_idx, amounts)[account_idx]
    for _ in range(iterations):
        amounts *= np.where(
            month_target > 0,
            month_target / np.bincount(month_idx, amounts)[month_idx],
            1,
        )
        amounts *= account_target / np.bincount(account_idx, amounts)[account_idx]
    return pdf[["category", "account_code", "month", "original"]].assign(
        rephased=amounts
    )
