"""Match month-end accruals to their reversals. The journal has no key that links the two."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, substring, when

from ledgerloom.functions.dates import parse_date
from ledgerloom.operators.cumulative import (
    add_cumulative_measures,
    running_max,
    running_sum,
)
from ledgerloom.storage.scratch import materialize

# Code prefixes of the accounts that accruals credit and debit.
CREDITED_ACCOUNTS = ("408", "428", "487")
DEBITED_ACCOUNTS = ("418", "486")

_MATCH_KEYS = ["journal", "account_id", "balance"]
_FIFO_ORDER = ["date", "id"]


def pair_reversals(journals: Mapping[str, DataFrame]) -> DataFrame:
    """Return every accrual in each named journal, with its matching reversal if there is one.

    Matching is FIFO: a reversal closes the oldest open accrual with the same account and opposite
    amount, if any, so the nth matched reversal pairs with the nth accrual. The number of unmatched
    reversals so far is the running maximum of reversals minus accruals, floored at zero. Running
    totals therefore give each line its n, without iterating over a queue or using a self-join.
    """
    lines = reduce(
        DataFrame.union, [_get_accrual_lines(df, name) for name, df in journals.items()]
    )
    running_counts = add_cumulative_measures(
        materialize(lines.distinct()),
        by=_MATCH_KEYS,
        order_by=_FIFO_ORDER,
        accruals=running_sum(expr("int(is_accrual)")),
        reversals=running_sum(expr("int(NOT is_accrual)")),
    )
    unmatched_count = running_max(expr("greatest(reversals - accruals, 0)"))
    return (
        add_cumulative_measures(
            materialize(running_counts),
            _MATCH_KEYS,
            _FIFO_ORDER,
            in_vain=unmatched_count,
        )
        .groupBy(*_MATCH_KEYS, expr("if(is_accrual, accruals, reversals - in_vain)"))
        .agg(
            expr("min(struct(date, id)) FILTER (WHERE is_accrual) AS accrual"),
            expr("min(struct(date, id)) FILTER (WHERE NOT is_accrual) AS reversal"),
        )
        .filter("accrual IS NOT NULL")
        .selectExpr(
            "journal",
            "accrual.id",
            "account_id",
            "accrual.date",
            "balance",
            "reversal.id AS reversal_id",
            "reversal.date AS reversal_date",
            "datediff(reversal.date, accrual.date) AS days_open",
        )
    )


def _get_accrual_lines(journal: DataFrame, journal_name: str) -> DataFrame:
    """Select lines on accrual accounts, negating reversal balances to match their accruals."""
    prefix = substring("account_code", 1, 3)
    balance = col("balance")
    is_accrual = prefix.isin(*DEBITED_ACCOUNTS) == (balance > 0)
    lines = journal.filter(prefix.isin(*CREDITED_ACCOUNTS, *DEBITED_ACCOUNTS))
    return lines.filter("account_id IS NOT NULL AND balance != 0").select(
        lit(journal_name).alias("journal"),
        "id",
        "account_id",
        parse_date("date").alias("date"),
        when(is_accrual, balance).otherwise(-balance).alias("balance"),
        is_accrual.alias("is_accrual"),
    )
