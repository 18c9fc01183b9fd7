"""Account-level reports. Accounts are a high-cardinality key and may be heavily skewed."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    least,
    lit,
    negative,
)

from ledgerloom.functions.codes import PREFIX_DEPTHS, code_stem, prefix_number
from ledgerloom.functions.dates import month_of, parse_date, reporting_date, year_of
from ledgerloom.functions.labels import is_dated_in_statement
from ledgerloom.functions.money import ratio, total
from ledgerloom.operators.cumulative import (
    add_cumulative_measures,
    group_sum,
    running_count,
    running_sum,
)
from ledgerloom.schemas import PROFIT_AND_LOSS, TOTAL
from ledgerloom.storage.scratch import materialize

# Account code prefixes for suppliers and customers.
SUPPLIER_ACCOUNTS = "40"
CUSTOMER_ACCOUNTS = "41"

# Inclusive upper bound, in days, of each ageing band.
AGE_BANDS = {"days_1_30": 30, "days_31_60": 60, "days_61_90": 90}


def trial_balance(journal: DataFrame) -> DataFrame:
    """Return monthly opening, movement and closing per account. Undated lines sort first."""
    closing = total("movement", over=Window.partitionBy("account_id").orderBy("month"))
    return (
        journal.groupBy("account_id", month_of(parse_date("date")))
        .agg(
            count("*").alias("line_count"),
            total("debit").alias("debit"),
            total("credit").alias("credit"),
            total("balance").alias("movement"),
        )
        .select(
            "account_id",
            "month",
            "line_count",
            (closing - col("movement")).cast(TOTAL).alias("opening"),
            "debit",
            "credit",
            "movement",
            closing.alias("closing"),
        )
    )


def running_balance(journal: DataFrame) -> DataFrame:
    """Return each line with its account's running balance, accumulated in date and id order."""
    lines = journal.select(
        "id", "account_id", parse_date("date").alias("date"), "balance"
    )
    return add_cumulative_measures(
        lines,
        by=["account_id"],
        order_by=["date", "id"],
        running_balance=running_sum("balance"),
    ).withColumn("running_balance", col("running_balance").cast(TOTAL))


def prefix_rollup(journal: DataFrame, mapping: DataFrame) -> DataFrame:
    """Roll up yearly totals per code stem to each depth of the account code hierarchy."""
    measures = ("debit", "credit", "amount")
    stem_totals = (
        journal.withColumn("amount", negative("balance"))
        .groupBy(code_stem().alias("stem"), year_of(parse_date("date")))
        .agg(count("*").alias("lines"), *[F.sum(name).alias(name) for name in measures])
        .filter("stem IS NOT NULL")
    )
    descriptions = mapping.selectExpr("account_number AS prefix", "description")
    return (
        stem_totals.withColumn("depth", explode(lit(list(PREFIX_DEPTHS))))
        .groupBy("depth", prefix_number("stem", col("depth")).alias("prefix"), "year")
        .agg(
            F.sum("lines").alias("line_count"),
            *[total(name).alias(name) for name in measures],
        )
        .join(descriptions, "prefix", "left")
        .select("depth", "prefix", "year", "description", "line_count", *measures)
    )


def expense_pareto(
    actuals: DataFrame, cutoff_share: Decimal = Decimal("0.8")
) -> DataFrame:
    """Rank cost accounts within each year and flag those needed to reach `cutoff_share`."""
    costs = (
        actuals.filter(is_dated_in_statement(PROFIT_AND_LOSS))
        .filter("account_id IS NOT NULL")
        .groupBy(year_of(), "account_id")
        .agg(total("balance").alias("result"))
        .filter("result < 0")
        .withColumn("cost", negative("result"))
    )
    ranked = add_cumulative_measures(
        materialize(costs),
        by=["year"],
        order_by=["result", "account_id"],
        place=running_count(),
        through=running_sum("cost"),
        year_cost=group_sum("cost"),
    )
    preceding_cost = col("through") - col("cost")
    return ranked.select(
        "year",
        "account_id",
        "cost",
        "place",
        ratio("through", "year_cost").alias("cumulative_share"),
        (
            preceding_cost.cast(TOTAL) < col("year_cost").cast(TOTAL) * cutoff_share
        ).alias("is_major"),
    )


def receivables_ageing(journal: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each customer's outstanding balance before `as_of`, split by age of the charges."""
    return _age_open_balances(
        journal.filter(col("account_code").startswith(CUSTOMER_ACCOUNTS)), as_of
    )


def payables_ageing(journal: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the balance owed to each supplier before `as_of`, split by age of the bills."""
    supplier_lines = journal.filter(col("account_code").startswith(SUPPLIER_ACCOUNTS))
    return _age_open_balances(
        supplier_lines.withColumn("balance", negative("balance")), as_of
    )


def _age_open_balances(lines: DataFrame, as_of: date | None) -> DataFrame:
    """Split each account's open amount into ageing bands, treating positive balances as charges.

    Payments settle the oldest charges first (FIFO), so the newest charges remain open. The open
    amount up to a given age is therefore the sum of charges up to that age, capped at the total
    open amount. This avoids sorting or matching individual lines.
    """
    age = datediff(reporting_date(as_of), parse_date("date"))
    open_amount = total("balance")
    cumulative_open = [
        least(
            open_amount, total("balance", where=expr(f"balance > 0 AND age <= {days}"))
        )
        for days in AGE_BANDS.values()
    ]
    bands = zip(
        [*AGE_BANDS, "older"],
        [lit(0), *cumulative_open],
        [*cumulative_open, open_amount],
    )
    return (
        lines.withColumn("age", age)
        .filter("account_id IS NOT NULL AND (age <= 0) IS NOT TRUE")
        .groupBy("account_id")
        .agg(
            open_amount.alias("open_amount"),
            *[(upper - lower).cast(TOTAL).alias(band) for band, lower, upper in bands],
        )
        .filter("open_amount > 0")
    )
