"""Financial statement aggregates and drill-downs to the underlying journal lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    grouping_id,
    lag,
    negative,
    row_number,
    trunc,
    when,
)

from ledgerloom.functions.dates import month_of, year_of
from ledgerloom.functions.labels import is_dated_in_statement, in_statement
from ledgerloom.functions.money import ratio, total, version_total
from ledgerloom.ledger.statements import get_report_rows
from ledgerloom.operators.calendar import fill_calendar
from ledgerloom.operators.ranking import get_top_n_distinct
from ledgerloom.schemas import ACTUALS, BUDGET, FORECAST, PROFIT_AND_LOSS


def rollup(ledger: DataFrame) -> DataFrame:
    """Roll up monthly totals by sub-category (depth 2), category (1) and statement (0)."""
    versions = {"actual": ACTUALS, "budget": BUDGET, "forecast": FORECAST}
    keys = ["statement", "month", "category", "sub_category"]
    # Pre-aggregate at the finest grain to avoid expanding ledger rows once per grouping set.
    base_totals = (
        get_report_rows(ledger, in_statement())
        .groupBy("statement", month_of(), "category", "sub_category")
        .agg(
            *[version_total(version).alias(name) for name, version in versions.items()],
            count("*").alias("row_count"),
        )
    )
    return (
        base_totals.groupingSets([keys[:2], keys[:3], keys], *keys)
        .agg(
            (2 - bit_count(grouping_id())).alias("depth"),
            *[total(name).alias(name) for name in versions],
            F.sum("row_count").alias("row_count"),
        )
        .select(
            "statement",
            "month",
            "depth",
            "category",
            "sub_category",
            *versions,
            "row_count",
        )
    )


def pnl_by_month(ledger: DataFrame, mapping: DataFrame) -> DataFrame:
    """Pivot profit and loss into one column per month. Months without entries are null."""
    months = {f"m{number:02d}": number for number in range(1, 13)}
    sort_order = mapping.groupBy("category").agg(
        F.min("sorting_key").alias("sort_order")
    )
    return (
        get_report_rows(ledger, is_dated_in_statement(PROFIT_AND_LOSS))
        .groupBy(year_of(), "version", "category", "sub_category")
        .agg(
            *[
                expr(f"sum(if(month(date) = {number}, balance, NULL)) AS {name}")
                for name, number in months.items()
            ],
            total("balance").alias("total"),
        )
        .join(sort_order, "category", "left")
        .select(
            "year",
            "version",
            "category",
            "sub_category",
            "sort_order",
            *months,
            "total",
        )
    )


def pnl_period_comparison(actuals: DataFrame) -> DataFrame:
    """Compare monthly category totals with the prior month, prior year and trailing 12 months."""
    monthly = (
        actuals.filter(is_dated_in_statement(PROFIT_AND_LOSS))
        .groupBy("category", month_of())
        .agg(total("balance").alias("amount"))
    )
    window = Window.partitionBy("category").orderBy("month")
    previous_year = lag("amount", 12).over(window)
    trailing_year = total("amount", over=window.rowsBetween(-11, 0))
    return fill_calendar(monthly, ["category"], "month", "month").withColumns(
        {
            "previous_month": lag("amount").over(window),
            "previous_year": previous_year,
            "trailing_year": when(row_number().over(window) >= 12, trailing_year),
            "yearly_growth": ratio(col("amount") - previous_year, F.abs(previous_year)),
        }
    )


def pnl_margins(ledger: DataFrame) -> DataFrame:
    """Compute revenue (class 7 accounts), costs, net result and margin per version and quarter."""
    is_revenue = expr("startswith(trim(LEADING '0' FROM account_code), '7') IS TRUE")
    return (
        ledger.filter(in_statement(PROFIT_AND_LOSS))
        .groupBy("version", trunc("date", "quarter").alias("quarter"))
        .agg(
            total("balance", where=is_revenue).alias("revenue"),
            total(negative("balance"), where=~is_revenue).alias("costs"),
            total("balance").alias("net_result"),
        )
        .withColumn("margin", ratio("net_result", "revenue"))
    )


def top_postings(actuals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N journal lines by absolute balance per statement, category and month."""
    group_cols = ["statement", "category", "month"]
    detail_cols = ["id", "date", "name", "account_code", "balance"]
    lines = actuals.filter(in_statement()).filter("balance IS NOT NULL")
    top_lines = get_top_n_distinct(
        lines.select("statement", "category", month_of(), *detail_cols),
        by=group_cols,
        order_by=[F.abs("balance").desc(), "id"],
        places=top_n,
    )
    return top_lines.select(*group_cols, "place", *detail_cols)
