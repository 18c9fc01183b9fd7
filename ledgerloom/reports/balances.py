"""Roll movements forward into balances. Undated lines count towards the opening balance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, isnotnull, negative

from ledgerloom.functions.dates import month_of
from ledgerloom.functions.labels import in_statement
from ledgerloom.functions.money import total, sum_inflows, sum_outflows
from ledgerloom.operators.calendar import fill_calendar
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, CUMULATIVE_DEBT, TOTAL


def _roll_forward(
    lines: DataFrame, by: list[str], period_col: str, step: str
) -> DataFrame:
    """Compute `increase`, `decrease` and the `closing` balance per group and calendar period."""
    movements = lines.groupBy(*by, period_col).agg(
        sum_inflows("balance").alias("increase"),
        sum_outflows("balance").alias("decrease"),
    )
    closing = total(
        expr("increase - decrease"), over=Window.partitionBy(*by).orderBy(period_col)
    )
    return (
        fill_calendar(movements, by, period_col, step)
        .withColumn("closing", closing)
        .filter(isnotnull(period_col))
    )


def _roll_forward_monthly(
    actuals: DataFrame, statement: str, by: list[str]
) -> DataFrame:
    lines = actuals.filter(in_statement(statement)).select(*by, month_of(), "balance")
    return _roll_forward(lines, by, "month", "month")


def daily_cash_position(actuals: DataFrame) -> DataFrame:
    """Return inflow, outflow, closing cash and its rolling 30-day minimum per category and day."""
    cash_flows = actuals.filter(in_statement(CASH_FLOW)).withColumn(
        "balance", negative("balance")
    )
    return _roll_forward(cash_flows, ["category"], "date", "day").selectExpr(
        "category",
        "date",
        "increase AS inflow",
        "decrease AS outflow",
        "closing AS closing_cash",
        "min(closing) OVER (PARTITION BY category ORDER BY date ROWS 29 PRECEDING) AS low_30_days",
    )


def debt_rollforward(actuals: DataFrame) -> DataFrame:
    """Return opening, borrowed, repaid and closing debt per category and month."""
    return _roll_forward_monthly(actuals, CUMULATIVE_DEBT, ["category"]).selectExpr(
        "category",
        "month",
        f"CAST(closing - increase + decrease AS {TOTAL}) AS opening",
        "increase AS borrowed",
        "decrease AS repaid",
        "closing",
    )


def month_end_balance_sheet(actuals: DataFrame) -> DataFrame:
    """Return movement and month-end balance per balance-sheet line item. Credits are positive."""
    return _roll_forward_monthly(
        actuals, BALANCE_SHEET, ["category", "sub_category"]
    ).selectExpr(
        "category",
        "sub_category",
        "last_day(month) AS month_end",
        f"CAST(increase - decrease AS {TOTAL}) AS movement",
        "closing",
    )
