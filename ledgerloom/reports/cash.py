"""Cash flow attribution and cash projection reports."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    negative,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from ledgerloom.functions.dates import month_of, reporting_date
from ledgerloom.functions.labels import in_statement
from ledgerloom.functions.money import (
    zero_if_null,
    round_to_cents,
    total,
    sum_inflows,
    sum_outflows,
)
from ledgerloom.ledger.statements import get_report_rows
from ledgerloom.schemas import ACTUALS, CASH_FLOW, FORECAST, TOTAL
from ledgerloom.storage.scratch import materialize

_PROJECTED_MONTH_TYPE = f"struct<month: date, opening: {TOTAL}, flow: {TOTAL}, interest: {TOTAL}, closing: {TOTAL}>"


def cash_by_counterpart(actuals: DataFrame) -> DataFrame:
    """Aggregate cash movements by the labels of the non-cash lines in each cash entry."""
    is_cash = in_statement(CASH_FLOW)
    # Pre-aggregate by label to keep window partitions small, even for very large entries.
    entry_totals = (
        actuals.select("id", "move_id", "statement", "category", "date", "balance")
        .distinct()
        .groupBy("move_id", "statement", "category")
        .agg(
            F.min("date").alias("date"),
            sum_inflows("balance").alias("cash_in"),
            sum_outflows("balance").alias("cash_out"),
        )
    )
    entry_window = Window.partitionBy("move_id")
    return (
        entry_totals.withColumns(
            {
                "touches_cash": F.max(is_cash).over(entry_window),
                "date": F.min(when(is_cash, col("date"))).over(entry_window),
            }
        )
        .filter(col("touches_cash") & ~is_cash)
        .groupBy(month_of(), "statement", "category")
        .agg(
            total("cash_in").alias("cash_in"),
            total("cash_out").alias("cash_out"),
            total(expr("cash_in - cash_out")).alias("net_cash"),
            count("*").alias("entry_count"),
        )
    )


def cash_projection(
    ledger: DataFrame,
    as_of: date | None = None,
    overdraft_rate: Decimal = Decimal("0.005"),
    deposit_rate: Decimal = Decimal("0.001"),
) -> DataFrame:
    """Project cash with interest per category, from the `as_of` month to the end of the forecast.

    Rates are monthly. Interest is rounded and depends on the sign of the balance, so each month
    depends on the previous one and a category's monthly totals are accumulated sequentially.
    """
    as_of_date = reporting_date(as_of)
    is_forecast = col("version") == FORECAST
    in_forecast_period = coalesce(col("date") >= as_of_date, lit(False))
    monthly = materialize(
        get_report_rows(ledger, in_statement(CASH_FLOW))
        .filter(col("version").isin(ACTUALS, FORECAST))
        .groupBy("category", when(is_forecast, month_of()).alias("month"))
        .agg(
            total(negative("balance"), where=is_forecast == in_forecast_period).alias(
                "cash"
            )
        )
    )
    first_month = trunc(as_of_date, "month")
    last_month = lit(monthly.agg(F.max("month").cast("string")).first()[0]).cast("date")
    horizon = greatest(first_month, last_month)
    calendar = sequence(first_month, horizon, expr("INTERVAL 1 MONTH"))

    def project_month(acc: Column, month: Column) -> Column:
        opening = coalesce(try_element_at(acc, lit(-1))["closing"], "held")
        flow = zero_if_null(try_element_at("flows", month))
        rate = when(opening < 0, overdraft_rate).otherwise(deposit_rate)
        interest = round_to_cents(opening * rate, TOTAL)
        projected = struct(month, opening, flow, interest, opening + flow + interest)
        return array_append(acc, projected.cast(_PROJECTED_MONTH_TYPE))

    empty_projection = array().cast(f"array<{_PROJECTED_MONTH_TYPE}>")
    flows_sql = (
        "map_from_entries(collect_list((month, cash)) FILTER (WHERE month IS NOT NULL))"
    )
    return (
        monthly.groupBy("category")
        .agg(
            total("cash", where=isnull("month")).alias("held"),
            expr(flows_sql).alias("flows"),
        )
        .select(
            "category", inline(aggregate(calendar, empty_projection, project_month))
        )
        .filter(col("month") <= last_month)
        .withColumn("overdrawn", col("closing") < 0)
    )
