"""Control totals for reconciling inputs to the ledger and detecting double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from ledgerloom.functions.dates import month_of
from ledgerloom.functions.labels import in_statement, statement_table
from ledgerloom.functions.money import total, version_total
from ledgerloom.ledger.statements import get_report_rows
from ledgerloom.schemas import ACTUALS, FORECAST


def reconcile(actuals: DataFrame, plans: DataFrame) -> DataFrame:
    """Return row counts, source totals and ledger totals by version and destination.

    The destination is one of the four statement tables, 'ledger_only' or 'dropped'.
    """
    columns = ("version", "statement", "balance")
    actual_rows = actuals.selectExpr(*columns, "-balance AS source")
    all_rows = actual_rows.union(plans.selectExpr(*columns, "balance AS source"))
    in_ledger = isnotnull("statement")
    destination = coalesce(
        statement_table(), when(in_ledger, "ledger_only"), lit("dropped")
    )
    return all_rows.groupBy("version", destination.alias("destination")).agg(
        count("*").alias("row_count"),
        count_if(isnull("balance")).alias("blank_rows"),
        total("source").alias("source_amount"),
        total("balance", where=in_ledger).alias("ledger_amount"),
    )


def find_forecast_overlap(ledger: DataFrame) -> DataFrame:
    """Return the months in which summing `actuals_forecast` counts both actuals and forecast."""
    last_actual_date = F.max(when(col("version") == ACTUALS, col("date")))
    return (
        get_report_rows(ledger, in_statement())
        .filter(col("version").isin(ACTUALS, FORECAST))
        .filter("balance IS NOT NULL")
        .groupBy("statement", "category", month_of())
        .agg(
            version_total(ACTUALS).alias("actual"),
            version_total(FORECAST).alias("forecast"),
            total("balance").alias("shown_amount"),
            last_actual_date.alias("last_actual_date"),
            bool_or(col("version") == FORECAST).alias("has_forecast"),
        )
        .filter("has_forecast AND last_actual_date IS NOT NULL")
        .drop("has_forecast")
    )
