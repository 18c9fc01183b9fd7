"""Year-end closing entries."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, negative, sequence, when

from ledgerloom.functions.dates import year_of
from ledgerloom.functions.labels import in_statement
from ledgerloom.functions.money import total
from ledgerloom.schemas import PROFIT_AND_LOSS, TOTAL
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.store import TableStore

_TABLE = "closing_entries"
_LAYOUT = {
    "year": "int",
    "entry_kind": "string",
    "account_id": "bigint",
    "amount": TOTAL,
}


def close_years(
    store: TableStore, actuals: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Overwrite and return the closing entries for all years ended before `as_of` (default: today).

    'clear' zeroes each account's profit-and-loss balance, 'result' is the year's net result, and
    'retained' is the cumulative result. 'carry' carries forward the balance of each account's other
    lines. As in the journal, debits are positive. Undated lines are assigned to the first year.
    """
    yearly_totals = materialize(
        actuals.groupBy(
            year_of(), in_statement(PROFIT_AND_LOSS).alias("is_result"), "account_id"
        ).agg(total(negative("balance")).alias("amount"))
    )
    open_year = (as_of or date.today()).year
    closed_years = range(
        yearly_totals.agg(F.min("year")).first()[0] or open_year, open_year
    )
    is_closed = col("year").between(closed_years.start, open_year - 1)
    entries = _build_closing_entries(
        yearly_totals.fillna(closed_years.start, ["year"]).filter(is_closed), open_year
    )
    store.replace_partitions(_TABLE, entries, "year", closed_years)
    return store.read_or_empty(_TABLE, _LAYOUT).filter(is_closed).select(*_LAYOUT)


def _build_closing_entries(yearly_totals: DataFrame, open_year: int) -> DataFrame:
    pnl_totals = yearly_totals.filter("is_result")
    non_pnl_totals = yearly_totals.filter("NOT is_result")
    movements = (
        non_pnl_totals.selectExpr(
            "year", "'carry' AS entry_kind", "account_id", "amount"
        )
        .union(pnl_totals.selectExpr("year", "'clear'", "account_id", "-amount"))
        .union(
            pnl_totals.selectExpr(
                "year", "explode(array('result', 'retained'))", "NULL", "amount"
            )
        )
        .groupBy("year", "entry_kind", "account_id")
        .agg(total("amount").alias("amount"))
    )
    # Forward-fill each balance until the next year with a movement.
    is_balance = col("entry_kind").isin("carry", "retained")
    account_window = Window.partitionBy("entry_kind", "account_id").orderBy("year")
    end_year = when(
        is_balance, lead("year", default=open_year).over(account_window) - 1
    )
    amount = when(is_balance, total("amount", over=account_window)).otherwise(
        col("amount")
    )
    return (
        movements.withColumns({"until": coalesce(end_year, "year"), "amount": amount})
        .filter("amount != 0")
        .withColumn("year", explode(sequence("year", "until")))
        .select(*_LAYOUT)
    )
