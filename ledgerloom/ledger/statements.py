"""Build the ledger and line-level statement tables without merging or aggregating rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.dates import reporting_date
from ledgerloom.functions.labels import blank_if_null, in_statement
from ledgerloom.schemas import ACTUALS, BUDGET, FORECAST, LEDGER, STATEMENT


def as_ledger(actuals: DataFrame) -> DataFrame:
    """Project classified actuals to the ledger schema, casting `id` to string to match plan ids."""
    return actuals.selectExpr(
        *["string(id) AS id" if name == "id" else name for name in LEDGER]
    )


def build_ledger(actuals: DataFrame, plans: DataFrame) -> DataFrame:
    """Union all actuals, labelled or not, with the plan rows mapped to a statement."""
    labelled_plans = plans.filter("statement IS NOT NULL")
    return as_ledger(actuals).unionByName(labelled_plans, allowMissingColumns=True)


def split_measures(ledger: DataFrame) -> DataFrame:
    """Split `balance` by version into `budget` and `actuals_forecast` for charts that show both."""
    measures = {
        "budget": f"if(version = '{BUDGET}', balance, NULL)",
        "actuals_forecast": f"if(version IN ('{ACTUALS}', '{FORECAST}'), balance, NULL)",
    }
    return ledger.selectExpr(
        *[f"{measures.get(name, name)} AS {name}" for name in STATEMENT]
    )


def statement_lines(ledger: DataFrame, *statements: str) -> DataFrame:
    """Keep rows that exactly match one of `statements` (default: all four) and split measures."""
    return split_measures(ledger.filter(in_statement(*statements)))


def drop_past_forecasts(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Drop forecasts dated before `as_of` (default: today), which are superseded by actuals."""
    return df.filter(
        (col("version") != FORECAST) | (col("date") >= reporting_date(as_of))
    )


def get_report_rows(ledger: DataFrame, condition: Column) -> DataFrame:
    """Filter the ledger and fill null categories with '' so nulls and blanks group together."""
    category_cols = {
        label: blank_if_null(label) for label in ("category", "sub_category")
    }
    return ledger.filter(condition).withColumns(category_cols)
