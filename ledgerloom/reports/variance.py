"""Actuals against budget and forecast. Costs are negative, so a positive variance is favourable."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, row_number, year

from ledgerloom.functions.dates import month_of, reporting_date, year_of
from ledgerloom.functions.labels import is_dated_in_statement, in_statement
from ledgerloom.functions.money import ratio, total, version_total
from ledgerloom.ledger.statements import get_report_rows
from ledgerloom.schemas import ACTUALS, BUDGET, FORECAST, PROFIT_AND_LOSS, TOTAL


def _monthly_variance(ledger: DataFrame, *group_cols: str) -> DataFrame:
    return (
        get_report_rows(ledger, is_dated_in_statement(PROFIT_AND_LOSS))
        .filter(col("version").isin(ACTUALS, BUDGET))
        .groupBy(*group_cols, month_of())
        .agg(
            version_total(ACTUALS).alias("actual"),
            version_total(BUDGET).alias("budget"),
            bool_or(col("version") == ACTUALS).alias("has_actuals"),
            bool_or(col("version") == BUDGET).alias("has_budget"),
        )
        .withColumn("variance", expr(f"CAST(actual - budget AS {TOTAL})"))
    )


def budget_variance(ledger: DataFrame) -> DataFrame:
    """Compare profit-and-loss actuals with budget per category, monthly and year to date."""
    ytd_window = Window.partitionBy("category", year("month")).orderBy("month")
    amount_cols = ("actual", "budget", "variance")
    return _monthly_variance(ledger, "category").select(
        "category",
        "month",
        *amount_cols,
        ratio("variance", F.abs("budget")).alias("variance_ratio"),
        *[total(name, over=ytd_window).alias(f"{name}_ytd") for name in amount_cols],
    )


def largest_variances(ledger: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top N sub-categories by absolute variance per month with actuals and budget."""
    month_window = Window.partitionBy("month")
    abs_variance = F.abs("variance")
    rank_window = month_window.orderBy(abs_variance.desc(), "category", "sub_category")
    has_both = bool_or("has_actuals").over(month_window) & bool_or("has_budget").over(
        month_window
    )
    return (
        _monthly_variance(ledger, "category", "sub_category")
        .select(
            "month",
            row_number().over(rank_window).alias("place"),
            "category",
            "sub_category",
            "variance",
            ratio(abs_variance, F.sum(abs_variance).over(month_window)).alias("share"),
            has_both.alias("comparable"),
        )
        .filter(f"comparable AND variance != 0 AND place <= {top_n}")
        .drop("comparable")
    )


def full_year_outlook(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compare each year's budget with actuals before `as_of` plus the remaining forecast."""
    is_past = col("date") < reporting_date(as_of)
    version = col("version")
    return (
        get_report_rows(ledger, is_dated_in_statement())
        .groupBy("statement", "category", year_of())
        .agg(
            total("balance", where=(version == ACTUALS) & is_past).alias(
                "actual_to_date"
            ),
            total("balance", where=(version == FORECAST) & ~is_past).alias(
                "forecast_remaining"
            ),
            version_total(BUDGET).alias("budget"),
        )
        .selectExpr(
            "* EXCEPT (budget)",
            f"CAST(actual_to_date + forecast_remaining AS {TOTAL}) AS outlook",
            "budget",
            f"CAST(actual_to_date + forecast_remaining - budget AS {TOTAL}) AS gap",
        )
    )


def plan_accuracy(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute budget and forecast error against actuals over planned months before `as_of`."""
    monthly = (
        get_report_rows(ledger, in_statement(PROFIT_AND_LOSS))
        .filter(col("date") < reporting_date(as_of))
        .groupBy("category", month_of())
        .agg(
            version_total(ACTUALS).alias("actual"),
            *[
                expr(f"sum(balance) FILTER (WHERE version = '{plan}') AS {plan}")
                for plan in (BUDGET, FORECAST)
            ],
        )
    )
    error = col("planned") - col("actual")
    return (
        monthly.unpivot(
            ["category", "actual"], [BUDGET, FORECAST], "version", "planned"
        )
        .filter("planned IS NOT NULL")
        .groupBy("version", "category")
        .agg(
            count("*").cast("int").alias("month_count"),
            total(error).alias("bias"),
            total(F.abs(error)).alias("absolute_error"),
            ratio(F.sum(F.abs(error)), F.sum(F.abs("actual"))).alias("error_ratio"),
        )
    )
