"""Baseline forecasts from historical profit-and-loss actuals."""

from dataclasses import dataclass
from datetime import date
from math import exp, log
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    expr,
    isnotnull,
    lit,
    make_date,
    month,
    months_between,
    trunc,
    when,
)

from ledgerloom.functions.dates import month_of, reporting_date
from ledgerloom.functions.labels import in_statement
from ledgerloom.functions.money import ratio, total
from ledgerloom.schemas import PROFIT_AND_LOSS
from ledgerloom.storage.scratch import materialize

# Line count at which an estimate and its broader prior are weighted equally.
_HALF_CREDIBLE_LINES = 300
# Exponents are clamped to +/- this value so that products of weights fit in a double.
_MAX_DOUBLE_EXPONENT = 200


def fit_account_trend(
    actuals: DataFrame, as_of: date | None = None, min_months: int = 6
) -> DataFrame:
    """Fit a least-squares trend per account, from its first month to the last closed month.

    Months without lines count as 0. They add nothing to the two sums that the fit depends on, so
    it needs no gap filling and runs as a single aggregation.
    """
    current_month = trunc(reporting_date(as_of), "month")
    months_ago = months_between(current_month, month_of()).cast("int")
    n = col("month_count").cast("bigint")
    slope = ratio(6 * ((n + 1) * col("amount") - 2 * col("moment")), n * (n * n - 1))
    mean = ratio("amount", n)
    return (
        actuals.filter(in_statement(PROFIT_AND_LOSS))
        .filter(isnotnull("account_id") & (col("date") < current_month))
        .select("account_id", "balance", months_ago.alias("months_ago"))
        .groupBy("account_id")
        .agg(
            F.max("months_ago").alias("month_count"),
            total("balance").alias("amount"),
            expr("nvl(sum(balance * months_ago), 0)").alias("moment"),
        )
        .filter(n >= min_months)
        .select(
            "account_id",
            "month_count",
            slope.alias("slope"),
            (mean - slope * (n - 1) / 2).alias("intercept"),
            (mean + slope * (n + 1) / 2).alias("next_month"),
        )
    )


def _credibility_weight(line_count):
    """Return the credibility weight (0 to 1) for a line count, given as a number or Column."""
    return line_count / (line_count + _HALF_CREDIBLE_LINES)


@dataclass(frozen=True)
class _BusinessPattern:
    """Growth and seasonality factors shared by all categories, for January to December.

    exposure: the number of past observations of the month, each weighted by its size relative to
        the forecast year given business-wide growth.
    season: the seasonal index, i.e. the month's size relative to an average month.
    """

    exposure: list[float]
    season: list[float]

    @classmethod
    def fit(cls, monthly_totals: list[Row], year: int) -> "_BusinessPattern":
        amounts = {
            (row.month.year, row.month.month): float(row.size) for row in monthly_totals
        }
        line_counts = {
            (row.month.year, row.month.month): row.lines for row in monthly_totals
        }
        current_periods = [(y, m) for y, m in amounts if (y - 1, m) in amounts]
        prior_periods = [(y - 1, m) for y, m in current_periods]
        prior, current = (
            sum(map(amounts.get, periods))
            for periods in (prior_periods, current_periods)
        )
        sample_size = 2 * min(
            sum(map(line_counts.get, periods))
            for periods in (prior_periods, current_periods)
        )
        log_growth = (
            _credibility_weight(sample_size) * log(current / prior)
            if prior and current
            else 0.0
        )

        # Do not compound growth over gap years, so a mistyped year cannot get an extreme weight.
        years = sorted({y for y, _ in amounts}, reverse=True)
        age = {y: year - years[0] + rank for rank, y in enumerate(years)}
        exposure, totals = [0.0] * 12, [0.0] * 12
        for (y, m), amount in amounts.items():
            exposure[m - 1] += exp(
                min(
                    max(-age[y] * log_growth, -_MAX_DOUBLE_EXPONENT),
                    _MAX_DOUBLE_EXPONENT,
                )
            )
            totals[m - 1] += amount
        means = {m: totals[m] / exposure[m] for m in range(12) if totals[m]}
        credibility = _credibility_weight(sum(line_counts.values()))
        seasonal_indices = [
            (
                1 + credibility * (means[m] / fmean(means.values()) - 1)
                if m in means
                else 1.0
            )
            for m in range(12)
        ]
        return cls(exposure, seasonal_indices)


def seasonal_forecast(actuals: DataFrame, year: int) -> DataFrame:
    """Forecast each category's monthly amounts for `year` from earlier years, alongside actuals.

    Past months are scaled by business-wide growth. A category with many lines follows its own
    seasonality; one with few is shrunk towards the business-wide seasonality.
    """
    monthly = materialize(
        actuals.filter(in_statement(PROFIT_AND_LOSS))
        .filter(F.year("date") <= year)
        .groupBy("category", month_of().alias("booked"))
        .agg(total("balance").alias("amount"), count("*").alias("lines"))
    )
    is_past = F.year("booked") < year
    # One row per calendar month of history.
    by_month = monthly.filter(is_past).groupBy(col("booked").alias("month"))
    history = by_month.agg(
        expr("sum(abs(amount)) AS size"), expr("sum(lines) AS lines")
    )
    pattern = _BusinessPattern.fit(sorted(history.collect()), year)

    same_month = month("booked") == col("month_no")
    effective_months = sum(
        weight * factor for weight, factor in zip(pattern.exposure, pattern.season)
    )
    level = ratio(total("amount", where=is_past), lit(effective_months))
    pooled_estimate = level * element_at(lit(pattern.season), col("month_no"))
    exposure = element_at(lit(pattern.exposure), col("month_no"))
    category_estimate = coalesce(
        ratio(total("amount", where=is_past & same_month), exposure), pooled_estimate
    )
    credibility = _credibility_weight(F.sum(when(is_past, col("lines"))))
    return (
        monthly.withColumn("month_no", expr("explode(sequence(1, 12))"))
        .groupBy("category", "month_no")
        .agg(
            make_date(lit(year), "month_no", lit(1)).alias("month"),
            total("amount", where=same_month & ~is_past).alias("actual"),
            total("amount", where=same_month & (F.year("booked") == year - 1)).alias(
                "last_year"
            ),
            (
                credibility * category_estimate + (1 - credibility) * pooled_estimate
            ).alias("predicted"),
        )
        .filter("predicted IS NOT NULL")
        .drop("month_no")
    )
