"""Accounting dates and periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, rlike, substring, trunc, when, year

_DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: Column | str) -> Column:
    """Parse the yyyy-MM-dd prefix of `text`. Return null for malformed or invalid dates."""
    return when(
        rlike(text, lit(_DATE_PREFIX_PATTERN)), substring(text, 1, 10).try_cast("date")
    )


def month_of(date_col: Column | str = "date") -> Column:
    """Return the first day of the month, aliased as `month`."""
    return trunc(date_col, "month").alias("month")


def year_of(date_col: Column | str = "date") -> Column:
    """Return the calendar year, aliased as `year`."""
    return year(date_col).alias("year")


def reporting_date(as_of: date | None) -> Column:
    """Return `as_of` as a date literal, defaulting to today."""
    return lit((as_of or date.today()).isoformat()).cast("date")
