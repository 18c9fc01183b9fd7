"""Time series gap filling, so that balances carry forward through periods with no activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
)

from ledgerloom.functions.money import total
from ledgerloom.storage.scratch import materialize


def fill_calendar(
    totals: DataFrame, by: Sequence[str], period_col: str, step: str
) -> DataFrame:
    """Fill gaps so that every series has a row per `step` ('day' or 'month') of a shared calendar.

    The calendar spans the minimum to the maximum `period_col` across all series. All non-key
    columns are treated as amounts and set to 0 in the added rows. Rows with a null period are kept.
    """
    totals = materialize(totals)
    # Collect epoch days, because dates before 1583 do not round-trip through Python correctly.
    first_day, last_day = totals.agg(
        unix_date(F.min(period_col)), unix_date(F.max(period_col))
    ).first()
    if first_day is None:
        return totals
    bounds = [date_from_unix_date(lit(day)) for day in (first_day, last_day)]
    calendar = sequence(*bounds, expr(f"INTERVAL 1 {step}"))
    date_spine = totals.select(*by).distinct().withColumn(period_col, explode(calendar))
    amount_cols = [name for name in totals.columns if name not in (*by, period_col)]
    return (
        totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*by, period_col)
        .agg(*[total(name).alias(name) for name in amount_cols])
    )
