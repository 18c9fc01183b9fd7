"""Monetary sums and ratios. Amounts stay decimal; only ratios are floating point."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, greatest, lit, try_divide, when

from ledgerloom.schemas import MONEY, TOTAL


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def total(
    amount: Column | str, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum `amount` over the group or window rows matching `where`, returning 0 instead of null."""
    sum_expr = F.sum(amount if where is None else when(where, _to_column(amount)))
    return zero_if_null(sum_expr if over is None else sum_expr.over(over)).cast(TOTAL)


def sum_inflows(amount: Column | str) -> Column:
    """Sum the positive amounts in a group."""
    return total(greatest(amount, lit(0)))


def sum_outflows(amount: Column | str) -> Column:
    """Sum the absolute values of the negative amounts in a group."""
    return sum_inflows(-_to_column(amount))


def version_total(version: str) -> Column:
    """Sum a group's ledger balances for the given version."""
    return total("balance", where=col("version") == version)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def round_to_cents(amount: Column | str, data_type: str = MONEY) -> Column:
    """Round the amount to the nearest cent using half-even (banker's) rounding."""
    return bround(amount, 2).cast(data_type)
