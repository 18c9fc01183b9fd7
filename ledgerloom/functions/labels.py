"""Column expressions for reporting labels and free-text journal line descriptions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    trim,
    when,
)

from ledgerloom.schemas import STATEMENT_TABLES


def blank_if_null(label: str) -> Column:
    """Replace a null label with '' so that plans (null) and actuals ('') group together."""
    return coalesce(label, lit("")).alias(label)


def null_if_blank(label: str) -> Column:
    """Replace an empty label with null. Whitespace-only labels are preserved."""
    return nullif(label, lit("")).alias(label)


def in_statement(*statements: str) -> Column:
    """Check whether a row belongs to one of `statements` (default: all four)."""
    return col("statement").isin(*(statements or STATEMENT_TABLES.values()))


def is_dated_in_statement(*statements: str) -> Column:
    """Check whether a row has a date and belongs to one of `statements` (default: all four).

    A standalone null check would be pushed down to the scan, causing the date to be parsed twice.
    """
    is_in_statement = in_statement(*statements)
    return is_in_statement & when(is_in_statement, col("date")).isNotNull()


def statement_table() -> Column:
    """Return the name of a row's target statement table, or null if there is none."""
    cases = [
        when(in_statement(label), table) for table, label in STATEMENT_TABLES.items()
    ]
    return coalesce(*cases)


def wording(name: Column | str = "name") -> Column:
    """Trim and lowercase a line's name. Return null if the result is empty."""
    return nullif(lower(trim(name)), lit(""))


def words(name: Column | str = "name") -> Column:
    """Tokenize a line's name into lowercase words, dropping digits (mostly document numbers)."""
    return regexp_extract_all(lower(coalesce(name, lit(""))), lit(r"[\p{L}\p{M}]+"), 0)
