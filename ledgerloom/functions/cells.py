"""Column expressions for parsing rows stored as arrays of string cells with a header row."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    date_add,
    get,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    sort_array,
    when,
)

from ledgerloom.functions.dates import parse_date

_WHOLE_DIGITS, _DECIMALS = 13, 24
_NUMBER_PATTERN = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?\z"
_PLAIN_NUMBER_PATTERN = rf"^-?[0-9]{{1,{_WHOLE_DIGITS}}}(\.[0-9]{{1,{_DECIMALS}}})?\z"
_SERIAL_DATE_PATTERN = r"^[0-9]{5}\z"
_SERIAL_DATE_EPOCH = date(1899, 12, 30)


def has_each_column_once(header: Column | str, names: Collection[str]) -> Column:
    """Check that each of `names` occurs exactly once in the header."""
    matched_names = F.filter(header, lambda name: name.isin(*names))
    return sort_array(matched_names) == sort_array(lit(list(names)))


def get_cell_by_header(name: str) -> Column:
    """Return the element of `cells` at the first index of `name` in `header`."""
    return get("cells", array_position("header", name).cast("int") - 1)


def parse_cell_number(text: Column) -> Column:
    """Parse a cell as a decimal. Return null if it is non-numeric or at least 1e13 in magnitude.

    The value is truncated to 24 decimal places, never rounded. Truncating the result or rounding
    it half away from zero therefore matches doing so on the full-precision input.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = regexp_replace(concat(integer_part, fraction), "^0+", "")
    shift = coalesce(exponent.try_cast("double"), lit(0))
    point_position = when(digits != "", length(digits) - length(fraction) + shift)
    pad_length = _WHOLE_DIGITS - greatest(point_position, lit(-_DECIMALS))
    left_padded = concat(
        repeat(lit("0"), when(pad_length >= 0, pad_length).cast("int")), digits
    )
    fixed_width = rpad(left_padded, _WHOLE_DIGITS + _DECIMALS, "0")
    fixed_point = overlay(fixed_width, lit("."), _WHOLE_DIGITS + 1, 0)
    normalized = when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), concat(sign, fixed_point)
    )
    return normalized.try_cast(f"decimal(38,{_DECIMALS})")


def parse_cell_date(text: Column) -> Column:
    """Parse a cell containing a yyyy-MM-dd date or a spreadsheet serial date."""
    serial_date = date_add(lit(_SERIAL_DATE_EPOCH), text.try_cast("int"))
    return when(text.rlike(_SERIAL_DATE_PATTERN), serial_date).when(
        length(text) == 10, parse_date(text)
    )
