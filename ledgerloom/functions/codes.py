"""Column expressions for account codes, whose prefixes form a hierarchy: 60 -> 606 -> 6061."""

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, substring, when

# Lengths of the code prefixes that are looked up in the mapping, most specific first.
PREFIX_DEPTHS = (5, 4, 3, 2)
STEM_LENGTH = max(PREFIX_DEPTHS)


def code_stem(code: Column | str = "account_code") -> Column:
    """Return the code prefix used for label lookup, or null if it is not all digits."""
    stem = substring(code, 1, STEM_LENGTH)
    return when(stem.rlike(r"^[0-9]+\z"), stem)


def is_invalid_code(code: Column | str = "account_code") -> Column:
    """Check whether a code has a non-numeric stem. Null codes count as missing, not invalid."""
    return isnotnull(code) & code_stem(code).isNull()


def prefix_number(stem: Column | str, depth: Column | int) -> Column:
    """Cast the first `depth` digits to bigint so that leading zeros are ignored."""
    return substring(stem, 1, depth).cast("bigint")
