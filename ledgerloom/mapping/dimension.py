"""Clean and deduplicate the manually maintained mapping sheet into a typed dimension table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, when

from ledgerloom.operators.lookup import lookup
from ledgerloom.operators.ranking import get_latest_records
from ledgerloom.schemas import LABELS

BAD_NUMBER = "map_bad_number"
DUPLICATE_NUMBER = "map_repeated_number"

# Spreadsheets store numbers as doubles. The cast truncates, and NaN fails the comparison.
_ACCOUNT_NUMBER_EXPR = (
    "CASE WHEN abs(account_number) < 1e18 THEN bigint(account_number) END"
)


def load_dimension(sheet: DataFrame) -> DataFrame:
    """Deduplicate by account number, keeping the last sheet row without merging in earlier ones.

    Empty labels become null, which lets a line inherit that label from a shorter prefix.
    """
    cleaned = sheet.selectExpr(
        f"{_ACCOUNT_NUMBER_EXPR} AS account_number",
        *[f"nullif({label}, '') AS {label}" for label in LABELS],
        "sorting_key",
        "sheet_row",
    ).filter("account_number IS NOT NULL")
    return get_latest_records(cleaned, key=["account_number"], by=["sheet_row"]).drop(
        "sheet_row"
    )


def find_rejected_rows(sheet: DataFrame) -> DataFrame:
    """Return the invalid and duplicate sheet rows that `load_dimension` drops, with a `reason`."""
    parsed = sheet.withColumn("_number", expr(_ACCOUNT_NUMBER_EXPR))
    latest_rows = parsed.groupBy("_number").agg(
        F.max("sheet_row").alias("overruled_by")
    )
    return (
        lookup(parsed, latest_rows, "_number", "left")
        .filter("sheet_row IS DISTINCT FROM overruled_by")
        .withColumn(
            "reason", when(isnull("_number"), BAD_NUMBER).otherwise(DUPLICATE_NUMBER)
        )
        .drop("_number")
    )
