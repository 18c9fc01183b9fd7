"""Transform journal lines into actuals for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, negative

from ledgerloom.functions.codes import is_invalid_code
from ledgerloom.functions.dates import parse_date
from ledgerloom.mapping.labelling import label_by_prefix
from ledgerloom.schemas import ACTUALS

BAD_CODE = "journal_bad_code"


def as_actuals(journal: DataFrame) -> DataFrame:
    """Parse the date, set the version and negate the balance.

    The journal treats debits as positive, while reports and plans treat revenue as positive.
    """
    return journal.withColumns(
        {
            "date": parse_date("date"),
            "balance": negative("balance"),
            "version": lit(ACTUALS),
        }
    )


def classify_actuals(journal: DataFrame, mapping: DataFrame) -> DataFrame:
    """Convert journal lines to actuals and label them by account code prefix. No rows are dropped.

    Lines with a missing, invalid or unmapped code get blank labels.
    """
    return label_by_prefix(as_actuals(journal), mapping)


def find_invalid_codes(journal: DataFrame) -> DataFrame:
    """Return lines with an invalid account code, along with the rejection `reason`."""
    invalid_lines = journal.filter(is_invalid_code())
    return invalid_lines.select(
        "id", "account_id", "account_code", lit(BAD_CODE).alias("reason")
    )
