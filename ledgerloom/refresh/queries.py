"""Entry points that publish the reporting tables and return control totals for the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.books import LedgerDataset
from ledgerloom.functions.dates import month_of
from ledgerloom.functions.labels import blank_if_null
from ledgerloom.storage.store import TableStore


def accounts_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace the accounts table with the ERP's account templates."""
    templates = LedgerDataset(spark, data_dir).table("account_templates")
    return TableStore(spark, target).replace("accounts", templates)


def _name_bytes() -> Column:
    return expr("coalesce(sum(octet_length(name)), 0)")
