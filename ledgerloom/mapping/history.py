"""Account mapping history (SCD Type 2), so that edits need not restate published statements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, lag, lead, struct

from ledgerloom.functions.dates import year_of
from ledgerloom.functions.labels import null_if_blank
from ledgerloom.functions.money import total
from ledgerloom.mapping.labelling import label_by_prefix
from ledgerloom.operators.ranking import get_latest_records
from ledgerloom.schemas import LABELS, MAP_EDITS
from ledgerloom.storage.store import TableStore

_EDIT_KEY = ("account_number", "effective_date")


def build_history(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each account number's label versions, valid over [`valid_from`, `valid_to`).

    A null bound is open-ended. Only the latest edit per account number and date applies, and an
    edit that changes no label does not create a new version.
    """
    latest_edits = get_latest_records(
        edits.dropna(subset=_EDIT_KEY), _EDIT_KEY, by=["edit_id"]
    ).select(
        "account_number",
        col("effective_date").alias("valid_from"),
        *[null_if_blank(label) for label in LABELS],
    )
    versions = latest_edits.unionByName(
        mapping.select("account_number", *LABELS), allowMissingColumns=True
    )
    # An account number has at most one version per day, which bounds the window partition size.
    account_window = Window.partitionBy("account_number").orderBy("valid_from")
    labels = struct(*LABELS)
    return (
        versions.withColumn(
            "unchanged", lag(labels).over(account_window).eqNullSafe(labels)
        )
        .filter("NOT unchanged")
        .select(
            "account_number",
            "valid_from",
            lead("valid_from").over(account_window).alias("valid_to"),
            *LABELS,
        )
    )


def merge_edits(store: TableStore, mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Append new `edits` to the stored edit log, then rebuild and return `map_history`.

    The raw edits are retained because a backdated edit can turn a later no-op edit into a real
    change.
    """
    existing_edits = store.read_or_empty("map_edits", MAP_EDITS)
    store.append("map_edits", edits.join(existing_edits, "edit_id", "anti"))
    return store.replace(
        "map_history", build_history(mapping, store.read("map_edits", MAP_EDITS))
    )


def compute_restatement(actuals: DataFrame, history: DataFrame) -> DataFrame:
    """Sum, by year, the amounts whose statement or category changes under the latest mapping."""
    lines = actuals.selectExpr(
        "date",
        "account_code",
        "balance",
        "statement AS old_statement",
        "category AS old_category",
    )
    latest_mapping = history.filter("valid_to IS NULL").selectExpr(
        "account_number", "statement AS new_statement", "category AS new_category"
    )
    return (
        label_by_prefix(lines, latest_mapping, ["new_statement", "new_category"])
        .filter("old_statement != new_statement OR old_category != new_category")
        .groupBy(
            year_of(), "old_statement", "old_category", "new_statement", "new_category"
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("account_code").alias("code_count"),
            total("balance").alias("amount"),
        )
    )
