"""Changes in a unit's forecast between successive workbook revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
)

from ledgerloom.functions.dates import month_of
from ledgerloom.functions.money import zero_if_null, total
from ledgerloom.operators.cumulative import add_cumulative_measures, running_count
from ledgerloom.plans.workbooks import REVISION_ORDER
from ledgerloom.schemas import TOTAL
from ledgerloom.storage.scratch import materialize


def revision_drift(cells: DataFrame) -> DataFrame:
    """Compare each revision's monthly totals with the previous revision for that path and month.

    `drift` is the net change in the monthly total. `gross_drift` sums the absolute changes per
    account number, so it also captures reallocations between accounts.
    """
    # Map keys cannot be null, so wrap the nullable account number in a struct.
    account_map = map_from_entries(
        collect_list(struct(struct("account_number"), "amount"))
    )
    monthly = (
        cells.groupBy("path", *REVISION_ORDER, month_of(), "account_number")
        .agg(total("balance").alias("amount"))
        .groupBy("path", *REVISION_ORDER, "month")
        .agg(total("amount").alias("amount"), account_map.alias("accounts"))
    )
    numbered = materialize(
        add_cumulative_measures(
            materialize(monthly), ["path", "month"], REVISION_ORDER, n=running_count()
        )
    )
    previous = numbered.selectExpr(
        "path", "month", "n + 1 AS n", "struct(file_id, amount, accounts) AS previous"
    )
    abs_changes = map_zip_with(
        "accounts",
        "previous.accounts",
        lambda _, curr, prev: F.abs(zero_if_null(curr) - zero_if_null(prev)),
    )
    zero = lit(0).cast(TOTAL)
    gross_drift = aggregate(
        map_values(abs_changes), zero, lambda acc, x: (acc + x).cast(TOTAL)
    )
    return numbered.join(previous, ["path", "month", "n"], "left").select(
        "path",
        "month",
        "file_id",
        col("previous.file_id").alias("previous_file_id"),
        "amount",
        col("previous.amount").alias("previous_amount"),
        (col("amount") - col("previous.amount")).cast(TOTAL).alias("drift"),
        gross_drift.alias("gross_drift"),
    )
