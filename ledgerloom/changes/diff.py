"""Line-level diff of the reported actuals before and after a batch of changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from ledgerloom.changes.feed import get_active_lines
from ledgerloom.ledger.actuals import classify_actuals
from ledgerloom.operators.lookup import lookup
from ledgerloom.schemas import TOTAL

_COMPARED_COLUMNS = ("date", "account_code", "statement", "category", "balance")


def diff_actuals(
    journal: DataFrame, states: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return old and new values for lines that `states` add, remove or change in a reported column.

    The journal is first filtered to the ids in `states`, since no other lines can differ.
    """

    def to_actuals_struct(lines: DataFrame, alias: str) -> DataFrame:
        return classify_actuals(lines, mapping).select(
            struct("id", *_COMPARED_COLUMNS).alias(alias)
        )

    old_new_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in _COMPARED_COLUMNS
        for side in ("old", "new")
    ]
    old_actuals = to_actuals_struct(
        lookup(journal, states.select("id"), "id", "semi"), "old"
    ).distinct()
    return (
        old_actuals.join(
            to_actuals_struct(get_active_lines(states), "new"),
            expr("old.id = new.id"),
            "full",
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "coalesce(old.id, new.id) AS id",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind""",
            *old_new_exprs,
            f"CAST(nvl(new.balance, 0) - nvl(old.balance, 0) AS {TOTAL}) AS delta",
        )
    )
