"""Monetary-unit sampling for audits."""

from pyspark.sql import DataFrame

from ledgerloom.operators.cumulative import add_cumulative_measures, running_sum
from ledgerloom.schemas import TOTAL
from ledgerloom.storage.scratch import materialize


def monetary_unit_sample(
    journal: DataFrame, interval: int = 25_000, start: int = 12_500
) -> DataFrame:
    """Sample lines at fixed intervals of the cumulative absolute balance, ordered by id.

    Every monetary unit is equally likely to be selected, and the sample is deterministic.
    """
    if not 0 < start <= interval:
        raise ValueError("The first point must lie within the first interval")
    lines = journal.filter("balance != 0").selectExpr(
        "id", "account_code", "balance", "abs(balance) AS size"
    )

    def count_points_up_to(amount_expr: str) -> str:
        return f"bigint(floor(CAST({amount_expr} + {interval - start} AS {TOTAL}) / {interval}))"

    return (
        add_cumulative_measures(
            materialize(lines.distinct()),
            by=[],
            order_by=["id"],
            through=running_sum("size"),
        )
        .selectExpr(
            "id",
            "account_code",
            "balance",
            f"CAST(through AS {TOTAL}) AS cumulative_amount",
            f"{count_points_up_to('through')} - {count_points_up_to('through - size')} AS hits",
        )
        .filter("hits > 0")
    )
