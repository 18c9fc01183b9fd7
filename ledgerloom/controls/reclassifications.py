"""Group profit-and-loss accounts linked by reclassifications so they can be reviewed together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count

from ledgerloom.functions.labels import in_statement
from ledgerloom.functions.money import total
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.lookup import lookup
from ledgerloom.schemas import PROFIT_AND_LOSS
from ledgerloom.storage.scratch import materialize


def group_linked_accounts(actuals: DataFrame) -> DataFrame:
    """Find connected components of accounts linked by entries with only profit-and-loss lines.

    Each entry adds an edge from each of its accounts to its minimum account id. This yields the
    same components as adding an edge for every pair.
    """
    in_pnl = in_statement(PROFIT_AND_LOSS)
    reclassifications = (
        actuals.groupBy("move_id")
        .agg(bool_and(in_pnl).alias("wholly_in_pnl"), F.min("account_id").alias("a"))
        .filter("wholly_in_pnl")
    )
    lines = actuals.filter("account_id IS NOT NULL")
    edges = lookup(
        lines.selectExpr("move_id", "account_id AS b"), reclassifications, "move_id"
    )
    account_totals = lines.groupBy("account_id").agg(total("balance").alias("amount"))
    components = connected_components(edges).withColumnRenamed("node", "account_id")
    members = materialize(components.join(account_totals, "account_id"))
    groups = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        count("*").alias("group_size"),
        total("amount").alias("group_amount"),
    )
    return lookup(members, groups, "component").drop("component", "amount")
