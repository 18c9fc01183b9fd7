"""Checks for likely data entry errors in journal postings.

Journal rows with the same id are duplicates of one line. Each check selects the id and the columns
it needs before calling distinct, so rows are partially deduplicated before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, when

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.labels import wording
from ledgerloom.functions.money import ratio, total
from ledgerloom.operators.cumulative import (
    add_cumulative_measures,
    find_hot_keys,
    lower_median,
    running_min,
    running_sum,
)
from ledgerloom.operators.lookup import lookup
from ledgerloom.schemas import MONEY
from ledgerloom.storage.scratch import materialize


def find_unbalanced_entries(journal: DataFrame) -> DataFrame:
    """Return entries whose balances do not sum to zero, or whose debits and credits differ."""
    amount_cols = ("debit", "credit", "balance")
    return (
        journal.select("id", "move_id", *amount_cols, parse_date("date").alias("date"))
        .distinct()
        .groupBy("move_id")
        .agg(
            count("*").alias("line_count"),
            *[total(col_name).alias(col_name) for col_name in amount_cols],
            F.min("date").alias("first_date"),
        )
        .filter("balance != 0 OR debit != credit")
    )


def find_duplicate_postings(journal: DataFrame, within_days: int = 3) -> DataFrame:
    """Return lines with the same account, amount and description as a line in an earlier entry.

    Duplicates are counted without a pairwise self-join. Each line is exploded into one candidate
    row per day within `within_days` of its date. A running sum then counts the candidates from
    earlier entries on each line's own date. The cost is linear even if most postings are identical.
    """
    match_keys = ["account_id", "balance", "wording"]
    lines = journal.filter("balance != 0").withColumn("wording", wording())
    # Most postings occur in only one entry. Key the recurring ones by their minimum line id.
    recurring_postings = (
        lines.groupBy(*match_keys)
        .agg(
            F.min("id").alias("posting"), expr("min(move_id) < max(move_id) AS recurs")
        )
        .filter("recurs")
    )
    recurring_lines = lookup(lines, recurring_postings, match_keys).select(
        "posting",
        "id",
        "move_id",
        "account_id",
        "balance",
        parse_date("date").alias("date"),
    )
    candidates = materialize(recurring_lines.distinct()).filter("date IS NOT NULL")

    exploded_candidates = candidates.selectExpr(
        "posting",
        f"explode(sequence(date - {within_days}, date + {within_days})) AS date",
        "move_id",
        "id AS announced_id",
        "1 AS announced",
    )
    # Probe rows sort first within an entry, so lines in the same entry do not match each other.
    probe_rows = candidates.withColumn("announced", lit(0))
    with_counts = add_cumulative_measures(
        probe_rows.unionByName(exploded_candidates, allowMissingColumns=True),
        by=["posting", "date"],
        order_by=["move_id", "announced"],
        original_id=running_min("announced_id"),
        twin_count=running_sum("announced"),
    )
    return with_counts.filter("announced = 0 AND twin_count > 0").select(
        "id", "account_id", "date", "balance", "original_id", "twin_count"
    )


def find_posting_outliers(
    journal: DataFrame, min_lines: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Return lines whose absolute amount is over `mad_threshold` MADs above the account median.

    The median and the median absolute deviation (MAD) are both exact. Accounts with fewer than
    `min_lines` lines or a MAD of zero are skipped. Most accounts are processed in one task after a
    single shuffle; only the few hot keys use the multi-pass distributed median.
    """
    eligible_lines = journal.filter("account_id IS NOT NULL AND balance != 0")
    lines = eligible_lines.select("id", "account_id", "balance")
    deviation = (F.abs("balance") - col("usual_size")).cast(MONEY)

    def add_median_and_mad(
        df: DataFrame, median_fn: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        with_median = median_fn(
            df.withColumn("usual_size", F.abs("balance")), "usual_size"
        )
        return median_fn(
            with_median.drop("count").withColumn("spread", F.abs(deviation)), "spread"
        )

    hot_keys = find_hot_keys(lines, "account_id")
    is_hot_key = col("account_id").isin(hot_keys)
    with_stats = add_median_and_mad(
        lines.filter(~is_hot_key).repartition("account_id").distinct(),
        _compute_local_median,
    )
    if hot_keys:
        hot_key_lines = materialize(lines.filter(is_hot_key).distinct())
        with_stats = with_stats.unionByName(
            add_median_and_mad(hot_key_lines, _compute_distributed_median)
        )
    is_outlier = (col("spread") > 0) & (deviation > mad_threshold * col("spread"))
    return with_stats.filter((col("count") >= min_lines) & is_outlier).select(
        *lines.columns,
        "usual_size",
        "spread",
        ratio(deviation, "spread").alias("score"),
    )


def _compute_local_median(lines: DataFrame, column: str) -> DataFrame:
    """Replace `column` with its lower median per account, and add the account's row `count`."""
    ordered_window = Window.partitionBy("account_id").orderBy(column)
    account_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "place": row_number().over(ordered_window),
        "count": count("*").over(account_window),
    }
    median = F.min(when(2 * col("place") >= col("count"), col(column))).over(
        account_window
    )
    return lines.withColumns(rank_cols).withColumn(column, median).drop("place")


def _compute_distributed_median(lines: DataFrame, column: str) -> DataFrame:
    """Compute the same result as `_compute_local_median` for accounts too large for one task."""
    medians = materialize(lower_median(lines, ["account_id"], column))
    return lookup(lines.drop(column), medians, "account_id")
