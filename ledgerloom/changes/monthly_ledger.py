"""A line-level ledger partitioned by month, so changes rewrite only the affected partitions."""

from collections.abc import Collection, Mapping
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    isnull,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from ledgerloom.changes.feed import (
    CHANGE_ORDER,
    LINE_STATE_SCHEMA,
    NULL_CHANGE_COLUMNS,
    get_active_lines,
)
from ledgerloom.functions.dates import month_of, parse_date
from ledgerloom.functions.money import total
from ledgerloom.ledger.actuals import classify_actuals
from ledgerloom.ledger.statements import as_ledger, build_ledger
from ledgerloom.operators.lookup import lookup
from ledgerloom.schemas import ACTUALS, JOURNAL_FIELDS, LEDGER
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.store import TableStore, rebalance_for_write
from ledgerloom.storage.versioned import VersionedTable

# Approximate number of ledger lines that a task can sort without spilling.
LINES_PER_TASK = 500_000
_ID_BUCKETS = 1024
_SKEW_THRESHOLD = 10_000

_TABLE = "ledger_by_month"
_LINE_INDEX_SCHEMA = {
    **{name: LINE_STATE_SCHEMA[name] for name in ("id", *CHANGE_ORDER)},
    "periods": "array<string>",
}


class MonthlyLedger:
    """The ledger, partitioned by `period`: a month as yyyy-MM, or 'undated'.

    A narrow index table records each line's latest change and every period it has appeared in.
    The index identifies stale changes and the partitions to read without scanning the ledger.
    """

    def __init__(self, store: TableStore, mapping: DataFrame):
        self._store = store
        self._mapping = mapping
        self._lines = VersionedTable(
            store, "line_whereabouts", _LINE_INDEX_SCHEMA, CHANGE_ORDER
        )

    def exists(self) -> bool:
        return self._store.has(_TABLE) and self._lines.exists()

    def load(self, journal: DataFrame, plans: DataFrame) -> None:
        """Rebuild the ledger and its index from a full extract, deduplicating journal lines."""
        dated_lines = journal.select(*JOURNAL_FIELDS, _line_period().alias("period"))
        sizes, skewed_buckets = _get_partition_stats(dated_lines)
        # Add the labels after the shuffle to reduce shuffle size.
        actuals = classify_actuals(
            _deduplicate_lines(dated_lines, sizes, skewed_buckets), self._mapping
        )
        plan_rows = rebalance_for_write(_with_period(plans), "period").drop("period")
        sorted_rows = _sort_for_write(_with_period(build_ledger(actuals, plan_rows)))
        ledger = self._store.replace(_TABLE, sorted_rows, "period", arranged=True)
        lines = ledger.filter(col("version") == ACTUALS)
        line_index = lines.selectExpr(
            "bigint(id) AS id", *NULL_CHANGE_COLUMNS, "array(period) AS periods"
        )
        self._lines.load(line_index, sum(sizes.values()))

    def apply(self, states: DataFrame) -> list[str]:
        """Merge the line states into the ledger and return the periods that were rewritten.

        A line's new period is indexed before the ledger is rewritten, so the index stays complete
        if a run is interrupted. Rerunning the same batch completes the update.
        """
        change_version = struct(*CHANGE_ORDER)
        index_entries = self._lines.find(states).select(
            "id", "periods", change_version.alias("known")
        )
        new_period = array(_line_period())
        merged_periods = array_union(coalesce("periods", new_period), new_period)
        updates = materialize(
            states.join(index_entries, "id", "left")
            .filter(isnull("known") | (change_version >= col("known")))
            .withColumns({"earlier_periods": col("periods"), "periods": merged_periods})
        )
        self._lines.merge(updates, found=updates.select("id", "known.*"))
        incoming = _with_period(
            as_ledger(classify_actuals(get_active_lines(updates), self._mapping))
        )

        changed_keys = updates.selectExpr(
            "string(id) AS id", "explode(periods) AS period"
        )
        previous_periods, target_periods = _get_affected_periods(updates)
        existing = self.read()
        is_actuals = col("version").eqNullSafe(ACTUALS)
        # Target periods are rewritten anyway, so only check the others for stale lines.
        is_candidate = col("period").isin(previous_periods - target_periods)
        candidates = existing.filter(is_actuals & is_candidate)
        stale_lines = lookup(
            candidates, changed_keys.filter(is_candidate), ["id", "period"], "semi"
        )
        stale_periods = {
            row.period for row in stale_lines.select("period").distinct().collect()
        }
        periods = sorted(target_periods | stale_periods)

        is_affected = col("period").isin(periods)
        affected = existing.filter(is_affected)
        lines = _replace_lines(
            affected.filter(is_actuals), changed_keys.filter(is_affected), incoming
        )
        plan_rows = rebalance_for_write(affected.filter(~is_actuals), "period")
        sorted_rows = _sort_for_write(lines.unionByName(plan_rows))
        self._store.replace_partitions(
            _TABLE, sorted_rows, "period", periods, arranged=True
        )
        return periods

    def read(self) -> DataFrame:
        return self._store.read(_TABLE, {**LEDGER, "period": "string"})

    def totals(self, rewritten: Collection[str] = ()) -> DataFrame:
        """Return control totals per month, version and statement, flagging `rewritten` periods."""
        return (
            self.read()
            .groupBy(month_of(), "version", "statement")
            .agg(
                count("*").alias("row_count"),
                total("balance").alias("amount"),
                bool_or(col("period").isin(*rewritten)).alias("rewritten"),
            )
        )


def _get_affected_periods(updates: DataFrame) -> tuple[set[str], set[str]]:
    """Return the previous periods of all changed lines and the target periods of active ones."""
    transitions = updates.select(
        explode_outer("earlier_periods").alias("earlier"),
        when(~col("deleted"), _line_period()).alias("receiving"),
    )
    previous, target = transitions.agg(
        collect_set("earlier"), collect_set("receiving")
    ).first()
    return set(previous), set(target)


def _arranged(lines: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Repartition lines evenly on a new `_task` partition id, using the row count of each period.

    Periods are assigned consecutive offset ranges, and the total range is split into equal
    partitions. A line's id hash determines its offset within its period. Unlike range
    partitioning, this needs no sampling pass.

    Rows with the same period and id are co-located, and each partition spans few periods. One
    shuffle therefore serves both for matching lines (with `_task` among the keys) and for writing.
    """
    spark = lines.sparkSession
    total_rows = sum(sizes.values())
    periods = sorted(sizes)
    num_partitions = max(
        ceil(total_rows / LINES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    lengths = [sizes[period] for period in periods]
    starts = [0, *accumulate(lengths)][:-1]
    period_ranges = spark.createDataFrame(
        pa.table({"period": periods, "_start": starts, "_length": lengths}),
        "period string, _start bigint, _length bigint",
    )
    offset = col("_start") + pmod(xxhash64("id"), "_length")
    return (
        lines.join(broadcast(period_ranges), "period", "left")
        .select(
            *lines.columns,
            (offset * num_partitions / max(total_rows, 1)).cast("int").alias("_task"),
        )
        .repartitionById(num_partitions, "_task")
    )


def _get_partition_stats(lines: DataFrame) -> tuple[dict[str, int], set[int]]:
    """Return the row count per period and the id hash buckets that are skewed by duplicates.

    A skewed bucket counts as average-sized, since it is deduplicated before repartitioning.
    """
    avg_size = F.ceil(F.sum("count").over(Window.partitionBy("period")) / _ID_BUCKETS)
    buckets = (
        lines.groupBy("period", _id_bucket().alias("cell"))
        .count()
        .withColumn("usual", avg_size)
    )
    is_skewed = col("count") > col("usual") + _SKEW_THRESHOLD
    size = F.sum(when(is_skewed, col("usual")).otherwise(col("count")))
    skewed_buckets = collect_list(when(is_skewed, col("cell")))
    stats = (
        buckets.groupBy("period")
        .agg(size.alias("size"), skewed_buckets.alias("crowded"))
        .collect()
    )
    return {row.period: row.size for row in stats}, {
        bucket for row in stats for bucket in row.crowded
    }


def _deduplicate_lines(
    lines: DataFrame, sizes: Mapping[str, int], skewed_buckets: set[int]
) -> DataFrame:
    """Deduplicate the lines and repartition them for writing.

    A heavily duplicated line would skew its partition, so `skewed_buckets` are deduplicated
    first, where map-side aggregation can drop the duplicates.
    """
    if skewed_buckets:
        is_skewed = _id_bucket().isin(skewed_buckets)
        lines = lines.filter(~is_skewed).union(lines.filter(is_skewed).distinct())
    return _arranged(lines, sizes).drop("period").distinct().drop("_task")


def _replace_lines(
    existing: DataFrame, stale_keys: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Drop existing lines matching `stale_keys` on period and id, add `incoming`, and repartition.

    An anti join too large to broadcast would shuffle the existing lines a second time. Instead,
    the stale keys are unioned with the lines as delete markers: rows where `_new` is null.
    """
    lines = existing.withColumn("_new", lit(False)).unionByName(
        incoming.withColumn("_new", lit(True))
    )
    combined = lines.unionByName(
        stale_keys.filter("id IS NOT NULL"), allowMissingColumns=True
    )
    line_window = Window.partitionBy("id", "period", "_task")
    return (
        _arranged(combined, dict(combined.groupBy("period").count().collect()))
        .withColumn(
            "_marks", count("*").over(line_window) - count("_new").over(line_window)
        )
        .filter("_new OR _marks = 0")
        .select(*existing.columns)
    )


def _sort_for_write(df: DataFrame) -> DataFrame:
    """Cluster each account's rows so that labels compress well, on disk and in the next shuffle."""
    return df.sortWithinPartitions("period", "version", "account_code")


def _id_bucket() -> Column:
    return pmod(xxhash64("id"), lit(_ID_BUCKETS))


def _period(day: Column) -> Column:
    return coalesce(substring(day.cast("string"), 1, 7), lit("undated"))


def _line_period() -> Column:
    """Extract a journal line's period from its raw date string, avoiding date formatting."""
    return _period(when(parse_date("date").isNotNull(), col("date")))


def _with_period(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("period", _period(col("date")))
