"""Running totals, ranks and medians over groups of any size.

A standard window sorts each group in one task, which fails for a skewed key such as the busiest
bank account, or for a running total over the whole journal. This module range-partitions large
groups into slices using sampled boundaries. The window runs within each slice, and a small table
of slice totals supplies the offset from preceding slices. The rows are shuffled once.

Rows equal to a boundary form their own slice. They all share one result, taken from the slice
totals, so they can be spread across tasks however many ties there are.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgerloom.functions.money import zero_if_null
from ledgerloom.session import shuffle_partitions
from ledgerloom.storage.scratch import materialize

CUTS_PER_PARTITION = 16
# Each boundary is chosen from this many sampled rows, which keeps slices roughly equal in size.
_SAMPLES_PER_BOUNDARY = 4


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results can be re-aggregated and combined pairwise."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False


def _add(left: Column, right: Column) -> Column:
    return zero_if_null(left) + zero_if_null(right)


def running_sum(value: Column | str) -> Measure:
    """Sum through the current row and its ties, treating nulls as 0."""
    return Measure(value, F.sum, _add)


def running_count() -> Measure:
    """Count rows through the current row and its ties. Without ties, this equals the rank."""
    return running_sum(lit(1))


def running_min(value: Column | str) -> Measure:
    """Take the minimum through the current row and its ties."""
    return Measure(value, F.min, least)


def running_max(value: Column | str) -> Measure:
    """Take the maximum through the current row and its ties."""
    return Measure(value, F.max, greatest)


def group_sum(value: Column | str) -> Measure:
    """Sum over the row's entire group, treating nulls as 0."""
    return Measure(value, F.sum, _add, whole_group=True)


def add_cumulative_measures(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add a column per measure, equivalent to a window partitioned `by` and sorted by `order_by`.

    The order is ascending with nulls first. `df` is scanned to count rows, sample keys and compute
    the result, and again for slice totals if any group is large. Materialize it first if it is
    expensive to compute.
    """
    keyed = df.withColumn("_position", struct(*by, *order_by))
    slice_exprs = _sample_slice_boundaries(keyed, by)
    if slice_exprs is None:
        return _apply_window_measures(df, by, order_by, measures)
    in_split_group, slice_id = slice_exprs
    sliced = keyed.withColumn("_slice", zero_if_null(when(in_split_group, slice_id)))
    # Safe to broadcast: at most three rows per boundary, so it scales with parallelism, not data size.
    offsets = broadcast(
        _compute_slice_offsets(sliced.filter(in_split_group), by, measures)
    )
    join_condition = (col("_slice") == col("_of_slice")) & (
        struct(*by) == col("_of_group")
    )

    partition_cols = ("_part", "_slice", *by)
    running_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_boundary = _is_boundary_slice()

    def build_measure_column(name: str, measure: Measure) -> Column:
        offset = col(f"_carried_{name}")
        slice_agg = measure.aggregate(measure.value).over(
            full_window if measure.whole_group else running_window
        )
        offset_includes_slice = (
            offset.isNotNull() if measure.whole_group else is_boundary
        )
        return measure.combine(offset, when(~offset_includes_slice, slice_agg)).alias(
            name
        )

    # Sorting by a hash first lets the sort distinguish most slices without comparing their keys.
    partition_hash = xxhash64("_slice", *by, when(is_boundary, spark_partition_id()))
    return (
        sliced.withColumn("_part", partition_hash)
        .repartition("_part")
        .join(offsets, join_condition, "left")
        .select(
            *df.columns,
            *[
                build_measure_column(name, measure)
                for name, measure in measures.items()
            ],
        )
    )


def lower_median(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact median of `value_col` and the row `count` for each group.

    For even counts the lower middle value is used, so the median always occurs in the data.
    """
    ranked = add_cumulative_measures(
        df, by, [value_col], _through=running_count(), _count=group_sum(lit(1))
    )
    upper_half = ranked.filter("2 * _through >= _count")
    return upper_half.groupBy(*by).agg(
        F.min(value_col).alias(value_col), F.max("_count").alias("count")
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys whose row count exceeds half the average shuffle partition size.

    There are always fewer than two such keys per shuffle partition.
    """
    counts = materialize(df.groupBy(key).count())
    rows_per_partition = (
        counts.agg(F.sum("count")).first()[0] or 0
    ) / shuffle_partitions(df.sparkSession)
    return [
        row[key]
        for row in counts.filter(col("count") > rows_per_partition / 2).collect()
    ]


def _apply_window_measures(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    running_window = Window.partitionBy(*by).orderBy(*order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_measure_column(measure: Measure) -> Column:
        window_agg = measure.aggregate(measure.value).over(
            full_window if measure.whole_group else running_window
        )
        return measure.combine(lit(None), window_agg)

    return df.withColumns(
        {name: build_measure_column(measure) for name, measure in measures.items()}
    )


def _is_boundary_slice() -> Column:
    return expr("_slice % 2 = 1")


def _sample_slice_boundaries(
    keyed: DataFrame, by: Sequence[str]
) -> tuple[Column, Column] | None:
    """Sample boundaries for groups larger than a slice, and build expressions to assign slices.

    The first expression is true if the row's group is split. The second is the row's slice ID: odd
    on a boundary, even between boundaries. The boundary count scales with the number of shuffle
    partitions. Return None if no group needs splitting.
    """
    sample_size = (
        shuffle_partitions(keyed.sparkSession)
        * CUTS_PER_PARTITION
        * _SAMPLES_PER_BOUNDARY
    )
    group_hash = f"xxhash64({', '.join(['0', *by])})"
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy("_position"))
    sample = (
        keyed.sample(sample_size / max(keyed.count(), sample_size), seed=0)
        .selectExpr("_position", f"{group_hash} AS _group")
        .withColumn("_place", row_number)
        .filter(col("_place") % _SAMPLES_PER_BOUNDARY == 0)
        .selectExpr("to_json(_position)", "_group")
        .collect()
    )
    if not sample:
        return None
    json_keys, split_groups = zip(*set(sample))
    boundary_schema = ArrayType(keyed.schema["_position"].dataType)
    boundaries = sort_array(from_json(lit(f"[{','.join(json_keys)}]"), boundary_schema))
    sort_key = col("_position")

    def advance_search(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    def to_slice_id(index: Column) -> Column:
        return 2 * index - get(boundaries, index - 1).eqNullSafe(sort_key).cast("int")

    step_sizes = lit([2**power for power in reversed(range(len(sample).bit_length()))])
    binary_search = F.aggregate(step_sizes, lit(0), advance_search, to_slice_id)
    return (
        expr(f"{group_hash} IN ({', '.join(map(str, set(split_groups)))})"),
        binary_search,
    )


def _compute_slice_offsets(
    sliced: DataFrame, by: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """Compute each measure's offset for every slice of a split group.

    The offset aggregates the preceding slices, plus the slice itself if it is a boundary slice.
    For whole-group measures it aggregates all slices.
    """
    totals = sliced.groupBy(*by, "_slice").agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    # The last key is always true. It avoids Spark's unpartitioned window warning on these few rows.
    running_window = Window.partitionBy(*by, expr("_slice >= 0")).orderBy("_slice")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_offset_column(name: str, measure: Measure) -> Column:
        merged = measure.aggregate(name)
        if measure.whole_group:
            return merged.over(full_window)
        return when(_is_boundary_slice(), merged.over(running_window)).otherwise(
            merged.over(preceding_window)
        )

    return totals.select(
        struct(*by).alias("_of_group"),
        col("_slice").alias("_of_slice"),
        *[
            build_offset_column(name, measure).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ],
    )
