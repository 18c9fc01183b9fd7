"""Select the latest or top N rows per group without shuffling the whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)


def get_latest_records(
    df: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the row with the greatest values in the `by` columns."""
    value_columns = [name for name in df.columns if name not in key]
    latest_row = max_by(struct(*value_columns), struct(*by))
    return df.groupBy(*key).agg(latest_row.alias("_row")).select(*key, "_row.*")


def get_top_n_distinct(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top `places` distinct rows per group, with their rank in `place`.

    `order_by` must leave no ties between distinct rows. Each input partition is first filtered to
    its own top rows, including duplicates, so only those are shuffled and deduplicated.
    """
    partition_window = Window.partitionBy("_partition", *by).orderBy(*order_by)
    group_window = Window.partitionBy(*by).orderBy(*order_by)
    candidates = (
        df.withColumn("_partition", spark_partition_id())
        .withColumn("place", dense_rank().over(partition_window))
        .filter(col("place") <= places)
        .drop("_partition", "place")
        .distinct()
    )
    return candidates.withColumn("place", row_number().over(group_window)).filter(
        col("place") <= places
    )
