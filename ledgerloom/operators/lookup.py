"""Skew-tolerant joins of a large DataFrame to a lookup table with few rows per key."""

import json
from collections.abc import Sequence
from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from ledgerloom.session import shuffle_partitions
from ledgerloom.storage.scratch import materialize

# Maximum size of a broadcast table, in uncompressed bytes.
BROADCAST_LIMIT = 64 * 1024 * 1024

# A table derived from files up to this size is cheaper to recompute than to materialize.
_RECOMPUTE_LIMIT = 1024 * 1024
_HASH_ENTRY_BYTES = 32
_CELLS_PER_PARTITION = 8

_measured_bytes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join: broadcast if `table` is small, salted otherwise."""
    table, can_broadcast = apply_broadcast_hint(table)
    return (
        rows.join(table, _normalize_join_keys(on), how)
        if can_broadcast
        else salted_join(rows, table, on, how)
    )


def apply_broadcast_hint(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table with a broadcast or merge hint, and whether it fits BROADCAST_LIMIT.

    The actual size is always measured, once per DataFrame. The optimizer's estimate is far too
    high after filters and aggregations, and can be arbitrarily low for files of repetitive text.
    """
    lookup_df = (
        materialize(table) if _estimated_bytes(table) > _RECOMPUTE_LIMIT else table
    )
    if table not in _measured_bytes:
        row_bytes = octet_length(to_json(struct("*"))) + _HASH_ENTRY_BYTES
        _measured_bytes[table] = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    can_broadcast = _measured_bytes[table] <= BROADCAST_LIMIT
    return lookup_df.hint("broadcast" if can_broadcast else "merge"), can_broadcast


def salted_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts skewed keys and replicates their matching lookup rows.

    Join keys are hashed into a few buckets per shuffle partition, and a first pass counts the rows
    in each. A bucket with over half an average partition's rows is salted into average-sized
    buckets. AQE skew handling is not enough: it uses compressed sizes, and duplicate rows compress
    to almost nothing.
    """
    join_keys = _normalize_join_keys(on)
    num_partitions = shuffle_partitions(rows.sparkSession)
    num_buckets = num_partitions * _CELLS_PER_PARTITION
    # Equal keys only hash to the same value if they have the same type on both sides.
    typed_keys = [col(key).cast(rows.schema[key].dataType) for key in join_keys]
    bucket = pmod(xxhash64(*typed_keys), lit(num_buckets)).cast("int")
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    avg_bucket_size = max(sum(bucket_counts.values()) / num_buckets, 1)
    skew_factors = [
        ceil(bucket_counts.get(i, 1) / avg_bucket_size) for i in range(num_buckets)
    ]
    salt_counts = [
        factor if factor > _CELLS_PER_PARTITION // 2 else 1 for factor in skew_factors
    ]
    num_salts = get(from_json(lit(json.dumps(salt_counts)), "array<int>"), bucket)

    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _estimated_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
