"""Upserts into a Parquet table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from ledgerloom.operators.lookup import lookup
from ledgerloom.operators.ranking import get_latest_records
from ledgerloom.session import shuffle_partitions
from ledgerloom.storage.store import TableStore


def hash_bucket(store: TableStore, table: str, key: str) -> Column:
    """Hash `key` into a bucket. The bucket count is the first writer's shuffle partition count."""
    num_buckets = store.setting(
        table, lambda: {"buckets": shuffle_partitions(store.spark)}
    )["buckets"]
    return pmod(xxhash64(key), lit(num_buckets))


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned into buckets, so that a write overwrites only the affected buckets.

    `bucket` must depend only on the key, take a bounded number of integer values and stay the
    same for the lifetime of the table. All writes are idempotent.
    Writes scan their input more than once, so materialize it first if it is expensive to compute.
    """

    store: TableStore
    name: str
    layout: dict[str, str]
    key: Sequence[str]
    bucket: Column

    def load(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self.store.replace(self.name, self._bucketed(df), partition_by="bucket")

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given buckets."""
        df = self.store.read_or_empty(self.name, {**self.layout, "bucket": "int"})
        if buckets is not None:
            df = df.filter(col("bucket").isin(*buckets))
        return df.drop("bucket")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """Return the distinct buckets that the given keys map to."""
        return [row[0] for row in keys.select(self.bucket).distinct().collect()]

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching the given keys."""
        return self._match(self.read(self.buckets_of(keys)), keys, "left_semi")

    def upsert(self, df: DataFrame) -> list[int]:
        """Upsert `df`, replacing all rows with matching keys. Return the affected buckets."""
        return self.replace_keys(df, df)

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> list[int]:
        """Delete the rows matching `keys` and insert `df`. Return the affected buckets."""
        buckets = self.buckets_of(keys)
        unchanged = self._match(self.read(buckets), keys, "left_anti")
        self.replace_buckets(buckets, unchanged.unionByName(df.select(*self.layout)))
        return buckets

    def keep_newest(self, df: DataFrame, by: Sequence[str]) -> None:
        """For each key in `df`, keep only the latest existing or incoming row, ordered by `by`."""
        buckets = self.buckets_of(df)
        existing = self.read(buckets)
        candidates = self._match(existing, df, "left_semi").unionByName(
            df.select(*self.layout)
        )
        unchanged = self._match(existing, df, "left_anti")
        self.replace_buckets(
            buckets, unchanged.unionByName(get_latest_records(candidates, self.key, by))
        )

    def replace_buckets(self, buckets: Sequence[int], df: DataFrame) -> None:
        """Overwrite the given buckets with `df`."""
        self.store.replace_partitions(self.name, self._bucketed(df), "bucket", buckets)

    def _match(self, existing: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        # Wrap the key in a struct for a null-safe join: null struct fields compare as equal.
        join_key = struct(*self.key)
        distinct_keys = keys.select(join_key.alias("_key")).distinct()
        return lookup(
            existing.withColumn("_key", join_key), distinct_keys, "_key", how
        ).drop("_key")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.layout, self.bucket.cast("int").alias("bucket"))
