"""A merge-on-read table. Row versions are appended, so write cost scales with the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnotnull, isnull, struct

from ledgerloom.operators.lookup import lookup
from ledgerloom.operators.ranking import get_latest_records
from ledgerloom.storage.store import TableStore

IDS_PER_RANGE = 4_000_000
# A bucket is compacted when its number of change files exceeds this threshold.
MAX_CHANGE_FILES = 32
_MIN_BUCKETS = 64


@dataclass(frozen=True)
class VersionedTable:
    """A table exposing the latest row per bigint `id` according to `order`, with nulls as oldest.

    Base rows are stored in the table `name`, and later versions in `<name>_changes`. Both are
    range-partitioned by id, so a batch reads only the affected ranges.
    Ranges are assigned modulo the bucket count, which bounds the number of buckets for any id
    distribution. All writes are idempotent.
    """

    store: TableStore
    name: str
    layout: dict[str, str]
    order: Sequence[str]

    def exists(self) -> bool:
        return self.store.has(self.name)

    def load(self, df: DataFrame, expected_rows: int) -> None:
        """Overwrite the table. The first load sizes the bucket count for 4x `expected_rows`."""
        num_buckets = max(4 * ceil(expected_rows / IDS_PER_RANGE), _MIN_BUCKETS)
        self.store.setting(
            self.name, lambda: {"ids_per_range": IDS_PER_RANGE, "buckets": num_buckets}
        )
        if (self.store.root / self._changes).exists():
            self.store.replace(self._changes, self._bucketed(df).limit(0), "bucket")
        self.store.replace(self.name, self._bucketed(df), "bucket")

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a `predicate` on `id` and `bucket`."""
        base, changes = (
            self._part(table, predicate) for table in (self.name, self._changes)
        )
        unchanged = lookup(base, changes.select("id").distinct(), "id", "anti")
        return unchanged.unionByName(get_latest_records(changes, ["id"], self.order))

    def find(self, ids: DataFrame) -> DataFrame:
        """Return the current rows for `ids`, which must be materialized with one row per id."""
        return lookup(self.read(self._locate(ids)[1]), ids.select("id"), "id", "semi")

    def merge(self, df: DataFrame, found: DataFrame | None = None) -> None:
        """Upsert the newer rows of `df`, which must be materialized with one row per id.

        To avoid re-reading the table, pass the result of `find` for these rows as `found`. It must
        include at least `id` and the `order` columns.
        """
        buckets, predicate = self._locate(df)
        version = struct(*self.order)
        if found is None:
            found = self._part(self.name, predicate).union(
                self._part(self._changes, predicate)
            )
        versioned_rows = found.filter(isnotnull(self.order[0]))
        latest_versions = versioned_rows.groupBy("id").agg(
            F.max(version).alias("_known")
        )
        is_newer = isnull("_known") | (version > col("_known"))
        updates = df.join(latest_versions, "id", "left").filter(is_newer)
        self.store.append(self._changes, self._bucketed(updates), "bucket")
        self.compact(
            [
                bucket
                for bucket in buckets
                if self._change_files(bucket) > MAX_CHANGE_FILES
            ]
        )

    def compact(self, buckets: Sequence[int]) -> None:
        """Compact these buckets' changes into the base table. Safe to interrupt between steps."""
        if buckets:
            snapshot = self._bucketed(self.read(col("bucket").isin(*buckets)))
            self.store.replace_partitions(self.name, snapshot, "bucket", buckets)
            self.store.clear_partitions(self._changes, "bucket", buckets)

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def _change_files(self, bucket: int) -> int:
        names = (self.store.root / self._changes / f"bucket={bucket}").names()
        return sum(name.endswith(".parquet") for name in names)

    def _part(self, table: str, predicate: Column | None) -> DataFrame:
        df = self.store.read_or_empty(table, {**self.layout, "bucket": "int"})
        return (df if predicate is None else df.filter(predicate)).drop("bucket")

    def _locate(self, ids: DataFrame) -> tuple[list[int], Column]:
        """Return the buckets that these ids map to and a predicate for file pruning."""
        id_stats = ids.agg(collect_set(self._bucket()), F.min("id"), F.max("id"))
        buckets, min_id, max_id = id_stats.first()
        return buckets, col("bucket").isin(*buckets) & col("id").between(min_id, max_id)

    def _bucket(self) -> Column:
        settings = self.store.setting(self.name)
        return expr("int(pmod(id div {ids_per_range}, {buckets}))".format(**settings))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.layout, self._bucket().alias("bucket"))
