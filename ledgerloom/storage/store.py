"""A folder of named Parquet tables that any other tool can read."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from ledgerloom.errors import InputError
from ledgerloom.schemas import to_ddl
from ledgerloom.storage.paths import SharedPath
from ledgerloom.storage.scratch import create_scratch_folder

# Some clusters disable the _SUCCESS marker, but `has` depends on it.
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class TableStore:
    """Stores one folder per table under `location`, or in scratch space if no location is given.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        if location == "":
            raise InputError("The target location is empty")
        self.spark = spark
        self.root = (
            create_scratch_folder(spark)
            if location is None
            else SharedPath(spark, location)
        )

    def section(self, name: str) -> "TableStore":
        """Return a nested store rooted at the subfolder `name`."""
        return TableStore(self.spark, str(self.root / name))

    def setting(
        self, name: str, default_factory: Callable[[], dict] | None = None
    ) -> dict:
        """Read a persisted, write-once setting, initialized by `default_factory` on first use."""
        file = self.root / "_settings" / f"{name}.json"
        if default_factory and not file.exists():
            file.create(json.dumps(default_factory()))
        return json.loads(file.read_text())

    def has(self, table: str) -> bool:
        """Return whether the last `replace` of this table completed successfully."""
        return (self.root / table / "_SUCCESS").exists()

    def read(self, table: str, schema: dict[str, str] | None = None) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(schema)) if schema else self.spark.read
        return reader.parquet(str(self.root / table))

    def read_or_empty(self, table: str, schema: dict[str, str]) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table, schema)
            if (self.root / table).exists()
            else self.empty(schema)
        )

    def empty(self, schema: dict[str, str]) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the reloaded table.

        Set `arranged` to skip the shuffle when each task already holds only a few table partitions.
        """
        output_df = df if arranged else rebalance_for_write(df, partition_by)
        self._overwrite(table, output_df, partition_by, "static")
        return self.spark.read.schema(df.schema).parquet(str(self.root / table))

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        writer = rebalance_for_write(df, partition_by).write
        writer.parquet(str(self.root / table), mode="append", partitionBy=partition_by)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        partitions: Collection[int | str],
        arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions with `df`, leaving other partitions' files untouched.

        `df` may read from the table itself: old files are kept until all new ones are written.
        See `replace` for `arranged`.
        """
        if not partitions:
            return
        observation = Observation()
        output_df = df if arranged else rebalance_for_write(df, partition_by)
        observed_df = output_df.observe(
            observation, collect_set(partition_by).alias("partitions")
        )
        self._overwrite(table, observed_df, partition_by, "dynamic")
        # Dynamic overwrite skips partitions that receive no rows, so clear them explicitly.
        stale_partitions = set(partitions).difference(observation.get["partitions"])
        self.clear_partitions(table, partition_by, stale_partitions)

    def clear_partitions(
        self, table: str, partition_by: str, partitions: Collection[int | str]
    ) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        folders = {f"{partition_by}={partition}" for partition in partitions}
        for folder in folders.intersection((self.root / table).names()):
            schema = dict(self.read(f"{table}/{folder}").dtypes)
            self.replace(f"{table}/{folder}", self.empty(schema))

    def _overwrite(
        self, table: str, df: DataFrame, partition_by: str | None, mode: str
    ) -> None:
        writer = df.write.option("partitionOverwriteMode", mode).option(
            _MARK_SUCCESS, True
        )
        writer.parquet(
            str(self.root / table), mode="overwrite", partitionBy=partition_by
        )


def rebalance_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance so that small partitions get one file and large ones are split across tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df
