"""Shared infrastructure for streaming jobs: file source, checkpointing and query execution."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.books import LedgerDataset
from ledgerloom.schemas import MAPPING, to_ddl
from ledgerloom.sources.tables import INPUT_TABLES
from ledgerloom.storage.scratch import scratch_scope, materialize
from ledgerloom.storage.store import TableStore

# Settings for jobs whose state grows with the input: RocksDB with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Jobs with little state use few partitions, since each state partition writes a file per batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the schema of the given input table."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


class StreamJob(ABC):
    """Base class for resumable streaming jobs that write tables and checkpoints to one store.

    Spark replays the last batch after a failure, so `write_batch` must be idempotent. `reads` names
    the input table whose schema the stream uses. `settings` apply only to this job's query.
    """

    name: str
    reads: str
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, store: TableStore, books: LedgerDataset):
        """Initialize the job. `books` supplies the tables that remain static while it runs."""
        self.store = store
        self.books = books
        self.state = store.section(f"_state/{self.name}")

    @cached_property
    def mapping(self) -> DataFrame:
        """Return the mapping snapshot from the job's first run, as stored results depend on it."""
        if not self.state.has("mapping"):
            self.state.replace("mapping", self.books.mapping)
        return self.state.read("mapping", MAPPING)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of `transform`'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from the stored tables."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, using `trigger_interval` if set, or else `availableNow`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                if self.output_mode != "append":
                    # State is committed as the output is consumed, so consume it fully, only once.
                    batch_df = materialize(batch_df, self.store.spark)
                self.write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.state.root / "progress"))
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with _override_settings(stream_df.sparkSession, self.settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
