"""Streaming job that routes journal lines to their statement tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from ledgerloom.functions.labels import statement_table
from ledgerloom.ledger.actuals import classify_actuals
from ledgerloom.ledger.statements import as_ledger, split_measures
from ledgerloom.schemas import STATEMENT, STATEMENT_TABLES
from ledgerloom.streaming.job import StreamJob

UNROUTED = "unrouted"


class StatementRouter(StreamJob):
    """Classifies each line and appends it to one of the four statement tables, or to 'unrouted'.

    The five tables are the partitions `statements/destination=<table>`, so one pass writes them all
    without a shuffle. Each batch has its own subpartition, which is overwritten on replay.
    """

    name = "statements"
    reads = "journal_lines"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lines_df = split_measures(as_ledger(classify_actuals(stream_df, self.mapping)))
        return lines_df.withColumn(
            "destination", coalesce(statement_table(), lit(UNROUTED))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        (
            batch_df.withColumn("batch", lit(batch_id))
            .write.partitionBy("destination", "batch")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(str(self.store.root / self.name), mode="overwrite")
        )

    def table(self, destination: str) -> DataFrame:
        """Read one of the five destination tables."""
        partition_path = f"{self.name}/destination={destination}"
        return self.store.read_or_empty(partition_path, STATEMENT).drop("batch")

    def read(self) -> DataFrame:
        tables = [
            self.table(destination).selectExpr(f"'{destination}' AS destination", "*")
            for destination in (*STATEMENT_TABLES, UNROUTED)
        ]
        return reduce(DataFrame.union, tables)
