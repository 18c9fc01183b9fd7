"""Deduplication for streams in which the same row may be delivered many times."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_arrivals(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `key` with no watermark. Rows sharing a key must be identical.

    On a stream, Spark shuffles all duplicates of a key to one task without partial aggregation.
    To limit skew, duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key)
    )
