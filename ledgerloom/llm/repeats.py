"""Find rows with a duplicate 64-bit `digest` in a single shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, count


def mask_repeated_digests(digests: np.ndarray) -> pa.Array:
    """Build a batch's `digest` column, nulling out each value from its third occurrence onwards.

    Masked rows are known duplicates, and the first two occurrences are enough to detect duplicates
    across batches. This limits skew, as a hot digest sends at most two rows per batch to its task.
    Retried tasks must see the same batches, which holds after a scan or a sort.
    """
    order = np.argsort(digests)
    sorted_digests = digests[order]
    null_mask = np.zeros(len(digests), bool)
    null_mask[order[2:]] = sorted_digests[2:] == sorted_digests[:-2]
    return pa.array(digests.view(np.int64), mask=null_mask)


def repeated(df: DataFrame) -> DataFrame:
    """Return the rows whose digest occurs more than once. Expects a `doc_id` column and a `digest`
    column produced by `mask_repeated_digests`."""
    keyed = df.withColumn("_meeting", coalesce("digest", "doc_id"))
    counted = keyed.withColumn("_met", count("*").over(Window.partitionBy("_meeting")))
    return counted.filter("_met > 1 OR _meeting = doc_id").drop("_meeting", "_met")
