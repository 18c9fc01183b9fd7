"""Helpers for joining per-document results back to the corpus while shuffling little text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from ledgerloom.storage.scratch import materialize

# The join key includes a hash of the text, so a result is not applied to a different text that
# incorrectly has the same doc_id.
KEY = ["doc_id", "text_hash"]
KEY_SCHEMA = "doc_id long, text_hash int"

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**18
_BLOOM_FILTER_CAPACITY = 32 * _BLOOM_FILTER_WORDS

_PYTHON_TASK_SETTINGS = {
    # Each task holds several copies of a batch in off-heap memory that Spark does not track.
    # Output that fits in the socket buffer also lets the Python worker resume reading immediately.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # A batch normally takes seconds. A task with a stalled Python worker would hang forever,
    # whereas a failed task is retried.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "120",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


def configure_python_tasks(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB and kill Python workers that are idle for two minutes.

    Settings already configured on the session are not overridden.
    """
    for name, value in _PYTHON_TASK_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def select_keyed_docs(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the KEY columns, `text` and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"), F.hash("text").alias(KEY[1]), "text", *extra_cols
    )


def select_keyed_docs_with_id(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply `select_keyed_docs` and drop rows with a null doc_id."""
    return select_keyed_docs(docs, *extra_cols).filter("doc_id IS NOT NULL")


def nest_as_struct(df: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, Column]:
    """Nest `lookup_df` in one struct column whose name does not collide with any column of `df`.

    Returns the nested DataFrame and its struct column.
    """
    name = "_" * max(map(len, df.columns)) + "other"
    return lookup_df.select(struct("*").alias(name)), col(name)


def split_by_bloom_filter(
    df: DataFrame, members: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose integer `key` may be in `members` and
    rows whose key definitely is not.

    Broadcasts a fixed-size Bloom filter, so more members only raise the false positive rate.
    """
    key_hash = xxhash64(col(key).cast("long"))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    ]
    a, b, c = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    mask = a.bitwiseOR(b).bitwiseOR(c)
    bloom_words = members.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    bloom, entry = nest_as_struct(df, bloom_words)
    might_contain = (entry["word"] == word_index) & (
        entry["bits"].bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(broadcast(bloom), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def fetch_text(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join `text` onto `keys_df`, which must be materialized and have one row per KEY."""
    candidate_docs, _ = split_by_bloom_filter(
        select_keyed_docs_with_id(docs), keys_df, "doc_id"
    )
    return candidate_docs.dropDuplicates(KEY).join(keys_df, KEY)


def join_annotations(
    docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join `docs` to `annotations`, a materialized table with at most one row per KEY.

    Returns the joined DataFrame and its new column: a struct of the annotation's columns, or null.
    Unannotated documents bypass the shuffle unless the annotations exceed the Bloom filter's capacity.
    """
    nested_df, annotation = nest_as_struct(docs, annotations)
    join_condition = (col("doc_id") == annotation["doc_id"]) & (
        F.hash("text") == annotation["text_hash"]
    )
    # A sort-merge join keeps the row order deterministic across task retries.
    nested_df = nested_df.hint("merge")
    if annotations.count() > _BLOOM_FILTER_CAPACITY:
        return docs.join(nested_df, join_condition, "left"), annotation
    candidate_docs, unmatched_docs = split_by_bloom_filter(docs, annotations, "doc_id")
    null_annotation = lit(None).cast(nested_df.schema[0].dataType)
    return (
        candidate_docs.join(nested_df, join_condition, "left").union(
            unmatched_docs.select("*", null_annotation)
        ),
        annotation,
    )


def exclude_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose KEY is not in `excluded_keys`."""
    annotated_docs, annotation = join_annotations(
        docs, materialize(excluded_keys.select(*KEY).distinct())
    )
    return annotated_docs.filter(annotation.isNull()).drop(annotation)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most `limit` rows for model fitting, deterministically by a hash of `key`."""
    sample_hash = xxhash64(key, lit("sample"))
    sampled_df = df.filter(pmod(sample_hash, lit(max(df.count(), 1))) < 2 * limit)
    return sampled_df.orderBy(sample_hash).limit(limit)
