"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py DATA OUTPUT

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns and recompute `n_chars` where text was removed.
See each operator's documentation for how it handles nulls, empty texts and duplicate rows.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from ledgerloom.llm.corpus import configure_python_tasks
from ledgerloom.llm.jaccard import keep_one_per_component
from ledgerloom.llm.line_dedup import drop_shared_lines
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.pigeonhole import Similarity
from ledgerloom.llm.quality import filter_by_quality
from ledgerloom.llm.substring_dedup import drop_duplicate_substrings
from ledgerloom.session import get_session
from ledgerloom.sources.tables import table_path
from ledgerloom.storage.scratch import staged


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their language and source."""
    return filter_by_quality(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more documents, keeping them only in the newest one."""
    configure_python_tasks(spark)
    return _recompute_n_chars(drop_shared_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the oldest document in each cluster of exact and near duplicates."""
    configure_python_tasks(spark)
    return keep_one_per_component(docs, Similarity(shingle_words=5, percent=80))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines and 50-word passages, keeping the first occurrence."""
    configure_python_tasks(spark)
    return _recompute_n_chars(drop_duplicate_substrings(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks, with token ids, into training sequences."""
    configure_python_tasks(spark)
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is stored as Parquet under
    spark.checkpoint.dir and read back, so a lost executor costs only its running tasks.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = staged(partial(stage, spark))(docs, sf_dir)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(get_session(), sys.argv[1]).write.parquet(sys.argv[2])
