"""Corpus jobs that process the documents, labels, embeddings or pages in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    split,
    substring_index,
)

from ledgerloom.llm import bpe, language, line_dedup, packing, quality, toxicity, warc
from ledgerloom.llm.corpus import join_annotations, configure_python_tasks
from ledgerloom.llm.jaccard import JaccardJoin
from ledgerloom.llm.neighbours import build_index
from ledgerloom.llm.pigeonhole import Similarity
from ledgerloom.llm.substring_dedup import dedup_substrings
from ledgerloom.sources.tables import table_path
from ledgerloom.storage.scratch import create_scratch_folder


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated, bitmap = join_annotations(docs, line_dedup.keep_bitmaps(docs))
    text = coalesce("text", lit(""))
    return annotated.select(
        "doc_id",
        size(split(text, "\n")).cast("long").alias("n_lines"),
        coalesce(bitmap["n_dropped"], lit(0)).cast("long").alias("n_dropped"),
        sha2(line_dedup.filter_lines_by_bitmap(text, bitmap["keep"]), 256).alias(
            "kept_sha256"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    assessed = quality.assess_quality(_read_table(spark, data_dir, "documents"))
    failed = array_join("failed", ",").alias("failed_signals")
    return assessed.select("doc_id", *quality.COUNTS, "base_failed", "kept", failed)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.9 on three-word shingles)."""
    join = JaccardJoin(
        _read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, percent=90),
    )
    return join.components().select("doc_id", "n_shingles", "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence, offset and token id checksum."""
    docs = _read_table(spark, data_dir, "documents")
    pieces = (
        packing.split_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return packing.assign_to_sequences(pieces, packing.estimate_shard_count(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = toxicity.fit_toxicity(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    return bpe.encode_documents(
        _read_table(spark, data_dir, "documents"), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "shared_bytes",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines and passages, keeping first occurrences, and report removed spans."""
    return dedup_substrings(_read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = _read_table(spark, data_dir, "embeddings")
    k = 20
    index = build_index(vectors)
    return index.search(vectors.filter("vec_id % 20 = 0"), k, index.calibrate(k))


def archive_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in `target` or scratch space, then read the records back."""
    target = target or str(create_scratch_folder(spark) / "archives")
    warc.write_archives(_read_table(spark, data_dir, "pages"), target)
    return warc.read_archives(spark, target, payloads=False).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    configure_python_tasks(spark)
    return spark.read.parquet(table_path(data_dir, table))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
