"""Test the corpus jobs on sample tables, using reference SQL or scoring on held-out rows."""

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.__main__ import main
from ledgerloom.sqlspec import load_specs
from tests.llm.corpora import collect_row_counts
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["shared_line_removal", "near_copy_components", "archive_round_trip"]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir), load_specs()[name], sample_dir
    )


def test_quality_verdicts_match_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    assert set(
        collect_row_counts(verdicts_df.join(labels_df, "doc_id"), "quality", "kept")
    ) == {(0, False), (1, True)}


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = collect_row_counts(held_out_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = queries.language_predictions(spark, sample_dir).where("held_out")
    assert (
        held_out_df.join(docs_df, "doc_id")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.99
    )


def test_nearest_neighbours_meet_recall_target(spark, large_dir):
    embeddings_pdf = spark.read.parquet(f"{large_dir}/embeddings.parquet").toPandas()
    ids = embeddings_pdf["vec_id"].to_numpy()
    vectors = np.float64(np.stack(embeddings_pdf["embedding"]))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest_ids = ids[np.argsort(-scores, axis=1)[:, :20]]
    exact_pairs = {
        (query_id, vec_id)
        for query_id, row in zip(ids, nearest_ids)
        if query_id % 20 == 0
        for vec_id in row
    }
    approx_pairs = set(
        collect_row_counts(
            queries.nearest_neighbours(spark, large_dir), "query_id", "vec_id"
        )
    )
    assert len(approx_pairs) == len(exact_pairs)
    assert len(approx_pairs & exact_pairs) >= 0.9 * len(exact_pairs)


def test_cli_writes_tightly_packed_pieces(spark, sample_dir, tmp_path):
    main(["packed_pieces", sample_dir, str(tmp_path / "pieces")], spark)
    pieces_df = spark.read.parquet(str(tmp_path / "pieces"))
    assert (
        pieces_df.selectExpr("sum(length) / count(DISTINCT sequence_id)").first()[0]
        > 0.99 * 1024
    )
