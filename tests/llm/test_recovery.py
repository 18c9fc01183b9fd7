"""Test that tasks that fail or stall mid-run are retried without changing the results."""

import time

import pytest
from pyspark import TaskContext

from ledgerloom.llm.corpus import configure_python_tasks
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.warc import parse_page_id, read_archives, write_archives
from tests.llm.corpora import (
    collect_row_counts,
    create_corpus,
    generate_text,
    with_edge_case_rows,
)


@pytest.fixture
def lose_first_attempts(spark, monkeypatch):
    """Return a callable that makes each Arrow task's first attempt fail after one batch."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("This attempt is lost on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    return lambda: monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_failure)


def test_packing_is_deterministic_across_task_retries(spark, lose_first_attempts):
    docs_df = create_corpus(
        spark, with_edge_case_rows([generate_text(n, 10 * n) for n in range(60)])
    )
    expected = collect_row_counts(pack_documents(docs_df), "*")

    lose_first_attempts()

    assert collect_row_counts(pack_documents(docs_df), "*") == expected


def test_task_retries_write_each_archive_record_once(
    spark, tmp_path, lose_first_attempts
):
    docs_df = create_corpus(spark, [(n, generate_text(n, 20_000)) for n in range(12)])
    pages_df = docs_df.selectExpr("doc_id AS page_id", "source AS url", "text AS html")

    lose_first_attempts()
    write_archives(pages_df, str(tmp_path / "out"), archive_bytes=200_000)

    records_df = read_archives(spark, str(tmp_path / "out"))
    assert collect_row_counts(
        records_df, parse_page_id("record_id")
    ) == collect_row_counts(pages_df, "page_id")


def test_stalled_task_times_out_and_is_retried(spark, request):
    timeout_key = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"
    spark.conf.set(timeout_key, "10")
    request.addfinalizer(lambda: spark.conf.unset(timeout_key))
    configure_python_tasks(spark)

    def stall_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            time.sleep(40)
        else:
            yield from batches

    assert (
        spark.range(0, 5, 1, 1).mapInArrow(stall_first_attempt, "id long").count() == 5
    )
