from corpus_pipeline import STAGES, run
from ledgerloom.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    collect_row_counts,
    create_corpus,
    mutate_text,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(100, 12)
    passage = generate_text(101, 60)
    texts = {n: generate_text(n, 200) for n in range(12)}
    with_footer = {n: f"{texts[n]}\n{footer}" for n in range(5)}
    duplicates = {20: texts[6], 21: mutate_text(texts[7], 0, 2)}
    with_passage = {
        30: f"{generate_text(30, 90)} {passage} x",
        31: f"y {passage} {generate_text(31, 90)}",
    }
    low_quality = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(40, 90).replace(" ", "### ")], start=40
        )
    )
    with_null_id = {None: texts[8]}
    rows = list(
        (
            texts | with_footer | duplicates | with_passage | low_quality | with_null_id
        ).items()
    )
    docs_df = original_df = create_corpus(spark, [*rows, rows[0]])

    texts |= with_null_id | with_passage | {4: with_footer[4]}
    without_passage = {31: f"y {generate_text(31, 90)}"}
    expected_by_stage = [
        texts | with_footer | duplicates,
        texts | duplicates,
        texts,
        texts | without_passage,
    ]
    for (_, run_stage), expected in zip(STAGES, expected_by_stage):
        docs_df = materialize(run_stage(spark, docs_df, str(tmp_path)))
        actual = collect_row_counts(docs_df, "doc_id", "text", "n_chars")
        assert actual == {
            (n, text, len(text)): 1 + (n == 0) for n, text in expected.items()
        }
        assert_columns_untouched(docs_df, original_df)

    pieces_df = STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert {doc_id for (doc_id,) in collect_row_counts(pieces_df, "doc_id")} == set(
        texts
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
