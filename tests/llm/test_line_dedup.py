import random
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm.line_dedup import LineDedupConfig, drop_shared_lines, keep_bitmaps
from tests.llm.corpora import (
    assert_columns_untouched,
    collect_row_counts,
    create_corpus,
    ascii_lower,
    generate_text,
    with_edge_case_rows,
)


def brute_force(rows: list[tuple], rule: LineDedupConfig) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= rule.min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        select_canonical = max if rule.keep_newest else min
        return (
            doc_id is None
            or len(doc_ids) < rule.min_docs
            or doc_id == select_canonical(doc_ids)
        )

    return Counter(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "rule", [LineDedupConfig(), LineDedupConfig(0, 2, keep_newest=False)]
)
def test_matches_brute_force_across_partitions_and_batches(spark, fragmented, rule):
    rng = random.Random(0)
    line_pool = [
        *(generate_text(seed, 12) for seed in range(30)),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    formatters = [str, str.title, " {}\t\r".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in [line_pool[0], *rng.choices(line_pool, k=3)]
        )
        for _ in range(60)
    ]
    long_text = "\n".join([*map(str, range(20_000)), line_pool[0], line_pool[0], "end"])
    rows = with_edge_case_rows([long_text, line_pool[0], *texts])
    docs_df = create_corpus(spark, rows)

    result_df = drop_shared_lines(docs_df, rule)

    assert collect_row_counts(result_df, "doc_id", "text") == brute_force(rows, rule)
    assert_columns_untouched(result_df, docs_df)


def test_boilerplate_threshold_counts_documents_not_occurrences(spark):
    boilerplate = generate_text(1, 12)
    rare_line = generate_text(2, 12)
    rows = [
        (doc_id, f"{rare_line}\n{rare_line}\n{boilerplate}\n{boilerplate}\nown")
        for doc_id in range(4)
    ] + [(9, boilerplate)]
    bitmaps_df = keep_bitmaps(create_corpus(spark, rows))
    assert collect_row_counts(bitmaps_df, "doc_id", "n_dropped", "keep") == {
        (n, 2, b"\2\2"): 1 for n in range(4)
    }


def test_empty_corpus_returns_no_rows(spark):
    assert drop_shared_lines(create_corpus(spark, [])).count() == 0
