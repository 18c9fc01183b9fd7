import random
import re
from collections import Counter

from ledgerloom.llm.quality import (
    COUNTS,
    assess_quality,
    filter_by_quality,
    compute_metrics,
    sketch,
    compute_thresholds,
)
from ledgerloom.storage.scratch import materialize
from tests.llm.corpora import (
    assert_columns_untouched,
    collect_row_counts,
    create_corpus,
    generate_text,
    with_edge_case_rows,
    words_of,
)


def compute_reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    tokens = ["a", "A", "b", "#", "<é>", "c\n", "\n", "\t"]
    texts = [" ".join(rng.choices(tokens, k=size)) for size in range(1, 90)]
    half_repeated_text = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    long_text = generate_text(5, 40_000) + " ab" * 40_000
    rows = with_edge_case_rows(
        [
            *texts,
            half_repeated_text,
            generate_text(3, 49),
            generate_text(4, 50),
            long_text,
        ]
    )

    actual = collect_row_counts(
        assess_quality(create_corpus(spark, rows)), "doc_id", *COUNTS, "base_failed"
    )

    assert actual == Counter(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def generate_markup(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", "* ")

    rows = [(n, generate_text(n, 80), "en", "news") for n in range(200)]
    rows += [(n, generate_markup(n), "en", "wiki") for n in range(200, 255)]
    rows += [
        (300, generate_text(300, 80), None, None),
        (None, generate_text(301, 80), "en", "blog"),
        rows[0],
    ]
    low_quality_rows = [
        (400, generate_markup(1), "en", "news"),
        (401, generate_markup(1), "en", "blog"),
    ]
    low_quality_rows += [
        (None, generate_markup(1), None, None),
        (403, None, "en", "news"),
        low_quality_rows[0],
    ]
    docs_df = create_corpus(spark, rows + low_quality_rows)

    filtered_df = filter_by_quality(docs_df)

    assert collect_row_counts(
        filtered_df, "doc_id", "text", "lang", "source"
    ) == Counter(rows)
    assert_columns_untouched(filtered_df, docs_df)


def test_merged_partial_sketches_give_same_thresholds_as_full_sketch(spark):
    metrics_df = materialize(
        compute_metrics(
            create_corpus(
                spark, [(n, generate_text(n, 60), "en", "a") for n in range(90)]
            )
        )
    )
    partial_sketches_df = sketch(metrics_df.where("doc_id < 30")).union(
        sketch(metrics_df.where("doc_id >= 30"))
    )
    assert (
        compute_thresholds(partial_sketches_df).collect()
        == compute_thresholds(sketch(metrics_df)).collect()
        != []
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark):
    plan = (
        compute_metrics(create_corpus(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_empty_corpus_returns_no_rows(spark):
    assert filter_by_quality(create_corpus(spark, [])).count() == 0
