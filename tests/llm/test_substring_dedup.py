import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.substring_dedup import (
    SubstringDedupConfig,
    dedup_substrings,
    drop_duplicate_substrings,
)
from tests.llm.corpora import (
    assert_columns_untouched,
    collect_row_counts,
    create_corpus,
    mutate_text,
    ascii_lower,
    generate_text,
    with_edge_case_rows,
    words_of,
)


def brute_force(
    rows: list[tuple], config: SubstringDedupConfig
) -> dict[int, list[str]]:
    """Return each document's words after deduplicating against a set of all lines and n-grams."""
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words, line_start, ngram_size = (
            words_of(ascii_lower(text)),
            0,
            config.passage_words,
        )
        spans = [
            ("run", start, start + ngram_size)
            for start in range(len(words) - ngram_size + 1)
        ]
        for line in map(words_of, (text or "").split("\n")):
            spans += [("line", line_start, line_start + len(line))] * (
                len(line) >= config.line_words
            )
            line_start += len(line)
        removed_indices = set()
        for span_type, start, stop in spans:
            if (key := (span_type, *words[start:stop])) in seen:
                removed_indices.update(range(start, stop))
            seen.add(key)
        words_by_doc[doc_id] = [
            word for i, word in enumerate(words_of(text)) if i not in removed_indices
        ]
    return words_by_doc


@pytest.mark.parametrize(
    "units",
    [SubstringDedupConfig(), SubstringDedupConfig(line_words=1, passage_words=7)],
)
def test_dedup_matches_brute_force(spark, fragmented, units):
    rng = random.Random(0)
    source_words = generate_text(0, 300).split()
    texts = [
        generate_text(1, 200),
        generate_text(1, 200),
        "ha " * 200,
        f"{generate_text(2, 70)} and {generate_text(2, 70)}",
    ]
    for seed in range(10, 50):
        start = rng.randrange(230)
        line = generate_text(seed % 4 + 3, seed % 4 + 18)
        passage = rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.randint(45, 70)]
        )
        texts.append(
            f"{generate_text(seed, seed)} {passage.title()} {generate_text(-seed, 9)}\n{line}\nend"
        )
    rows = with_edge_case_rows(
        texts + [mutate_text(generate_text(1, 200), seed, 2) for seed in range(6)]
    )
    originals = dict(rows)
    expected = brute_force(rows, units)

    actual = dedup_substrings(create_corpus(spark, rows), units).collect()

    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.text for row in actual if row.doc_id is None} == {texts[0], None}
    for row in (row for row in actual if row.doc_id is not None):
        assert words_of(row.text) == expected[row.doc_id]
        text = originals[row.doc_id]
        for span in reversed(row.removed):
            text = text[: span.start] + text[span.end :]
        assert row.text == text
        assert row.n_removed_chars == sum(span.end - span.start for span in row.removed)


def test_removes_duplicate_passage_from_very_long_line(spark):
    passage = generate_text(0, 50)
    prefix = generate_text(1, 50_000)
    suffix = generate_text(2, 10)
    rows = [
        (1, f"x {passage} y"),
        (2, f"{prefix} {passage}\n{suffix}"),
        (3, generate_text(0, 49)),
    ]
    docs_df = create_corpus(spark, rows)
    result_df = drop_duplicate_substrings(docs_df)
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(
        [rows[0], (2, f"{prefix}\n{suffix}"), rows[2]]
    )
    assert_columns_untouched(result_df, docs_df)


def test_keeps_duplicate_paragraph_in_top_ranked_document(spark):
    docs_df = create_corpus(
        spark, [(1, "a b\nc\n\nown one"), (2, "own two\n \nA b c"), (3, "a b\n\nc")]
    )
    ranked_df = docs_df.withColumn("priority", -col("doc_id"))
    result_df = drop_duplicate_substrings(
        ranked_df,
        SubstringDedupConfig(3, paragraphs=True, passage_words=None),
        rank="priority",
    )
    assert set(collect_row_counts(result_df, "text")) == {
        ("own one",),
        ("own two\n \nA b c",),
        ("a b\n\nc",),
    }


def test_empty_corpus_returns_no_rows(spark):
    assert dedup_substrings(create_corpus(spark, [])).count() == 0
