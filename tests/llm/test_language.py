from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.language import (
    count_phrases,
    fit_languages,
    identify_languages,
    suffix_automaton,
)
from tests.llm.corpora import (
    collect_row_counts,
    create_corpus,
    generate_text,
    with_edge_case_rows,
)

# Three synthetic languages, each defined by a translation table over the same alphabet.
SPELLINGS = {
    "aa": {},
    "bb": str.maketrans({"a": "sch", "e": "ung", "o": "ei"}),
    "cc": str.maketrans("abdefghik", "абвгдежзи"),
}


@given(st.text("abc", max_size=60), st.text("abcd", max_size=60))
def test_automaton_phrase_count_matches_greedy_parse(reference, text):
    n_phrases = start = 0
    while start < len(text):
        match_lengths = (
            n
            for n in range(1, len(text) - start + 1)
            if text[start : start + n] in reference
        )
        n_phrases, start = n_phrases + 1, start + max(match_lengths, default=1)
    padded_bytes = np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    assert count_phrases(
        suffix_automaton(reference.encode()), padded_bytes
    ).tolist() == [n_phrases]


def test_predicts_dominant_language_of_unseen_texts(spark):
    def generate_sample(lang: str, seed: int, n_words: int = 60) -> str:
        return generate_text(seed, n_words).translate(SPELLINGS[lang])

    imbalanced_labels = ["aa"] * 60 + ["bb", "cc"] * 9
    train_rows = [
        (n, generate_sample(lang, n), lang) for n, lang in enumerate(imbalanced_labels)
    ]
    train_rows += [
        (None, generate_sample("bb", 0), None),
        (90, None, "dd"),
        (91, "123", "dd"),
        train_rows[0],
    ]
    model = fit_languages(create_corpus(spark, train_rows))
    mixed_text = f"{generate_sample('aa', 1, 2000)} {generate_sample('bb', 1, 20_000)}"
    uppercase_text = generate_sample("aa", 100).upper()
    rows = with_edge_case_rows(
        [
            uppercase_text,
            generate_sample("bb", 101),
            generate_sample("cc", 102),
            mixed_text,
        ]
    )

    result_rows = identify_languages(create_corpus(spark, rows), model).collect()

    assert [lang for lang, _, _ in model] == list(SPELLINGS)
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    predictions = {row.doc_id: row.lang_pred for row in result_rows}
    assert [predictions[doc_id] for doc_id, _ in rows[:4]] == ["aa", "bb", "cc", "bb"]
    for doc_id, text in rows[:-2]:
        assert (predictions[doc_id] == "und") == (not any(map(str.isalpha, text or "")))
    assert all(0 <= row.score <= 1 for row in result_rows)


def test_predicts_undetermined_without_training_labels(spark):
    empty_df = create_corpus(spark, [])
    model = fit_languages(empty_df)
    result_df = identify_languages(create_corpus(spark, [(1, "word")]), model)
    assert collect_row_counts(result_df, "lang_pred", "score") == {("und", 0.0): 1}
    assert identify_languages(empty_df, model).count() == 0
