import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.jaccard import JaccardJoin, keep_one_per_component
from ledgerloom.llm.pigeonhole import Similarity
from tests.llm.corpora import (
    collect_row_counts,
    create_corpus,
    mutate_text,
    ascii_lower,
    generate_text,
    with_edge_case_rows,
    words_of,
)


def brute_force(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    """Compute (doc_id, n_shingles, component_id, n_links) by comparing all document pairs."""

    def get_shingles(text: str | None) -> set:
        words = words_of(ascii_lower(text))
        width = similarity.shingle_words
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = Counter()
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            link_counts.update([left_id, right_id])
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(get_shingles(text)),
            min(components.get(doc_id, [None])),
            link_counts[doc_id],
        )
        for doc_id, text in rows
    ]


def families() -> list[str]:
    """Generate near-duplicates around the threshold in many size bands, plus a transitive chain."""
    texts = [
        generate_text(0, 30),
        generate_text(0, 30).upper().replace("É", "é").replace(" ", "\n"),
        "one two",
    ]
    for size in (7, 12, 19, 30, 43, 64, 97, 150, 220, 3000):
        base_text = generate_text(size, size)
        texts += [
            mutate_text(base_text, seed, seed % (2 + size // 25)) for seed in range(12)
        ]
        texts += [
            " ".join(base_text.split()[: size * percent // 100])
            for percent in (79, 81, 89, 91)
        ]
    chain_words = generate_text(1, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [
        f"{generate_text(2, 40)} {generate_text(seed, seed % 12)}"
        for seed in range(100, 140)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
def test_components_and_link_counts_match_brute_force(spark, similarity):
    rows = with_edge_case_rows(families())
    expected = brute_force(rows, similarity)

    join = JaccardJoin(create_corpus(spark, rows), similarity, tile_shingles=4000)

    actual = collect_row_counts(
        join.components(), "doc_id", "n_shingles", "component_id"
    )
    assert actual == Counter(row[:3] for row in expected)
    assert collect_row_counts(join.link_counts(), "doc_id", "n_links") == Counter(
        row[::3] for row in expected
    )


@given(
    st.integers(1, 100), st.integers(1, 3000), st.integers(0, 400), st.integers(0, 400)
)
def test_similar_sets_share_band_covering_symmetric_difference(
    percent, overlap, left_only, right_only
):
    similarity, min_size, max_size = Similarity(1, percent), *sorted(
        [overlap + left_only, overlap + right_only]
    )
    if similarity.links(overlap, min_size, max_size):
        upper_bound, max_difference = next(similarity.bands(max_size))
        assert left_only + right_only <= min(
            max_difference, dict(similarity.bands(min_size))[upper_bound]
        )


def test_empty_corpus_returns_no_rows(spark):
    assert keep_one_per_component(create_corpus(spark, [])).count() == 0
