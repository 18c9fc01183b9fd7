import random
from collections import Counter
from itertools import accumulate, combinations_with_replacement

from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tests.llm.corpora import create_corpus, generate_text, with_edge_case_rows

# Synthetic words that stand in for real insults.
INSULTS = ["zqworxa", "zqworxo", "jvyxxa", "wxycqa"]
LABELS_SCHEMA = "doc_id long, toxic int"


def best_segments(scores: list[int], start: int, stop: int) -> list[tuple[int, int]]:
    """Find the shortest maximum-sum segment, then recurse to its left and right."""
    spans = combinations_with_replacement(range(start, stop), 2)
    scored_spans = [(sum(scores[a : b + 1]), a - b, a, b) for a, b in spans]
    total, _, first, last = max(scored_spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = best_segments(scores, start, first)
    right = best_segments(scores, last + 1, stop)
    return [*left, (first, last), *right]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[a], positive_indices[b]) for a, b in actual
    ] == best_segments(scores, 0, len(scores))


def test_detects_passages_at_any_position_and_ignores_duplicate_training_text(spark):
    rng = random.Random(0)
    benign_text = generate_text(999, 200)
    toxic_texts = [
        f"{generate_text(n, 80)} {' '.join(rng.sample(INSULTS, 3))}" for n in range(60)
    ]
    toxic_texts += [
        f"{benign_text} {generate_text(n, 1)} {INSULTS[0]}" for n in range(100)
    ]
    train_rows = list(
        enumerate(
            toxic_texts + [generate_text(n, 80) for n in range(100, 500)] + [None, ""]
        )
    )
    label_rows = [(n, int(n < len(toxic_texts))) for n, _ in train_rows] + [
        (0, 1),
        (1, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    model = fit_toxicity(create_corpus(spark, train_rows + train_rows[:9]), labels_df)

    first_passage = "Jvyxxa, éh wxycqa"
    second_passage = "ZQWORXESQUE jvyxxa"
    long_text = f"«{first_passage}» {generate_text(1000, 30_000)} {second_passage}!"
    rows = with_edge_case_rows([benign_text, generate_text(1001, 5000), long_text])
    scored = score_toxicity(create_corpus(spark, rows), model).collect()

    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 < row.score <= 1 for row in scored)
    (flagged,) = (row for row in scored if row.score >= 0.5)
    assert [long_text[span.start : span.end] for span in flagged.passages] == [
        first_passage,
        second_passage,
    ]


def test_model_fit_without_labels_flags_nothing(spark):
    empty_df = create_corpus(spark, [])
    model = fit_toxicity(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert (
        score_toxicity(create_corpus(spark, [(1, INSULTS[0])]), model).first().score
        < 0.5
    )
    assert score_toxicity(empty_df, model).count() == 0
