import numpy as np
import pytest

from ledgerloom.llm.neighbours import CODE_BITS, MultiIndex, build_index, recall

VECTORS_SCHEMA = "vec_id long, embedding array<float>, code string"


@pytest.mark.parametrize("radius", [0, 1, 4, 5, 13, 29, 63, 64])
def test_probing_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    bit_flips = rng.random((3000, 64)) < np.linspace(0, 1, 3000)[:, None]
    query = np.uint64(0xDEADBEEF12345678)
    codes = np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ query
    expected = np.flatnonzero(bit_flips.sum(axis=1) <= radius)
    assert MultiIndex(codes).within(query, radius).tolist() == expected.tolist()


def test_sharded_search_recall_and_scores_against_brute_force(spark):
    rng = np.random.default_rng(0)
    matrix = np.float32(rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1)))
    matrix[1000:] = matrix[0]
    vectors_df = spark.createDataFrame(
        [(*row, "") for row in enumerate(matrix.tolist())], VECTORS_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    index = build_index(vectors_df)

    approx_df = index.search(queries_df, 10, index.calibrate(10), part_values=24 * 200)
    exact_df = index.search(queries_df, 10, CODE_BITS, part_values=24 * 200)

    scores = np.array([(np.float64(matrix) * row).sum(axis=1) for row in matrix])
    np.fill_diagonal(scores, -np.inf)
    nearest_ids = np.argsort(-scores, axis=1, kind="stable")
    assert all(
        row.vec_id == nearest_ids[row.query_id, row.rank - 1]
        for row in exact_df.collect()
    )
    rows = approx_df.collect()
    assert len(rows) == 3000
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], 1e-12)
        for row in rows
    )
    assert recall(approx_df, exact_df) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    vectors_df = spark.createDataFrame([(*row, None) for row in rows], VECTORS_SCHEMA)

    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (1, 2, 3)"), 20, radius=0
    )

    assert sorted(row[:4] for row in result_df.collect()) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -1),
    ]


def test_empty_table_returns_no_neighbours(spark):
    vectors_df = spark.createDataFrame([], VECTORS_SCHEMA)
    index = build_index(vectors_df)
    assert index.search(vectors_df, 20, index.calibrate(20)).count() == 0
