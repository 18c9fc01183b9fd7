"""Tests for the skew-safe operators against simple reference implementations."""

from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, desc, sort_array

from ledgerloom.operators import cumulative
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.cumulative import (
    add_cumulative_measures,
    group_sum,
    lower_median,
    running_count,
    running_min,
    running_sum,
)
from ledgerloom.operators.ranking import get_top_n_distinct
from tests.support.compare import assert_rows, collect_sorted_rows

NULLABLE_SMALL_INTS = st.none() | st.integers(-3, 3)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(*[NULLABLE_SMALL_INTS] * 3), min_size=30, max_size=200),
    st.booleans(),
)
@example([], True)
@example([(None, None, None)] * 3, False)
def test_cumulative_measures_match_window_semantics(spark, rows, grouped):
    def compute_expected(group_key, sort_key, _):
        group_rows = [row for row in rows if row[0] == group_key or not grouped]
        frame_rows = [
            row
            for row in group_rows
            if row[1] is None or sort_key is not None and row[1] <= sort_key
        ]
        values = [row[2] for row in frame_rows if row[2] is not None]
        group_total = sum(row[2] or 0 for row in group_rows)
        return len(frame_rows), sum(values), min(values, default=None), group_total

    # Use few range boundaries so that some rows fall on a boundary, some fall between two,
    # and some groups have no boundary.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cumulative, "CUTS_PER_PARTITION", 1)
        result_df = add_cumulative_measures(
            spark.createDataFrame(rows, "account int, day int, value int"),
            by=["account"] if grouped else [],
            order_by=["day"],
            place=running_count(),
            through=running_sum("value"),
            low=running_min("value"),
            whole=group_sum("value"),
        )
    assert_rows(result_df, [(*row, *compute_expected(*row)) for row in rows])


def test_lower_median_returns_lower_middle_value(spark):
    df = spark.range(5000).selectExpr(
        "least(id % 7, 2) AS account", "id * 7919 % 1009 AS size"
    )
    groups = df.groupBy("account").agg(sort_array(collect_list("size"))).collect()
    expected = [
        (account, sizes[(len(sizes) - 1) // 2], len(sizes)) for account, sizes in groups
    ]
    assert_rows(lower_median(df, ["account"], "size"), expected)


def test_top_n_ignores_duplicates(spark):
    df = spark.range(0, 1000, numPartitions=3).selectExpr(
        "0 AS team", "least(id, 5) AS score"
    )
    top_df = get_top_n_distinct(df, ["team"], [desc("score")], places=3)
    assert collect_sorted_rows(top_df, "place", "score") == [(1, 5), (2, 4), (3, 3)]


@pytest.mark.parametrize("in_memory_edges", [0, 50])
def test_connected_components_handles_long_chain_star_and_isolated_node(
    spark, in_memory_edges
):
    chain_nodes = Random(0).sample(range(300), 300)
    star_nodes = [2**63 - 1, *range(-100, 0)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(star_nodes[0], node) for node in star_nodes],
        (999, 999),
    ]

    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), in_memory_edges
    )
    members = dict(
        components_df.groupBy("component").agg(collect_list("node")).collect()
    )
    assert sorted(map(sorted, members.values())) == [
        sorted(star_nodes),
        sorted(chain_nodes),
        [999],
    ]
    assert all(component in nodes for component, nodes in members.items())
