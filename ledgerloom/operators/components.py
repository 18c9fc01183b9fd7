"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node merges into the neighbour, or itself, with the smallest hash. This
removes a constant fraction of the nodes even from a long chain, so the iteration count is
logarithmic and each is cheaper than the last. Once the remaining graph is small enough, it is
solved in memory with union-find.
"""

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerloom.operators.lookup import lookup
from ledgerloom.storage.scratch import materialize

IN_MEMORY_EDGES = 200_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, in_memory_edges: int = IN_MEMORY_EDGES
) -> DataFrame:
    """Label each `node` in the bigint columns `a` and `b` with a `component` (a member node's ID).

    Add a self-loop to include an isolated node in the result.
    """
    edges = materialize(_undirected(edges))
    contractions = []
    while edges.count() > in_memory_edges:
        contractions.append(
            materialize(_choose_representatives(edges, seed=len(contractions)))
        )
        contracted_edges = _relabel(
            _relabel(edges, "a", contractions[-1]), "b", contractions[-1]
        )
        edges = materialize(_undirected(contracted_edges.where("a != b")))
    labels = edges.coalesce(1).mapInPandas(_union_find, "node bigint, component bigint")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(column, lit(seed)), col(column).alias("node"))
        for column in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("choice")
        )
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, keeping unmatched nodes."""
    renamed = labels.selectExpr(f"node AS {column}", "component AS _label")
    labelled = lookup(df, renamed, column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            parent[find_root(a)] = find_root(b)
    nodes = list(parent)
    yield pd.DataFrame(
        {"node": nodes, "component": [find_root(node) for node in nodes]}, dtype="int64"
    )
