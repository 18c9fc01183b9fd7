"""Nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantisation (Gong and
Lazebnik, CVPR 2011). Codes are split into substrings, with one hash table per substring. By the
pigeonhole principle, two codes within a Hamming radius are within a much smaller radius in at
least one substring, so probing the tables finds all such codes. Candidates are then ranked by
exact inner product.

The index is hash-partitioned into shards and the queries into blocks, both of bounded size. Each
task processes one shard and one block, so hot codes or vectors cannot cause skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.arrays import (
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    with_columns,
)
from ledgerloom.llm.corpus import bounded_sample
from ledgerloom.storage.scratch import materialize

CODE_BITS = 64
# Maximum vector components and rows per shard or block. The hash tables perform best with about
# one bucket per row.
PART_VALUES = 2**19
_PART_ROWS = 2**13
_SUBSTRING_BITS = (13, 13, 13, 13, 12)

_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "distance": pa.int32(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """A materialized (vec_id, embedding, code) table and the transform that encodes vectors."""

    rows: DataFrame
    centre: np.ndarray
    rotation: np.ndarray

    def search(
        self, queries: DataFrame, k: int, radius: int, part_values: int = PART_VALUES
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours within Hamming distance `radius` of its code.

        The output has query_id, `rank` (1-based), vec_id, `score` and Hamming `distance`. Rows with
        the query's own vec_id are excluded, and ties are broken by ascending vec_id. If fewer than
        `k` candidates are found, the radius expands until there are enough or all rows are covered.
        Queries are validated and deduplicated as in `build_index`.
        """
        encoded = _with_codes(
            _get_valid_vectors(queries, len(self.centre)), self.centre, self.rotation
        )
        return self._search(materialize(encoded), k, radius, part_values)

    def calibrate(self, k: int, recall: float = 0.97, sample_rows: int = 256) -> int:
        """Estimate the smallest radius that achieves the target `recall` at `k`, using a
        brute-force search of the full index for at most `sample_rows` sampled queries.
        """
        sample = materialize(bounded_sample(self.rows, "vec_id", sample_rows))
        exact = self._search(sample, k, CODE_BITS, PART_VALUES)
        return ceil(exact.agg(percentile("distance", recall)).first()[0] or 0)

    def _search(
        self, queries: DataFrame, k: int, radius: int, part_values: int
    ) -> DataFrame:
        part_rows = max(min(part_values // max(len(self.centre), 1), _PART_ROWS), 4 * k)
        n_shards, n_blocks = (
            max(ceil(df.count() / part_rows), 1) for df in (self.rows, queries)
        )

        def partition_and_replicate(
            df: DataFrame,
            part_col: str,
            n_parts: int,
            replica_col: str,
            n_replicas: int,
        ):
            part_id = pmod(xxhash64("vec_id"), lit(n_parts)).cast("int").alias(part_col)
            replica_id = explode(sequence(lit(0), lit(n_replicas - 1))).alias(
                replica_col
            )
            return df.select("*", part_id, replica_id).groupBy("shard", "block")

        cogrouped = partition_and_replicate(
            self.rows, "shard", n_shards, "block", n_blocks
        ).cogroup(
            partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        )
        search_fn = partial(_search_shard, k, ceil(k / n_shards), radius)
        matches = cogrouped.applyInArrow(search_fn, from_arrow_schema(_MATCH_SCHEMA))
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = matches.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= k).select(
            "query_id", "rank", *matches.columns[1:]
        )


def build_index(vectors: DataFrame, sample_rows: int = 10_000) -> VectorIndex:
    """Index (vec_id, embedding) rows, fitting the rotation on at most `sample_rows` of them.

    Drops rows with a null id and vectors that are null, all zero, contain a null or non-finite
    component, or do not have the most common dimension. Rows are deduplicated by vec_id, keeping
    the lexicographically smallest vector.
    """
    dim_counts = (
        _get_valid_vectors(vectors).groupBy(size("embedding").alias("length")).count()
    )
    most_common = dim_counts.orderBy(desc("count"), "length").first()
    dim = most_common.length if most_common else 0
    valid_vectors = materialize(_get_valid_vectors(vectors, dim))
    sample = bounded_sample(valid_vectors, "vec_id", sample_rows).toArrow()
    centre, rotation = _fit_rotation(_l2_normalise(_to_matrix(sample, dim)))
    return VectorIndex(
        materialize(_with_codes(valid_vectors, centre, rotation)), centre, rotation
    )


def recall(matches: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours (from a radius CODE_BITS search) in `matches`."""
    missed = exact.join(matches, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(exact.count(), 1)


class MultiIndex:
    """One hash table per code substring, stored contiguously in a single array."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        bits = np.array(_SUBSTRING_BITS)
        self._shifts = lengths_to_offsets(bits)[:-1].astype(np.uint64)
        self._masks = (2**bits - 1).astype(np.uint64)
        self._bases = np.arange(len(bits)) << bits.max()
        keys = self._keys(codes[:, None]).ravel()
        self._members = np.argsort(keys, kind="stable") // len(bits)
        self._sizes = np.bincount(keys, minlength=len(bits) << bits.max())
        self._starts = lengths_to_offsets(self._sizes)
        self._probes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of all codes within Hamming distance `radius` of `code`."""
        if radius >= CODE_BITS:
            return np.arange(len(self._codes))
        if radius not in self._probes:
            self._probes[radius] = self._plan(radius)
        tables, flip_masks = self._probes[radius]
        buckets = self._keys(code)[tables] ^ flip_masks
        candidates = self._members[
            concat_ranges(self._starts[buckets], self._sizes[buckets])
        ]
        in_radius = np.zeros(len(self._codes), bool)
        in_radius[
            candidates[np.bitwise_count(self._codes[candidates] ^ code) <= radius]
        ] = True
        return np.flatnonzero(in_radius)

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        return self._bases + ((codes >> self._shifts) & self._masks).astype(np.int64)

    @staticmethod
    def _plan(radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the table index and XOR mask of each probe. A budget of radius + 1 bits is split
        across the tables, so any code within the radius is under budget in at least one table.
        """
        masks = []
        for table, bits in enumerate(_SUBSTRING_BITS):
            budget = (radius - table) // len(_SUBSTRING_BITS) + 1
            masks.append(np.flatnonzero(np.bitwise_count(np.arange(2**bits)) < budget))
        return np.repeat(np.arange(len(masks)), list(map(len, masks))), np.concatenate(
            masks
        )


def _get_valid_vectors(vectors: DataFrame, dim: int | None = None) -> DataFrame:
    valid_vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
           AND forall(embedding, x -> abs(x) < double('inf'))"""
    )
    if dim is None:
        return valid_vectors
    by_id = valid_vectors.where(size("embedding") == dim).groupBy("vec_id")
    return by_id.agg(F.min("embedding").alias("embedding"))


def _to_matrix(table: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    values = pc.list_flatten(table["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(table), dim)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / abs(vectors).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_rotation(
    sample: np.ndarray, n_iterations: int = 30
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample mean and the principal axes, rotated to minimise quantisation error."""
    centre = sample.sum(axis=0) / max(len(sample), 1)
    centred = sample - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
    projected = centred @ axes
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(CODE_BITS, axes.shape[1]))
    ).Q.T
    for _ in range(n_iterations):
        binary_codes = np.where(projected @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(projected.T @ binary_codes, full_matrices=False)
        rotation = u @ vt
    return centre, axes @ rotation


def _with_codes(df: DataFrame, centre: np.ndarray, rotation: np.ndarray) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = (
                _l2_normalise(_to_matrix(batch, len(centre))) - centre
            ) @ rotation > 0
            yield with_columns(
                batch, code=np.packbits(signs, axis=1).view(np.int64).ravel()
            )

    return df.mapInArrow(encode, f"{df.schema.toDDL()}, code long")


def _search_shard(
    k: int, at_least: int, radius: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if not len(shard) or not len(block):
        return _MATCH_SCHEMA.empty_table()
    shard, dim = shard.sort_by("vec_id"), len(shard["embedding"][0])
    ids, codes = columns_to_numpy(shard, "vec_id", "code")
    query_ids, query_codes = columns_to_numpy(block, "vec_id", "code")
    codes = codes.view(np.uint64)
    query_codes = query_codes.view(np.uint64)
    index = MultiIndex(codes)
    vectors = _to_matrix(shard, dim)
    matches = []
    for query_id, code, query in zip(query_ids, query_codes, _to_matrix(block, dim)):
        for search_radius in range(min(radius, CODE_BITS), CODE_BITS + 1):
            candidates = index.within(code, search_radius)
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates) >= at_least:
                break
        scores = np.einsum("ij,j->i", vectors[candidates], query)
        top_k = _top_k_indices(scores, k)
        distances = np.bitwise_count(codes[candidates[top_k]] ^ code)
        matches.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                scores[top_k],
                distances,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= cutoff)
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
