"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first, and `pigeonhole` generates candidates
from the rest. A large cluster of near-duplicates has too many matching pairs to enumerate, so
verification has two steps. Each set is first compared with one central candidate, its pivot, which
connects most of a cluster in linear time. Candidates that may still be in different components are
then compared in tiles of bounded size, each of which emits only a spanning forest. Every comparison
counts the common shingles by 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
)

from ledgerloom.llm.arrays import (
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    slice_batches,
    unpack,
    with_columns,
)
from ledgerloom.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    fetch_text,
    select_keyed_docs_with_id,
    select_keyed_docs,
    split_by_bloom_filter,
    exclude_by_key,
)
from ledgerloom.llm.pigeonhole import (
    Similarity,
    allocate_probes,
    build_index_keys,
    suspects,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.lookup import salted_join
from ledgerloom.storage.scratch import materialize, staged

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 200_000


class JaccardJoin:
    """A similarity self-join of `docs`. The constructor finds candidates and the methods verify them.

    A text that is null or has no words has an empty shingle set and matches nothing. Rows with a
    null doc_id also match nothing. Duplicate rows count as one document.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        tile_shingles: int = TILE_SHINGLES,
    ):
        self._similarity = similarity
        self._tile_shingles = tile_shingles
        self._rows = _with_representatives(docs, similarity)
        self._sets = _find_candidate_sets(docs, self._rows, similarity)
        probes = allocate_probes(self._sets, similarity)
        nodes = materialize(
            probes.join(self._sets.select("node", "n_shingles"), "node")
        )
        self._joined = materialize(connected_components(self._links_to_pivots(nodes)))
        # Assign each node to a block (`home`): its pivot's component id if it is known to belong
        # to that component, and otherwise the bitwise complement of that id, which is negative.
        labeled_nodes = (
            salted_join(nodes, self._joined.toDF("pivot", "home"), "pivot", "left")
            .join(self._joined, "node", "left")
            .withColumn("home", coalesce("home", "pivot"))
        )
        block_expr = "if(coalesce(component, node) = home, home, ~home) AS home"
        self._homes = materialize(
            labeled_nodes.selectExpr("node", "n_shingles", "keys", block_expr)
        )

    def components(self) -> DataFrame:
        """Return each row's KEY, `n_shingles` and `component_id`, its component's smallest doc_id."""
        # Skip pairs within a known component, since they cannot change the result.
        tiles = self._tiles(
            self._meetings().where("prober != probed OR prober < 0"), self._sets
        )
        edges = tiles.applyInArrow(
            partial(_build_spanning_forest, self._similarity), "a long, b long"
        )
        labels = connected_components(edges.union(self._joined))
        labeled_nodes = materialize(
            labels.join(self._sets.select("node", "representative"), "node")
        )
        min_doc_ids = labeled_nodes.groupBy("component").agg(
            F.min("representative.doc_id").alias("smallest")
        )
        component_lookup = salted_join(labeled_nodes, min_doc_ids, "component").select(
            "representative", "smallest"
        )
        component_id = coalesce("smallest", "representative.doc_id", "doc_id")
        joined_df = salted_join(self._rows, component_lookup, "representative", "left")
        return joined_df.select(*KEY, "n_shingles", component_id.alias("component_id"))

    def link_counts(self) -> DataFrame:
        """Return each row's KEY and `n_links`, the number of other documents that it matches.

        Pairs are not materialized, but unlike `components` this compares all candidates in a cluster.
        """
        distinct_docs = self._rows.where("representative IS NOT NULL").distinct()
        doc_counts = materialize(
            distinct_docs.groupBy("representative").agg(count("*").alias("n_docs"))
        )
        tiles = self._tiles(
            self._meetings(), self._sets.join(doc_counts, "representative")
        )
        tile_counts = tiles.applyInArrow(
            partial(_count, self._similarity), "node long, n_docs long"
        )
        match_counts = (
            tile_counts.join(self._sets, "node")
            .select(doc_counts.columns)
            .union(doc_counts)
        )
        totals = match_counts.groupBy("representative").agg(
            (F.sum("n_docs") - 1).alias("n_links")
        )
        joined_df = salted_join(self._rows, totals, "representative", "left")
        return joined_df.select(*KEY, coalesce("n_links", lit(0)).alias("n_links"))

    def _links_to_pivots(self, nodes: DataFrame) -> DataFrame:
        pivot_sets = self._sets.selectExpr(
            "node AS pivot", "shingles AS pivot_shingles"
        )
        node_pivots = nodes.select("node", "pivot").where("pivot != node")
        node_sets = self._sets.select("node", "shingles")
        pairs = salted_join(node_pivots, pivot_sets, "pivot").join(node_sets, "node")
        return pairs.mapInArrow(
            partial(_verify_pairs, self._similarity), "a long, b long"
        )

    def _meetings(self) -> DataFrame:
        """Return the block pairs (prober, probed) that contain at least one candidate pair."""
        probes = self._homes.selectExpr("explode(keys) AS key", "home AS prober")
        block_sets = self._sets.join(self._homes, "node").selectExpr(
            "home AS node", "shingles"
        )
        index_entries, _ = split_by_bloom_filter(
            build_index_keys(block_sets, self._similarity), probes, "key"
        )
        probed = index_entries.selectExpr("key", "node AS probed")
        return probes.distinct().join(probed.distinct(), "key").drop("key").distinct()

    def _tiles(self, block_pairs: DataFrame, sets: DataFrame) -> PandasCogroupedOps:
        """Cogroup the sets to compare into tiles with a probe side and a build side of bounded size.

        The smaller block of each pair is the probe side (`guest`) and the larger is the build side
        (`host`). All probe blocks for a build block are pooled, so a large cluster is not shuffled
        again for each outlying candidate document.
        """
        sizes = self._homes.groupBy("home").agg(F.sum("n_shingles").alias("size"))
        for block_col in ("prober", "probed"):
            block_sizes = sizes.selectExpr(
                f"home AS {block_col}", f"struct(size, home) AS sized_{block_col}"
            )
            block_pairs = block_pairs.join(block_sizes, block_col)
        size_cols = ["sized_prober", "sized_probed"]
        build_block = greatest(*size_cols).alias("host")
        probe_block = least(*size_cols).alias("guest")
        ordered_pairs = materialize(
            block_pairs.select(build_block, probe_block).distinct()
        )
        partition_counts = ordered_pairs.groupBy("host").agg(
            ceil(col("host.size") / self._tile_shingles).alias("host_parts"),
            ceil(F.sum("guest.size") / self._tile_shingles).alias("guest_parts"),
        )

        def group_by_tile(blocks: DataFrame, side: str, other_side: str) -> GroupedData:
            members = salted_join(
                self._homes, blocks.selectExpr("*", f"{side}.home"), "home"
            )
            member_sets = members.drop("n_shingles", "keys").join(sets, "node")
            return member_sets.selectExpr(
                *(f"{name} AS {name}" for name in [*sets.columns, "home", "host"]),
                f"pmod(xxhash64(node), {side}_parts) AS {side}_part",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
            ).groupBy("host", "host_part", "guest_part")

        probe_groups = group_by_tile(
            ordered_pairs.join(partition_counts, "host"), "guest", "host"
        )
        return probe_groups.cogroup(group_by_tile(partition_counts, "host", "guest"))


def keep_one_per_component(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate `docs` to the smallest doc_id per connected component, preserving all columns."""
    return exclude_by_key(docs, _find_near_duplicates(docs, similarity))


@staged
def _find_near_duplicates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    return JaccardJoin(docs, similarity).components().where("doc_id > component_id")


def _with_representatives(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return KEY, `n_shingles` and `representative`, the smallest KEY with the same non-empty set."""
    schema = f"{KEY_SCHEMA}, n_shingles long, digest binary"
    digests = select_keyed_docs(docs).mapInArrow(
        partial(_hash_shingle_sets, similarity), schema
    )
    valid_digest = expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    digests = materialize(digests.withColumn("digest", valid_digest))
    representatives = digests.groupBy("digest").agg(
        F.min(struct(*KEY)).alias("representative")
    )
    return materialize(
        salted_join(digests, representatives, "digest", "left").drop("digest")
    )


def _find_candidate_sets(
    docs: DataFrame, doc_metadata: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the representatives that may have a match, with their `shingles` and a `node` id.

    A set with fewer unshared segments is closer to the center of its cluster and makes a better
    pivot, so that count goes in the high bits of the node id.
    """
    is_representative = struct(*KEY) == col("representative")
    deduped_docs = select_keyed_docs_with_id(
        exclude_by_key(
            docs.select("doc_id", "text"), doc_metadata.where(~is_representative)
        )
    )
    representatives = doc_metadata.where(is_representative).distinct()
    candidates = representatives.join(suspects(deduped_docs, similarity), "doc_id")
    node_id = shiftleft(least("private", lit(127)), 56) + monotonically_increasing_id()
    texts = fetch_text(docs, materialize(candidates.withColumn("node", node_id)))
    texts = texts.select("node", "representative", "n_shingles", "text")
    schema = f"{texts.drop('text').schema.toDDL()}, shingles binary"
    return materialize(texts.mapInArrow(partial(_shingle_batches, similarity), schema))


def _hash_shingle_sets(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = similarity.sets(batch["text"])
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        yield with_columns(
            batch.select(KEY), n_shingles=pa.array(map(len, sets)), digest=digests
        )


def _shingle_batches(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = [shingles.tobytes() for shingles in similarity.sets(batch["text"])]
        yield with_columns(
            batch.drop_columns("text"), shingles=pa.array(sets, pa.binary())
        )


def _iter_shingle_sets(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_py(), np.uint64) for value in column)


def _verify_pairs(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_match = [
            similarity.links(
                len(np.intersect1d(left, right, True)), len(left), len(right)
            )
            for left, right in zip(
                _iter_shingle_sets(batch["shingles"]),
                _iter_shingle_sets(batch["pivot_shingles"]),
            )
        ]
        yield batch.select(["node", "pivot"]).rename_columns(["a", "b"]).filter(
            np.bool_(is_match)
        )


def _find_tile_matches(
    similarity: Similarity, guests: pa.Table, hosts: pa.Table
) -> Iterator[np.ndarray]:
    """For each row of `guests` (probe side), yield the matching row indices in `hosts` (build side)."""
    shingles, offsets = unpack(hosts["shingles"].combine_chunks(), np.uint64)
    order = np.argsort(shingles)
    sizes = np.diff(offsets)
    shingles = shingles[order]
    row_indices = parent_indices(offsets)[order]
    for probe_set in _iter_shingle_sets(guests["shingles"]):
        starts = shingles.searchsorted(probe_set)
        stops = shingles.searchsorted(probe_set, "right")
        overlap_counts = np.bincount(
            row_indices[concat_ranges(starts, stops - starts)], minlength=len(sizes)
        )
        yield np.flatnonzero(similarity.links(overlap_counts, len(probe_set), sizes))


def _build_spanning_forest(
    similarity: Similarity, guests: pa.Table, hosts: pa.Table
) -> pa.Table:
    """Emit one edge from each probe node to each build-side tree it matches, merging those trees."""
    roots = hosts["node"].to_numpy().copy()
    src_nodes = []
    dst_nodes = []
    for node, matches in zip(
        guests["node"].to_pylist(), _find_tile_matches(similarity, guests, hosts)
    ):
        matched_roots = np.unique(roots[matches])
        src_nodes += [node] * len(matched_roots)
        dst_nodes += matched_roots.tolist()
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
    return pa.table({"a": np.int64(src_nodes), "b": np.int64(dst_nodes)})


def _count(similarity: Similarity, guests: pa.Table, hosts: pa.Table) -> pa.Table:
    """Count the matching documents for each shingle set in a tile."""
    nodes, blocks, weights = columns_to_numpy(hosts, "node", "home", "n_docs")
    probe_cols = columns_to_numpy(guests, "node", "home", "n_docs")
    counts = np.zeros(len(nodes), np.int64)
    probe_counts = []
    for node, block, weight, matches in zip(
        *probe_cols, _find_tile_matches(similarity, guests, hosts)
    ):
        # Pairs within a block appear in both directions, so count only one.
        matches = matches[(blocks[matches] != block) | (nodes[matches] < node)]
        counts[matches] += weight
        probe_counts.append(weights[matches].sum())
    counts = np.append(counts, np.int64(probe_counts))
    return pa.table({"node": np.append(nodes, probe_cols[0]), "n_docs": counts})
