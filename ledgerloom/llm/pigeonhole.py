"""Partition-based candidate generation for an exact set-similarity join on shingles.

Based on Deng, Li, Wen and Feng (VLDB 2015). Matching sets differ in at most H shingles, where H
depends on their sizes. Each size band hashes shingles into more than H segments. A set allocates
0, 1 or 2 units to each segment, H + 1 in total, so any match must have a segment where it differs
by fewer shingles than the units allocated. One unit probes for sets with an identical segment, and
two also probe for segments with one shingle added or removed. Units are allocated to the shortest
posting lists, which avoids hot keys caused by boilerplate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    row_number,
    when,
)

from ledgerloom.llm.arrays import concat_ranges, run_start_mask, slice_batches, unpack
from ledgerloom.llm.corpus import split_by_bloom_filter
from ledgerloom.llm.repeats import repeated, mask_repeated_digests
from ledgerloom.llm.words import Words, mix64
from ledgerloom.operators.lookup import salted_join
from ledgerloom.storage.scratch import materialize

_ENTRY_SCHEMA = "node long, units int, segment int, signature long"


@dataclass(frozen=True)
class Similarity:
    """Texts match when their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. Text is split on whitespace, and only ASCII letters are lowercased.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word and a percentage from 1 to 100"
            )

    def links(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def max_difference(self, size: int, other_size: int) -> int:
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text with at least one word but
        fewer than `shingle_words` yields a single shingle."""
        words = Words.between_spaces(texts)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = words.hash_runs(
            concat_ranges(words.first[:-1], counts), np.repeat(widths, counts)
        )
        sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
        return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield (maximum set size, maximum difference from a match) for the set's own size band
        and each higher band that could contain a match."""
        band_max = 0
        max_match_size = size * 100 // self.percent
        while band_max < max_match_size:
            band_max += band_max // 2 + 1
            if band_max >= size:
                yield band_max, self.max_difference(size, min(band_max, max_match_size))

    def partition(
        self, shingles: np.ndarray, band_max: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment and each segment's signature for a band. Signatures are
        salted sums, so deleting a shingle is a subtraction. Uses about 25% extra segments.
        """
        n_segments = (self.max_difference(band_max, band_max) + 1) * 5 // 4 + 1
        segments = ((shingles >> 32) * n_segments >> 32).view(np.int64)
        signatures = mix64(
            np.arange(band_max << 32, (band_max << 32) + n_segments, dtype=np.uint64)
        )
        np.add.at(signatures, segments, shingles)
        return segments, signatures


def suspects(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the doc_id and unshared segment count (`private`) of each text that may have a match.

    Most texts have H + 1 segments that appear in no other text. Probing those would return no
    candidates, so these texts can be pruned before any deletion variants are indexed.
    """
    schema = "doc_id long, segments int, max_difference int, digest long"
    shared = repeated(
        texts.mapInArrow(partial(_compute_signatures, similarity), schema)
    )
    by_band = shared.groupBy("doc_id", "segments", "max_difference").count()
    candidates = by_band.filter("segments - count <= max_difference")
    return candidates.groupBy("doc_id").agg(
        expr("min(greatest(segments - count, 0)) AS private")
    )


def build_index_keys(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the (node, key) inverted index entries from (node, shingles) rows."""
    return _build_index(
        _build_entries(sets, similarity, False), _build_entries(sets, similarity, True)
    )


def allocate_probes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the node, its probe `keys` and a `pivot` for each (node, shingles) row.

    For any matching pair, the larger set probes one of the other's keys from `build_index_keys`.
    The pivot is the most frequent minimum node across the set's shared segments, so sets in the
    same cluster tend to have the same pivot.
    """
    full_segments = materialize(_build_entries(sets, similarity, False))
    # A deletion variant is only relevant if it matches some set's full segment.
    deletions = materialize(
        split_by_bloom_filter(
            _build_entries(sets, similarity, True), full_segments, "signature"
        )[0]
    )
    by_key = _build_index(full_segments, deletions).groupBy("key")
    posting_stats = by_key.agg(count("*").alias("length"), F.min("node").alias("pivot"))

    def build_probes(entries: DataFrame, key: str, unit: int) -> DataFrame:
        own_band = entries.filter("segment >= 0")
        return own_band.selectExpr(
            "node", "units", "segment", f"{unit} AS unit", f"{key} AS key"
        )

    equal = build_probes(full_segments, "signature", 1)
    longer = build_probes(full_segments, "~signature", 2)
    shorter = build_probes(deletions, "signature", 2)
    n_candidates = coalesce("length", lit(0)) - (col("unit") == 1).cast("int")
    probe_costs = (
        salted_join(equal.union(longer).union(shorter), posting_stats, "key", "left")
        .repartition("node")
        .groupBy("node", "units", "segment", "unit")
        .agg(
            F.sum(n_candidates).alias("cost"),
            collect_list(when(n_candidates > 0, col("key"))).alias("keys"),
            F.min("pivot").alias("pivot"),
        )
    )
    # A segment's second unit requires its first, so use a running max to keep them in order.
    effective_cost = F.max("cost").over(
        Window.partitionBy("node", "segment").orderBy("unit")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy("price", "unit", "segment")
    )
    ranked = probe_costs.withColumn("price", effective_cost).withColumn("turn", rank)
    return ranked.groupBy("node").agg(
        expr("flatten(collect_list(keys) FILTER (WHERE turn <= units)) AS keys"),
        expr("least(node, mode(pivot) FILTER (WHERE unit = 1 AND cost > 0)) AS pivot"),
    )


def _build_entries(
    sets: DataFrame, similarity: Similarity, deletions: bool
) -> DataFrame:
    return sets.mapInArrow(partial(_list_entries, similarity, deletions), _ENTRY_SCHEMA)


def _build_index(full_segments: DataFrame, deletions: DataFrame) -> DataFrame:
    """Index full segments by signature and deletion variants by its bitwise complement."""
    return full_segments.selectExpr("node", "signature AS key").union(
        deletions.selectExpr("node", "~signature AS key")
    )


def _compute_signatures(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        entries = [
            (doc_id, difference, similarity.partition(shingles, band_max)[1])
            for doc_id, shingles in zip(
                batch["doc_id"].to_pylist(), similarity.sets(batch["text"])
            )
            for band_max, difference in similarity.bands(len(shingles))
        ]
        if entries:
            doc_ids, differences, signatures = zip(*entries)
            counts = np.array([len(band) for band in signatures], np.int32)
            columns = {
                "doc_id": np.repeat(doc_ids, counts),
                "segments": np.repeat(counts, counts),
                "max_difference": np.repeat(np.int32(differences), counts),
                "digest": mask_repeated_digests(np.concatenate(signatures)),
            }
            yield pa.record_batch(columns)


def _list_entries(
    similarity: Similarity, deletions: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield entries for full segments or their single-deletion variants. Outside its own band, a
    set is indexed but does not probe, and its entries have segment -1."""
    for batch in slice_batches(batches, "shingles"):
        hashes, offsets = unpack(batch["shingles"], np.uint64)
        entries = []
        for node, shingles in zip(
            batch["node"].to_pylist(), np.split(hashes, offsets[1:-1])
        ):
            units = similarity.max_difference(len(shingles), len(shingles)) + 1
            for band_offset, (band_max, _) in enumerate(
                similarity.bands(len(shingles))
            ):
                segments, signatures = similarity.partition(shingles, band_max)
                if deletions:
                    signatures = signatures[segments] - shingles
                else:
                    segments = np.arange(len(signatures))
                entries.append(
                    (node, units, np.where(band_offset, -1, segments), signatures)
                )
        nodes, units, segments, signatures = zip(*entries)
        counts = [len(band) for band in signatures]
        columns = {
            "node": np.repeat(nodes, counts),
            "units": np.repeat(np.int32(units), counts),
            "segment": np.concatenate(segments).astype(np.int32),
            "signature": np.concatenate(signatures).view(np.int64),
        }
        yield pa.record_batch(columns)
