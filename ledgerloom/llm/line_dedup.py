"""Remove boilerplate by deduplicating lines that appear in many documents.

Line hashes are range-partitioned and sorted by hash, document and position. The document is part
of the range key, so even a line found in every document does not cause skew. Each task streams
through its partition, retains the lines of the first document for each hash and emits the rest as
duplicates. The result is a run-length encoded bitmap per document, computed without shuffling text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    size,
    sort_array,
    when,
)

from ledgerloom.llm.arrays import (
    columns_to_numpy,
    run_start_mask,
    slice_batches,
    with_columns,
)
from ledgerloom.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_annotations,
    select_keyed_docs_with_id,
)
from ledgerloom.llm.words import hash128
from ledgerloom.storage.scratch import materialize, staged

_HASH_COLUMNS = ["hash_high", "hash_low"]
_LINE_HASH_SCHEMA = f"{KEY_SCHEMA}, position int, hash_high long, hash_low long"


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Lines are compared after trimming and ASCII lowercasing.

    A line of at least `min_chars` code points that appears in at least `min_docs` documents is
    kept only in the document with the largest doc_id (the smallest if `keep_newest` is False).
    All occurrences within that document are kept.
    """

    min_chars: int = 40
    min_docs: int = 5
    keep_newest: bool = True


@staged
def keep_bitmaps(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return the KEY, `n_dropped` and `keep` bitmap of each document with lines to drop.

    The bitmap has one bit per line. It is stored as alternating kept and dropped run lengths,
    encoded as base-128 varints; lines after the last run are kept. Null or empty text is one empty
    line, duplicate rows count as one document, and rows with a null doc_id keep all their lines.
    """
    lines = materialize(
        select_keyed_docs_with_id(docs).mapInArrow(
            partial(_hash_lines, rule.min_chars), _LINE_HASH_SCHEMA
        )
    )
    doc_order = desc("doc_id") if rule.keep_newest else asc("doc_id")
    sort_keys = [*_HASH_COLUMNS, doc_order, "position"]
    candidates = materialize(
        lines.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_find_duplicates_in_range, max(rule.min_docs, 2)),
            f"{_LINE_HASH_SCHEMA}, settled boolean",
        )
    )
    # At most `min_docs` documents at either end of each partition are still unresolved.
    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    boundary_duplicates = (
        candidates.filter("NOT settled")
        .withColumn("place", dense_rank().over(hash_window.orderBy(doc_order)))
        .withColumn("n_docs", F.max("place").over(hash_window))
        .filter((col("place") > 1) & (col("n_docs") >= rule.min_docs))
        .select(candidates.columns)
    )
    duplicates = candidates.filter("settled").union(boundary_duplicates)
    positions_by_doc = duplicates.groupBy(*KEY).agg(
        sort_array(collect_set("position")).alias("lines")
    )
    bitmap = arrow_udf(_encode_bitmaps, "binary")("lines")
    return positions_by_doc.select(
        *KEY, size("lines").alias("n_dropped"), bitmap.alias("keep")
    )


def filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    """Keep the lines of `text` selected by `bitmap`. Text with a null bitmap stays in the JVM."""
    filter_udf = arrow_udf(_apply_bitmaps, "string")
    return coalesce(filter_udf(when(bitmap.isNotNull(), text), bitmap), text)


def drop_shared_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove the lines that `keep_bitmaps` drops from `text`, preserving all rows and columns."""
    annotated_docs, annotation = join_annotations(docs, keep_bitmaps(docs, rule))
    return annotated_docs.withColumn(
        "text", filter_lines_by_bitmap(col("text"), annotation["keep"])
    ).drop(annotation)


def _hash_lines(
    min_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
        normalized_lines = pc.ascii_trim_whitespace(lines.flatten())
        eligible_indices = np.flatnonzero(
            pc.utf8_length(normalized_lines).to_numpy() >= min_chars
        )
        doc_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
        high, low = hash128(normalized_lines.take(eligible_indices))
        yield with_columns(
            batch.select(KEY).take(doc_indices),
            position=(eligible_indices - lines.offsets.to_numpy()[doc_indices]).astype(
                np.int32
            ),
            hash_high=high,
            hash_low=low,
        )


def _find_duplicates_in_range(
    min_docs: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the confirmed (`settled`) and possible duplicate lines in one sorted partition.

    The first and last hash may span other partitions. Only their first `min_docs` documents here
    are unresolved: any later document cannot be the one retained, and proves the threshold is met.
    """

    def with_settled_flag(rows: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
        return with_columns(rows, settled=np.full(len(rows), settled))

    pending, first_hash = [], None
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        high, low, doc_ids = columns_to_numpy(rows, *_HASH_COLUMNS, "doc_id")
        first_hash = first_hash or (high[0], low[0])
        is_new_hash = run_start_mask(high, low)
        is_new_doc = run_start_mask(high, low, doc_ids)
        hash_group = np.cumsum(is_new_hash) - 1
        doc_group = np.cumsum(is_new_doc)
        doc_rank = doc_group - doc_group[is_new_hash][hash_group]
        is_frequent = np.bincount(hash_group[is_new_doc])[hash_group] >= min_docs

        is_first = (high == first_hash[0]) & (low == first_hash[1])
        is_last = hash_group == hash_group[-1]
        is_unresolved = (is_first | is_last) & (doc_rank < min_docs)
        yield with_settled_flag(
            rows.filter(is_frequent & (doc_rank > 0) & ~is_unresolved), True
        )
        yield with_settled_flag(rows.filter(is_unresolved & ~is_last), False)
        pending = [rows.filter(is_unresolved & is_last)]
    yield from (with_settled_flag(rows, False) for rows in pending)


def _encode_bitmaps(dropped_lines: pa.Array) -> pa.Array:
    def encode(positions: list[int]) -> bytes:
        runs, cursor = [], 0
        for position in positions:
            if position > cursor or not runs:
                runs += [position - cursor, 0]
            runs[-1] += 1
            cursor = position + 1
        encoded = bytearray()
        for run in runs:
            while run >= 0x80:
                encoded.append(run & 0x7F | 0x80)
                run >>= 7
            encoded.append(run)
        return bytes(encoded)

    return pa.array(map(encode, dropped_lines.to_pylist()), pa.binary())


def _decode_run_lengths(bitmap: bytes) -> Iterator[int]:
    run = shift = 0
    for byte in bitmap:
        run = run | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            yield run
            run = shift = 0


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: str | None, bitmap: bytes | None) -> str | None:
        if text is None:
            return None
        lines = text.split("\n")
        kept_lines = []
        cursor = 0
        runs = _decode_run_lengths(bitmap)
        for n_kept, n_dropped in zip(runs, runs):
            kept_lines += lines[cursor : cursor + n_kept]
            cursor += n_kept + n_dropped
        return "\n".join(kept_lines + lines[cursor:])

    return pa.array(
        map(apply_bitmap, texts.to_pylist(), bitmaps.to_pylist()), pa.string()
    )
