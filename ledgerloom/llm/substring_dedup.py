"""Exact substring deduplication: hash text units, group by digest, and keep the first occurrence.

A unit is a line (or paragraph) or a passage. Line matching alone would miss a passage pasted into
the middle of a line, so every sliding window of `passage_words` words is also a unit. Shuffling
each window would be too expensive. Instead, consecutive windows with the same anchor (their
minimum shingle hash) are merged into one span, which is hashed and grouped like a line. Identical
windows always have the same anchor, so windows are compared individually only where different
spans share an anchor, at the boundaries of duplicated text. The result is equivalent to comparing
all windows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
    when,
)

from ledgerloom.llm.arrays import (
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_batches,
    with_columns,
)
from ledgerloom.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_annotations,
    fetch_text,
    select_keyed_docs_with_id,
)
from ledgerloom.llm.words import Words
from ledgerloom.operators.lookup import salted_join
from ledgerloom.storage.scratch import materialize, staged

_DIGEST_COLUMNS = ["anchor", "digest"]
_POSITION_COLUMNS = ["rank", *KEY, "first"]
# A unit spans `length` words starting at index `first` and is deduplicated in `width`-word windows.
_UNIT_SCHEMA = f"rank long, {KEY_SCHEMA}, first int, length int, width int, anchor long, digest long"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_DEDUP_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for the units to deduplicate. Matching ignores ASCII case and whitespace differences.

    `line_words` is the minimum word count for a line to be deduplicated. If `paragraphs` is set,
    blocks separated by blank lines are used instead of lines. Set `passage_words` to None to
    disable passage deduplication.
    """

    line_words: int = 20
    paragraphs: bool = False
    passage_words: int | None = 50


def dedup_substrings(
    docs: DataFrame,
    units: SubstringDedupConfig = SubstringDedupConfig(),
    rank: str | None = None,
) -> DataFrame:
    """Remove duplicate substrings, keeping the first occurrence of each.

    Returns one row per input row with doc_id, the remaining `text`, `n_removed_chars`, and the
    `removed` spans as `start` and `end` code point offsets into the original text.

    Occurrences are ordered by `rank` (an optional integer column, nulls last), then doc_id, then
    position in the document. Whitespace on one side of a span is removed with it. Null text stays
    null, and fully duplicated text becomes empty. Duplicate rows are treated as one document, and
    rows with a null doc_id are unchanged.
    """
    annotated, annotation_col = join_annotations(
        docs, later_occurrences(docs, units, rank)
    )
    deduped = annotated.select(
        col("doc_id").cast("long"),
        "text",
        _dedup_result_column(annotation_col).alias("cut"),
    )
    return deduped.selectExpr(
        "doc_id",
        "coalesce(cut.text, text) AS text",
        "bigint(coalesce(length(text) - length(cut.text), 0)) AS n_removed_chars",
        "coalesce(cut.removed, array()) AS removed",
    )


def drop_duplicate_substrings(
    docs: DataFrame,
    units: SubstringDedupConfig = SubstringDedupConfig(),
    rank: str | None = None,
) -> DataFrame:
    """Deduplicate `text` as in `dedup_substrings`, preserving all rows and columns of `docs`."""
    annotated, annotation_col = join_annotations(
        docs, later_occurrences(docs, units, rank)
    )
    return annotated.withColumn(
        "text", coalesce(_dedup_result_column(annotation_col)["text"], "text")
    ).drop(annotation_col)


@staged
def later_occurrences(
    docs: DataFrame, units: SubstringDedupConfig, rank: str | None = None
) -> DataFrame:
    """Return the KEY and `repeats` (first word index, length) of each document with duplicate text."""
    priority = coalesce(col(rank).cast("long"), lit(2**63 - 1)) if rank else lit(0)
    texts = select_keyed_docs_with_id(docs, priority.cast("long").alias("rank"))
    # Include the position in the range partition key so heavily duplicated units do not cause skew.
    compared = materialize(
        materialize(texts.mapInArrow(partial(_hash_units, units), _UNIT_SCHEMA))
        .repartitionByRange(*_DIGEST_COLUMNS, *_POSITION_COLUMNS)
        .sortWithinPartitions(*_DIGEST_COLUMNS, *_POSITION_COLUMNS)
        .mapInArrow(_compare_adjacent_units, f"{_UNIT_SCHEMA}, is_copy boolean")
    )
    span = struct("first", "length", "width", "anchor")
    candidates_by_doc = compared.filter("NOT is_copy").groupBy(*KEY)
    candidate_spans = materialize(
        candidates_by_doc.agg(
            F.min("rank").alias("rank"), collect_set(span).alias("units")
        )
    )
    windows = materialize(
        fetch_text(docs, candidate_spans).mapInArrow(_hash_runs, _UNIT_SCHEMA)
    )
    first_occurrences = (
        windows.groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min(struct(*_POSITION_COLUMNS)).alias("earliest"),
            count("*").alias("count"),
        )
        .filter("count > 1")
    )
    duplicate_windows = salted_join(windows, first_occurrences, _DIGEST_COLUMNS).filter(
        struct(*_POSITION_COLUMNS) > col("earliest")
    )
    duplicates = (
        compared.filter("is_copy")
        .select(windows.columns)
        .union(duplicate_windows.select(windows.columns))
    )
    return duplicates.groupBy(*KEY).agg(
        collect_list(struct("first", "length")).alias("repeats")
    )


def _dedup_result_column(annotation_col: Column) -> Column:
    schema = "text string, removed array<struct<start: int, end: int>>"
    return arrow_udf(_remove_spans_batch, schema)(
        when(annotation_col.isNotNull(), col("text")), annotation_col["repeats"]
    )


def _build_unit_batch(
    batch: pa.RecordBatch, words: Words, first, length, width, anchor
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(words.first, first, "right") - 1
    return with_columns(
        batch.select(["rank", *KEY]).take(doc_indices),
        first=(first - words.first[doc_indices]).astype(np.int32),
        length=length.astype(np.int32),
        width=width.astype(np.int32),
        anchor=anchor.view(np.int64),
        digest=words.hash_runs(first, length).view(np.int64),
    )


def _hash_units(
    units: SubstringDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.between_spaces(batch["text"])
        yield _build_unit_batch(batch, words, *_lines(words, units))
        if units.passage_words:
            yield _build_unit_batch(
                batch, words, *_find_anchored_spans(words, units.passage_words)
            )


def _lines(words: Words, units: SubstringDedupConfig) -> tuple[np.ndarray, ...]:
    next_words = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    breaks = np.flatnonzero(np.bincount(next_words) >= (2 if units.paragraphs else 1))
    bounds = np.union1d(breaks, words.first)
    meets_min_length = np.diff(bounds) >= units.line_words
    first = bounds[:-1][meets_min_length]
    length = np.diff(bounds)[meets_min_length]
    # A line is a single window, so any secondary hash of the whole line can serve as its anchor.
    half = length // 2
    anchor = words.hash_runs(first, half) * 3 + words.hash_runs(
        first + half, length - half
    )
    return first, length, length, anchor


def _find_anchored_spans(words: Words, width: int) -> tuple[np.ndarray, ...]:
    shingle_size = max(width // 3, 1)
    min_hashes = shingle_hashes = words.hash_runs(
        np.arange(len(words.starts) - shingle_size + 1), shingle_size
    )
    covered = 1
    shingles_per_window = width - shingle_size + 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    window_starts, counts = words.windows(width)
    anchors = min_hashes[window_starts]
    is_start = run_start_mask(anchors, np.repeat(np.arange(len(counts)), counts))
    # Also end a span when its anchor leaves the window, so a span never contains duplicate windows.
    is_start[1:] |= (shingle_hashes[window_starts] == anchors)[:-1]
    span_starts = np.flatnonzero(is_start)
    length = np.diff(span_starts, append=len(window_starts)) + width - 1
    return (
        window_starts[span_starts],
        length,
        np.full(len(span_starts), width),
        anchors[span_starts],
    )


def _compare_adjacent_units(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter sorted units to exact duplicates and originals that need window-level comparison.

    An original needs that comparison if an adjacent original has the same anchor. The first and
    last originals in a batch are always included, since one of their neighbours is unavailable.
    """
    for batch in filter(len, batches):
        anchors, digests, *position_columns = columns_to_numpy(
            batch, *_DIGEST_COLUMNS, *KEY, "first"
        )
        is_original = run_start_mask(anchors, digests)
        is_duplicate = ~is_original & run_start_mask(*position_columns)
        same_anchor = ~run_start_mask(anchors[is_original])[1:]
        output_mask = is_duplicate.copy()
        output_mask[is_original] = np.append(True, same_anchor) | np.append(
            same_anchor, True
        )
        yield with_columns(batch, is_copy=is_duplicate).filter(output_mask)


def _hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.between_spaces(batch["text"])
        first, length, width, anchor = (
            c.to_numpy() for c in batch["units"].flatten().flatten()
        )
        first = first + words.first[parent_indices(batch["units"].offsets.to_numpy())]
        n_windows = length - width + 1
        width = np.repeat(width, n_windows)
        anchor = np.repeat(anchor, n_windows)
        yield _build_unit_batch(
            batch, words, concat_ranges(first, n_windows), width, width, anchor
        )


def _remove_spans_batch(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    results = []
    for batch in slice_batches([pa.record_batch({"text": texts, "repeats": repeats})]):
        words = Words.between_spaces(batch["text"])
        for doc_index, (text, spans) in enumerate(
            zip(batch["text"].to_pylist(), batch["repeats"])
        ):
            if text is None:
                results.append(None)
                continue
            first, length = (field.to_numpy() for field in spans.values.flatten())
            starts, ends = np.sort([first, first + length]) + words.first[doc_index]
            merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
            starts = words.characters(
                doc_index, words.starts[np.delete(starts, merge_indices + 1)]
            )
            ends = words.characters(
                doc_index, words.ends[np.delete(ends, merge_indices) - 1]
            )
            results.append(_remove_spans(text, starts.tolist(), ends.tolist()))
    return pa.array(results, _DEDUP_RESULT_TYPE)


def _remove_spans(
    text: str, starts: list[int], ends: list[int]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove each span along with the adjacent whitespace on the side with fewer newlines.

    Ties remove the trailing whitespace. At the start or end of the text, both sides are removed.
    """
    retained_parts = []
    removed_spans = []
    cursor = 0
    whitespace = " \t\n\v\f\r"
    for start, end, next_start in zip(starts, ends, [*starts[1:], len(text)]):
        left = cursor + len(text[cursor:start].rstrip(whitespace))
        right = next_start - len(text[end:next_start].lstrip(whitespace))
        if 0 < left and right < len(text):
            if text.count("\n", left, start) >= text.count("\n", end, right):
                left = start
            else:
                right = end
        retained_parts.append(text[cursor:left])
        removed_spans.append((left, right))
        cursor = right
    return "".join([*retained_parts, text[cursor:]]), removed_spans
