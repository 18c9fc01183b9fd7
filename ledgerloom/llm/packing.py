"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into shards of bounded size, and each shard is streamed through a
bounded-space best-fit packer (Csirik and Johnson, Algorithmica 2001). Each partition is sorted by
descending piece length, which leaves almost no padding. Neither step depends on the input
partitioning, so retried tasks produce the same sequences.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    slice_batches,
    unpack,
    with_columns,
)
from ledgerloom.llm.tokenizer import ID_TYPE, Encoder, broadcast_vocabulary

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
OPEN_BINS = 8192

_SEQUENCES_PER_SHARD = 2**36


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None
) -> DataFrame:
    """Run `split_documents` followed by `assign_to_sequences`, retaining the token ids."""
    return assign_to_sequences(
        split_documents(docs, capacity, vocabulary),
        estimate_shard_count(docs),
        capacity,
    )


def split_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per piece: doc_id, `piece` (0-based), `start` (token offset in the document),
    `length` and `ids`.

    `end_id` is appended to every document, so null or empty text yields only that id. Only
    documents longer than `capacity` are split, and all pieces but the first are full length. Rows
    are processed independently, including duplicates and rows with a null doc_id.
    """
    split_fn = partial(
        _tokenize_and_split,
        broadcast_vocabulary(docs.sparkSession, vocabulary),
        capacity,
        end_id,
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        split_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def estimate_shard_count(docs: DataFrame, open_bins: int = OPEN_BINS) -> int:
    """Estimate how many shards are needed so that few bins close early. Each document has at most
    one partial piece, and about half of those open a new bin."""
    return max(ceil(docs.count() / (2 * open_bins)), 1)


def assign_to_sequences(
    pieces: DataFrame,
    shards: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, overwriting existing values.

    Only `length` is required. All other columns are shuffled too, so drop unused ones first.
    """
    pieces = pieces.drop("sequence_id", "offset")
    base_id = pmod(xxhash64("*"), lit(shards)) * _SEQUENCES_PER_SHARD
    shard_id = expr(f"int(sequence_id div {_SEQUENCES_PER_SHARD})")
    partitioned = pieces.withColumn("sequence_id", base_id).repartitionById(
        shards, shard_id
    )
    sorted_pieces = partitioned.sortWithinPartitions(desc("length"), *pieces.columns)
    schema = StructType(list(sorted_pieces.schema)).add("offset", "long")
    return sorted_pieces.mapInArrow(partial(_place, capacity, open_bins), schema)


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate token `ids` per sequence_id, with `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (done, next) -> concat(done, next)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


class BestFitPacker:
    """Online best-fit bin packer that closes the fullest bin to stay within `open_bins`."""

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._open_bins = open_bins
        self._by_space: list[list[int]] = [[] for _ in range(capacity)]
        # Bit n is set while some open bin has exactly n tokens free.
        self._spaces = 0
        self._n_open = self._n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if self._spaces >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            bin_id, free_space = self._n_made, self._capacity
            self._n_made += 1
        if remaining := free_space - length:
            if self._n_open >= self._open_bins:
                self._take_fullest(0)
            self._by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        fit_mask = self._spaces >> min_space
        free_space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._n_open -= 1
        return bin_id, free_space


def _tokenize_and_split(
    vocabulary: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches):
        encoder = encoder or Encoder(**vocabulary.value)
        ids, offsets = unpack(encoder.encode(batch["text"]), ID_TYPE)
        full_pieces, remainders = np.divmod(np.diff(offsets), capacity)
        first_pieces = lengths_to_offsets(full_pieces + 1)
        doc_indices = parent_indices(first_pieces)
        lengths = np.full(len(doc_indices), capacity)
        lengths[first_pieces[:-1]] = remainders + 1
        bounds = lengths_to_offsets(lengths)
        yield with_columns(
            batch.select(["doc_id"]).take(doc_indices),
            piece=(np.arange(len(doc_indices)) - first_pieces[doc_indices]).astype(
                np.int32
            ),
            start=bounds[:-1] - bounds[first_pieces[doc_indices]],
            length=lengths,
            ids=pack(np.insert(ids, offsets[1:], end_id), bounds),
        )


def _place(
    capacity: int, open_bins: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = BestFitPacker(capacity, open_bins)
    for batch in filter(len, batches):
        bin_ids, offsets = np.transpose(
            [packer.place(n) for n in batch["length"].to_pylist()]
        )
        base_ids = batch["sequence_id"].to_numpy()
        yield with_columns(batch, sequence_id=base_ids + bin_ids, offset=offsets)
