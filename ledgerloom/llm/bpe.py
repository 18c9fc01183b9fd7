"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split by content-defined chunking: a rolling hash picks boundaries that depend only on
the preceding bytes, so shared text is chunked the same way at any offset. Each chunk that occurs
more than once in the corpus is encoded by one task, and its token ids are joined back to the
documents that contain it. A boundary may fall inside a token, so the text around each boundary is
then re-encoded over an expanding window until the new ids exactly match the existing ones.

Documents with no shared chunks are split off by a Bloom filter and encoded without a shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, collect_list, struct

from ledgerloom.llm.arrays import (
    parent_indices,
    pack,
    run_start_mask,
    slice_batches,
    unpack,
    with_columns,
)
from ledgerloom.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    select_keyed_docs_with_id,
    select_keyed_docs,
    split_by_bloom_filter,
)
from ledgerloom.llm.repeats import repeated, mask_repeated_digests
from ledgerloom.llm.tokenizer import (
    ID_TYPE,
    Decoder,
    Encoder,
    broadcast_vocabulary,
    find_word_boundaries,
)
from ledgerloom.llm.words import hash128, mix64
from ledgerloom.operators.lookup import salted_join
from ledgerloom.storage.scratch import materialize

CHUNK_BYTES = 512

# Chunks are keyed by the two halves of a 128-bit hash. The first half is enough to find
# candidate duplicates.
_DIGEST_COLUMNS = ["digest", "digest_rest"]
_DIGEST_SCHEMA = "digest long, digest_rest long"
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def encode_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, returning doc_id, `ids`, `n_tokens` and `shared_bytes`.

    `ids` holds little-endian uint32 token ids, and `shared_bytes` counts the bytes of text covered
    by pre-encoded chunks. `chunk_bytes` is the mean chunk size. `decode` adds a `decoded` text
    column without the second Python process that `decode_ids` would need.

    The ids match the tokenizers library with no special tokens added; a special token that appears
    in the text is encoded as its id. Null or empty text produces no ids. Every row is encoded,
    including duplicates and rows with a null doc_id.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    digests = select_keyed_docs_with_id(docs).mapInArrow(
        partial(_hash_chunks, chunk_bytes), "doc_id long, digest long"
    )
    shared_digests = materialize(repeated(digests))
    candidate_docs, unique_docs = split_by_bloom_filter(
        select_keyed_docs(docs), shared_digests, "doc_id"
    )

    chunk_schema = f"{KEY_SCHEMA}, number int, {_DIGEST_SCHEMA}, text binary"
    chunks = candidate_docs.mapInArrow(
        partial(_explode_chunks, chunk_bytes), chunk_schema
    )
    chunks, _ = split_by_bloom_filter(chunks, shared_digests, "digest")
    chunk_refs = materialize(chunks.drop("text").distinct())
    encoded_chunks = (
        chunks.select(*_DIGEST_COLUMNS, "text")
        .distinct()
        .mapInArrow(
            partial(_encode_chunks, vocab_broadcast), f"{_DIGEST_SCHEMA}, ids binary"
        )
    )
    encoded_by_doc = (
        salted_join(chunk_refs, encoded_chunks, _DIGEST_COLUMNS)
        .groupBy(*KEY)
        .agg(collect_list(struct("number", "ids")).alias("ready"))
    )
    texts = candidate_docs.join(encoded_by_doc, KEY, "left").unionByName(
        unique_docs, allowMissingColumns=True
    )
    schema = "doc_id long, ids binary, n_tokens long, shared_bytes long"
    assemble = partial(_assemble_token_ids, vocab_broadcast, chunk_bytes)
    if decode:
        schema += ", decoded string"
        return texts.mapInArrow(
            lambda batches: _decode_batches(vocab_broadcast, assemble(batches)), schema
        )
    return texts.mapInArrow(assemble, schema)


def decode_ids(
    spark: SparkSession, ids: Column | str, vocabulary: str | None = None
) -> Column:
    """Decode a column of token ids to text using `Decoder`."""
    vocab_broadcast = broadcast_vocabulary(spark, vocabulary)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocab_broadcast.value["tokens"])
        for batch in batches:
            parts = slice_batches([pa.record_batch({"ids": batch})], "ids")
            yield pa.concat_arrays([decoder.decode(part["ids"]) for part in parts])

    return arrow_udf(decode, "string")(ids)


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the `offsets` of UTF-8 texts merged with the cut points from a 16-byte gear hash.

    Cut points never split a character and do not depend on the other texts in the batch.
    """
    rolling_hash = _GEAR_TABLE.take(data)
    for span in (1, 2, 4, 8):
        rolling_hash[span:] += rolling_hash[:-span] << span
    cuts = np.flatnonzero(rolling_hash[:-1] < 2**16 // chunk_bytes) + 1
    # Enforce a minimum size: tiny chunks would repeat by chance at text ends and in repetitive text.
    min_size = chunk_bytes // 8
    text_indices = np.searchsorted(offsets, cuts, "right") - 1
    in_bounds = (offsets[text_indices] + 16 + min_size <= cuts) & (
        cuts + min_size <= offsets[text_indices + 1]
    )
    is_valid = in_bounds & (data[cuts] & 0xC0 != 0x80)
    cuts = cuts[is_valid]
    has_min_gap = run_start_mask(text_indices[is_valid]) | (
        np.diff(cuts, prepend=0) >= min_size
    )
    return np.union1d(cuts[has_min_gap], offsets)


def _split_into_chunks(
    texts: pa.Array, chunk_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts and the index of each text's first chunk."""
    data, offsets = unpack(texts)
    cuts = find_chunk_boundaries(data, offsets, chunk_bytes)
    return pack(data, cuts), np.searchsorted(cuts, offsets)


def _hash_chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks, chunk_offsets = _split_into_chunks(batch["text"], chunk_bytes)
        digests, _ = hash128(chunks)
        yield with_columns(
            batch.select(["doc_id"]).take(parent_indices(chunk_offsets)),
            digest=mask_repeated_digests(digests),
        )


def _explode_chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks, chunk_offsets = _split_into_chunks(batch["text"], chunk_bytes)
        doc_indices = parent_indices(chunk_offsets)
        digest, digest_rest = hash128(chunks)
        yield with_columns(
            batch.select(KEY).take(doc_indices),
            number=(np.arange(len(doc_indices)) - chunk_offsets[doc_indices]).astype(
                np.int32
            ),
            digest=digest,
            digest_rest=digest_rest,
            text=chunks,
        )


def _encode_chunks(
    words: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches):
        encoder = encoder or Encoder(**words.value)
        yield with_columns(
            batch.select(_DIGEST_COLUMNS), ids=encoder.encode(batch["text"])
        )


def _assemble_token_ids(
    words: Broadcast, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches):
        encoder = encoder or Encoder(**words.value)
        chunks, chunk_offsets = _split_into_chunks(batch["text"], chunk_bytes)
        data, cuts = unpack(chunks)
        pre_encoded = batch["ready"].flatten()
        doc_indices = pc.list_parent_indices(batch["ready"]).to_numpy()
        shared_indices = (
            chunk_offsets[doc_indices] + pre_encoded.field("number").to_numpy()
        )
        unshared_indices = np.setdiff1d(np.arange(len(chunks)), shared_indices)
        parts = [
            pre_encoded.field("ids").cast(pa.binary()),
            encoder.encode(chunks.take(unshared_indices)),
        ]
        encoded_chunks = pa.concat_arrays(parts).take(
            np.argsort(np.append(shared_indices, unshared_indices))
        )

        offsets = cuts[chunk_offsets]
        ids, token_starts = _reencode_boundaries(
            encoder, unpack(encoded_chunks, ID_TYPE)[0], data, offsets, cuts
        )
        token_offsets = np.searchsorted(token_starts, offsets)
        yield with_columns(
            batch.select(["doc_id"]),
            ids=pack(ids, token_offsets),
            n_tokens=np.diff(token_offsets),
            shared_bytes=np.bincount(
                doc_indices, np.diff(cuts)[shared_indices], len(batch)
            ).astype(np.int64),
        )


def _decode_batches(
    words: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(words.value["tokens"])
    for batch in batches:
        yield with_columns(batch, decoded=decoder.decode(batch["ids"]))


def _reencode_boundaries(
    encoder: Encoder,
    ids: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    cuts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Correct the token ids at chunk boundaries and return them with their `Encoder.byte_offsets`.

    Each iteration re-encodes a window around every boundary, starting with the word at the boundary
    and growing by one word on each side. No BPE merge crosses a window's edges, so once the ids
    match within the windows they are correct everywhere.
    """
    word_boundaries = find_word_boundaries(data, offsets)
    next_boundary_indices = np.searchsorted(
        word_boundaries, np.setdiff1d(cuts, offsets)
    )
    for radius in count():
        starts = word_boundaries.take(next_boundary_indices - 1 - radius, mode="clip")
        stops = word_boundaries.take(next_boundary_indices + radius, mode="clip")
        overlaps = np.flatnonzero(starts[1:] <= stops[:-1])
        window_edges = np.union1d(
            np.delete(starts, overlaps + 1), np.delete(stops, overlaps)
        )
        bounds = np.union1d(window_edges, offsets)
        in_window = pa.array(
            np.searchsorted(window_edges, bounds[:-1], "right") % 2 == 1
        )

        token_starts = encoder.byte_offsets(ids)
        current_ids = pack(ids, np.searchsorted(token_starts, bounds))
        reencoded_ids = encoder.encode(pack(data, bounds).filter(in_window))
        if reencoded_ids.equals(current_ids.filter(in_window)):
            return ids, token_starts
        ids, _ = unpack(
            pc.replace_with_mask(current_ids, in_window, reencoded_ids), ID_TYPE
        )
