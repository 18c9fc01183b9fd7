import random
from collections import Counter, defaultdict
from math import ceil

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    assign_to_sequences,
)
from ledgerloom.llm.tokenizer import ID_TYPE
from ledgerloom.storage.scratch import materialize
from tests.llm.corpora import (
    collect_row_counts,
    create_corpus,
    generate_text,
    with_edge_case_rows,
)


@given(st.lists(st.integers(1, 20)), st.integers(1, 6))
def test_packer_matches_reference_best_fit(lengths, max_open_bins):
    packer = BestFitPacker(20, max_open_bins)
    loads = []
    tokens_per_bin = Counter()
    for length in lengths:
        load = max((load for load in loads if load + length <= 20), default=0)
        if load:
            loads.remove(load)
        if load + length < 20:
            if len(loads) == max_open_bins:
                loads.remove(max(loads))
            loads.append(load + length)
        bin_id, offset = packer.place(length)
        assert offset == load == tokens_per_bin[bin_id]
        tokens_per_bin[bin_id] += length


def test_packing_preserves_tokens_and_fills_sequences_without_gaps(
    spark, library_tokenizer
):
    boundary_texts = [" the" * n_tokens for n_tokens in (62, 63, 64, 127, 128)]
    rows = with_edge_case_rows(
        [
            *boundary_texts,
            *(generate_text(n, n) for n in range(60)),
            generate_text(0, 20_000),
        ]
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -64))):
            start = max(end - 64, 0)
            expected[
                doc_id,
                piece_index,
                start,
                np.array(token_ids[start:end], ID_TYPE).tobytes(),
            ] += 1

    packed_df = materialize(pack_documents(create_corpus(spark, rows), capacity=64))

    assert collect_row_counts(packed_df, "doc_id", "piece", "start", "ids") == expected
    sequences = defaultdict(bytes)
    for row in packed_df.orderBy("offset").collect():
        assert (4 * row.offset, 4 * row.length) == (
            len(sequences[row.sequence_id]),
            len(row.ids),
        )
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [min(ceil(rng.lognormvariate(5.5, 0.8)), 1024) for _ in range(6000)]
    pieces_df = spark.createDataFrame(enumerate(lengths), "doc_id long, length long")

    single_partition_rows, multi_partition_rows = (
        set(assign_to_sequences(pieces_df.repartition(n), shards=3).collect())
        for n in (1, 7)
    )

    assert single_partition_rows == multi_partition_rows
    assert (
        len({row.sequence_id for row in single_partition_rows})
        <= 1.005 * sum(lengths) / 1024
    )


def test_empty_corpus_returns_no_rows(spark):
    assert pack_documents(create_corpus(spark, [])).count() == 0
