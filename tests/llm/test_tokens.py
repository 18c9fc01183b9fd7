import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.bpe import decode_ids, encode_documents
from ledgerloom.llm.tokenizer import ID_TYPE, Encoder, broadcast_vocabulary
from ledgerloom.llm.word_cache import WordCache
from tests.llm.corpora import create_corpus, generate_text, with_edge_case_rows

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　'sé1.日", "  ", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder(**broadcast_vocabulary(spark).value)


def encode_token_ids(tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_encoder_matches_library_tokenizer(encoder, library_tokenizer, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [encode_token_ids(library_tokenizer, text) for text in texts]


def test_fast_path_character_classes_match_library_tokenizer(
    encoder, library_tokenizer
):
    texts = [f"a{c}a 1{c}1 .{c}. {c}  {c}'s" for c in map(chr, range(0x600))]
    actual = encoder.encode(pa.array(texts)).to_pylist()
    assert actual == [encode_token_ids(library_tokenizer, text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(max_size=2) | st.binary(max_size=40))))
def test_word_cache_handles_hash_collisions_and_overflow(batches):
    cache = WordCache(slots=3, max_bytes=100)
    for words in batches:
        actual = cache.get(pa.array(words, pa.binary()), pc.binary_reverse)
        assert actual.to_pylist() == [word[::-1] for word in words]


def test_word_cache_computes_each_word_once():
    cache, cache_misses = WordCache(), []

    def compute(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return words

    for words in ([b"a", b"b", b"a"], [b"b", b"c", b"a"]):
        cache.get(pa.array(words), compute)
    assert cache_misses == [b"a", b"b", b"c"]


@pytest.mark.parametrize("chunk_bytes", [8, 512])
def test_chunk_reuse_preserves_token_ids_and_round_trips(
    spark, library_tokenizer, chunk_bytes
):
    passage = generate_text(0, 3000)
    unspaced = (
        generate_text(1, 2000).replace(" ", "")
        + " " * 700
        + "it's <|endoftext|>\n\n" * 50
    )
    texts = [
        f"{generate_text(n, n)} {shared} {n}"
        for n in range(2, 8)
        for shared in (passage, unspaced)
    ]
    rows = with_edge_case_rows([*texts, generate_text(9, 60_000)])

    actual = encode_documents(
        create_corpus(spark, rows), chunk_bytes=chunk_bytes, decode=True
    ).collect()

    expected = [
        (doc_id, encode_token_ids(library_tokenizer, text), text or "")
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, row.ids, row.decoded) for row in actual) == Counter(
        expected
    )
    assert all(4 * row.n_tokens == len(row.ids) for row in actual)
    rows_with_passage = [
        row for row in actual if row.doc_id is not None and passage in row.decoded
    ]
    assert min(row.shared_bytes for row in rows_with_passage) > 0.8 * len(passage)


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, library_tokenizer):
    sequences = [[], [50256, 127], [15496, 999_999, 165, 995]]
    rows = [(np.array(ids, ID_TYPE).tobytes(),) for ids in sequences] + [(None,)]
    decoded_df = spark.createDataFrame(rows, "ids binary").select(
        decode_ids(spark, "ids")
    )
    expected = library_tokenizer.decode_batch(
        [*sequences, []], skip_special_tokens=False
    )
    assert [text for (text,) in decoded_df.collect()] == expected


def test_rejects_vocabulary_with_normalizer(spark, library_tokenizer, tmp_path):
    path = tmp_path / "lower_case.json"
    lowercase_config = json.loads(library_tokenizer.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    path.write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        broadcast_vocabulary(spark, str(path))


def test_empty_corpus_returns_no_rows(spark):
    assert encode_documents(create_corpus(spark, [])).count() == 0
