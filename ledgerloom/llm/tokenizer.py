"""Batched byte-level BPE tokenization that produces the same ids as the tokenizers library.

Each task encodes a distinct word once and caches the result. Uncached words in the Latin, Greek
and Cyrillic scripts are encoded with tiktoken, which is several times faster and gives the same
ids when the vocabulary is numbered in merge order. All other words fall back to tokenizers,
because the two libraries may support different Unicode versions.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import lengths_to_offsets, pack, unpack
from ledgerloom.llm.word_cache import WordCache

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Token id sequences are stored as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The pre-tokenization regex that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_OTHER_SCRIPTS = r"[^\x00-\x{052F}]"
_SEPARATOR = ""
_LONG_WORD_BYTES = 256


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a tokenizers JSON file, defaulting to the one in $TOKENIZER_DIR.

    The broadcast value is a dict with `definition` (the raw JSON), `tokens` (token bytes indexed
    by id) and `added` (the text of each added token).
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    definition = vocab_path.read_text(encoding="utf-8")
    config = json.loads(definition)
    if not _is_plain_byte_bpe(config):
        raise ValueError(
            f"{vocab_path} is not a plain byte-level BPE with its ids in merge order"
        )
    # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    added = {token["id"]: token["content"] for token in config["added_tokens"]}
    tokens_by_id = {token_id: text.encode() for token_id, text in added.items()}
    for token, token_id in config["model"]["vocab"].items():
        if token_id not in added:
            tokens_by_id[token_id] = token.translate(unicode_to_byte).encode("latin-1")
    tokens = [
        tokens_by_id.get(token_id, b"") for token_id in range(max(tokens_by_id) + 1)
    ]
    vocabulary = {
        "definition": definition,
        "tokens": tokens,
        "added": list(added.values()),
    }
    return spark.sparkContext.broadcast(vocabulary)


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    return (
        merged_ids == sorted(set(merged_ids))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions in UTF-8 `data` that no token or merge can cross.

    These are the text `offsets`, plus spaces and line feeds that follow a non-whitespace character.
    Non-ASCII whitespace has a lead byte of C2, E1, E2 or E3, so the text is never split after a
    character with one of those lead bytes.
    """
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Batch encoder that matches tokenizers without special token insertion, truncation or padding."""

    def __init__(self, definition: str, tokens: list[bytes], added: list[str]):
        self._definition = definition
        self._added = added
        self._tokenizer = None
        self._token_sizes = np.array([len(token) for token in tokens])
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks={
                token: token_id for token_id, token in enumerate(tokens) if token
            },
            special_tokens={_SEPARATOR: len(tokens)},
        )
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Null text produces an empty sequence."""
        data, offsets = unpack(texts)
        boundaries = find_word_boundaries(data, offsets)
        ids, word_offsets = unpack(
            self._cache.get(pack(data, boundaries), self._encode_new), ID_TYPE
        )
        return pack(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's starting byte offset in the text, followed by the total byte length."""
        return lengths_to_offsets(self._token_sizes.take(ids))

    def _encode_new(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        is_long = pc.greater(pc.binary_length(words), _LONG_WORD_BYTES)
        needs_fallback = pc.or_(
            is_long, pc.match_substring_regex(words, _OTHER_SCRIPTS)
        )
        for token in self._added:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(words, token))
        fast_path_ids = self._merge(pc.if_else(needs_fallback, "", words))
        fallback_ids = map(self._ask_library, words.filter(needs_fallback).to_pylist())
        return pc.replace_with_mask(
            fast_path_ids, needs_fallback, pa.array(fallback_ids, pa.binary())
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        text, _ = unpack(pc.binary_join_element_wise(words, "", _SEPARATOR))
        ids = self._merger.encode_to_numpy(
            text.tobytes().decode(), allowed_special="all"
        )
        ends = np.flatnonzero(ids == len(self._token_sizes))
        return pack(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))

    def _ask_library(self, word: str) -> bytes:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, ID_TYPE).tobytes()


class Decoder:
    """Batch decoder that matches tokenizers: unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""

    def __init__(self, tokens: list[bytes]):
        self._tokens = pa.array([*tokens, b""], pa.binary())

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each id sequence, including special tokens. Null decodes to an empty string."""
        ids, offsets = unpack(sequences, ID_TYPE)
        data, starts = unpack(self._tokens.take(np.minimum(ids, len(self._tokens) - 1)))
        texts = pack(data, starts[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
