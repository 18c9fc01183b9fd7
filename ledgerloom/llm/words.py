"""Vectorised tokenisation of text batches, with 64-bit hashes of tokens and n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerloom.llm.arrays import concat_ranges, unpack

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER = bytes(bytes([byte]).isalpha() or byte >= 0x80 for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def hash128(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 128-bit hash of each string or binary value as two int64 arrays."""
    digests = map(xxhash.xxh3_128_digest, values.cast(pa.large_binary()).to_pylist())
    halves = np.frombuffer(b"".join(digests), np.int64)
    return halves[0::2], halves[1::2]


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of `data` in 8-byte blocks, falling back to xxHash for long ranges."""
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * _GOLDEN
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        hashes[pending] = mix64(
            hashes[pending] ^ (blocks[starts[pending] + offset] & mask)
        )
        pending = np.flatnonzero(lengths > offset + 8)
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            padded[starts[index] :][: lengths[index]]
        )
    return hashes


class Words:
    """A tokenised batch of texts, stored as byte ranges from `starts` to `ends` in `data`.

    The tokens of text i have indices `first[i]:first[i + 1]`.
    """

    def __init__(self, texts: pa.Array, token_byte_table: bytes):
        self.data, self.text_offsets = unpack(texts)
        self.inside = in_token = np.frombuffer(
            self.data.tobytes().translate(token_byte_table), bool
        )
        continues_token = np.zeros(len(in_token) + 1, bool)
        continues_token[1:-1] = in_token[1:] & in_token[:-1]
        continues_token[self.text_offsets] = False
        self.starts = np.flatnonzero(in_token & ~continues_token[:-1])
        self.ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace, lowercasing ASCII letters only."""
        return cls(pc.ascii_lower(texts), _NOT_SPACE)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase sequences of Unicode letters, preserving character offsets."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
        return cls(pc.utf8_lower(cleaned), _LETTER)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends - self.starts)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.first[:-1], counts), counts

    def hash_runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash each token span in constant time using a polynomial rolling hash."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        token_count = len(self.starts)
        powers = np.cumprod(np.full(token_count, _GOLDEN, np.uint64))
        prefix_sums = np.zeros(token_count + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, np.cumprod(
            np.full(token_count, pow(_GOLDEN, -1, 2**64), np.uint64)
        )

    def characters(self, text_index: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets from the start of the given text."""
        start, stop = self.text_offsets[text_index : text_index + 2]
        continuation_offsets = np.flatnonzero(self.data[start:stop] & 0xC0 == 0x80)
        return (
            byte_offsets
            - start
            - np.searchsorted(continuation_offsets, byte_offsets - start)
        )
