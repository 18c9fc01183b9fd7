"""A size-bounded, task-local cache of per-word results, backed by flat arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import unpack
from ledgerloom.llm.words import hash_bytes


class WordCache:
    """Direct-mapped cache of binary values keyed by word bytes, cleared once it exceeds `max_bytes`.

    Each word hashes to one of `slots` slots, which points to the last word stored there. Keys are
    compared in full, so a hash collision only causes a value to be recomputed.
    """

    def __init__(self, slots: int = 2**21, max_bytes: int = 24 * 1024 * 1024):
        self._slots, self._max_bytes = slots, max_bytes
        self._forget()

    def get(
        self, words: pa.Array, compute_values: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each word, calling `compute_values` on the distinct cache misses."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        encoded = words.dictionary_encode()
        data, offsets = unpack(encoded.dictionary)
        slots = hash_bytes(data, offsets[:-1], np.diff(offsets)) % self._slots
        entry_indices = self._places[slots]
        key_mismatch = pc.not_equal(self._words.take(entry_indices), encoded.dictionary)
        miss_indices = np.flatnonzero(
            key_mismatch.to_numpy(zero_copy_only=False) | (entry_indices == 0)
        )

        uncached_words = encoded.dictionary.take(miss_indices)
        self._values.extend(compute_values(uncached_words))
        self._places[slots[miss_indices]] = entry_indices[miss_indices] = (
            self._words.extend(uncached_words)
        )
        return self._values.take(entry_indices).take(encoded.indices)

    def _forget(self) -> None:
        self._places = np.zeros(self._slots, np.int32)
        self._words, self._values = _BinaryList(), _BinaryList()


class _BinaryList:
    """Append-only list of binary values. Indices start at 1; index 0 is an empty sentinel."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int32).data)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: pa.Array) -> np.ndarray:
        """Append the values and return their indices."""
        start_index, (data, offsets) = len(self), unpack(values)
        self._offsets += (len(self._data) + offsets[1:]).astype(np.int32).data
        self._data += data.data
        return np.arange(start_index, len(self))

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)
