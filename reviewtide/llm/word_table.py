"""A cache of token ids per word, backed by flat arrays for vectorized lookups."""

from collections.abc import Callable
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from reviewtide.llm.arrays import mix_hashes, sizes_to_offsets, concat_ranges

# These limits cap a table at 56 MB. Common words are seen early, so a full table never evicts.
SLOTS = 2**21
MAX_WORDS = 1_300_000
MAX_IDS = 6_000_000
# Words up to this many bytes are hashed with vectorized operations, and longer ones individually.
SHORT_BYTES = 32

_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class WordTable:
    """Open-addressing hash table from a word's 64-bit hash to its token ids in a flat array."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self._encode = encode
        self._keys = np.zeros(SLOTS, np.uint64)
        self._places = np.zeros(SLOTS, np.int64)
        self._ids = np.zeros(MAX_IDS, np.uint32)
        self._n_words = self._n_ids = 0

    def look_up(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word offsets for the words between ``boundaries``."""
        keys = _hash_words(data, boundaries) | np.uint64(1 << 63)
        slots, misses = self._probe(keys)
        locations = self._places[slots]
        _, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_indices = misses[first_indices]
        raw_bytes = data.tobytes()
        words = map(
            raw_bytes.__getitem__,
            map(
                slice,
                boundaries[new_indices].tolist(),
                boundaries[new_indices + 1].tolist(),
            ),
        )
        locations[misses] = self._store(
            keys[new_indices], slots[new_indices], list(map(self._encode, words))
        )[inverse]
        starts = locations >> 32
        counts = locations & 0xFFFFFFFF
        return self._ids[concat_ranges(starts, starts + counts)], sizes_to_offsets(
            counts
        )

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's matching or first empty slot, and the indices of the missing keys."""
        slots = keys.view(np.int64) & SLOTS - 1
        unresolved = initial_misses = np.flatnonzero(self._keys[slots] != keys)
        while len(unresolved):
            stored_keys = self._keys[slots[unresolved]]
            unresolved = unresolved[
                (stored_keys != 0) & (stored_keys != keys[unresolved])
            ]
            slots[unresolved] = slots[unresolved] + 1 & SLOTS - 1
        return slots, initial_misses[self._keys[slots[initial_misses]] == 0]

    def _store(
        self, keys: np.ndarray, slots: np.ndarray, encoded: list[list[int]]
    ) -> np.ndarray:
        """Store the token ids of new words and return their packed (offset, count) locations.

        If the words do not fit in the cache, the next call overwrites their ids.
        """
        offsets = self._n_ids + sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        locations = offsets[:-1] << 32 | np.diff(offsets)
        if self._n_words + len(keys) <= MAX_WORDS and offsets[-1] <= MAX_IDS:
            slots, first_indices = np.unique(slots, return_index=True)
            self._keys[slots], self._places[slots] = (
                keys[first_indices],
                locations[first_indices],
            )
            self._n_words, self._n_ids = self._n_words + len(slots), offsets[-1]
        return locations


def _hash_words(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    hashes = mix_hashes(
        mix_hashes(sizes.view(np.uint64))
        ^ uint64_view[starts] & _MASKS[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, SHORT_BYTES, 8):
        remaining = sizes[pending] - offset
        chunk = uint64_view[starts[pending] + offset] & _MASKS[np.minimum(remaining, 8)]
        hashes[pending], pending = (
            mix_hashes(mix_hashes(hashes[pending]) ^ chunk),
            pending[remaining > 8],
        )
    hashes[pending] = [
        xxh3_64_intdigest(data[boundaries[i] : boundaries[i + 1]]) for i in pending
    ]
    return mix_hashes(hashes)
