"""A fixed-size cache from words to token ids, with batched lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from storepulse.llm.batches import to_text_buffer

# A word's key is its bytes, padded with 0xFF. Neither 0xFF nor 0xFE occurs in UTF-8. Words longer
# than KEY_BYTES get an all-padding key, which is never stored.
KEY_BYTES = 16
KEY_PADDING_MASKS = np.array(
    [
        [0] * length + [0xFF] * (KEY_BYTES - length)
        for length in (*range(KEY_BYTES + 1), 0)
    ],
    np.uint8,
).view(np.uint64)
EMPTY_KEY = 0xFE

# A slot holds four uint64s: the two halves of a key, and the offset and count of its ids in the pool.
SLOT_BYTES = 32
IDS_PER_SLOT = 4

HASH_MULTIPLIERS = np.random.default_rng(0).integers(2**64, size=2, dtype=np.uint64) | 1


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts any entry already there.

    Lookups take constant time, and the cache adapts as the corpus vocabulary shifts. The whole
    cache is cleared when the token id pool is full.
    """

    def __init__(self, max_bytes: int, encode: Callable[[pa.Array], pa.ListArray]):
        n_slots = max(max_bytes // (SLOT_BYTES + 4 * IDS_PER_SLOT), 1)
        self._encode = encode
        self._slots = np.empty((n_slots, 4), np.uint64)
        self._forget()

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``words`` and per-word offsets, encoding cache misses."""
        if self._used >= IDS_PER_SLOT * len(self._slots):
            self._forget()
        keys, fits_key = _pack_keys(words)
        hashes = (keys[:, 0] * HASH_MULTIPLIERS[0] ^ keys[:, 1]) * HASH_MULTIPLIERS[1]
        slots = ((hashes >> 32) * len(self._slots) >> 32).view(np.int64)
        entries = self._slots.take(slots, axis=0)

        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0]) | (entries[:, 1] != keys[:, 1])
        )
        entries[misses] = np.hstack(
            [keys[misses], self._add_to_pool(words.take(misses))]
        )
        cacheable = misses[fits_key[misses]]
        target_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._slots[target_slots] = entries[cacheable[first_idx]]

        starts, counts = entries.view(np.int64)[:, 2:].T
        offsets = np.cumulative_sum(counts, include_initial=True)
        pool_idx = np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
        return self._pool.take(pool_idx), offsets

    def _add_to_pool(self, words: pa.Array) -> np.ndarray:
        """Encode each distinct word once, and return every word's pool offset and token count."""
        dict_array = words.dictionary_encode()
        token_ids = self._encode(dict_array.dictionary)
        offsets = token_ids.offsets.to_numpy().astype(np.uint64) + self._used
        end = int(offsets[-1])
        if end > len(self._pool):
            self._pool = np.pad(self._pool, (0, end - len(self._pool)))
        self._pool[self._used : end] = token_ids.values.to_numpy()
        self._used = end
        return np.column_stack([offsets[:-1], np.diff(offsets)])[
            dict_array.indices.to_numpy()
        ]

    def _forget(self) -> None:
        self._slots.fill(EMPTY_KEY)
        self._pool, self._used = np.empty(IDS_PER_SLOT * len(self._slots), np.int32), 0


def _pack_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key as two uint64s, and a mask of the words that fit in a key."""
    data, offsets = to_text_buffer(words)
    padded = np.pad(data, (0, KEY_BYTES))
    windows = np.ndarray(len(data) + 1, f"V{KEY_BYTES}", padded, strides=(1,))
    keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    lengths = np.diff(offsets)
    keys |= KEY_PADDING_MASKS.take(lengths, axis=0, mode="clip")
    return keys, lengths <= KEY_BYTES
