"""A fixed-size hash table mapping words to token ids, with vectorized lookups."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farestage.llm.arrays import chain, mix64, sizes_to_offsets

_KEY_BYTES = 24
_SLOT_BITS = 22
_IDS_PER_WORD = 6
# For each word length, a mask of the key bytes that the word occupies.
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)


def build_word_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each word at ``offsets`` into three uint64s: its bytes, zero padding and its length."""
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    padded = np.concatenate((data, np.zeros(_KEY_BYTES, np.uint8)))
    keys = sliding_window_view(padded, _KEY_BYTES)[offsets[:-1]].view(np.uint64)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


class WordCache:
    """A cache of token ids by word that uses about 60 MB.

    Entries are never evicted, since frequent words tend to appear early. Lookups compare full keys,
    so hash collisions cannot cause false hits. Words too long for a key are not cached.
    """

    def __init__(self, id_dtype: np.dtype, capacity: int = 1_100_000) -> None:
        self.ids = np.zeros(capacity * _IDS_PER_WORD, id_dtype)
        self._entry_of_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = np.zeros((capacity, 3), np.uint64)
        self._bounds = np.zeros(capacity + 1, np.int32)
        # Entry 0 is the sentinel for an empty slot and has no ids.
        self._size = 1

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset in ``ids`` and its id count (0 on a cache miss)."""
        entries = self._entry_of_slot.take(_hash_to_slots(keys)).astype(np.int64)
        key_matches = self._keys.take(entries, axis=0) == keys
        entries *= key_matches[:, 0] & key_matches[:, 1] & key_matches[:, 2]
        starts = self._bounds.take(entries).astype(np.int64)
        return starts, self._bounds[1:].take(entries) - starts

    def add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Cache distinct words if capacity allows. ``sizes`` splits the flat ``ids`` by word."""
        slots = _hash_to_slots(keys)
        cacheable = (self._entry_of_slot[slots] == 0) & (
            keys.view(np.uint8)[:, -1] < _KEY_BYTES
        )
        start = self._size
        end = self._size + np.count_nonzero(cacheable)
        offsets = self._bounds[start] + sizes_to_offsets(sizes[cacheable])
        if end <= len(self._keys) and offsets[-1] <= len(self.ids):
            self.ids[offsets[0] : offsets[-1]] = ids[np.repeat(cacheable, sizes)]
            self._keys[start:end], self._bounds[start : end + 1] = (
                keys[cacheable],
                offsets,
            )
            self._entry_of_slot[slots[cacheable]], self._size = (
                np.arange(start, end),
                end,
            )


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (
        mix64(chain(chain(keys[:, 2], keys[:, 1]), keys[:, 0])) >> 64 - _SLOT_BITS
    ).view(np.int64)
