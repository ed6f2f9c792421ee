"""Blocked Bloom filter for 64-bit keys. All bits of a key are in one word, so a lookup is one memory access."""

import numpy as np

_BITS_PER_KEY = 5


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash in which every input bit affects every output bit."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def get_bit_positions(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask for a filter of ``n_words`` words."""
    hashes = splitmix64(keys)
    masks = np.zeros_like(keys)
    for i in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << ((hashes >> (6 * i)) & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks


def insert(bloom: np.ndarray, keys: np.ndarray) -> None:
    """Insert the keys into the filter, an array of unsigned 64-bit words."""
    np.bitwise_or.at(bloom, *get_bit_positions(keys, len(bloom)))


def contains(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible, but false negatives are not."""
    word_indices, masks = get_bit_positions(keys, len(bloom))
    return bloom[word_indices] & masks == masks
