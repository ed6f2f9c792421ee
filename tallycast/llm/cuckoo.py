"""A cuckoo filter (Fan et al., 2014): a compact probabilistic set that has no false negatives and supports deletion.

A key is a pair of random 64-bit integers. The first selects the primary bucket and the second a 16-bit fingerprint,
which is stored in that bucket or in an alternate bucket derived from both. All operations are vectorized over keys.
"""

import math
from dataclasses import dataclass, field

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.9
_MAX_KICKS = 500


@dataclass
class CuckooFilter:
    """Buckets of four fingerprints, where 0 marks an empty slot. The false positive rate is about 1 in 10,000.

    Entries that cannot be placed overflow into the ``stash``, so insertion never fails.
    """

    buckets: np.ndarray
    stash: list[int] = field(default_factory=list)

    @classmethod
    def with_room_for(cls, keys: int) -> "CuckooFilter":
        num_buckets = (
            1
            << max(
                math.ceil(keys / SLOTS_PER_BUCKET / MAX_LOAD_FACTOR) - 1, 1
            ).bit_length()
        )
        return cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), np.uint16))

    @classmethod
    def from_bytes(cls, buckets: bytes, stash: list[int]) -> "CuckooFilter":
        return cls(
            np.frombuffer(buckets, "<u2")
            .reshape(-1, SLOTS_PER_BUCKET)
            .astype(np.uint16),
            list(stash),
        )

    def to_bytes(self) -> bytes:
        return self.buckets.astype("<u2").tobytes()

    @property
    def room(self) -> int:
        """Remaining capacity before the maximum load factor is reached and insertion slows down."""
        return (
            int(MAX_LOAD_FACTOR * self.buckets.size)
            - int(np.count_nonzero(self.buckets))
            - len(self.stash)
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bucket_ids, fingerprints = self._entries(keys)
        in_buckets = self._matches(bucket_ids, fingerprints).any(axis=1)
        return (
            in_buckets
            | np.isin(self._stash_codes(bucket_ids, fingerprints), self.stash)
            if self.stash
            else in_buckets
        )

    def add(self, keys: np.ndarray) -> None:
        """Insert keys that are not already present. A full bucket evicts a fingerprint to its alternate bucket."""
        bucket_ids, fingerprints = self._entries(keys)
        rng = np.random.default_rng(len(keys))
        for _ in range(_MAX_KICKS):
            if not len(bucket_ids):
                break
            target_buckets, first_indices = np.unique(bucket_ids, return_index=True)
            is_empty = self.buckets[target_buckets] == 0
            slots = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets)),
            )
            self.buckets[target_buckets, slots], fingerprints[first_indices] = (
                fingerprints[first_indices],
                self.buckets[target_buckets, slots],
            )
            bucket_ids = self._other(bucket_ids, fingerprints)[fingerprints > 0]
            fingerprints = fingerprints[fingerprints > 0]
        self.stash += self._stash_codes(bucket_ids, fingerprints).tolist()

    def remove(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Keys with the same buckets and fingerprint each remove one copy of it."""
        bucket_ids, fingerprints = self._entries(keys)
        while len(bucket_ids):
            matches = self._matches(bucket_ids, fingerprints)
            is_removed = ~matches.any(axis=1)
            for code in self._stash_codes(
                bucket_ids[is_removed], fingerprints[is_removed]
            ).tolist():
                self.stash.remove(code)
            bucket_choice, slot = np.divmod(matches.argmax(axis=1), SLOTS_PER_BUCKET)
            flat_slots = (
                np.where(
                    bucket_choice == 0,
                    bucket_ids,
                    self._other(bucket_ids, fingerprints),
                )
                * SLOTS_PER_BUCKET
                + slot
            )
            matched_indices = np.flatnonzero(~is_removed)
            slots_to_clear, first_indices = np.unique(
                flat_slots[matched_indices], return_index=True
            )
            self.buckets.ravel()[slots_to_clear] = 0
            is_removed[matched_indices[first_indices]] = True
            bucket_ids = bucket_ids[~is_removed]
            fingerprints = fingerprints[~is_removed]

    def _entries(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys[:, 0] % len(self.buckets)).astype(np.int64), (
            keys[:, 1] % 0xFFFF + 1
        ).astype(np.uint16)

    def _other(self, bucket_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Map each entry's primary bucket to its alternate bucket, and vice versa. The two always differ."""
        return bucket_ids ^ (
            (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8) % (len(self.buckets) - 1)
            + 1
        )

    def _matches(self, bucket_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (
            np.hstack(
                [
                    self.buckets[bucket_ids],
                    self.buckets[self._other(bucket_ids, fingerprints)],
                ]
            )
            == fingerprints[:, None]
        )

    def _stash_codes(
        self, bucket_ids: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return (
            np.minimum(bucket_ids, self._other(bucket_ids, fingerprints)) << 16
            | fingerprints
        )
