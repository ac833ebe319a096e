"""A vectorized cuckoo filter (Fan et al., 2014) for uniformly hashed integer keys."""

import numpy as np

SLOTS_PER_BUCKET = 4

_MAX_KICKS = 100


class CuckooFilter:
    """Approximate set membership with deletion, using about 17 bits per key.

    There are no false negatives, and the false positive rate is about 1 in 10,000. A key's
    fingerprint is stored in one of two buckets, each of which can be computed from the other.
    """

    def __init__(self, table: bytes):
        """Load a serialized table. Its bucket count must be a power of two."""
        self._slots = (
            np.frombuffer(table, np.uint16).reshape(-1, SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, keys: np.ndarray, buckets: int = 64) -> "CuckooFilter":
        """Build a filter from distinct keys, doubling ``buckets`` until they all fit."""
        while True:
            if len(keys) <= buckets * SLOTS_PER_BUCKET:
                cuckoo_filter = cls(bytes(buckets * SLOTS_PER_BUCKET * 2))
                if cuckoo_filter.insert(keys):
                    return cuckoo_filter
            buckets *= 2

    @property
    def buckets(self) -> int:
        return len(self._slots)

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bucket, fingerprint = self._locate(keys)
        return self._holds(bucket, fingerprint) | self._holds(
            self._other(bucket, fingerprint), fingerprint
        )

    def insert(self, keys: np.ndarray) -> bool:
        """Insert new keys. Returns False on overflow, after which the filter must be rebuilt."""
        bucket, fingerprint = self._locate(keys)
        rng = np.random.default_rng(len(keys))
        for _ in range(_MAX_KICKS):
            if not len(fingerprint):
                break
            # Place one fingerprint per bucket, evicting another if there is no free slot.
            target_buckets, first_idx = np.unique(bucket, return_index=True)
            is_free = self._slots[target_buckets] == 0
            eviction_slot = rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets))
            slot = np.where(is_free.any(axis=1), is_free.argmax(axis=1), eviction_slot)
            self._slots[target_buckets, slot], fingerprint[first_idx] = (
                fingerprint[first_idx],
                self._slots[target_buckets, slot],
            )
            bucket = bucket[fingerprint != 0]
            fingerprint = fingerprint[fingerprint != 0]
            bucket = self._other(bucket, fingerprint)
        return not len(fingerprint)

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys, each of which must have been inserted."""
        bucket, fingerprint = self._locate(keys)
        while len(fingerprint):
            bucket = np.where(
                self._holds(bucket, fingerprint),
                bucket,
                self._other(bucket, fingerprint),
            )
            target_buckets, first_idx = np.unique(bucket, return_index=True)
            self._slots[
                target_buckets,
                (self._slots[target_buckets] == fingerprint[first_idx, None]).argmax(
                    axis=1
                ),
            ] = 0
            bucket = np.delete(bucket, first_idx)
            fingerprint = np.delete(fingerprint, first_idx)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's primary bucket and its fingerprint, which is never 0."""
        return keys % self.buckets, ((keys >> 32) % 0xFFFF + 1).astype(np.uint16)

    def _other(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return bucket ^ (fingerprint.astype(np.int64) * 0x5BD1E995 >> 8) % self.buckets

    def _holds(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return (self._slots[bucket] == fingerprint[:, None]).any(axis=1)
