"""A cuckoo filter for integer keys, based on Fan et al. (2014), "Cuckoo Filter: Practically Better Than Bloom"."""

from __future__ import annotations

from array import array
from collections.abc import Collection

SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
_MAX_KICKS = 500
_UINT64_MASK = (1 << 64) - 1


def _mix_hash(value: int) -> int:
    value = (value ^ value >> 31) * 0x9E3779B97F4A7C15 & _UINT64_MASK
    return (value ^ value >> 29) * 0xBF58476D1CE4E5B9 & _UINT64_MASK


class CuckooFilter:
    """Stores each key's 16-bit fingerprint in one of two buckets. The false positive rate is about 1 in 8,000."""

    def __init__(self, serialized: bytes = bytes(2 * SLOTS_PER_BUCKET)) -> None:
        self._slots = array("H", serialized)
        self.n_rows = len(self._slots) // SLOTS_PER_BUCKET

    @classmethod
    def holding(cls, keys: Collection[int], n_buckets: int) -> CuckooFilter:
        """Build a filter from ``keys``, doubling ``n_buckets`` (a power of two) until they all fit."""
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
            if all(map(cuckoo_filter.insert, keys)):
                return cuckoo_filter
            n_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, key: int) -> bool:
        fingerprint, buckets = self._place(key)
        return self._find(fingerprint, buckets) is not None

    def insert(self, key: int) -> bool:
        """Insert a key. Return False on overflow: a fingerprint is lost and the filter must be rebuilt from its keys."""
        fingerprint, buckets = self._place(key)
        for kick in range(_MAX_KICKS):
            if (slot := self._find(_EMPTY_SLOT, buckets)) is not None:
                self._slots[slot] = fingerprint
                return True
            victim_slot = (
                buckets[0] * SLOTS_PER_BUCKET
                + (_mix_hash(key + kick) >> 32) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            buckets = (self._other_row(buckets[0], fingerprint),)
        return False

    def delete(self, key: int) -> None:
        """Delete a previously inserted key. Deleting any other key could remove a live key's fingerprint."""
        self._slots[self._find(*self._place(key))] = _EMPTY_SLOT

    def _place(self, key: int) -> tuple[int, tuple[int, int]]:
        key_hash = _mix_hash(key)
        fingerprint = (key_hash >> 48) or 1
        bucket = (key_hash >> 16) % self.n_rows
        return fingerprint, (bucket, self._other_row(bucket, fingerprint))

    def _other_row(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ _mix_hash(fingerprint) >> 32) % self.n_rows

    def _find(self, value: int, buckets: tuple[int, ...]) -> int | None:
        for bucket in buckets:
            slots = self._slots[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if value in slots:
                return bucket * SLOTS_PER_BUCKET + slots.index(value)
        return None
