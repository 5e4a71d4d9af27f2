"""A digest-keyed content index fronted by a cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

from collections import OrderedDict
from typing import Any

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 200


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of two buckets.

    Lookups can return false positives but never false negatives.
    """

    def __init__(self, buckets: int) -> None:
        if buckets < 1 or buckets & buckets - 1:
            raise ValueError("the number of buckets must be a power of two")
        self.buckets: list[list[int]] = [[] for _ in range(buckets)]

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, first, second = self._locate(digest)
        return fingerprint in self.buckets[first] or fingerprint in self.buckets[second]

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow, which loses a fingerprint and requires rebuilding the filter."""
        fingerprint, *candidates = self._locate(digest)
        index = min(candidates, key=lambda i: len(self.buckets[i]))
        for kick in range(_MAX_KICKS):
            bucket = self.buckets[index]
            if len(bucket) < _SLOTS_PER_BUCKET:
                bucket.append(fingerprint)
                return True
            slot = (fingerprint + kick) % _SLOTS_PER_BUCKET
            fingerprint, bucket[slot] = bucket[slot], fingerprint
            index = self._other_home(index, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest."""
        fingerprint, first, second = self._locate(digest)
        self.buckets[first if fingerprint in self.buckets[first] else second].remove(
            fingerprint
        )

    def _locate(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[:2])
        first = int.from_bytes(digest[2:10]) % len(self.buckets)
        return fingerprint, first, self._other_home(first, fingerprint)

    def _other_home(self, index: int, fingerprint: int) -> int:
        return (index ^ (fingerprint + 1) * 0x9E3779B97F4A7C15 >> 24) % len(
            self.buckets
        )


class DigestIndex:
    """Maps content to values. The filter short-circuits most misses; hits are verified against the stored content.

    Entries with the same digest are chained in one bucket, so a digest collision cannot cause a false match.
    """

    def __init__(self, buckets: int = 256) -> None:
        self.filter = CuckooFilter(buckets)
        self._contents: OrderedDict[bytes, list[tuple[bytes, Any]]] = OrderedDict()

    def __len__(self) -> int:
        """Return the number of digests in the index."""
        return len(self._contents)

    def find(self, digest: bytes, content: bytes) -> Any:
        """Return the value stored for this exact content, or None."""
        if digest in self.filter:
            for stored_content, value in self._contents.get(digest, ()):
                if stored_content == content:
                    self._contents.move_to_end(digest)
                    return value
        return None

    def insert(self, digest: bytes, content: bytes, value: Any) -> None:
        """Insert an entry. The content must not already be in the index."""
        bucket = self._contents.setdefault(digest, [])
        bucket.append((content, value))
        fits = len(bucket) > 1 or self.filter.add(digest)
        while not fits:
            self.filter = CuckooFilter(2 * len(self.filter.buckets))
            fits = all(map(self.filter.add, self._contents))

    def delete(self, digest: bytes) -> list[tuple[bytes, Any]]:
        """Remove an existing digest and return its ``(content, value)`` entries."""
        bucket = self._contents.pop(digest)
        self.filter.remove(digest)
        return bucket

    def stalest(self) -> bytes:
        """Return the least recently used (LRU) digest."""
        return next(iter(self._contents))
