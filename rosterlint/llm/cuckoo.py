"""A cuckoo filter (Fan et al., 2014) and the content store it indexes for one corpus bucket."""

from array import array
from dataclasses import dataclass

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500


class CuckooFilter:
    """Store each digest's 16-bit fingerprint and content position in one of two candidate buckets.

    `nests` is the number of filter buckets. There are no false negatives, and the false positive
    rate is about 1 in 10,000.
    """

    def __init__(self, nests: int = 256):
        if nests & (nests - 1):
            raise ValueError("The number of nests must be a power of two.")
        self.nests = nests
        self.fingerprints = array("H", [0]) * (nests * _SLOTS_PER_BUCKET)
        self.positions = array("q", [0]) * (nests * _SLOTS_PER_BUCKET)

    @classmethod
    def from_fingerprints(cls, serialized: bytes) -> "CuckooFilter":
        """Restore a filter from serialized `fingerprints`, for membership tests only."""
        fingerprints = array("H", serialized)
        restored = cls(len(fingerprints) // _SLOTS_PER_BUCKET)
        restored.fingerprints = fingerprints
        return restored

    def hits(self, digest: bytes) -> list[int]:
        """Return the candidate slots whose fingerprint matches the digest."""
        fingerprint, bucket = self._address(digest)
        return self._slots_holding(
            fingerprint, bucket, self._other_nest(bucket, fingerprint)
        )

    def add(self, digest: bytes, position: int) -> bool:
        """Insert a digest. Return False on overflow, which loses an entry and requires a rebuild."""
        fingerprint, bucket = self._address(digest)
        for eviction in range(_MAX_EVICTIONS):
            free_slots = self._slots_holding(
                0, bucket, self._other_nest(bucket, fingerprint)
            )
            victim = (
                bucket * _SLOTS_PER_BUCKET
                + hash((fingerprint, eviction)) % _SLOTS_PER_BUCKET
            )
            slot = free_slots[0] if free_slots else victim
            fingerprint, self.fingerprints[slot] = self.fingerprints[slot], fingerprint
            position, self.positions[slot] = self.positions[slot], position
            if free_slots:
                return True
            bucket = self._other_nest(bucket, fingerprint)
        return False

    def clear(self, slot: int) -> None:
        self.fingerprints[slot] = 0

    def _address(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:2]) or 1,
            int.from_bytes(digest[2:10]) % self.nests,
        )

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) % self.nests

    def _slots_holding(self, fingerprint: int, *nests: int) -> list[int]:
        return [
            slot
            for bucket in nests
            for slot in range(
                bucket * _SLOTS_PER_BUCKET, (bucket + 1) * _SLOTS_PER_BUCKET
            )
            if self.fingerprints[slot] == fingerprint
        ]


@dataclass(slots=True)
class Entry:
    """A distinct content value with its row count and the row retained by deduplication."""

    digest: bytes
    content: bytes
    copies: int = 0
    doc_id: int | None = None
    row: int | None = None


class ContentStore:
    """Entries indexed by a cuckoo filter. Hits are verified by comparing the full content."""

    def __init__(self, nests: int = 256):
        self.filter = CuckooFilter(nests)
        self._entries: list[Entry | None] = []

    def live_entries(self) -> list[Entry]:
        return [entry for entry in self._entries if entry]

    def insert(self, digest: bytes, content: bytes) -> Entry:
        """Return the entry for `content`, creating it if it does not exist."""
        if (slot := self._verified_slot(digest, content)) is not None:
            return self._entries[self.filter.positions[slot]]
        self._entries.append(entry := Entry(digest, content))
        inserted = self.filter.add(digest, len(self._entries) - 1)
        while not inserted:
            inserted = self._double()
        return entry

    def delete(self, digest: bytes, content: bytes) -> None:
        """Delete `content` if present. A fingerprint collision never removes another entry."""
        if (slot := self._verified_slot(digest, content)) is not None:
            self._entries[self.filter.positions[slot]] = None
            self.filter.clear(slot)

    def _verified_slot(self, digest: bytes, content: bytes) -> int | None:
        for slot in self.filter.hits(digest):
            if self._entries[self.filter.positions[slot]].content == content:
                return slot
        return None

    def _double(self) -> bool:
        """Rebuild the filter at twice the size from digests, as fingerprints cannot be rehashed."""
        self._entries = self.live_entries()
        self.filter = CuckooFilter(2 * self.filter.nests)
        return all(
            self.filter.add(entry.digest, i) for i, entry in enumerate(self._entries)
        )
