"""Multi-hop shuffle routing that co-locates equal hashes and keeps rows densely packed at scale.

A sender packs its hashes into one row per bucket. With millions of buckets, each row would hold a
single hash, and a frequent hash would reach its bucket once from every sender. To avoid this, the
buckets form a butterfly network: a bucket id has several digits, and each hop drops the sender's
leading digit and appends one from the hash. After the last hop, the id depends only on the hash.

Each bucket sends to at most `fanout` others, receives from about as many, and merges duplicate
hashes before forwarding them.
"""

from dataclasses import dataclass, replace
from itertools import count

import numpy as np

from rosterlint.llm.words import hash_to_bucket

# With buckets of a few megabytes, one hop handles about 100 GB of text and two handle a petabyte.
MAX_FANOUT = 16_384


@dataclass(frozen=True)
class Hop:
    """One step of a route to `fanout ** hops` buckets. `number` runs from 1 to `hops`."""

    fanout: int
    hops: int
    number: int = 1

    @classmethod
    def first(cls, min_buckets: int, max_fanout: int = MAX_FANOUT) -> "Hop":
        """Return the first hop of the shortest route to at least `min_buckets` buckets."""
        if max_fanout < 2:
            raise ValueError("A sender must reach at least two buckets.")
        hops = next(hops for hops in count(1) if max_fanout**hops >= min_buckets)
        return cls(
            next(fanout for fanout in count(1) if fanout**hops >= min_buckets), hops
        )

    @property
    def is_last(self) -> bool:
        return self.number == self.hops

    def onward(self) -> "Hop":
        return replace(self, number=self.number + 1)

    def digits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the digit this hop appends per hash, non-decreasing in the hash for one sender."""
        bucket_ids = hash_to_bucket(hashes, self.fanout**self.number)
        return (bucket_ids % self.fanout).astype(np.min_scalar_type(self.fanout))

    def buckets(self, sender: int, digits: np.ndarray) -> np.ndarray:
        return sender % self.fanout ** (self.hops - 1) * self.fanout + digits.astype(
            np.int64
        )
