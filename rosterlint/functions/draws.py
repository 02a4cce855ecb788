"""Seeded random values that are a pure function of a row's key."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


@dataclass(frozen=True, eq=False)
class DeterministicRandom:
    """Generate random values by hashing the seed and key, independently for each `salt`.

    Unlike `rand`, values do not depend on partitioning or row order, so task retries
    produce identical rows.
    """

    seed: int
    key: Column

    def _bits(self, salt: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}/{salt}"), self.key)

    def fraction(self, salt: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        mantissa = F.shiftrightunsigned(self._bits(salt), 64 - _MANTISSA_BITS)
        return mantissa / float(2**_MANTISSA_BITS)

    def whole(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return (F.pmod(self._bits(salt), F.lit(high - low + 1)) + low).cast("int")

    def day(self, salt: str, start: date, end: date) -> Column:
        """Sample a date uniformly from `start` to `end`, inclusive."""
        return F.date_add(F.lit(start), self.whole(salt, 0, (end - start).days))

    def element(self, salt: str, choices: Column) -> Column:
        """Sample an element uniformly from a non-empty array."""
        return F.get(choices, F.pmod(self._bits(salt), F.size(choices)).cast("int"))

    def weighted(self, salt: str, weights: Mapping[str, int]) -> Column:
        """Sample a label with probability proportional to its weight."""
        sample = self.whole(salt, 1, sum(weights.values()))
        cumulative_weights = zip(weights, accumulate(weights.values()))
        return F.coalesce(
            *[F.when(sample <= bound, label) for label, bound in cumulative_weights]
        )
