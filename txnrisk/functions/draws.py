"""Deterministic random values derived only from a seed, a salt and the row key.

``rand`` depends on partitioning, so a rerun or a task retry after executor loss could produce
different values. These values are hash-based and always reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


class RowRandom:
    """Per-row random generator keyed by the given columns. Different salts give independent values."""

    def __init__(self, seed: int, *key_cols: Column | str):
        self._inputs = (F.lit(seed), *key_cols)

    def bits(self, salt: str) -> Column:
        """Return a uniform 64-bit integer."""
        return F.xxhash64(F.lit(salt), *self._inputs)

    def below(self, salt: str, limit: Column | int) -> Column:
        """Return a uniform integer in ``[0, limit)``."""
        return F.pmod(self.bits(salt), F.lit(limit))

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform integer in ``[low, high]``."""
        return self.below(salt, high - low + 1) + low

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniform double in ``[low, high)``."""
        return (
            F.shiftrightunsigned(self.bits(salt), 11) / float(2**53) * (high - low)
            + low
        )

    def choice(self, salt: str, options: Sequence) -> Column:
        """Choose one of ``options`` uniformly at random."""
        return F.get(F.lit(list(options)), self.below(salt, len(options)).cast("int"))
