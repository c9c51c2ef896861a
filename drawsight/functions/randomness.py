"""Deterministic pseudorandom values derived from a seed and a row key.

``rand()`` and ``uuid()`` depend on partitioning and row order, so a task retry or a different file
layout can change their results. These expressions are stable in both cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHARACTERS_PER_HASH = 8


@dataclass(frozen=True)
class KeyedRandom:
    """Generates random values per row, identified by the ``key`` columns. Different salts give independent values."""

    seed: int
    key: Sequence[str]

    def bits(self, salt: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), *self.key)

    def fraction(self, salt: str) -> Column:
        """Return a uniform random double in [0, 1)."""
        return F.shiftrightunsigned(self.bits(salt), 11) / float(1 << 53)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform random integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(salt), F.lit(high - low + 1)) + low

    def characters(self, salt: str, length: int) -> Column:
        """Return a string of ``length`` characters drawn uniformly from 0-9 and a-z."""
        parts = []
        for start in range(0, length, _CHARACTERS_PER_HASH):
            size = min(_CHARACTERS_PER_HASH, length - start)
            number = self.integer(f"{salt}:{start}", 0, 36**size - 1)
            parts.append(F.lpad(F.conv(number.cast("string"), 10, 36), size, "0"))
        return F.lower(F.concat(*parts))


def record_id(record_type: str, *key_columns: Column | str) -> Column:
    """Return a deterministic record id of 32 hex digits that is stable across reruns."""
    parts = [
        (F.col(column) if isinstance(column, str) else column).cast("string")
        for column in key_columns
    ]
    return F.md5(F.to_json(F.array(F.lit(record_type), *parts)))
