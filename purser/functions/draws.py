"""Deterministic pseudorandom values derived from a hash of the row key.

Unlike ``rand()``, they do not depend on partitioning or row order, so a task retried after
executor loss produces the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from purser.functions.columns import ColumnOrName, as_column

_MANTISSA_BITS = 53


def random_sort_key(keys: Sequence[ColumnOrName], seed: int) -> Column:
    """Return a bigint sort key that gives a reproducible random row order."""
    return F.xxhash64(F.lit(seed), *map(as_column, keys))


def uniform(keys: Sequence[ColumnOrName], seed: int) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(
        random_sort_key(keys, seed), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)
