"""Joins with a size-checked broadcast side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows broadcast to every executor by :func:`join_small`.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "left",
               row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with a dimension-like ``small`` side.

    ``small`` is cached and counted first; it is broadcast only when it has at
    most ``row_limit`` rows, so the big side is never shuffled for it.  Larger
    dimensions fall back to a shuffle join, where adaptive execution still
    splits skewed keys.
    """
    small = small.cache()
    if small.count() <= row_limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
