"""Keep one row per key by an ordering (the "precombine" rule of keyed tables).

The greatest row is found with ``max(struct(order..., payload...))`` in a
grouped aggregate.  Struct comparison is field by field with NULL lowest, so
the ordering columns decide and the payload only breaks exact ties.  Unlike a
window sort, the aggregate combines partially on the map side: a hot key that
holds a third of the input leaves each task as a single row, so skew never
reaches one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _expr(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column | str],
                   tiebreak: Sequence[str] | None = None,
                   pick: str = "max") -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, then by ``tiebreak``.

    ``order`` entries may be expressions; they are only used for ranking.
    ``tiebreak`` defaults to every non-key column in table order, which makes
    the choice deterministic even among rows equal in ``order``.  ``pick`` is
    ``"max"`` (latest) or ``"min"`` (earliest).  Output keeps the input schema.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    # One struct ranks the rows and carries their values; no column is in it twice.
    fields: dict[str, Column] = {}
    for i, o in enumerate([*order, *(rest if tiebreak is None else tiebreak), *rest]):
        if isinstance(o, str) and o in rest:
            fields.setdefault(o, F.col(o))
        else:
            fields[f"__o{i}"] = _expr(o)
    best = (F.max if pick == "max" else F.min)(F.struct(*(c.alias(n) for n, c in fields.items())))
    out = df.groupBy(*keys).agg(best.alias("__best"))
    return out.select(*(F.col(c) if c in keys else F.col("__best")[c].alias(c)
                        for c in df.columns))


def rank_top(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
             n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per partition (``row_number``); Spark plans the
    ``rank <= n`` filter as a group limit applied before the shuffle."""
    from pyspark.sql import Window

    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n)
