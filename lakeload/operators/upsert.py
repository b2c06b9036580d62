"""Keyed upsert and MERGE INTO over plain DataFrames.

Parquet has no MERGE, so both are expressed as joins whose result is written
to a new table version.  The upsert is an anti join plus a union: the batch
side is usually far smaller than the table, so adaptive execution broadcasts
it when its measured size allows and the table is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.operators.latest import latest_per_key


class NullKeyError(ValueError):
    """A batch carries a record whose key is null."""


class DuplicateMatchError(ValueError):
    """Two source rows match the same target row in a merge."""


def require_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`NullKeyError` when any key column is null in ``batch``."""
    null_key = None
    for k in keys:
        cond = F.col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    if not batch.where(null_key).isEmpty():
        raise NullKeyError(f"batch has records with a null key {list(keys)}")


def reduce_batch(batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key inside a batch: the greatest by ``order``, then by the
    remaining columns (nulls lowest)."""
    return latest_per_key(batch, keys, order=list(order))


def anti_join_null_safe(left: DataFrame, right_keys: DataFrame, keys: Sequence[str]
                        ) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right_keys``; a NULL
    key part matches NULL, so a replayed batch replaces its own rows."""
    r = right_keys.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else (cond & c)
    return left.join(r, cond, "left_anti")


def keyed_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[str] = (), newer_wins: bool = False) -> DataFrame:
    """Rows of ``batch`` replace rows of ``target`` with the same key.

    The batch is first reduced to one row per key by ``order``.  By default
    the incoming row always wins; with ``newer_wins`` the stored row is kept
    when its ``order`` value is greater.
    """
    keys = list(keys)
    batch = reduce_batch(batch.select(*target.columns), keys, order) if order else batch
    if not newer_wins:
        kept = anti_join_null_safe(target, batch.select(*keys), keys)
        return kept.unionByName(batch)
    both = target.withColumn("__side", F.lit(0)).unionByName(batch.withColumn("__side", F.lit(1)))
    return latest_per_key(both, keys, order=[*order, "__side"], tiebreak=[]).drop("__side")


def upsert_sequence(target: DataFrame | None, batches: DataFrame, keys: Sequence[str],
                    batch_col: str, order: Sequence[str]) -> DataFrame:
    """The result of upserting every batch of ``batches`` in ``batch_col`` order.

    Applying batches one by one with the incoming row winning is the same as
    keeping, per key, the row of the last batch that holds the key (reduced
    inside that batch by ``order``).  This bulk form runs as one aggregate
    instead of one job per batch.
    """
    cols = [c for c in batches.columns if c != batch_col]
    staged = batches
    if target is not None:
        floor = F.lit(None).cast(batches.schema[batch_col].dataType)
        staged = target.select(*cols).withColumn(batch_col, floor).unionByName(batches)
    best = latest_per_key(staged, keys, order=[batch_col, *order])
    return best.select(*cols)


def merge_into(target: DataFrame, source: DataFrame, on: Sequence[str],
               update_set: Mapping[str, Column] | None = None,
               insert_values: Mapping[str, Column] | None = None,
               action_col: str | None = "merge_action",
               check_duplicates: bool = True) -> DataFrame:
    """``MERGE INTO target USING source ON keys`` with update and insert clauses.

    ``update_set`` and ``insert_values`` map target columns to expressions
    over ``s.<col>`` (source) and ``t.<col>`` (target); by default every
    column is taken from the source, so a source NULL overwrites.  Unmatched
    target rows are kept.  Raises :class:`DuplicateMatchError` when two
    source rows match one target row.
    """
    on = list(on)
    if check_duplicates:
        dup = (source.groupBy(*on).count().where("count > 1").select(*on)
               .join(target.select(*on), on, "left_semi"))
        if not dup.isEmpty():
            raise DuplicateMatchError(f"several source rows match one target row on {on}")
    cols = target.columns
    update_set = dict(update_set or {c: F.col(f"s.{c}") for c in cols})
    insert_values = dict(insert_values or {c: F.col(f"s.{c}") for c in cols})
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = source.withColumn("__s", F.lit(True)).alias("s")
    cond = None
    for k in on:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else (cond & c)
    j = t.join(s, cond, "full")
    matched = F.col("t.__t").isNotNull() & F.col("s.__s").isNotNull()
    source_only = F.col("t.__t").isNull()
    out = []
    for c in cols:
        value = (F.when(matched, update_set.get(c, F.col(f"t.{c}")))
                 .when(source_only, insert_values.get(c, F.lit(None)))
                 .otherwise(F.col(f"t.{c}")))
        out.append(value.cast(target.schema[c].dataType).alias(c))
    if action_col:
        out.append(F.when(matched, "update").when(source_only, "insert")
                   .otherwise("keep").alias(action_col))
    return j.select(*out)
