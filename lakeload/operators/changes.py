"""Change capture for tables without a table format.

Change rows carry ``_change_type`` (insert, delete, update_preimage,
update_postimage), ``_commit_version`` and ``_commit_timestamp``.  Keyed
tables diff each commit against the stored row of the same key; unkeyed
replacements diff two snapshots as multisets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHANGE_COLUMNS = ["_change_type", "_commit_version", "_commit_timestamp"]


def rows_differ(cols: Sequence[str], left: str, right: str) -> Column:
    """True when any of ``cols`` differs between two prefixes, null-safe."""
    diff = F.lit(False)
    for c in cols:
        diff = diff | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return diff


def keyed_commit_changes(commits: DataFrame, keys: Sequence[str],
                         version_col: str = "_commit_version",
                         ts_col: str = "_commit_timestamp",
                         compare: Sequence[str] | None = None) -> DataFrame:
    """Change rows of a sequence of keyed upsert commits.

    ``commits`` holds, per commit, the rows it upserts (one per key), tagged
    with ``version_col`` and ``ts_col``.  Each row is compared with the same
    key's row from its previous commit: a new key gives ``insert``; a row
    that differs in ``compare`` (default: every value column) gives
    ``update_preimage`` (old values) and ``update_postimage`` (new values);
    an identical row gives nothing.  The comparison is a ``lag`` over each
    key's own commits.
    """
    keys = list(keys)
    values = [c for c in commits.columns if c not in (*keys, version_col, ts_col)]
    compare = list(compare) if compare is not None else values
    w = Window.partitionBy(*keys).orderBy(version_col)
    prev = commits.select(
        "*", *[F.lag(c).over(w).alias(f"__p_{c}") for c in values],
        F.lag(F.lit(1)).over(w).alias("__had"))
    changed = rows_differ(compare, "", "__p_")
    kind = (F.when(F.col("__had").isNull(), F.array(F.lit("insert")))
            .when(changed, F.array(F.lit("update_preimage"), F.lit("update_postimage"))))
    exploded = prev.withColumn("_change_type", F.explode(kind))
    pre = F.col("_change_type") == "update_preimage"
    cols = [F.col(k) for k in keys]
    cols += [F.when(pre, F.col(f"__p_{c}")).otherwise(F.col(c)).alias(c) for c in values]
    cols += [F.col("_change_type"), F.col(version_col).alias("_commit_version"),
             F.col(ts_col).alias("_commit_timestamp")]
    return exploded.select(*cols)


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added ('insert') and removed ('delete') between two snapshots,
    compared as multisets of whole rows without a key.

    Each snapshot is read once: equal rows add up to how many more of them the
    second one holds.
    """
    columns = [F.col(f"`{c}`") for c in before.columns]
    both = before.withColumn("__more", F.lit(-1)).union(after.withColumn("__more", F.lit(1)))
    more = both.groupBy(*columns).agg(F.sum("__more").alias("__more")).where("__more != 0")
    kind = F.when(F.col("__more") > 0, "insert").otherwise("delete")
    return more.select(*columns, F.explode(F.array_repeat(kind, F.abs("__more").cast("int")))
                       .alias("_change_type"))


def last_change_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the last non-preimage change by commit version."""
    from lakeload.operators.latest import latest_per_key

    post = changes.where(F.col("_change_type") != "update_preimage")
    return latest_per_key(post, keys, order=["_commit_version"], tiebreak=[])


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the last change of each key into ``target`` and remove keys
    whose last change is a delete."""
    keys = list(keys)
    last = last_change_per_key(changes, keys)
    kept = target.join(last.select(*keys), keys, "left_anti")
    upserts = last.where(F.col("_change_type") != "delete").select(*target.columns)
    return kept.unionByName(upserts)
