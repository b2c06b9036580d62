"""Keyed upsert that rewrites only the partitions its batch touches.

When the key determines the partition (an hourly key lives in one day),
an upsert needs only the touched partitions: their stored rows are merged
with the batch, staged in a fresh folder and swapped in with dynamic
partition overwrite.  Untouched partitions are never read or written, so the
cost of a commit follows the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.operators.latest import latest_per_key
from lakeload.operators.upsert import anti_join_null_safe, merge_into
from lakeload.session import materialize, new_work_dir, path_exists

#: Partition column of tables that are dealt to buckets by a hash of their key.
BUCKET = "_bucket"


def upsert_partitions(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                      partition_col: str, order: Sequence[str] = ()) -> None:
    """Upsert ``batch`` (which carries ``partition_col``) into the table at ``path``.

    Without ``order`` the incoming row replaces the stored row of its key;
    with ``order`` the greater row by ``order`` wins, so batches may arrive
    in any order.  The batch must hold one row per key unless ``order`` is
    given.
    """
    keys = list(keys)
    cols = batch.columns
    if path_exists(spark, path):
        stored = spark.read.schema(batch.schema).parquet(path).select(*cols)
        old = _touched_rows(stored, batch, partition_col).select(*cols)
        if order:
            merged = latest_per_key(old.unionByName(batch), keys, order=list(order), tiebreak=[])
        else:
            merged = anti_join_null_safe(old, batch.select(*keys), keys).unionByName(batch)
    else:
        merged = latest_per_key(batch, keys, order=list(order), tiebreak=[]) if order else batch
        merged.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
        return
    _swap_partitions(spark, merged, path, partition_col)


def replace_groups(spark: SparkSession, path: str, batch: DataFrame, groups: Sequence[str],
                   partition_col: str, version_col: str, row_keys: Sequence[str]) -> None:
    """Replace every group of rows (e.g. all hours of one meter window) by the
    batch's rows of that group when the batch's ``version_col`` is greater
    than the stored one; equal or older arrivals change nothing.  A group
    lives in one partition, so only touched partitions are rewritten."""
    groups, cols = list(groups), batch.columns
    both = batch
    exists = path_exists(spark, path)
    if exists:
        stored = spark.read.schema(batch.schema).parquet(path).select(*cols)
        both = _touched_rows(stored, batch, partition_col).select(*cols).unionByName(batch)
    w = Window.partitionBy(*groups)
    newest = (both.withColumn("__max", F.max(version_col).over(w))
              .where(F.col(version_col) == F.col("__max")).drop("__max")
              .dropDuplicates([*groups, *row_keys]))
    if not exists:
        newest.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
        return
    _swap_partitions(spark, newest, path, partition_col)


def write_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> None:
    """Store a table whose key has no natural partition in ``buckets`` partitions."""
    (df.withColumn(BUCKET, _bucket(keys, buckets)).hint("rebalance", BUCKET)
     .write.partitionBy(BUCKET).parquet(path))


def merge_buckets(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str],
                  buckets: int, action: str = "merge_action", **clauses) -> DataFrame:
    """:func:`merge_into` for a table written by :func:`write_buckets`.

    Only the buckets that hold a key of ``source`` are read, joined, staged and
    swapped in; the files of the others stay as they are.  Returns the whole table
    with the action taken on each row.
    """
    # At most one value per bucket; as constants they prune both scans below.
    touched = [r[0] for r in source.select(_bucket(keys, buckets)).distinct().collect()]
    stored = spark.read.parquet(path)
    merged = merge_into(stored.where(F.col(BUCKET).isin(touched)).drop(BUCKET), source, keys,
                        action_col=action, **clauses)
    staged = materialize(merged.withColumn(BUCKET, _bucket(keys, buckets)),
                         f"{new_work_dir(spark, 'merge-stage')}/rows")
    (staged.drop(action).hint("rebalance", BUCKET).write.partitionBy(BUCKET).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))
    kept = spark.read.parquet(path).where(~F.col(BUCKET).isin(touched))
    return staged.unionByName(kept.withColumn(action, F.lit("keep"))).drop(BUCKET)


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _touched_rows(stored: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """Stored rows of the partitions that the batch will overwrite.

    The touched values are few; adaptive execution broadcasts them and dynamic
    partition pruning limits the scan to those partitions.  Rows without a
    partition value have a partition of their own, which equality never finds.
    """
    touched = batch.select(partition_col).distinct()
    rows = stored.join(touched, partition_col, "left_semi")
    if touched.where(F.col(partition_col).isNull()).isEmpty():
        return rows
    return rows.unionByName(stored.where(F.col(partition_col).isNull()))


def _swap_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_col: str) -> None:
    """Stage ``rows`` in a fresh folder, then overwrite just their partitions
    (a plan may not overwrite the files it reads)."""
    cols = rows.columns
    staged = f"{new_work_dir(spark, 'upsert-stage')}/rows"
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(staged)
    (spark.read.schema(rows.schema).parquet(staged).select(*cols).hint("rebalance", partition_col).write
     .partitionBy(partition_col).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))
