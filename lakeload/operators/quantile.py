"""Exact medians without holding a whole group in one task.

Values are first counted per (group, value).  The counted pairs are range
partitioned on (group, value), so a group with many distinct values spans
several tasks; each task ranks its own slice, and the per-slice totals give
every slice its rank offset.  The median of a group is then read off the one
or two values whose rank span covers the middle positions, averaging the two
middle values when the count is even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.session import materialize, new_work_dir


def exact_median(df: DataFrame, keys: Sequence[str], value: str,
                 out: str = "median") -> DataFrame:
    """Per ``keys``, the exact median of the non-null ``value`` (as double).

    Groups whose values are all null are absent from the result.
    """
    keys = list(keys)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, F.col(value).alias("__v"))
               .agg(F.count(F.lit(1)).alias("__c")))
    # Stored, so that ranks and offsets see the same range borders.
    ranged = materialize(counted.repartitionByRange(*keys, "__v")
                         .withColumn("__pid", F.spark_partition_id()),
                         new_work_dir(df.sparkSession, "median"))
    inside = (Window.partitionBy("__pid", *keys).orderBy("__v")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("__run", F.sum("__c").over(inside))
    slices = local.groupBy("__pid", *keys).agg(F.sum("__c").alias("__t"))
    before = (Window.partitionBy(*keys).orderBy("__pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*keys)
    offsets = slices.select("__pid", *keys,
                            F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"),
                            F.sum("__t").over(whole).alias("__n"))
    ranks = local.join(offsets, ["__pid", *keys])
    last = F.col("__off") + F.col("__run")
    first = last - F.col("__c") + 1
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    picked = ranks.select(*keys, "__v",
                          ((first <= lo) & (lo <= last)).alias("__lo"),
                          ((first <= hi) & (hi <= last)).alias("__hi"))
    mids = (picked.where(F.col("__lo") | F.col("__hi"))
            .groupBy(*keys)
            .agg(F.max(F.when(F.col("__lo"), F.col("__v"))).cast("double").alias("__a"),
                 F.max(F.when(F.col("__hi"), F.col("__v"))).cast("double").alias("__b")))
    return mids.select(*keys, ((F.col("__a") + F.col("__b")) / 2).alias(out))
