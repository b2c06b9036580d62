"""Dense 1..n numbering of rows in a global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.session import materialize, new_work_dir


def dense_sequence(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (ties broken arbitrarily).

    The rows are range-partitioned by the order, numbered inside each
    partition, and shifted by the row counts of all earlier partitions.  Only
    one count per partition reaches the small offset table, so no task ever
    holds more than its own range.  The numbered rows are stored: range borders
    come from a sample, and counting a second computation could see others.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id())
    within = Window.partitionBy("__pid").orderBy(*order)
    numbered = materialize(ranged.withColumn("__rn", F.row_number().over(within)),
                           new_work_dir(df.sparkSession, "sequence"))
    counts = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__offset"))
    out = numbered.join(F.broadcast(offsets), "__pid")
    return (out.withColumn(name, (F.col("__offset") + F.col("__rn")).cast("bigint"))
            .drop("__pid", "__rn", "__offset"))
