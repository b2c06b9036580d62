"""Table profiles that grow with the table: one stored summary per load and column.

A summary holds counts and a sketch of the distinct values.  Sketches of several
loads merge into the sketch of all their rows, so the profile after a new load
needs that load's rows and the stored summaries, never the older rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.session import path_exists
from lakeload.sinks.partition_upsert import upsert_partitions

#: log2 of the sketch's registers: a standard error of about 0.8 % in at most 16 kB.
SKETCH_BITS = 14
SUMMARY_SCHEMA = ("load_date date, column_name string, load_rows bigint, load_nulls bigint, "
                  "sketch binary, load_month string")


def load_summaries(rows: DataFrame, load_date: str, columns: Sequence[str]) -> DataFrame:
    """Rows, nulls and a distinct-value sketch per load and column, in one aggregate.

    Values are compared as stored; an empty string is a value like any other,
    which is why hashes go into the sketch (it would leave out empty strings).
    """
    parts = []
    for i, c in enumerate(columns):
        value = F.when(F.col(c).isNotNull(), F.xxhash64(c))
        parts += [F.count(c).alias(f"filled{i}"),
                  F.hll_sketch_agg(value, F.lit(SKETCH_BITS)).alias(f"sketch{i}")]
    wide = rows.groupBy(load_date).agg(F.count(F.lit(1)).alias("load_rows"), *parts)
    per_column = F.array(*(F.struct(
        F.lit(c).alias("column_name"), (F.col("load_rows") - F.col(f"filled{i}")).alias("load_nulls"),
        F.col(f"sketch{i}").alias("sketch")) for i, c in enumerate(columns)))
    return wide.select(F.col(load_date).alias("load_date"), "load_rows", F.inline(per_column))


def profile_loads(spark: SparkSession, rows: DataFrame, load_date: str, columns: Sequence[str],
                  summaries: str) -> None:
    """Store the summaries of the loads in ``rows``, replacing earlier ones of the same loads."""
    found = load_summaries(rows, load_date, columns).withColumn(
        "load_month", F.coalesce(F.date_format("load_date", "yyyy-MM"), F.lit("none")))
    upsert_partitions(spark, summaries, found, ["load_date", "column_name"], "load_month")


def profile_by_load(spark: SparkSession, summaries: str) -> DataFrame:
    """The profile after every load: its own rows and nulls, and those of all loads
    up to it with an estimate of their distinct values."""
    stored = (spark.read.schema(SUMMARY_SCHEMA).parquet(summaries) if path_exists(spark, summaries)
              else spark.createDataFrame([], SUMMARY_SCHEMA))
    so_far = Window.partitionBy("column_name").orderBy("load_date")
    return stored.select(
        "load_date", "column_name", "load_rows", "load_nulls",
        F.sum("load_rows").over(so_far).alias("total_rows"),
        F.sum("load_nulls").over(so_far).alias("total_nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double")
        .alias("approx_distinct"))
