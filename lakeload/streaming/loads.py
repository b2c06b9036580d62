"""Structured Streaming forms of the loads.

Sources are folders that files land in; each micro-batch is applied to a
keyed table with ``foreachBatch``.  Every batch function is idempotent (a
batch replayed after a failure produces the same table), so the stream
checkpoint plus the versioned table give exactly-once results across
restarts.  ``availableNow`` processes everything present, then stops, which
is how a scheduled job drains a landing folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.operators.changes import last_change_per_key
from lakeload.functions.localtime import local_date, utc_hour
from lakeload.plans.bank_loads import transform_landing
from lakeload.plans.consumption_loads import hour_date
from lakeload.sinks.partition_upsert import replace_groups, upsert_partitions
from lakeload.sinks.versioned import VersionedTable
from lakeload.sources.consumption_api import BRONZE_COLUMNS, RECORD_KEY, page_records
from lakeload.sources.landing_files import BANK_CSV_SCHEMA
from lakeload.sources.meter_api import WINDOW_KEY, current_readings

#: Files count as new however much older they are than the newest one seen.
ANY_AGE = "36500d"

BatchFn = Callable[[DataFrame, int], None]


def run_file_stream(spark: SparkSession, source: str, schema: StructType, apply: BatchFn,
                    checkpoint: str, fmt: str = "parquet", max_files: int = 1) -> None:
    """Drain the files present in ``source`` through ``apply`` and stop."""
    stream = (spark.readStream.format(fmt).schema(schema)
              .option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE).load(source))
    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- consumption pages

CONSUMPTION_ORDER = ["fetched_at", "request_id", "record_no"]


def upsert_pages_batch(bronze_root: str) -> BatchFn:
    """Upsert a batch of API pages; a record replaces the stored one only
    when it comes from a later fetch (then greater request id, then later
    position), so batches may arrive in any split."""
    def apply(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        recs = (page_records(batch).select(*BRONZE_COLUMNS, *CONSUMPTION_ORDER)
                .withColumn("hour_date", hour_date()))
        upsert_partitions(spark, bronze_root, recs, RECORD_KEY, "hour_date",
                          order=CONSUMPTION_ORDER)
    return apply


def stream_pages_to_bronze(spark: SparkSession, source: str, schema: StructType,
                           bronze_root: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Stream landed API pages into the keyed consumption bronze table."""
    run_file_stream(spark, source, schema, upsert_pages_batch(bronze_root), checkpoint,
                    max_files=max_files)
    return spark.read.parquet(bronze_root).select(*BRONZE_COLUMNS, "fetched_at")


# ---------------------------------------------------------------- meter hourly totals

def hourly_windows_batch(totals_root: str) -> BatchFn:
    """Replace the hourly totals of every window whose batch response is
    newer than the one held; older or equal arrivals change nothing."""
    def apply(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        # A window whose newest response has no points keeps one empty row,
        # so it still displaces the older response's hours.
        readings = current_readings(batch, keep_empty=True)
        incoming = (readings.groupBy(*WINDOW_KEY, "fetched_at",
                                     utc_hour("reading_start").alias("bucket_start"))
                    .agg(F.sum("quantity").alias("kwh"), F.count("quantity").alias("n_points"))
                    .withColumn("window_date", local_date("window_start")))
        replace_groups(spark, totals_root, incoming, WINDOW_KEY, "window_date", "fetched_at",
                       ["bucket_start"])
    return apply


def stream_meter_hourly(spark: SparkSession, source: str, schema: StructType,
                        totals_root: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Stream meter responses into hourly totals per meter, correcting the
    hours of a window when it is fetched again."""
    run_file_stream(spark, source, schema, hourly_windows_batch(totals_root), checkpoint,
                    max_files=max_files)
    totals = spark.read.parquet(totals_root).where(F.col("bucket_start").isNotNull())
    return (totals.groupBy("meter_id", "bucket_start")
            .agg(F.sum("kwh").alias("kwh"), F.sum("n_points").alias("n_points")))


# ---------------------------------------------------------------- person silver

def silver_changes_batch(silver_root: str, columns: list[str], keys: list[str]) -> BatchFn:
    """Keep the change with the greatest commit version of each key, deletes
    included, so that batches may arrive in any order and split."""
    def apply(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        table = VersionedTable(spark, silver_root)
        changes = batch.select(*columns, "_change_type", "_commit_version")
        current = table.read()
        if current is not None:
            changes = current.unionByName(changes)
        table.commit(last_change_per_key(changes, keys))
    return apply


def stream_changes_to_silver(spark: SparkSession, change_path: str, schema: StructType,
                             silver_root: str, checkpoint: str, columns: list[str],
                             keys: list[str], max_files: int = 1) -> DataFrame:
    run_file_stream(spark, change_path, schema, silver_changes_batch(silver_root, columns, keys),
                    checkpoint, max_files=max_files)
    last = VersionedTable(spark, silver_root).read()
    return last.where(F.col("_change_type") != "delete").select(*columns)


# ---------------------------------------------------------------- bank landing

#: Number of paths above which Spark looks files up in a job of its own.
LOOKUP_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@contextmanager
def files_looked_up_directly(spark: SparkSession, n_files: int) -> Iterator[None]:
    """Streams that run inside look up batches of up to ``n_files`` files without a job.

    Such a job has a task per file, and each result is far larger than what it
    says about the file.
    """
    before = spark.conf.get(LOOKUP_THRESHOLD)
    spark.conf.set(LOOKUP_THRESHOLD, str(max(n_files, int(before))))
    try:
        yield
    finally:
        spark.conf.set(LOOKUP_THRESHOLD, before)


def landing_stream(spark: SparkSession, landing_base: str, max_files: int) -> DataFrame:
    """New bank CSV files below ``landing_base``, found by listing its folders."""
    return (spark.readStream.schema(BANK_CSV_SCHEMA).option("sep", ";")
            .option("header", True).option("escape", '"')
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
            .option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE)
            .csv(landing_base))


def stream_landing_to_bronze(spark: SparkSession, landing_base: str, landing_root: str,
                             bronze_path: str, checkpoint: str, max_files: int = 2000) -> None:
    """Stream newly landed bank CSV files into bronze (partitioned by year).

    The Parquet file sink commits each batch atomically with the stream
    checkpoint, so a restart neither loses nor repeats files.
    """
    rows = landing_stream(spark, landing_base, max_files)
    bronze = transform_landing(rows.withColumn("file_path", F.col("_metadata.file_path")),
                               landing_root)
    with files_looked_up_directly(spark, max_files):
        q = (bronze.writeStream.format("parquet").partitionBy("year")
             .option("checkpointLocation", checkpoint).option("path", bronze_path)
             .trigger(availableNow=True).start())
        q.awaitTermination()
