"""Meter responses to landing files and to the bronze readings table.

Bronze readings are partitioned by the Danish date of their window.  A run
reads the responses fetched after the checkpoint, keeps the latest response
per (meter, window), and rewrites only the partitions it touches: a window's
stored readings are replaced when the run holds a newer response for it.
The new partition content is staged first and then swapped in with dynamic
partition overwrite, because a plan may not overwrite the files it reads.
A window whose latest response is empty keeps one row without a reading, so
that its day is rewritten too and no older response comes back later.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions import localtime as lt
from lakeload.session import (LOCAL_ZONE, latest_instant, new_work_dir, path_exists, read_table,
                              use_utc)
from lakeload.sinks.checkpoint_store import CheckpointStore
from lakeload.sources.meter_api import (WINDOW_KEY, all_points, current_readings,
                                        current_responses)

BRONZE_TRIPLE = ("meterdata/timeseries", "timeseries", "bronze")
LANDING_TRIPLE = ("meterdata/timeseries", "timeseries", "landing")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
READING_COLUMNS = ["meter_id", "reading_start", "resolution", "quantity", "quality", "fetched_at"]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_meter_readings(spark: SparkSession, series: DataFrame, bronze_path: str,
                        store: CheckpointStore, limit: dt.datetime | None = None) -> dict:
    """Load responses fetched in (checkpoint, limit] into bronze readings."""
    state = store.get(BRONZE_TRIPLE, EPOCH)
    cond = F.col("fetched_at") > F.lit(state)
    if limit is not None:
        cond = cond & (F.col("fetched_at") <= F.lit(limit))
    batch = series.where(cond)
    newest = latest_instant(batch, "fetched_at")
    if newest is None:
        return {"windows": 0}
    responses = current_responses(batch).withColumn("window_date", lt.local_date("window_start"))
    windows = responses.select(*WINDOW_KEY, "window_date", F.col("fetched_at").alias("new_at"))
    readings = current_readings(batch, keep_empty=True).withColumn(
        "window_date", lt.local_date("window_start"))
    existing = _stored(spark, bronze_path)
    if existing is None:
        new_content = readings
    else:
        touched = windows.select("window_date").distinct()
        old = existing.join(touched, "window_date", "left_semi")
        stored_at = old.groupBy(*WINDOW_KEY).agg(F.max("fetched_at").alias("old_at"))
        winners = (windows.join(stored_at, WINDOW_KEY, "left")
                   .where(F.col("old_at").isNull() | (F.col("new_at") > F.col("old_at")))
                   .select(*WINDOW_KEY))
        new_content = (old.join(winners, WINDOW_KEY, "left_anti")
                       .unionByName(readings.join(winners, WINDOW_KEY, "left_semi")))
    cols = [*READING_COLUMNS, "window_start", "has_reading", "window_date"]
    if existing is None:
        # Nothing is read from the target, so it can be written directly.
        (new_content.select(*cols).hint("rebalance", "window_date").write
         .partitionBy("window_date").parquet(bronze_path))
    else:
        staged = f"{new_work_dir(spark, 'meter-stage')}/readings"
        (new_content.select(*cols).hint("rebalance", "window_date").write
         .partitionBy("window_date").parquet(staged))
        (spark.read.schema(new_content.schema).parquet(staged).select(*cols).hint("rebalance", "window_date").write
         .partitionBy("window_date").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(bronze_path))
    store.set(BRONZE_TRIPLE, newest)
    return {"through": newest}


def read_meter_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The stored readings."""
    return spark.read.parquet(bronze_path).where("has_reading").select(*READING_COLUMNS)


def land_meter_windows(spark: SparkSession, series: DataFrame, landing_path: str,
                       store: CheckpointStore, start: dt.date, limit: dt.date) -> DataFrame:
    """Land each meter's latest response for every whole day window from the
    checkpoint through ``limit``, one JSON file per window (replacing an
    earlier copy), then advance the checkpoint to the end of the last window.
    Returns one row per window, empty windows included."""
    zone = ZoneInfo(LOCAL_ZONE)
    state = store.get(LANDING_TRIPLE, dt.datetime.combine(start, dt.time(), zone))
    first = state.astimezone(zone).date()
    cols = "window_key string, window_start timestamp, window_end timestamp, " \
           "n_meters bigint, n_points bigint"
    if first > limit:
        return spark.createDataFrame([], cols)
    seq = F.sequence(F.lit(first), F.lit(limit), F.expr("INTERVAL 1 DAY"))
    days = (spark.range(1).select(F.explode(seq).alias("d"))
            .select(lt.local_midnight("d").alias("window_start"),
                    lt.local_midnight(F.date_add("d", 1)).alias("window_end")))
    days = days.withColumn("window_key", F.date_format("window_start", "yyyyMMddHHmmss"))
    # The windows of the range are parameter-bounded: broadcasting them is safe.
    cur = current_responses(series.join(F.broadcast(days.select("window_start")),
                                        "window_start", "left_semi"))
    landed = (cur.withColumn("window_key", F.date_format("window_start", "yyyyMMddHHmmss"))
              .withColumn("__points", F.size(all_points())).cache())
    (landed.drop("__points").repartition("window_key").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("window_key").json(landing_path))
    counts = (landed.groupBy("window_key")
              .agg(F.count_distinct("meter_id").alias("n_meters"),
                   F.sum("__points").alias("n_points")))
    out = (days.join(counts, "window_key", "left")
           .select("window_key", "window_start", "window_end",
                   F.coalesce("n_meters", F.lit(0)).cast("bigint").alias("n_meters"),
                   F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"))).cache()
    last_end = latest_instant(out, "window_end")
    landed.unpersist()
    store.set(LANDING_TRIPLE, last_end)
    return out


# ---------------------------------------------------------------- queries

def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "meter_series")


def readings_to_bronze(spark: SparkSession, tables_dir: str,
                       split: dt.datetime = dt.datetime(2024, 11, 15, tzinfo=dt.timezone.utc)
                       ) -> DataFrame:
    """Bronze meter readings after two incremental runs covering all responses."""
    work = new_work_dir(spark, "meter-bronze")
    store = CheckpointStore(spark, f"{work}/checkpoints")
    series = _series(spark, tables_dir)
    load_meter_readings(spark, series, f"{work}/bronze", store, limit=split)
    load_meter_readings(spark, series, f"{work}/bronze", store)
    return read_meter_bronze(spark, f"{work}/bronze")


def timeseries_to_landing(spark: SparkSession, tables_dir: str,
                          start: dt.date = dt.date(2024, 10, 1),
                          limit: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Day windows of meter responses landed as files, with their counts."""
    work = new_work_dir(spark, "meter-landing")
    store = CheckpointStore(spark, f"{work}/checkpoints")
    return land_meter_windows(spark, _series(spark, tables_dir), f"{work}/landing", store,
                              start, limit)
