"""Daily meter totals kept up to date load by load, with a correction for every change.

All responses fetched on one UTC date are one load.  A response replaces the one
stored for its meter and window: the replaced one's share of each day is taken out
of that day's total and the new share is added, so a load costs as much as its own
responses, however long the history is.

Below one folder lie ``responses`` (each window's current response, as sums per
day), ``totals`` (current daily totals) and ``corrections`` (by load date).  A run
first computes all that it will write and stores it under the checkpoint it starts
from.  If it breaks off while applying it, the next run applies the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.localtime import local_date
from lakeload.session import latest_instant, new_work_dir, path_exists, read_table, use_utc
from lakeload.sinks.checkpoint_store import CheckpointStore
from lakeload.sinks.partition_upsert import upsert_partitions
from lakeload.sources.meter_api import WINDOW_KEY, flatten_points

TRIPLE = ("meter_series", "meter_daily_corrections", "gold")
BEFORE_ALL = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
KWH = "decimal(28,3)"
RESPONSE_SCHEMA = (f"meter_id string, window_start timestamp, fetched_at timestamp, "
                   f"days array<struct<local_date:date,kwh:{KWH},n:bigint>>, month string")
TOTAL_SCHEMA = f"meter_id string, local_date date, kwh {KWH}, n bigint, month string"


def _month(of: str) -> Column:
    return F.coalesce(F.date_format(of, "yyyy-MM"), F.lit("none"))


def _load_date(fetched: str = "fetched_at") -> Column:
    return local_date(fetched, "UTC")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], schema))


def response_days(series: DataFrame) -> DataFrame:
    """The last response of every window in each load, with the sum and number of
    its readable quantities per local date.

    A reading listed twice in a response counts as listed last; a response
    without readings has no days but still replaces the one before it.
    """
    last = Window.partitionBy(*WINDOW_KEY, _load_date()).orderBy(F.desc("fetched_at"))
    chosen = series.withColumn("_n", F.row_number().over(last)).where("_n = 1")
    key = [*WINDOW_KEY, "fetched_at"]
    readings = flatten_points(chosen).groupBy(*key, "reading_start").agg(F.max(F.struct(
        "ts_no", "period_no", "point_no",
        F.col("quantity_text").try_cast("decimal(18,3)").alias("kwh"))).alias("last"))
    days = (readings.where("reading_start is not null")
            .groupBy(*key, local_date("reading_start").alias("local_date"))
            .agg(F.sum("last.kwh").cast(KWH).alias("kwh"), F.count("last.kwh").alias("n"))
            .groupBy(*key).agg(F.collect_list(F.struct("local_date", "kwh", "n")).alias("days")))
    return chosen.select(*key).join(days, key, "left").withColumn("month", _month("window_start"))


def running_totals(incoming: DataFrame, replaced: DataFrame, totals: DataFrame) -> DataFrame:
    """Every daily total after each load that touched it.

    ``incoming`` and ``replaced`` are new and stored responses, ``totals`` the stored
    totals.  Returns ``load_date``, ``meter_id``, ``local_date``, ``kwh`` and ``n``
    (sum and number of readings after the load), ``old_kwh`` and ``new_kwh``.
    """
    versions = incoming.withColumn("load_date", _load_date()).unionByName(
        replaced.withColumn("load_date", F.lit(None).cast("date")))
    by_window = Window.partitionBy(*WINDOW_KEY).orderBy("fetched_at")
    moves = F.array(F.struct(F.col("load_date"), F.lit(1).alias("sign")),
                    F.struct(F.lead("load_date").over(by_window).alias("load_date"),
                             F.lit(-1).alias("sign")))
    shares = (versions.select("meter_id", "days", moves.alias("moves"))
              .select("meter_id", "days", F.inline("moves")).where("load_date is not null")
              .select("meter_id", "load_date", "sign", F.inline("days")))
    changes = shares.groupBy("meter_id", "local_date", "load_date").agg(
        F.sum(F.coalesce("kwh", F.lit(0)) * F.col("sign")).cast(KWH).alias("kwh"),
        F.sum(F.col("n") * F.col("sign")).alias("n"))

    touched = changes.select("meter_id", "local_date", _month("local_date").alias("month")).distinct()
    before = totals.join(touched, ["month", "meter_id", "local_date"], "left_semi").select(
        "meter_id", "local_date", F.lit(None).cast("date").alias("load_date"), "kwh", "n")
    # A day has one row per load that touched it; stored totals come first.
    by_day = Window.partitionBy("meter_id", "local_date").orderBy(F.asc_nulls_first("load_date"))
    after = changes.unionByName(before).select(
        "load_date", "meter_id", "local_date", F.sum("kwh").over(by_day).cast(KWH).alias("kwh"),
        F.sum("n").over(by_day).alias("n"))
    shown = after.withColumn("new_kwh", F.when(F.col("n") > 0, F.col("kwh")).cast("decimal(18,3)"))
    return (shown.withColumn("old_kwh", F.lag("new_kwh").over(by_day))
            .where("load_date is not null"))


def correct_daily_totals(spark: SparkSession, series: DataFrame, root: str, store: CheckpointStore,
                         *, limit: dt.date = dt.date(9999, 12, 30)) -> None:
    """Apply the loads after the checkpoint through ``limit``, in one run."""
    done = store.get(TRIPLE, BEFORE_ALL)
    staged = f"{root}/runs/after={done:%Y%m%d}"
    if not path_exists(spark, f"{staged}/totals/_SUCCESS"):
        end = dt.datetime.combine(limit + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        first = done if done == BEFORE_ALL else done + dt.timedelta(days=1)
        fresh = series.where((F.col("fetched_at") >= F.lit(first)) & (F.col("fetched_at") < F.lit(end)))
        if fresh.isEmpty():
            return
        response_days(fresh).write.mode("overwrite").parquet(f"{staged}/responses")
        incoming = spark.read.parquet(f"{staged}/responses")
        windows = incoming.select("month", *WINDOW_KEY).distinct()
        replaced = _stored(spark, f"{root}/responses", RESPONSE_SCHEMA).join(
            windows, ["month", *WINDOW_KEY], "left_semi")
        (running_totals(incoming, replaced, _stored(spark, f"{root}/totals", TOTAL_SCHEMA))
         .write.mode("overwrite").parquet(f"{staged}/totals"))

    incoming = spark.read.parquet(f"{staged}/responses")
    totals = spark.read.parquet(f"{staged}/totals")
    corrections = totals.where("not (old_kwh <=> new_kwh)").drop("kwh", "n")
    upsert_partitions(spark, f"{root}/corrections", corrections.withColumn(
        "load_month", _month("load_date")), ["load_date", "meter_id", "local_date"], "load_month")
    current = totals.groupBy("meter_id", "local_date").agg(
        F.max(F.struct("load_date", "kwh", "n")).alias("last")).select(
        "meter_id", "local_date", "last.kwh", "last.n", _month("local_date").alias("month"))
    upsert_partitions(spark, f"{root}/totals", current, ["meter_id", "local_date"], "month")
    upsert_partitions(spark, f"{root}/responses", incoming, WINDOW_KEY, "month",
                      order=["fetched_at"])
    last = latest_instant(incoming, "fetched_at")
    store.set(TRIPLE, last.replace(hour=0, minute=0, second=0, microsecond=0))


def read_corrections(spark: SparkSession, root: str) -> DataFrame:
    """All corrections so far: the total of a meter's day before and after a load."""
    schema = ("meter_id string, local_date date, new_kwh decimal(18,3), old_kwh decimal(18,3), "
              "load_date date")
    return _stored(spark, f"{root}/corrections", schema).select(
        "load_date", "meter_id", "local_date", "old_kwh", "new_kwh")


# ---------------------------------------------------------------- queries

def daily_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections of daily meter totals after taking in every fetched response."""
    use_utc(spark)
    root = new_work_dir(spark, "meter-corrections")
    correct_daily_totals(spark, read_table(spark, tables_dir, "meter_series"), root,
                         CheckpointStore(spark, f"{root}/checkpoints"))
    return read_corrections(spark, root)
