"""Loads of the industry consumption API responses into stage and bronze.

The responses table stands for the API: a window (one Danish local day) is
answered by its latest page with status 200 and a body, by ``fetched_at``
then ``request_id``.  Moving forward from the checkpoint, loading stops
before the first window without such a page or with an empty records list
and does not advance past it.  The whole range is one Spark plan; only the
first failing day and the last loaded window end reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions import localtime as lt
from lakeload.operators.latest import latest_per_key
from lakeload.operators.sequence import dense_sequence
from lakeload.session import (LOCAL_ZONE, latest_instant, new_work_dir, path_exists, read_table,
                              use_utc)
from lakeload.sinks.change_table import ChangeTable
from lakeload.sinks.checkpoint_store import CheckpointStore
from lakeload.sinks.tables import land_raw_payloads, partitioned_write
from lakeload.sinks.partition_upsert import upsert_partitions
from lakeload.sources.consumption_api import (BRONZE_COLUMNS, RECORD_KEY, page_records,
                                              parse_pages)

TRIPLE = ("consumption_industry_hour", "consumption_industry_hour", "bronze")
DEFAULT_START = dt.date(2023, 6, 1)
DEFAULT_LIMIT = dt.date(2024, 12, 31)
VALUE_COLUMNS = ["HourDK", "DK19Title", "DK36Title", "ConsumptionkWh"]


def _days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per local date in [first, last] with its window start instant."""
    seq = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    days = spark.range(1).select(F.explode(seq).alias("local_date"))
    return days.withColumn("window_start", lt.local_midnight("local_date"))


def window_responses(pages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per local day of [first, last]: its answering page (or nulls).

    Columns: local_date, window_start, request_id, fetched_at, window_end,
    n_records (NULL when the body has no records list).
    """
    spark = pages.sparkSession
    days = _days(spark, first, last)
    good = pages.where((F.col("status_code") == 200) & F.col("body").isNotNull())
    best = (good.groupBy("window_start")
            .agg(F.max(F.struct("fetched_at", "request_id")).alias("b"))
            .select("window_start", F.col("b.request_id").alias("request_id")))
    chosen = days.join(best, "window_start", "left")
    # One answering page per day of the range: a parameter-bounded set.
    picked = parse_pages(pages.join(F.broadcast(chosen.select("request_id")), "request_id",
                                    "left_semi"))
    info = picked.select("request_id", "fetched_at", "window_end",
                         F.when(F.col("has_records"), F.size("envelope.records"))
                         .alias("n_records"))
    return chosen.join(F.broadcast(info), "request_id", "left").select(
        "local_date", "window_start", "request_id", "fetched_at", "window_end", "n_records")


def loadable_windows(pages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The windows before the first empty or failed one (collected bound)."""
    resp = window_responses(pages, first, last).cache()
    bad = F.col("request_id").isNull() | (F.coalesce(F.col("n_records"), F.lit(0)) == 0)
    stop = resp.where(bad).agg(F.min("local_date")).first()[0]
    return resp.where(F.col("local_date") < F.lit(stop)) if stop is not None else resp


def window_records(pages: DataFrame, windows: DataFrame) -> DataFrame:
    """Typed records of the windows' answering pages."""
    ids = windows.select("request_id")
    return page_records(pages.join(F.broadcast(ids), "request_id", "left_semi"))


def load_consumption_bronze(spark: SparkSession, pages: DataFrame, bronze_root: str,
                            store: CheckpointStore, *, start: dt.date = DEFAULT_START,
                            limit: dt.date = DEFAULT_LIMIT, mode: str = "upsert") -> dict:
    """Load day windows from the checkpoint through ``limit`` into bronze.

    ``mode`` is ``"upsert"`` (keyed on HourUTC, DK19Code, DK36Code; the
    incoming record wins, and within a response the last occurrence; only
    the UTC-day partitions of the loaded hours are rewritten) or
    ``"append"`` (every record; each window is its own replaceable partition,
    so replaying a window adds no duplicates).  The checkpoint is set to the
    end of the last loaded window, after the data.
    """
    zone = ZoneInfo(LOCAL_ZONE)
    default = dt.datetime.combine(start, dt.time(), zone)
    state = store.get(TRIPLE, default)
    first = state.astimezone(zone).date()
    if first > limit:
        return {"windows": 0}
    windows = loadable_windows(pages, first, limit)
    last = windows.agg(F.max(F.struct("local_date", "window_end")).alias("m")).first()[0]
    if last is None:
        return {"windows": 0}
    recs = window_records(pages, windows)
    if mode == "upsert":
        batch = latest_per_key(recs, RECORD_KEY, order=["window_start", "record_no"],
                               tiebreak=[]).select(*BRONZE_COLUMNS)
        upsert_partitions(spark, bronze_root, batch.withColumn("hour_date", hour_date()),
                          RECORD_KEY, "hour_date")
    elif mode == "append":
        out = recs.select(*BRONZE_COLUMNS,
                          F.date_format("window_start", "yyyyMMdd'T'HHmmss").alias("dwh_window"))
        partitioned_write(out, bronze_root, ("dwh_window",), replace_partitions=True)
    else:
        raise ValueError(f"mode must be 'upsert' or 'append', not {mode!r}")
    store.set(TRIPLE, latest_instant(windows, "window_end"))
    return {"windows": windows.count(), "last_day": last["local_date"]}


def hour_date() -> "F.Column":
    """UTC date of ``HourUTC``: the bronze partition an hourly key lives in."""
    return lt.local_date("HourUTC", "UTC")


def read_bronze(spark: SparkSession, bronze_root: str, mode: str = "upsert") -> DataFrame:
    """Bronze consumption rows, without the partition and replay columns."""
    if not path_exists(spark, bronze_root):
        return spark.createDataFrame([], page_records_schema())
    return spark.read.parquet(bronze_root).select(*BRONZE_COLUMNS)


def page_records_schema() -> str:
    return ("HourUTC timestamp, HourDK timestamp_ntz, DK19Code string, DK19Title string, "
            "DK36Code string, DK36Title string, ConsumptionkWh double")


def stage_windows(pages: DataFrame, first: dt.date | None = None,
                  last: dt.date | None = None) -> DataFrame:
    """Latest 200 page with a body per window, with its key and record count."""
    good = pages.where((F.col("status_code") == 200) & F.col("body").isNotNull())
    if first is not None:
        good = good.where(lt.local_date("window_start") >= F.lit(first))
    if last is not None:
        good = good.where(lt.local_date("window_start") <= F.lit(last))
    best = latest_per_key(good, ["window_start"], order=["fetched_at", "request_id"],
                          tiebreak=[])
    parsed = parse_pages(best)
    return parsed.select(
        F.date_format("window_start", "yyyyMMddHHmmss").alias("window_key"),
        "window_start", "window_end", "dataset",
        F.when(F.col("envelope.records").isNotNull(), F.size("envelope.records"))
        .cast("int").alias("n_records"),
        "body")


def land_windows_to_stage(pages: DataFrame, stage_path: str, first: dt.date | None = None,
                          last: dt.date | None = None) -> DataFrame:
    """Write each window's raw response as one file per (dataset, window_key),
    replacing an earlier copy; returns the landed windows."""
    landed = stage_windows(pages, first, last).cache()
    land_raw_payloads(landed, stage_path, ["dataset", "window_key"])
    return landed.drop("dataset")


def page_commits(pages: DataFrame) -> DataFrame:
    """The records of every non-empty successful response, one per key, with the
    version and time of its commit; responses are numbered in fetch order."""
    parsed = parse_pages(pages).where(F.col("has_records") & (F.size("envelope.records") > 0))
    commits = dense_sequence(parsed.select("request_id", "fetched_at"),
                             ["fetched_at", "request_id"], "_commit_version")
    recs = page_records(pages.join(commits.select("request_id"), "request_id", "left_semi"))
    per_page = latest_per_key(recs, ["request_id", *RECORD_KEY], order=["record_no"], tiebreak=[])
    return per_page.join(commits, ["request_id", "fetched_at"]).select(
        *BRONZE_COLUMNS, "_commit_version", F.col("fetched_at").alias("_commit_timestamp"))


def consumption_table(spark: SparkSession, root: str) -> ChangeTable:
    """The keyed bronze table with its change rows, partitioned by UTC day."""
    return ChangeTable(spark, root, page_records_schema(), RECORD_KEY,
                       partition="date_format(HourUTC, 'yyyy-MM-dd')")


# ---------------------------------------------------------------- queries

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "consumption_pages")


def _load(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    work = new_work_dir(spark, f"consumption-{mode}")
    store = CheckpointStore(spark, f"{work}/checkpoints")
    load_consumption_bronze(spark, _pages(spark, tables_dir), f"{work}/bronze", store, mode=mode)
    return read_bronze(spark, f"{work}/bronze", mode)


def api_to_bronze_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze consumption after a keyed-upsert load from the default start."""
    return _load(spark, tables_dir, "upsert")


def api_to_bronze_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze consumption after an append load from the default start."""
    return _load(spark, tables_dir, "append")


def window_to_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw responses landed in stage, one file per window."""
    work = new_work_dir(spark, "consumption-stage")
    return land_windows_to_stage(_pages(spark, tables_dir), f"{work}/stage")


def bronze_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows that the bronze table stored with the commit of each response."""
    pages = _pages(spark, tables_dir)
    table = consumption_table(spark, new_work_dir(spark, "consumption-changes"))
    table.upsert(page_commits(pages), compare=VALUE_COLUMNS)
    return table.changes()
