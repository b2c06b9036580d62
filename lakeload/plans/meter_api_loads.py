"""The daily meter job: from the meter API to bronze readings.

Every account is a chain of day windows that are fetched in order, many accounts
at once on the executors.  Each account has its own checkpoint: one that stops
at a window is resumed there by the next run and holds up no other account.

A run stores all answers first, then upserts their readings into bronze and
moves the checkpoints last.  A run that broke off in between is repeated from
the same checkpoints and gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import LOCAL_ZONE, new_work_dir, path_exists, read_table, use_utc
from lakeload.sinks.partition_upsert import upsert_partitions
from lakeload.sources.meter_api import RESPONSE_SCHEMA, flatten_points
from lakeload.sources.window_fetch import Fetch, fetch_chains

BRONZE_KEY = ["account_id", "meter_id", "reading_start"]
BRONZE_COLUMNS = [*BRONZE_KEY, "quantity", "quality", "request_id"]
CHECKPOINT_SCHEMA = "account_id bigint, loaded_through timestamp, written_at timestamp"


def has_result_list(body: str | None) -> bool:
    """Whether an answer holds a list of results, which may be empty."""
    try:
        return isinstance(json.loads(body or "null").get("result"), list)
    except (ValueError, AttributeError):
        return False


def account_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """``account_id`` and ``loaded_through``, the end of its last landed window."""
    stored = (spark.read.schema(CHECKPOINT_SCHEMA).parquet(path) if path_exists(spark, path)
              else spark.createDataFrame([], CHECKPOINT_SCHEMA))
    return stored.groupBy("account_id").agg(F.max("loaded_through").alias("loaded_through"))


def answered_readings(answers: DataFrame) -> DataFrame:
    """One row per account, meter and reading time in stored answers; of repeated
    ones the last listed in the latest window."""
    results = answers.select("account_id", "window_start", "request_id", F.posexplode(
        F.from_json("body", RESPONSE_SCHEMA)["result"]).alias("meter_no", "meter"))
    keep = ["account_id", "meter_id", "window_start", "request_id", "meter_no"]
    points = flatten_points(results.select(
        "*", F.col("meter.mRID").alias("meter_id"), F.col("meter.TimeSeries").alias("TimeSeries")),
        keep)
    listed = ["window_start", "meter_no", "ts_no", "period_no", "point_no", "quantity", "quality",
              "request_id"]
    return (points.groupBy(*BRONZE_KEY).agg(F.max(F.struct(*listed)).alias("last"))
            .select(*BRONZE_KEY, "last.quantity", "last.quality", "last.request_id"))


def load_account_windows(spark: SparkSession, windows: DataFrame, fetch: Fetch, lake: str, *,
                         start: dt.date, limit: dt.date, backoff: float = 1.0,
                         drop: tuple[str, ...] = ()) -> DataFrame:
    """Fetch, store and load the day windows from ``start`` through ``limit``
    (local dates) that lie behind each account's checkpoint.

    ``windows`` has ``account_id``, ``window_start``, ``window_end`` and whatever
    else ``fetch`` needs; columns in ``drop`` are not stored.  Returns the accounts
    that stopped, with the window, its last status and the number of attempts.
    """
    zone = ZoneInfo(LOCAL_ZONE)
    first = dt.datetime.combine(start, dt.time(), zone)
    end = dt.datetime.combine(limit + dt.timedelta(days=1), dt.time(), zone)
    done = account_checkpoints(spark, f"{lake}/checkpoints/accounts")
    pending = (windows.join(done, "account_id", "left")
               .where((F.col("window_start") >= F.lit(first)) & (F.col("window_end") <= F.lit(end))
                      & (F.col("window_start") >= F.coalesce("loaded_through", F.lit(first))))
               .drop("loaded_through"))
    landing = f"{lake}/landing/meter-answers/load={uuid.uuid4().hex[:12]}"
    fetched = fetch_chains(pending, fetch, chain="account_id", order="window_start",
                           accept=has_result_list, backoff=backoff, drop=drop)
    fetched.write.json(landing)
    answers = spark.read.schema(fetched.schema).json(landing)
    landed = answers.where("landed")

    readings = (answered_readings(landed)
                .withColumn("reading_date", F.to_date("reading_start")))
    upsert_partitions(spark, f"{lake}/bronze/meter-readings", readings, BRONZE_KEY, "reading_date")
    (landed.groupBy("account_id").agg(F.max("window_end").alias("loaded_through"))
     .withColumn("written_at", F.current_timestamp())
     .write.mode("append").parquet(f"{lake}/checkpoints/accounts"))
    return answers.where("not landed").select("account_id", "window_start", "status_code",
                                              "attempts")


def read_account_bronze(spark: SparkSession, lake: str) -> DataFrame:
    """The readings loaded so far."""
    return spark.read.parquet(f"{lake}/bronze/meter-readings").select(*BRONZE_COLUMNS)


# ---------------------------------------------------------------- queries

def recorded_windows(responses: DataFrame) -> DataFrame:
    """Windows with the answers that the API once gave to their requests, in order."""
    answer = F.struct("attempt", "request_id", "status_code", "body")
    return responses.groupBy("account_id", "window_start").agg(
        F.min("window_end").alias("window_end"),
        F.sort_array(F.collect_list(answer)).alias("answers"))


def replay(request: dict) -> tuple[int, str | None, int | None]:
    """Answer a request as recorded; without a further answer, as not found."""
    answers = request["answers"]
    if request["attempt"] > len(answers):
        return 404, None, None
    answer = answers[request["attempt"] - 1]
    return answer["status_code"], answer["body"], answer["request_id"]


def api_to_bronze(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 10, 1),
                  limit: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Bronze meter readings after the daily job has run over recorded API answers."""
    use_utc(spark)
    lake = new_work_dir(spark, "meter-api")
    windows = recorded_windows(read_table(spark, tables_dir, "meter_responses"))
    load_account_windows(spark, windows, replay, lake, start=start, limit=limit, backoff=0.0,
                         drop=("answers",))
    return read_account_bronze(spark, lake)
