"""Loads that fetch: from a window data source through landing to bronze consumption.

The format is one registered with :func:`lakeload.sources.window_source.register_windows`.
Answers are stored in landing before anything reads them, so each window is
fetched once per load, and bronze can be rebuilt without the API.
"""

from __future__ import annotations

import datetime as dt
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans.consumption_loads import TRIPLE, load_consumption_bronze
from lakeload.session import LOCAL_ZONE
from lakeload.sinks.checkpoint_store import CheckpointStore
from lakeload.streaming.loads import upsert_pages_batch


def as_pages(answers: DataFrame) -> DataFrame:
    """Fetched windows in the form of landed pages; a window is its own request."""
    return answers.withColumn("request_id", F.unix_seconds("window_start"))


def fetch_to_bronze(spark: SparkSession, source: str, landing: str, bronze: str,
                    store: CheckpointStore, *, start: dt.date, limit: dt.date,
                    mode: str = "upsert", **options: str) -> dict:
    """Fetch the windows from the checkpoint through ``limit``, land their answers as
    JSON and load them into bronze, up to the first empty window."""
    zone = ZoneInfo(LOCAL_ZONE)
    first = store.get(TRIPLE, dt.datetime.combine(start, dt.time(), zone)).astimezone(zone).date()
    if first > limit:
        return {"windows": 0}
    answers = (spark.read.format(source).options(start=first.isoformat(), limit=limit.isoformat(),
                                                 **options).load())
    folder = f"{landing}/load={uuid.uuid4().hex[:12]}"
    answers.write.json(folder)
    pages = as_pages(spark.read.schema(answers.schema).json(folder))
    return load_consumption_bronze(spark, pages, bronze, store, start=start, limit=limit, mode=mode)


def stream_windows_to_bronze(spark: SparkSession, source: str, bronze: str, checkpoint: str,
                             **options: str) -> None:
    """Upsert all windows that are over and not fetched yet, then stop."""
    apply = upsert_pages_batch(bronze)

    def fetch_once(batch: DataFrame, epoch: int) -> None:
        # The upsert reads its batch several times; the API is asked once.
        landed = f"{checkpoint}-answers/batch={epoch}"
        batch.write.mode("overwrite").parquet(landed)
        apply(as_pages(batch.sparkSession.read.parquet(landed)), epoch)

    stream = spark.readStream.format(source).options(**options).load()
    (stream.writeStream.foreachBatch(fetch_once).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
