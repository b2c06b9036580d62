"""Industry consumption API responses: one landed page per requested window.

A page row carries ``request_id, dataset, window_start, window_end,
request_offset, fetched_at, status_code, body``; ``body`` is the JSON
envelope ``{"total", "filters", "limit", "dataset", "records": [...]}``.
The envelope is parsed with a declared schema (never inferred), and records
are unwrapped with ``posexplode`` so that their position survives: the last
occurrence of a key inside one response wins in every keyed load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.parsing import utc_instant, wall_time

RECORD_FIELDS = ["HourUTC", "HourDK", "DK19Code", "DK19Title", "DK36Code",
                 "DK36Title", "ConsumptionkWh"]

#: Declared envelope schema; ``total`` is kept as text and cast separately so
#: an odd total never nulls the records.
ENVELOPE_SCHEMA = (
    "total string, records array<struct<HourUTC:string, HourDK:string, "
    "DK19Code:string, DK19Title:string, DK36Code:string, DK36Title:string, "
    "ConsumptionkWh:double>>"
)

#: Bronze consumption columns, in order.
BRONZE_COLUMNS = ["HourUTC", "HourDK", "DK19Code", "DK19Title", "DK36Code",
                  "DK36Title", "ConsumptionkWh"]
RECORD_KEY = ["HourUTC", "DK19Code", "DK36Code"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with the parsed envelope in ``envelope`` and ``has_records``
    true when the status is 200 and the body is an object with a records list."""
    env = F.from_json(F.col("body"), ENVELOPE_SCHEMA)
    return (pages.withColumn("envelope", env)
            .withColumn("has_records", (F.col("status_code") == 200)
                        & F.col("envelope.records").isNotNull()))


def page_records(pages: DataFrame) -> DataFrame:
    """Unwrap good pages into one typed row per record.

    Columns: request_id, record_no (1-based), window_start, fetched_at,
    HourUTC (UTC instant), HourDK (wall time), codes, titles, ConsumptionkWh.
    """
    # posexplode of a missing records list yields no rows, so no filter on
    # the parsed body is needed (a filter would make Spark parse it twice).
    env = F.from_json(F.col("body"), ENVELOPE_SCHEMA)
    rows = pages.where(F.col("status_code") == 200).select(
        "request_id", "window_start", "fetched_at", F.posexplode(env["records"]).alias("pos", "r"))
    return rows.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        "window_start", "fetched_at",
        utc_instant(F.col("r.HourUTC")).alias("HourUTC"),
        wall_time(F.col("r.HourDK")).alias("HourDK"),
        F.col("r.DK19Code").alias("DK19Code"),
        F.col("r.DK19Title").alias("DK19Title"),
        F.col("r.DK36Code").alias("DK36Code"),
        F.col("r.DK36Title").alias("DK36Title"),
        F.col("r.ConsumptionkWh").alias("ConsumptionkWh"),
    )
