"""Meter data API responses: nested time series per meter and Danish day.

A response row is ``meter_id, window_start, window_end, aggregation,
fetched_at, TimeSeries`` where ``TimeSeries[].Period[].Point[]`` holds the
readings.  A point covers ``timeInterval.start + (position - 1) * resolution``.

The *current* response of a (meter, window) is the one with the greatest
``fetched_at``; it replaces older responses of that window as a whole.  Flattening
keeps the partitioning of that selection, so per-window work after it needs no
further exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.localtime import local_midnight
from lakeload.functions.parsing import number, utc_instant
from lakeload.operators.sequence import dense_sequence

WINDOW_KEY = ["meter_id", "window_start"]
#: Responses that one task sorts; they take up to 10 KB each.
TASK_RESPONSES = 25_000
#: With more tasks than this, Spark would hold the responses of an input split in
#: memory to deal them out (``spark.shuffle.sort.bypassMergeThreshold``).
MOST_TASKS = 200

# Resolutions are ISO-8601 durations such as PT1H and PT15M.
_HOURS = r"^PT([0-9]+)H$"
_MINUTES = r"^PT([0-9]+)M$"


def resolution_minutes(res: Column) -> Column:
    """Minutes of an ISO-8601 PTnH / PTnM resolution, NULL otherwise."""
    hours = F.regexp_extract(res, _HOURS, 1)
    minutes = F.regexp_extract(res, _MINUTES, 1)
    return (F.when(res.rlike(_HOURS), hours.try_cast("int") * 60)
            .when(res.rlike(_MINUTES), minutes.try_cast("int")))


def reading_start(start_text: Column, position: Column, res: Column) -> Column:
    """Start instant of the point at 1-based ``position``."""
    step_micros = resolution_minutes(res).cast("bigint") * 60_000_000
    micros = F.unix_micros(utc_instant(start_text)) + (position - 1) * step_micros
    return F.timestamp_micros(micros)


def current_responses(series: DataFrame) -> DataFrame:
    """The latest-fetched response row of every (meter_id, window_start).

    It is the row that no later one follows.  Responses are large once unpacked,
    so they are only sorted after the shuffle, never by input split, and the more
    there are the more tasks sort them.
    """
    w = Window.partitionBy(*WINDOW_KEY).orderBy("fetched_at")
    tasks = max(series.sparkSession.sparkContext.defaultParallelism,
                min(MOST_TASKS, series.count() // TASK_RESPONSES + 1))
    return (series.repartition(tasks, *WINDOW_KEY)
            .withColumn("__followed", F.lead(F.lit(True)).over(w))
            .where(F.col("__followed").isNull()).drop("__followed"))


def flatten_points(series: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per Point of every Period of every TimeSeries element.

    Output columns: ``keep`` (default meter_id, window_start, fetched_at),
    ``ts_no``, ``period_no``, ``point_no`` (0-based list positions),
    resolution, position, reading_start, quantity (double), quantity_text
    (as sent), quality.
    """
    keep = keep or ["meter_id", "window_start", "fetched_at"]
    ts = series.select(*keep, F.posexplode("TimeSeries").alias("ts_no", "ts"))
    per = ts.select(*keep, "ts_no", F.posexplode("ts.Period").alias("period_no", "p"))
    pts = per.select(*keep, "ts_no", "period_no",
                     F.col("p.resolution").alias("resolution"),
                     F.col("p.timeInterval.start").alias("interval_start"),
                     F.posexplode("p.Point").alias("point_no", "pt"))
    position = F.col("pt.position").try_cast("int")
    return pts.select(
        *keep, "ts_no", "period_no", "point_no", "resolution",
        position.alias("position"),
        reading_start(F.col("interval_start"), position, F.col("resolution"))
        .alias("reading_start"),
        number(F.col("pt.quantity")).alias("quantity"),
        F.col("pt.quantity").alias("quantity_text"),
        F.col("pt.quality").alias("quality"))


def _response_points() -> Column:
    """Array of the points of a response row, in the order in which they are listed."""
    def without_nulls(arrays: Column) -> Column:
        return F.flatten(F.filter(arrays, lambda a: a.isNotNull()))

    def step(p: Column) -> Column:
        return resolution_minutes(p["resolution"]).cast("bigint") * 60_000_000

    # Start and step are read once per period, not once per point.
    periods = F.transform(
        without_nulls(F.transform("TimeSeries", lambda t: t["Period"])),
        lambda p: F.struct(F.unix_micros(utc_instant(p["timeInterval"]["start"])).alias("start"),
                           step(p).alias("step"), p["resolution"].alias("resolution"),
                           p["Point"].alias("points")))

    def points(p: Column, period_no: Column) -> Column:
        return F.transform(p["points"], lambda pt, point_no: F.struct(
            F.timestamp_micros(p["start"] + (pt["position"].try_cast("int") - 1) * p["step"])
            .alias("reading_start"),
            period_no.alias("period_no"), point_no.alias("point_no"),
            p["resolution"].alias("resolution"), number(pt["quantity"]).alias("quantity"),
            pt["quality"].alias("quality")))
    return without_nulls(F.transform(periods, points))


def current_readings(series: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Readings of the current responses, one per (meter_id, reading_start).

    A position repeated inside one response keeps its later occurrence.  All
    readings of a window are in its response row, so repeats are removed there,
    without sorting or grouping the unpacked readings.
    Columns: meter_id, window_start, reading_start, resolution, quantity,
    quality, fetched_at.  With ``keep_empty`` a response without points gives one
    row without a reading, and the column ``has_reading`` tells them apart.
    """
    key = [*WINDOW_KEY, "fetched_at"]
    ordered = current_responses(series).select(
        *key, F.array_sort(_response_points()).alias("points"))

    def is_last(point: Column, i: Column) -> Column:
        following = F.get("points", i + 1)["reading_start"]
        return (i + 1 == F.size("points")) | ~point["reading_start"].eqNullSafe(following)

    explode = F.explode_outer if keep_empty else F.explode
    readings = ordered.select(*key, explode(F.filter("points", is_last)).alias("r"))
    flag = [F.col("r").isNotNull().alias("has_reading")] if keep_empty else []
    return readings.select("meter_id", "window_start", "r.reading_start", "r.resolution",
                           "r.quantity", "r.quality", "fetched_at", *flag)


def all_points() -> Column:
    """Array of every point of a response row (for per-row checks)."""
    return F.flatten(F.transform(
        F.col("TimeSeries"), lambda t: F.flatten(F.transform(t["Period"], lambda p: p["Point"]))))


#: Declared shape of a time-series response body: ``{"result": [{"mRID", "TimeSeries"}]}``.
RESPONSE_SCHEMA = (
    "result array<struct<mRID:string, TimeSeries:array<struct<mRID:string, businessType:string, "
    "measurement_Unit_name:string, Period:array<struct<resolution:string, "
    "timeInterval:struct<start:string, end:string>, "
    "Point:array<struct<position:string, quantity:string, quality:string>>>>>>>>"
)


def meter_requests(meters: DataFrame, first_day: dt.date, last_day: dt.date,
                   batch_size: int = 10) -> DataFrame:
    """One request per (Danish day window, batch of meter ids).

    Meter ids are numbered densely and grouped into batches of at most
    ``batch_size``; every batch row then expands to the days of the range
    with ``sequence``, so the request set is generated, not joined.
    Columns: window_start, window_end, meter_ids (array<string>).
    """
    ids = dense_sequence(meters.select("meter_id").distinct(), ["meter_id"], "__n")
    batches = (ids.groupBy(F.floor((F.col("__n") - 1) / batch_size).alias("__batch"))
               .agg(F.sort_array(F.collect_list("meter_id")).alias("meter_ids")))
    days = batches.select("meter_ids", F.explode(F.sequence(
        F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias("__d"))
    return days.select(local_midnight("__d").alias("window_start"),
                       local_midnight(F.date_add("__d", 1)).alias("window_end"), "meter_ids")


def responses_to_series(responses: DataFrame) -> DataFrame:
    """Fetched response bodies to one row per meter and window, shaped like
    the landed meter series (aggregation ``Actual``)."""
    parsed = responses.select("window_start", "window_end", "fetched_at",
                              F.explode(F.from_json("body", RESPONSE_SCHEMA)["result"]).alias("m"))
    return parsed.select(F.col("m.mRID").alias("meter_id"), "window_start", "window_end",
                         F.lit("Actual").alias("aggregation"), "fetched_at",
                         F.col("m.TimeSeries").alias("TimeSeries"))
