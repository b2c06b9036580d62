"""API answers per day window as a Spark data source, for batches and streams.

:func:`register_windows` gives a fetch function a name that ``spark.read.format``
and ``spark.readStream.format`` understand.  Every local day from ``start`` through
``limit`` is one window and one input partition, so windows are fetched side by side
on the executors, and a lost task fetches its own window again and no other.

A stream's offset is the first day not fetched yet: after a stop it goes on with the
next window.  It never fetches a day that is not over.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

from lakeload.session import LOCAL_ZONE
from lakeload.sources.window_fetch import Fetch, fetch_with_retry

WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, status_code int, body string, "
                 "attempts int, fetched_at timestamp")
ONE_DAY = dt.timedelta(days=1)


class DayWindow(InputPartition):
    """One local day."""

    def __init__(self, day: dt.date) -> None:
        self.day = day


class _Windows:
    """Options and fetching shared by both readers."""

    def __init__(self, fetch: Fetch, options: dict[str, str]) -> None:
        self.fetch = fetch
        self.zone = ZoneInfo(options.get("zone", LOCAL_ZONE))
        self.start = dt.date.fromisoformat(options["start"])
        self.limit = dt.date.fromisoformat(options["limit"]) if "limit" in options else None
        self.attempts = int(options.get("attempts", 3))
        self.backoff = float(options.get("backoff", 1.0))

    def end(self) -> dt.date:
        """The day after the last window that is over and within the limit."""
        today = dt.datetime.now(self.zone).date()
        found = today if self.limit is None else min(today, self.limit + ONE_DAY)
        return max(found, self.start)

    def windows(self, first: dt.date, end: dt.date) -> list[DayWindow]:
        return [DayWindow(first + k * ONE_DAY) for k in range((end - first).days)]

    def read(self, partition: DayWindow | None) -> Iterator[tuple]:
        if partition is None:  # Spark reads once even when there are no windows.
            return
        first, end = (dt.datetime.combine(day, dt.time(), self.zone).astimezone(dt.timezone.utc)
                      for day in (partition.day, partition.day + ONE_DAY))
        status, body, used = fetch_with_retry(self.fetch, {"window_start": first, "window_end": end},
                                              self.attempts, self.backoff)
        yield first, end, status, body, used, dt.datetime.now(dt.timezone.utc)


class WindowReader(_Windows, DataSourceReader):
    def partitions(self) -> list[DayWindow]:
        return self.windows(self.start, self.end())


class WindowStreamReader(_Windows, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"next": self.start.isoformat()}

    def latestOffset(self) -> dict:
        return {"next": self.end().isoformat()}

    def partitions(self, start: dict, end: dict) -> list[DayWindow]:
        return self.windows(*(dt.date.fromisoformat(o["next"]) for o in (start, end)))


def register_windows(spark: SparkSession, name: str, fetch: Fetch) -> None:
    """Make ``fetch(request) -> (status, body)`` readable as the format ``name``.

    A request has ``window_start`` and ``window_end``.  Options of the format are
    ``start`` and ``limit`` (ISO dates, both included; without a limit, through
    yesterday), ``zone``, ``attempts`` and ``backoff``.  Answers 429 and 503 are tried
    again; any other error fails the query, so no window is ever left out.
    """
    class Registered(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return WINDOW_SCHEMA

        def reader(self, schema) -> WindowReader:
            return WindowReader(fetch, self.options)

        def streamReader(self, schema) -> WindowStreamReader:
            return WindowStreamReader(fetch, self.options)

    spark.dataSource.register(Registered)
