"""Fetch API responses on executors, one request row per window (or per
window and meter batch), with bounded retries.

The caller supplies ``fetch(request: dict) -> (status_code, body)``; it must
be picklable and idempotent, because Spark may run a task twice.  Requests
are spread over ``num_partitions`` tasks, which is also the only rate limit.
Status 429 and 503 are retried with exponential back-off; any other non-200
status raises :class:`FetchError` and fails the job, so a checkpoint is never
advanced past a window that could not be read.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

Fetch = Callable[[dict], tuple]
RETRYABLE = (429, 503)


class FetchError(RuntimeError):
    """A request failed with a non-retryable status or ran out of attempts."""


def fetch_with_retry(fetch: Fetch, request: dict, attempts: int = 3, backoff: float = 1.0,
                     retry_on: tuple[int, ...] = RETRYABLE,
                     sleep: Callable[[float], None] = time.sleep) -> tuple[int, str | None, int]:
    """Call ``fetch`` until it returns 200 or a non-retryable status.

    Returns ``(status, body, attempts_used)``; raises :class:`FetchError`
    for a fatal status or when every attempt was retryable.
    """
    for attempt in range(1, attempts + 1):
        status, body = fetch(request)
        if status == 200:
            return status, body, attempt
        if status not in retry_on:
            raise FetchError(f"request {request} failed with status {status}")
        if attempt < attempts:
            sleep(backoff * 2 ** (attempt - 1))
    raise FetchError(f"request {request} still failing after {attempts} attempts "
                     f"(last status {status})")


def fetch_windows(requests: DataFrame, fetch: Fetch, *, attempts: int = 3,
                  backoff: float = 1.0, num_partitions: int | None = None) -> DataFrame:
    """Responses for every request row: the request columns plus
    ``status_code``, ``body``, ``attempts`` and ``fetched_at``."""
    schema = StructType(requests.schema.fields + [
        StructField("status_code", IntegerType()), StructField("body", StringType()),
        StructField("attempts", IntegerType()), StructField("fetched_at", TimestampType())])
    names = requests.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for req in pdf[names].to_dict("records"):
                status, body, used = fetch_with_retry(fetch, req, attempts, backoff)
                rows.append({**req, "status_code": status, "body": body, "attempts": used,
                             "fetched_at": dt.datetime.now(dt.timezone.utc)})
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    if num_partitions:
        requests = requests.repartition(num_partitions)
    return requests.mapInPandas(run, schema)


def fetch_chains(requests: DataFrame, fetch: Fetch, *, chain: str, order: str,
                 accept: Callable[[str | None], bool] = lambda body: True, attempts: int = 3,
                 backoff: float = 1.0, drop: Sequence[str] = ()) -> DataFrame:
    """Fetch many ordered chains of requests at once, e.g. the day windows of
    every account.

    Requests of one ``chain`` value go out one after the other by ``order``.  The
    first that fails (an error status, an answer that ``accept`` refuses, or too
    many retryable ones) ends its chain and is returned with its last status and
    ``landed`` false; other chains go on.  ``fetch`` gets the request with its
    ``attempt``, counted from 1, and may return the answer's own number after the
    body.  Returns the request columns without ``drop``, with ``status_code``,
    ``body``, ``request_id``, ``attempts``, ``landed`` and ``fetched_at``.
    """
    kept = [f for f in requests.schema.fields if f.name not in drop]
    schema = StructType(kept + [
        StructField("status_code", IntegerType()), StructField("body", StringType()),
        StructField("request_id", LongType()), StructField("attempts", IntegerType()),
        StructField("landed", BooleanType()),
        StructField("fetched_at", TimestampType())])

    def answered(request: dict) -> dict:
        for attempt in range(1, attempts + 1):
            status, body, *number = fetch({**request, "attempt": attempt})
            if status not in RETRYABLE or attempt == attempts:
                break
            time.sleep(backoff * 2 ** (attempt - 1))
        return {**request, "status_code": status, "body": body,
                "request_id": number[0] if number else None, "attempts": attempt,
                "landed": status == 200 and accept(body),
                "fetched_at": dt.datetime.now(dt.timezone.utc)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stopped: object = None
        for pdf in batches:
            rows = []
            for request in pdf.to_dict("records"):
                if stopped != (request[chain],):
                    rows.append(answered(request))
                    stopped = None if rows[-1]["landed"] else (request[chain],)
            found = pd.DataFrame(rows, columns=schema.fieldNames())
            yield found.astype({"request_id": "Int64"})

    # One chain lies in one partition, in order.
    return (requests.repartition(F.col(chain)).sortWithinPartitions(chain, order)
            .mapInPandas(run, schema))
