"""Executor-side fetching with retries, against made-up fetch functions
(no network is involved)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakeload.sources.window_fetch import FetchError, fetch_windows, fetch_with_retry


def _no_sleep(_seconds: float) -> None:
    return None


def test_retry_then_success():
    answers = iter([(429, None), (503, None), (200, '{"records": []}')])
    status, body, used = fetch_with_retry(lambda r: next(answers), {"w": 1}, attempts=3,
                                          sleep=_no_sleep)
    assert (status, json.loads(body), used) == (200, {"records": []}, 3)


def test_lasting_503_and_fatal_500():
    with pytest.raises(FetchError):
        fetch_with_retry(lambda r: (503, None), {"w": 1}, attempts=3, sleep=_no_sleep)
    calls = []

    def fatal(r):
        calls.append(r)
        return 500, None

    with pytest.raises(FetchError):
        fetch_with_retry(fatal, {"w": 1}, attempts=3, sleep=_no_sleep)
    assert len(calls) == 1


def _made_up_api(request: dict):
    # made-up responses for the test: an empty day and a day with two records
    day = request["day"]
    if day == "2024-01-02":
        return 200, json.dumps({"records": []})
    return 200, json.dumps({"records": [{"HourUTC": f"{day}T00:00:00", "ConsumptionkWh": 1},
                                        {"HourUTC": f"{day}T01:00:00", "ConsumptionkWh": None}]})


def test_fetch_windows_runs_on_executors(spark):
    days = [(str(dt.date(2024, 1, d)),) for d in range(1, 6)]
    out = fetch_windows(spark.createDataFrame(days, "day string"), _made_up_api,
                        num_partitions=3).collect()
    assert sorted(r.day for r in out) == [d for (d,) in days]
    assert all(r.status_code == 200 and r.attempts == 1 for r in out)
    sizes = {r.day: len(json.loads(r.body)["records"]) for r in out}
    assert sizes["2024-01-02"] == 0 and sizes["2024-01-01"] == 2


def _made_up_meter_api(request: dict):
    # made-up meter responses for the test: one hourly point per meter
    ids = list(request["meter_ids"])
    start = request["window_start"].strftime("%Y-%m-%dT%H:%M:%SZ")
    body = {"result": [{"mRID": m, "TimeSeries": [{"mRID": m, "businessType": "A04",
                        "measurement_Unit_name": "KWH", "Period": [{"resolution": "PT1H",
                        "timeInterval": {"start": start, "end": start},
                        "Point": [{"position": "1", "quantity": "0.5", "quality": "A04"}]}]}]}
                       for m in ids]}
    return 200, json.dumps(body)


def test_meter_requests_and_parsed_responses(spark):
    from lakeload.sources.meter_api import (current_readings, meter_requests,
                                            responses_to_series)

    meters = spark.createDataFrame([(f"m{i:02d}",) for i in range(25)] + [("m00",)],
                                   "meter_id string")
    reqs = meter_requests(meters, dt.date(2024, 10, 1), dt.date(2024, 10, 3), batch_size=10)
    rows = reqs.collect()
    assert len(rows) == 9
    assert sorted(len(r.meter_ids) for r in rows) == [5, 5, 5, 10, 10, 10, 10, 10, 10]
    series = responses_to_series(fetch_windows(reqs, _made_up_meter_api))
    readings = current_readings(series).collect()
    assert len(readings) == 25 * 3
    assert {r.quantity for r in readings} == {0.5}


def test_response_without_points_is_kept_on_request(spark):
    from lakeload.sources.meter_api import current_readings, responses_to_series

    # made-up responses: one with a repeated position, one without points
    period = '{"resolution":"PT1H","timeInterval":{"start":"2024-01-01T23:00:00Z"},"Point":[%s]}'
    points = ",".join('{"position":"%s","quantity":"%s","quality":"A04"}' % p
                      for p in [(1, 5), (2, 7), (1, 6)])
    body = ",".join('{"mRID":"%s","TimeSeries":[{"Period":[%s]}]}' % (meter, period % listed)
                    for meter, listed in [("a", points), ("b", "")])
    day = dt.datetime(2024, 1, 1, 23, tzinfo=dt.timezone.utc)
    series = responses_to_series(spark.createDataFrame(
        [(day, day, day, '{"result":[%s]}' % body)],
        "window_start timestamp, window_end timestamp, fetched_at timestamp, body string"))
    rows = current_readings(series, keep_empty=True).orderBy("meter_id", "reading_start").collect()
    assert [(r.meter_id, r.quantity, r.has_reading) for r in rows] == [
        ("a", 6.0, True), ("a", 7.0, True), ("b", None, False)]
    assert current_readings(series).count() == 2
