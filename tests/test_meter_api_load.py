"""The daily meter job over made-up API answers: accounts stop and resume."""

from __future__ import annotations

import datetime as dt
import json

from lakeload.plans import meter_api_loads as api
from tests.compare import spark_rows

START = dt.datetime(2024, 10, 31, 23, tzinfo=dt.timezone.utc)
COLUMNS = ("request_id bigint, account_id bigint, window_start timestamp, window_end timestamp, "
           "attempt int, status_code int, body string")


def answer(number: int, account: int, day: int, attempt: int, status: int = 200,
           values: tuple = (1.5, None)) -> tuple:
    start = START + dt.timedelta(days=day)
    points = [{"position": str(k), "quantity": v, "quality": "A04"}
              for k, v in enumerate(values, 1)]
    period = {"resolution": "PT1H", "Point": points,
              "timeInterval": {"start": start.strftime("%Y-%m-%dT%H:%M:%SZ"), "end": ""}}
    body = {"result": [{"mRID": f"m{account}", "TimeSeries": [{"Period": [period]}]}] * bool(values)}
    return (number, account, start, start + dt.timedelta(days=1), attempt, status,
            json.dumps(body) if status == 200 else None)


def test_accounts_stop_alone_and_resume(spark, scratch):
    answers = [
        answer(1, 1, 0, 1), answer(2, 1, 1, 1, 429), answer(3, 1, 1, 2, 503), answer(4, 1, 1, 3),
        answer(5, 1, 2, 1, values=()), answer(6, 1, 3, 1),
        answer(7, 2, 0, 1), answer(8, 2, 1, 1, 500), answer(9, 2, 1, 2), answer(10, 2, 2, 1),
        *(answer(11 + k, 3, 0, k + 1, 503) for k in range(3)), answer(14, 3, 0, 4)]

    def run(rows: list[tuple], limit: int) -> list[tuple]:
        windows = api.recorded_windows(spark.createDataFrame(rows, COLUMNS))
        stopped = api.load_account_windows(
            spark, windows, api.replay, scratch, start=dt.date(2024, 11, 1),
            limit=dt.date(2024, 11, limit), backoff=0.0, drop=("answers",))
        return sorted((r.account_id, r.status_code, r.attempts) for r in stopped.collect())

    def loaded() -> set[tuple]:
        return {(r.account_id, r.request_id) for r in api.read_account_bronze(
            spark, scratch).collect()}

    assert run(answers, 3) == [(2, 500, 1), (3, 503, 3)]
    assert loaded() == {(1, 1), (1, 4), (2, 7)}
    first = spark_rows(api.read_account_bronze(spark, scratch))
    assert run(answers, 3) == [(2, 500, 1), (3, 503, 3)]
    assert spark_rows(api.read_account_bronze(spark, scratch)) == first
    # The API has recovered; every account goes on where it stopped.
    healthy = [a for a in answers if a[5] == 200]
    assert run(healthy, 4) == []
    assert loaded() == {(1, 1), (1, 4), (1, 6), (2, 7), (2, 9), (2, 10), (3, 14)}
    through = {r.account_id: r.loaded_through for r in api.account_checkpoints(
        spark, f"{scratch}/checkpoints/accounts").collect()}
    assert len(through) == 3 and through[1] - through[3] == dt.timedelta(days=3)
    assert run(healthy, 4) == [] and api.read_account_bronze(spark, scratch).count() == 14
