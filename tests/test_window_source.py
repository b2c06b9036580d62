"""Day windows as a Spark data source, against a made-up API (no network is involved)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from lakeload.plans.window_loads import stream_windows_to_bronze
from lakeload.sources.window_source import register_windows


def made_up_api(calls: str, empty_from: str = "9999"):
    """Answers each window with one made-up record and notes the request in a file."""
    def fetch(request: dict) -> tuple[int, str | None]:
        hour = request["window_start"].strftime("%Y-%m-%dT%H:%M:%S")
        tries = len([f for f in os.listdir(calls) if f.startswith(hour)])
        open(os.path.join(calls, f"{hour}-{tries}"), "w").close()
        if hour.startswith("2024-03-30") and tries == 0:
            return 503, None
        records = [{"HourUTC": hour, "HourDK": hour, "DK19Code": "A", "DK19Title": "a",
                    "DK36Code": "AA", "DK36Title": "aa", "ConsumptionkWh": 1.5}]
        return 200, json.dumps({"records": records if hour < empty_from else []})
    return fetch


def test_windows_follow_local_days_and_errors_fail(spark, tmp_path):
    register_windows(spark, "made_up_days", made_up_api(str(tmp_path)))
    read = spark.read.format("made_up_days").option("backoff", 0)
    df = read.options(start="2024-03-30", limit="2024-04-01").load()
    rows = sorted(df.collect())
    assert [(r.window_end - r.window_start) // dt.timedelta(hours=1) for r in rows] == [24, 23, 24]
    assert [r.attempts for r in rows] == [1, 2, 1] and df.rdd.getNumPartitions() == 3
    assert read.options(start="2024-04-02", limit="2024-04-01").load().count() == 0
    tomorrow = (dt.date.today() + dt.timedelta(days=2)).isoformat()
    assert read.options(start=tomorrow).load().count() == 0
    register_windows(spark, "made_up_errors", lambda request: (500, None))
    with pytest.raises(Exception, match="status 500"):
        spark.read.format("made_up_errors").options(start="2024-03-30", limit="2024-03-30").load().collect()


def test_stopped_stream_goes_on_with_the_next_window(spark, scratch, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    register_windows(spark, "made_up_stream", made_up_api(str(calls)))
    for limit, n in (("2024-05-03", 3), ("2024-05-03", 3), ("2024-05-05", 5)):
        stream_windows_to_bronze(spark, "made_up_stream", f"{scratch}/bronze", f"{scratch}/checkpoint",
                                 start="2024-05-01", limit=limit)
        assert len(os.listdir(calls)) == n
        assert spark.read.parquet(f"{scratch}/bronze").count() == n
