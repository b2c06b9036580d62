"""Properties of the incremental loads: reruns and replays change nothing,
split runs equal one run."""

from __future__ import annotations

import datetime as dt
import os
from lakeload.sinks.partition_upsert import upsert_partitions


def test_upsert_keeps_rows_without_a_partition_value(spark, scratch):
    def upsert(rows: list[tuple]) -> None:
        batch = spark.createDataFrame(rows, "k int, v string, day string")
        upsert_partitions(spark, f"{scratch}/t", batch, ["k"], "day")

    upsert([(1, "a", None), (2, "b", "x"), (3, "c", None)])
    upsert([(1, "new", None), (4, "d", "x")])
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").select("k", "v").collect())) == [
        (1, "new"), (2, "b"), (3, "c"), (4, "d")]
