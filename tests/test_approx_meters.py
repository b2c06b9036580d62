"""Approximate meter queries stay inside their stated bounds, checked
against exact values computed by brute force in Python."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from lakeload.functions import localtime as lt
from lakeload.plans import meters
from lakeload.session import read_table
from lakeload.sources.meter_api import all_points, current_responses


def _exact_quantile(values: list[float], q: float) -> float:
    """Smallest v with at least q * n values <= v."""
    values = sorted(values)
    need = max(1, math.ceil(q * len(values) - 1e-9))
    return values[min(need, len(values)) - 1]


def test_distinct_meters_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    approx = {r.local_date: r.approx_meters
              for r in meters.distinct_meters_approx(spark, folder).collect()}
    cur = current_responses(read_table(spark, folder, "meter_series"))
    readable = F.exists(all_points(), lambda p: p["quantity"].try_cast("double").isNotNull())
    exact = {r.d: r.n for r in cur.where(readable)
             .groupBy(lt.local_date("window_start").alias("d"))
             .agg(F.count_distinct("meter_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
