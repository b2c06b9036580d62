"""Profiles against brute-force statistics computed in Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

from lakeload.operators.profile import approx_profile, exact_profile
from lakeload.plans import lake


def test_exact_profile_brute_force(spark):
    rows = [(1, "b", dt.datetime(2024, 1, 1, 12, 0, 0, 500000)), (3, "a", None), (None, "b", None),
            (3, None, dt.datetime(2023, 5, 1)), (10, "é", dt.datetime(2023, 5, 1))]
    df = spark.createDataFrame(rows, "n int, s string, t timestamp")
    got = {r.column_name: r for r in exact_profile(df, "x").collect()}
    nums = [1, 3, 3, 10]
    n = got["n"]
    assert (n.n_rows, n.n_nulls, n.n_distinct, n.min_value, n.max_value) == (5, 1, 3, "1", "10")
    assert math.isclose(n.mean, statistics.mean(nums))
    assert math.isclose(n.stddev, statistics.stdev(nums))
    assert n.median == statistics.median(nums)
    s = got["s"]
    assert (s.n_nulls, s.n_distinct, s.min_value, s.max_value, s.mean) == (1, 3, "a", "é", None)
    t = got["t"]
    assert (t.n_nulls, t.n_distinct, t.min_value, t.max_value) == (
        2, 2, "2023-05-01 00:00:00", "2024-01-01 12:00:00.5")


def test_approx_profile_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {(r.table_name, r.column_name): r for r in lake.table_profile(spark, folder).collect()}
    approx = lake.table_profile_approx(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert r.n_rows == e.n_rows
        assert abs(r.approx_distinct - e.n_distinct) <= 0.05 * e.n_distinct
        assert (r.approx_median is None) == (e.median is None)


def test_approx_median_rank_bound(spark):
    df = spark.range(0, 10_001).selectExpr("cast(id * 3 % 10001 as bigint) as v")
    r = approx_profile(df, "t").first()
    values = sorted(x.v for x in df.collect())
    lo, hi = values[int(0.49 * len(values)) - 1], values[int(0.51 * len(values))]
    assert lo <= r.approx_median <= hi


def test_exact_median_brute_force(spark):
    from lakeload.operators.quantile import exact_median

    rows = [("a", v) for v in [5, 1, 3, 3, 9, 10]] + [("b", v) for v in [7]] + \
           [("c", None)] + [("d", v) for v in range(1000)] + [("e", 2), ("e", 2), ("e", 4)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 4.0, "b": 7.0, "d": 499.5, "e": 2.0}
