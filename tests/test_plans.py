"""Physical-plan checks: pruning reaches the scan, Python stays out of the
analytic queries, and dimension joins do not shuffle the large side."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from lakeload.plans import bank, consumption, meters
from lakeload.sinks import compaction
from lakeload.sources import meter_api
from lakeload.sources.meter_api import current_readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _most_tasks(spark, run) -> int:
    """Tasks of the largest stage among the Spark jobs that ``run`` starts."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()

    def job_now() -> int:
        group = uuid.uuid4().hex
        sc.setJobGroup(group, "marks a point in time")
        sc.parallelize([1], 1).count()
        sc.setLocalProperty("spark.jobGroup.id", None)
        return max(tracker.getJobIdsForGroup(group))

    first = job_now()
    run()
    jobs = [tracker.getJobInfo(k) for k in range(first + 1, job_now())]
    stages = [tracker.getStageInfo(s) for job in jobs if job for s in job.stageIds]
    return max((s.numTasks for s in stages if s), default=0)


@pytest.mark.parametrize("query", [consumption.daily_by_group, consumption.latest_per_hour_key,
                                   meters.rollup_hourly, meters.rolling_24h,
                                   bank.year_type_totals, bank.relanded_files])
def test_no_python_in_analytic_plans(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_typed_transactions_broadcast_dictionaries(spark, data_dir):
    plan = _plan(bank.silver_transactions(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_responses_are_not_sorted_by_input_split(spark, data_dir):
    series = spark.read.parquet(os.path.join(data_dir, "sf0.001", "meter_series.parquet"))
    before_shuffle = _plan(current_readings(series)).split("Exchange")[-1]
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_more_responses_are_sorted_by_more_tasks(spark, data_dir, monkeypatch):
    series = spark.read.parquet(os.path.join(data_dir, "sf0.001", "meter_series.parquet"))
    monkeypatch.setattr(meter_api, "TASK_RESPONSES", series.count() // 30)
    assert "hashpartitioning(meter_id" in _plan(current_readings(series))
    assert current_readings(series).rdd.getNumPartitions() >= 30


def test_merging_small_files_moves_rows_once(spark, scratch, monkeypatch):
    spark.range(4000).selectExpr("id", "id % 3 as p").repartition(12).write.partitionBy("p").parquet(
        f"{scratch}/t")
    spark.catalog.createTable("moved_once", path=f"{scratch}/t", source="parquet")
    spark.catalog.recoverPartitions("moved_once")
    digests, store = [], compaction.materialize

    def stored(df, path):
        if "digests" in path:
            digests.append(_plan(df))
        return store(df, path)

    monkeypatch.setattr(compaction, "materialize", stored)
    assert compaction.compact_table(spark, "moved_once", f"{scratch}/merged", ["p"]) == 3
    assert len(digests) == 2 and not any("SortMergeJoin" in plan for plan in digests)


def test_readings_are_unpacked_without_sorting_them(spark, data_dir):
    series = spark.read.parquet(os.path.join(data_dir, "sf0.001", "meter_series.parquet"))
    assert "Aggregate" not in _plan(current_readings(series))


def test_completed_series_needs_no_join(spark, data_dir):
    assert "Join" not in _plan(meters.series_completed(spark, os.path.join(data_dir, "sf0.001")))


def test_spike_flags_never_broadcast_readings(spark, data_dir):
    plan = _plan(meters.spike_flags(spark, os.path.join(data_dir, "sf0.001")))
    # The medians' own small tables may be broadcast below the join with the readings.
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "ShuffledHashJoin" in joins[0]
