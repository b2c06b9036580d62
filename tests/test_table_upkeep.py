"""Jobs that keep tables current and tidy: corrected totals, profiles per load,
merges into buckets and merged small files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeload.operators.load_profile import profile_by_load, profile_loads
from lakeload.plans import lake
from lakeload.sinks.compaction import compact_table, partition_files
from lakeload.sinks.partition_upsert import merge_buckets, write_buckets
from tests.compare import duck, spark_rows


def _response(meter: str, day: int, fetched: dt.datetime, *quantities: str | None):
    points = [(str(k + 1), q, "A04") for k, q in enumerate(quantities)]
    series = [(meter, "A04", "KWH", [("PT1H", (f"2024-01-{day:02d}T00:00:00Z", None), points)])]
    return (meter, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc), fetched,
            series if quantities else [])


SERIES = ("meter_id string, window_start timestamp, fetched_at timestamp, TimeSeries array<struct<"
          "mRID:string,businessType:string,measurement_Unit_name:string,Period:array<struct<"
          "resolution:string,timeInterval:struct<start:string,end:string>,Point:array<struct<"
          "position:string,quantity:string,quality:string>>>>>>")


def test_profiles_grow_with_the_loads(spark, scratch, data_dir):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(days[0], "x"), (days[0], ""), (days[0], None), (days[1], None),
                                  (days[2], "X"), (days[2], "x ")], "day date, v string")
    path = f"{scratch}/summaries"
    for day in (1, 0, 2, 2):
        profile_loads(spark, rows.where(F.col("day") == days[day]), "day", ["v"], path)
    got = [tuple(r)[2:] for r in profile_by_load(spark, path).orderBy("load_date").collect()]
    assert [(*r[:4], round(r[4])) for r in got] == [(3, 1, 3, 1, 2), (1, 1, 4, 2, 2), (2, 0, 6, 2, 4)]

    folder = os.path.join(data_dir, "sf0.01")
    last = lake.bronze_profile_by_load(spark, folder).orderBy(F.desc("load_date")).limit(6).collect()
    for r in last:
        exact = duck(folder).execute(f"SELECT count(*), count(*) - count({r.column_name}), "
                                     f"count(DISTINCT {r.column_name}) FROM bank_txn_landing").fetchone()
        assert (r.total_rows, r.total_nulls) == exact[:2]
        assert abs(r.approx_distinct - exact[2]) <= 0.05 * exact[2]


def test_merge_leaves_other_buckets_alone(spark, scratch):
    path = f"{scratch}/table"
    write_buckets(spark.range(1000).selectExpr("id", "string(id) as v"), path, ["id"], 16)

    def files() -> set[str]:
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names
                if f.endswith(".parquet")}

    before = files()
    source = spark.createDataFrame([(5, None), (5000, "new")], "id bigint, v string")
    merged = merge_buckets(spark, path, source, ["id"], 16)
    assert {r[0]: r[1] for r in merged.groupBy("merge_action").count().collect()} == {
        "keep": 999, "update": 1, "insert": 1}
    assert merged.where("id = 5").first().v is None
    assert spark_rows(spark.read.parquet(path).select("id", "v")) == spark_rows(merged.select("id", "v"))
    assert 14 <= len(before & files()) < 16


@pytest.mark.parametrize("target", [1 << 20, 6000])
def test_small_files_become_few(spark, scratch, target):
    name = f"small_files_{target}"
    rows = spark.range(4000).selectExpr("id % 700 as v", "if(id % 5 = 0, 'it''s', 'b') as p")
    rows.repartition(12).write.partitionBy("p").parquet(f"{scratch}/t")
    rows.where("p = 'b'").limit(3).withColumn("p", F.lit(None).cast("string")).write.mode(
        "append").partitionBy("p").parquet(f"{scratch}/t")
    spark.catalog.createTable(name, path=f"{scratch}/t", source="parquet")
    spark.catalog.recoverPartitions(name)
    before, sizes = spark_rows(spark.table(name)), partition_files(spark.table(name), ["p"]).collect()
    assert compact_table(spark, name, f"{scratch}/merged", ["p"], target) >= 2
    after = {r.p: r.n_files for r in partition_files(spark.table(name), ["p"]).collect()}
    for r in sizes:
        if r.p is not None:
            assert after[r.p] <= max(1, -(-2 * r.bytes // target)) and after[r.p] < r.n_files
    assert spark_rows(spark.table(name)) == before
    assert compact_table(spark, name, f"{scratch}/merged", ["p"], target) == 0
