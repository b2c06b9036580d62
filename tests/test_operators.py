"""Operators on small hand-built rows, including odd ones (nulls, ties,
repeated keys, daylight-saving days)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from lakeload.functions import localtime as lt
from lakeload.functions.metadata import add_column_metadata, column_metadata, table_metadata
from lakeload.functions.parsing import danish_amount, danish_count, strict_date
from lakeload.functions.text import key_dictionary
from lakeload.operators.changes import apply_changes, keyed_commit_changes, snapshot_changes
from lakeload.operators.hierarchy import descendant_pairs
from lakeload.operators.latest import latest_per_key
from lakeload.operators.sequence import dense_sequence
from lakeload.operators.upsert import (DuplicateMatchError, NullKeyError, keyed_upsert,
                                       merge_into, require_keys)
from lakeload.plans.checkpoints import windows_from
from lakeload.sinks.versioned import VersionedTable

UTC = dt.timezone.utc


def test_strict_parsers(spark):
    rows = [("05-12-2023", "-1.234,50", "1.234"), ("5-12-2023", "1234.50", "12.34"),
            ("31-02-2024", "n/a", ""), ("05-12-2023 10:00", " 1,00", None),
            (None, "1234,50", "-7"), ("29-02-2024", "-0,01", "1.000.000")]
    df = spark.createDataFrame(rows, "d string, a string, c string")
    got = df.select(strict_date("d").alias("d"), danish_amount("a").alias("a"),
                    danish_count("c").alias("c")).collect()
    assert [r.d for r in got] == [dt.date(2023, 12, 5), None, None, None, None, dt.date(2024, 2, 29)]
    assert [r.a for r in got] == [decimal.Decimal("-1234.50"), None, None, None,
                                  decimal.Decimal("1234.50"), decimal.Decimal("-0.01")]
    assert [r.c for r in got] == [1234, None, None, None, -7, 1000000]


def test_latest_per_key_orders_with_nulls_lowest(spark):
    rows = [(1, 5, None, "a"), (1, 5, "x", "b"), (1, 3, "z", "c"), (2, None, "y", "d"),
            (2, 1, None, "e"), (3, 1, "q", None)]
    df = spark.createDataFrame(rows, "k int, t int, s string, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], order=["t", "s"]).collect()}
    assert got == {1: "b", 2: "e", 3: None}


def test_keyed_upsert_and_null_keys(spark):
    target = spark.createDataFrame([(1, "old", 10), (2, "keep", 10)], "id int, v string, t int")
    batch = spark.createDataFrame([(1, "new", 5), (3, "ins", 1), (3, "ins2", 2)],
                                  "id int, v string, t int")
    got = sorted(tuple(r) for r in keyed_upsert(target, batch, ["id"], order=["t"]).collect())
    assert got == [(1, "new", 5), (2, "keep", 10), (3, "ins2", 2)]
    newer = sorted(tuple(r) for r in
                   keyed_upsert(target, batch, ["id"], order=["t"], newer_wins=True).collect())
    assert newer == [(1, "old", 10), (2, "keep", 10), (3, "ins2", 2)]
    with pytest.raises(NullKeyError):
        require_keys(spark.createDataFrame([(None, "x")], "id int, v string"), ["id"])


def test_merge_into_updates_with_nulls_and_rejects_double_matches(spark):
    target = spark.createDataFrame([(1, "a", "m"), (2, "b", "n")], "id int, x string, y string")
    source = spark.createDataFrame([(1, "A", None), (3, "C", "z")], "id int, x string, y string")
    got = sorted(tuple(r) for r in merge_into(target, source, ["id"]).collect())
    assert got == [(1, "A", None, "update"), (2, "b", "n", "keep"), (3, "C", "z", "insert")]
    doubled = source.unionByName(spark.createDataFrame([(1, "B", "q")], source.schema))
    with pytest.raises(DuplicateMatchError):
        merge_into(target, doubled, ["id"])


def test_keyed_commit_changes_and_apply(spark):
    commits = spark.createDataFrame(
        [(1, "a", 1), (2, "b", 1), (1, "a", 2), (2, "B", 2), (3, "c", 3)],
        "id int, v string, _commit_version bigint").withColumn(
        "_commit_timestamp", F.lit(dt.datetime(2024, 1, 1, tzinfo=UTC)))
    changes = keyed_commit_changes(commits, ["id"])
    got = sorted((r.id, r.v, r._change_type, r._commit_version) for r in changes.collect())
    assert got == [(1, "a", "insert", 1), (2, "B", "update_postimage", 2),
                   (2, "b", "insert", 1), (2, "b", "update_preimage", 2), (3, "c", "insert", 3)]
    empty = spark.createDataFrame([], "id int, v string")
    silver = sorted(tuple(r) for r in apply_changes(empty, changes, ["id"]).collect())
    assert silver == [(1, "a"), (2, "B"), (3, "c")]


def test_snapshot_changes_are_multisets(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "id int, v string")
    got = sorted((r.id, r.v, r._change_type) for r in snapshot_changes(a, b).collect())
    assert got == [(1, "x", "delete"), (3, "y", "insert")]


def test_metadata_nests_and_leaves_caller_dicts_alone(spark):
    df = spark.createDataFrame([("m1", "c")], "meter_id string, city string")
    meta = {"description": "Metering point id"}
    out = add_column_metadata(add_column_metadata(df, "meter_id", meta), "meter_id", {"pii": False})
    assert meta == {"description": "Metering point id"}
    assert column_metadata(out, "meter_id") == {
        "pii": False, "source_meta_data": {"description": "Metering point id",
                                           "source_meta_data": {}}}
    with pytest.raises(ValueError):
        table_metadata(out, format="yaml")


def test_month_windows_are_anchored(spark):
    states = spark.createDataFrame(
        [("s", "t", "l", dt.datetime(2024, 1, 31, tzinfo=UTC))],
        "FromDatasetName string, ToDatasetName string, ToLayer string, DeltaState timestamp")
    rows = windows_from(states, dt.datetime(2024, 5, 1, tzinfo=UTC), "month").orderBy(
        "window_no").collect()
    starts = [r.window_start.date() for r in rows]
    assert starts == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    caught_up = windows_from(states, dt.datetime(2024, 1, 31, tzinfo=UTC), "day")
    assert caught_up.count() == 0


def test_danish_local_time_on_clock_changes(spark):
    df = spark.createDataFrame([(dt.date(2023, 10, 29),), (dt.date(2024, 3, 31),)], "d date")
    out = df.select(lt.local_midnight("d").alias("a"),
                    lt.local_midnight(F.date_add("d", 1)).alias("b")).collect()
    hours = [(r.b - r.a).total_seconds() / 3600 for r in out]
    assert hours == [25.0, 23.0]
    ts = spark.createDataFrame([(dt.datetime(2023, 12, 31, 23, 30, tzinfo=UTC),)], "t timestamp")
    r = ts.select(lt.local_date("t").alias("d"), lt.local_year("t").alias("y"),
                  lt.local_hour("t").alias("h")).first()
    assert (r.d, r.y, r.h) == (dt.date(2024, 1, 1), 2024, 0)


def test_descendants_with_cycle_and_missing_parent(spark):
    # made-up meter tree: a -> b -> c -> a is a cycle, e's parent is unknown
    nodes = spark.createDataFrame([("a", "c"), ("b", "a"), ("c", "b"), ("d", None), ("e", "x"),
                                   ("f", "d"), ("g", "f")], "id string, parent string")
    got = sorted(tuple(r) for r in descendant_pairs(nodes, "id", "parent").collect())
    assert got == [("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b"),
                   ("d", "f"), ("d", "g"), ("f", "g")]


def test_dense_sequence_of_many_partitions(spark):
    """Range borders are sampled; every row must still get its own number."""
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(300_000, numPartitions=32).select(
            F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), (F.col("id") % 9).cast("int"))
            .alias("other"))
        found = dense_sequence(rows, ["v"], "n").agg(
            F.count("n"), F.count_distinct("n"), F.min("n"), F.max("n")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert tuple(found) == (300_000, 300_000, 1, 300_000)


def test_dense_sequence(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("v")).repartition(7)
    got = dense_sequence(df, ["v"], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 501))
    assert [r.v for r in got] == list(range(500))


def test_text_keys_ignore_form_case_and_spaces(spark):
    # decomposed "å" (a + ring) against the composed letter, with odd spacing
    df = spark.createDataFrame([("Kåbe  A",), (" kåbe a ",), ("   ",), (None,)], "n string")
    keys = {r.n: r["n__key"] for r in key_dictionary(df, "n").collect()}
    assert keys["Kåbe  A"] == keys[" kåbe a "] == "kåbe a"
    assert keys["   "] is None and None not in keys


def test_versioned_table(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/v")
    assert t.read() is None
    t.commit(spark.createDataFrame([(1,)], "x int"))
    t.commit(t.read().union(spark.createDataFrame([(2,)], "x int")))
    assert sorted(r.x for r in t.read().collect()) == [1, 2]
    assert t.current_version() == 2
