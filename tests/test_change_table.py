"""A keyed table with stored change rows: replays add nothing, and the old
table with the changes gives the new one."""

from __future__ import annotations

import datetime as dt

from lakeload.operators.changes import apply_changes
from lakeload.sinks.change_table import ChangeTable

SCHEMA = "id int, name string, n int"
COMMITS = SCHEMA + ", _commit_version bigint, _commit_timestamp timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def test_commits_store_their_changes_once(spark, scratch):
    table = ChangeTable(spark, scratch, SCHEMA, ["id"])
    first = spark.createDataFrame(
        [(1, "a", 1, 1, day(1)), (2, "b", None, 1, day(1)), (None, "x", 1, 1, day(1)),
         (1, "a", 2, 2, day(2)), (2, "b", None, 2, day(2))], COMMITS)
    second = spark.createDataFrame([(1, "c", 2, 3, day(3)), (3, "d", 0, 3, day(3))], COMMITS)

    def rows(found) -> list[tuple]:
        return sorted(map(tuple, found.collect()), key=repr)

    table.upsert(first)
    assert rows(table.read()) == [(1, "a", 2), (2, "b", None), (None, "x", 1)]
    assert [(r[0], r[2], *r[3:5]) for r in rows(table.changes())] == [
        (1, 1, "insert", 1), (1, 1, "update_preimage", 2), (1, 2, "update_postimage", 2),
        (2, None, "insert", 1), (None, 1, "insert", 1)]
    before = spark.createDataFrame(table.read().collect(), SCHEMA)
    table.upsert(second)
    now, changes = rows(table.read()), rows(table.changes())
    assert now == [(1, "c", 2), (2, "b", None), (3, "d", 0), (None, "x", 1)]
    recent = table.changes(after=day(2), through=day(3))
    assert {r._commit_version for r in recent.collect()} == {3}
    assert rows(apply_changes(before, recent, ["id"])) == now
    for replayed in (second, first):
        table.upsert(replayed)
        assert rows(table.read()) == now and rows(table.changes()) == changes
