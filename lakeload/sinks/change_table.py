"""A keyed table that stores its change rows with every commit.

Below one folder lie ``table`` (the current rows), ``changes`` (by commit version)
and ``commits`` (version and time of each commit).  An upsert stores the change
rows first, then their commits, and then applies them to the partitions of the
table that they touch.  A row keeps the version that wrote it and never gives way
to an older one, so an upsert that broke off can simply be repeated: commits that
are stored already add no change rows and are only applied again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.operators.changes import keyed_commit_changes
from lakeload.session import path_exists
from lakeload.sinks.partition_upsert import upsert_partitions

VERSION, TIMESTAMP, KIND = "_commit_version", "_commit_timestamp", "_change_type"
COMMIT_SCHEMA = f"{VERSION} bigint, {TIMESTAMP} timestamp"
#: Partitions of a table whose key has no natural one.
BUCKETS = 32


class ChangeTable:
    """The table below ``root`` with rows of ``schema``, one per ``keys``.

    ``partition`` is an SQL expression over the key columns; without it, rows are
    dealt to buckets by a hash of the key.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str,
                 keys: Sequence[str], partition: str | None = None) -> None:
        self.spark, self.root, self.keys = spark, root, list(keys)
        self.schema = spark.createDataFrame([], schema).schema
        self.partition = partition or f"pmod(xxhash64({', '.join(keys)}), {BUCKETS})"

    def _stored(self, name: str, like: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(like.schema).parquet(path) if path_exists(
            self.spark, path) else like.limit(0)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, VERSION, TIMESTAMP,
                           F.coalesce(F.expr(self.partition).cast("string"), F.lit("none"))
                           .alias("_part"))

    def _empty(self, *more: str) -> DataFrame:
        rows = self.spark.createDataFrame([], self.schema)
        return rows.select("*", *(F.lit(None).cast(kind).alias(name)
                                  for name, kind in (m.split() for m in more)))

    def read(self) -> DataFrame:
        """The current rows."""
        like = self._placed(self._empty(*COMMIT_SCHEMA.split(", ")))
        return self._stored("table", like).select(*self.schema.names)

    def commits(self) -> DataFrame:
        """Version and time of every commit."""
        return self._stored("commits", self.spark.createDataFrame([], COMMIT_SCHEMA)).distinct()

    def changes(self, after: dt.datetime | None = None,
                through: dt.datetime | None = None) -> DataFrame:
        """Change rows of the commits in a time range.  The few commits in it are
        joined to the folders by version, so only theirs are read."""
        rows = self._stored("changes", self._empty(f"{KIND} string", f"{TIMESTAMP} timestamp",
                                                   f"{VERSION} bigint"))
        if after is not None or through is not None:
            wanted = self.commits()
            if after is not None:
                wanted = wanted.where(F.col(TIMESTAMP) > F.lit(after))
            if through is not None:
                wanted = wanted.where(F.col(TIMESTAMP) <= F.lit(through))
            rows = rows.join(wanted.select(VERSION), VERSION, "left_semi")
        return rows.select(*self.schema.names, KIND, VERSION, TIMESTAMP)

    def upsert(self, batch: DataFrame, compare: Sequence[str] | None = None) -> None:
        """Apply commits, one or many at once, in the order of their versions.

        ``batch`` has the table's columns, ``_commit_version`` and
        ``_commit_timestamp``, and one row per key and version.  A row counts as
        changed if one of ``compare`` (default: all other columns) differs.
        """
        batch = self._placed(batch)
        versions = batch.select(VERSION, TIMESTAMP).distinct()
        new = versions.join(self.commits().select(VERSION), VERSION, "left_anti")
        touched = batch.select("_part").distinct()
        stored = self._stored("table", batch).join(touched, "_part", "left_semi")
        commits = stored.unionByName(batch.join(new.select(VERSION), VERSION, "left_semi"))
        values = [c for c in self.schema.names if c not in self.keys]
        changes = (keyed_commit_changes(commits.drop("_part"), self.keys, VERSION, TIMESTAMP,
                                        compare or values)
                   .join(new.select(VERSION), VERSION, "left_semi"))
        (changes.select(*self.schema.names, KIND, TIMESTAMP, VERSION).hint("rebalance", VERSION)
         .write.partitionBy(VERSION).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/changes"))
        new.select(VERSION, TIMESTAMP).coalesce(1).write.mode("append").parquet(
            f"{self.root}/commits")

        applied = self.changes().join(versions.select(VERSION), VERSION, "left_semi").where(
            F.col(KIND) != "update_preimage")
        upsert_partitions(self.spark, f"{self.root}/table", self._placed(applied), self.keys,
                          "_part", order=[VERSION])
