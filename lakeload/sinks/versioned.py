"""Tables rewritten as whole versions (keyed upserts, merges, silver loads).

Overwriting a Parquet folder that the same plan reads deletes its input, so a
keyed change writes the complete new content to a fresh version folder and
then appends the version to a small log.  Readers take the latest logged
version; a crash before the log append leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import path_exists

_LOG_SCHEMA = "version bigint, location string, committed_at timestamp"


class VersionedTable:
    """A table whose current content is the latest committed version folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        log = f"{self.root}/_versions"
        if path_exists(self.spark, log):
            try:
                return self.spark.read.schema(_LOG_SCHEMA).parquet(log)
            except AnalysisException:
                pass
        return self.spark.createDataFrame([], _LOG_SCHEMA)

    def _current(self) -> tuple[int, str | None]:
        last = self._log().agg(F.max(F.struct("version", "location"))).first()[0]
        return (last["version"], last["location"]) if last else (0, None)

    def current_version(self) -> int:
        return self._current()[0]

    def read(self) -> DataFrame | None:
        """Current content, or None before the first commit."""
        location = self._current()[1]
        return None if location is None else self.spark.read.parquet(location)

    def commit(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the next version and make it current.  Every attempt
        has a folder of its own, so one that broke off blocks no later one."""
        v = self.current_version() + 1
        location = f"{self.root}/v{v:06d}-{uuid.uuid4().hex[:8]}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(location)
        now = dt.datetime.now(dt.timezone.utc)
        (self.spark.createDataFrame([(v, location, now)], _LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_versions"))
        return self.spark.read.parquet(location)
