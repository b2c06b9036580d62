"""Person change feed storage, incremental change reads and the silver load.

The change feed of the daily person upserts is stored partitioned by commit
version.  Consumers read the rows committed in a time range; the silver load
drops pre-images, keeps the last change per id, deletes ids whose last
change is a delete, upserts the rest into a new silver version and then
advances its checkpoint to the greatest commit time it read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.parsing import strict_date, strict_iso_date
from lakeload.operators.changes import CHANGE_COLUMNS, apply_changes
from lakeload.plans.persons import COLUMNS, KEY, _records, change_feed_of, upserted_days
from lakeload.session import latest_instant, new_work_dir
from lakeload.sinks.checkpoint_store import CheckpointStore
from lakeload.sinks.tables import compact_to_parquet
from lakeload.sinks.versioned import VersionedTable
from lakeload.sources.landing_files import read_json_lines

Transform = Callable[[DataFrame], DataFrame]
SILVER_TRIPLE = ("person", "person", "silver")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
CHANGE_SCHEMA = ("id bigint, firstName string, middleName string, lastName string, "
                 "gender string, birthDate string, ssn string, salary bigint, "
                 "updated_at timestamp, source_file string, _change_type string, "
                 "_commit_timestamp timestamp, _commit_version bigint")


def write_change_feed(changes: DataFrame, path: str) -> None:
    """Store change rows partitioned by commit version; re-storing a version
    replaces it (dynamic partition overwrite)."""
    (changes.hint("rebalance", "_commit_version").write.partitionBy("_commit_version")
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_change_range(spark: SparkSession, path: str, start: dt.datetime,
                      end: dt.datetime | None = None) -> DataFrame:
    """Change rows with start < _commit_timestamp <= end, bounds cut to
    whole seconds; an empty range keeps the schema."""
    start = start.replace(microsecond=0)
    df = spark.read.schema(CHANGE_SCHEMA).parquet(path)
    cond = F.col("_commit_timestamp") > F.lit(start)
    if end is not None:
        cond = cond & (F.col("_commit_timestamp") <= F.lit(end.replace(microsecond=0)))
    return df.where(cond).select(*COLUMNS, "_change_type", "_commit_version",
                                 "_commit_timestamp")


def load_silver(spark: SparkSession, change_path: str, silver_root: str,
                store: CheckpointStore, limit: dt.datetime | None = None,
                default: dt.datetime = EPOCH, *, full_load: bool = False,
                transforms: Sequence[Transform] = ()) -> dict:
    """Apply the changes committed after the checkpoint (through ``limit``)
    to silver; no change rows means no write and no advance.

    A ``full_load`` ignores the checkpoint, reads all changes after ``default``
    and replaces the whole table.  ``transforms`` are applied to the change rows
    in order; they may add, rename and drop columns other than the key.
    """
    state = default if full_load else store.get(SILVER_TRIPLE, default)
    read = read_change_range(spark, change_path, state, limit)
    newest, applied = latest_instant(read, "_commit_timestamp"), read.count()
    if newest is None:
        return {"applied": 0}
    changes = read
    for step in transforms:
        changes = step(changes)
    columns = [c for c in changes.columns if c not in CHANGE_COLUMNS]
    table = VersionedTable(spark, silver_root)
    current = None if full_load else table.read()
    if current is None:
        current = spark.createDataFrame([], changes.select(*columns).schema)
    table.commit(apply_changes(current.select(*columns), changes, KEY))
    store.set(SILVER_TRIPLE, newest)
    return {"applied": applied, "through": newest}


def trim_names(persons: DataFrame) -> DataFrame:
    """Names without spaces around them; null when nothing is left."""
    return persons.withColumns({c: F.nullif(F.trim(c), F.lit(""))
                                for c in ("firstName", "middleName", "lastName")})


def upper_gender(persons: DataFrame) -> DataFrame:
    return persons.withColumn("gender", F.upper("gender"))


def typed_birth_date(persons: DataFrame) -> DataFrame:
    """``birth_date`` in place of ``birthDate``, read from either of its formats."""
    return (persons.withColumn("birthDate", F.coalesce(strict_iso_date("birthDate"),
                                                       strict_date("birthDate")))
            .withColumnRenamed("birthDate", "birth_date"))


def json_to_parquet(spark: SparkSession, source: str, target: str, n_files: int = 1) -> DataFrame:
    """Read JSON lines with an inferred schema and replace ``target`` with
    ``n_files`` Parquet files; returns the stored rows."""
    compact_to_parquet(read_json_lines(spark, source), target, n_files)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- queries

def _stored_feed(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    work = new_work_dir(spark, "person-changes")
    write_change_feed(change_feed_of(_records(spark, tables_dir)), f"{work}/changes")
    return work, f"{work}/changes"


def change_feed_range(spark: SparkSession, tables_dir: str,
                      start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                      end: dt.datetime = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)
                      ) -> DataFrame:
    """Person change rows committed in (start, end]."""
    table = upserted_days(spark, _records(spark, tables_dir),
                          new_work_dir(spark, "person-changes"))
    return table.changes(start, end)


def changes_to_silver(spark: SparkSession, tables_dir: str,
                      split: dt.datetime = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)
                      ) -> DataFrame:
    """Silver persons after two incremental runs over the whole change feed."""
    work, path = _stored_feed(spark, tables_dir)
    store = CheckpointStore(spark, f"{work}/checkpoints")
    load_silver(spark, path, f"{work}/silver", store, limit=split)
    load_silver(spark, path, f"{work}/silver", store)
    silver = VersionedTable(spark, f"{work}/silver").read()
    return silver.select(*COLUMNS)


def silver_full_reload(spark: SparkSession, tables_dir: str,
                       start: dt.datetime = dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)
                       ) -> DataFrame:
    """Silver persons rebuilt from all changes after ``start``, cleaned and typed."""
    work, path = _stored_feed(spark, tables_dir)
    load_silver(spark, path, f"{work}/silver", CheckpointStore(spark, f"{work}/checkpoints"),
                default=start, full_load=True,
                transforms=[trim_names, upper_gender, typed_birth_date])
    return VersionedTable(spark, f"{work}/silver").read()
