"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Time zone of the Danish data sources (local days, local wall times).
LOCAL_ZONE = "Europe/Copenhagen"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All instants in the lake are UTC; local (Danish) values are derived with
    explicit zone conversions, so results never depend on the machine zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need intermediate tables or streaming checkpoints write below
    it, so every executor sees the same files and a lost executor loses no
    state.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/lakeload-work/{name}-{uuid.uuid4().hex[:12]}"


def latest_instant(df: DataFrame, column: str) -> dt.datetime | None:
    """The greatest timestamp of a column as an aware UTC time, whatever the
    time zones of the session and of this machine are."""
    micros = df.agg(F.max(F.unix_micros(column))).first()[0]
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def stored_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Paths of the files with content at any depth below ``folder``, listed as they
    are asked for; names that start with ``_`` or ``.`` are left out, as in reads."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    below = len(fs.makeQualified(root).toString())
    files = fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        path = status.getPath().toString()
        hidden = any(part.startswith(("_", ".")) for part in path[below:].split("/"))
        if status.getLen() > 0 and not hidden:
            yield path


def subfolders(spark: SparkSession, folder: str) -> list[str] | None:
    """Paths of the folders directly below ``folder``, in order of name, or None if it
    also holds files; names that start with ``_`` or ``.`` are left out, as in reads."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, inside = [], fs.listStatusIterator(root)
    while inside.hasNext():
        status = inside.next()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        if not status.isDirectory():
            return None
        found.append(status.getPath().toString())
    return sorted(found)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a fresh folder in shared storage)
    and read it back, cutting the lineage; survives lost executors."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
