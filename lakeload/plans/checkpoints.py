"""Load checkpoints: current state, pending windows and history audits.

A checkpoint is identified by (FromDatasetName, ToDatasetName, ToLayer) and
its history is append-only.  The current state is the DeltaState of the row
with the greatest ``written_at``, ties going to the greater DeltaState, so a
full reload that sets the state back wins because it was written last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.localtime import days_between
from lakeload.operators.latest import latest_per_key
from lakeload.session import materialize, new_work_dir, read_table, use_utc

TRIPLE = ["FromDatasetName", "ToDatasetName", "ToLayer"]
DEFAULT_STATE = dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)
DEFAULT_LIMIT = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "load_checkpoints")


def current_states(history: DataFrame) -> DataFrame:
    """Per triple: DeltaState of the latest write, last_written_at, n_writes."""
    best = F.max(F.struct("written_at", "DeltaState")).alias("b")
    agg = history.groupBy(*TRIPLE).agg(best, F.count(F.lit(1)).alias("n_writes"))
    return agg.select(*TRIPLE, F.col("b.DeltaState").alias("DeltaState"),
                      F.col("b.written_at").alias("last_written_at"), "n_writes")


def states_with_default(history: DataFrame, requested: DataFrame,
                        default: dt.datetime = DEFAULT_STATE) -> DataFrame:
    """Current state of each requested triple, ``default`` when never written."""
    cur = current_states(history)
    j = requested.join(cur, TRIPLE, "left")
    return j.select(*TRIPLE,
                    F.coalesce("DeltaState", F.lit(default).cast("timestamp")).alias("DeltaState"),
                    "last_written_at", F.col("last_written_at").isNull().alias("is_default"))


def _step_add(unit: str, k: Column, start: Column) -> Column:
    if unit not in ("day", "month", "year"):
        raise ValueError(f"step must be 'day', 'month' or 'year', not {unit!r}")
    return F.timestamp_add(unit.upper(), k, start)


def windows_from(states: DataFrame, limit: dt.datetime, step: str = "day") -> DataFrame:
    """Contiguous windows from each state up to ``limit``; month and year
    steps are anchored to the state (clamped to month ends), never chained."""
    lim = F.lit(limit).cast("timestamp")
    s = F.col("DeltaState")
    if step == "day":
        bound = F.ceil(days_between(lim, s))
    else:
        months = F.ceil(F.months_between(lim, s))
        bound = months if step == "month" else F.ceil(months / 12)
    n = F.greatest(bound.cast("int"), F.lit(0))
    k = F.explode(F.sequence(F.lit(0), n)).alias("window_no")
    rows = states.select(*TRIPLE, "DeltaState", k)
    kcol = F.col("window_no")
    out = rows.select(*TRIPLE, kcol.cast("int").alias("window_no"),
                      _step_add(step, kcol, s).alias("window_start"),
                      _step_add(step, kcol + 1, s).alias("window_end"))
    return out.where(F.col("window_end") <= lim)


def regressions_of(history: DataFrame) -> DataFrame:
    """Writes that moved a checkpoint's state backwards."""
    w = Window.partitionBy(*TRIPLE).orderBy("written_at", "DeltaState")
    prev = history.withColumn("previous_state", F.lag("DeltaState").over(w))
    return (prev.where(F.col("DeltaState") < F.col("previous_state"))
            .select(*TRIPLE, "written_at", "DeltaState", "previous_state",
                    days_between("previous_state", "DeltaState").alias("back_days")))


# ---------------------------------------------------------------- queries

def store_defaults(states: DataFrame, store_path: str) -> None:
    """Append the default state of every never-written triple to the store,
    so later reads find a row; ``states`` is the output of
    :func:`states_with_default`."""
    rows = (states.where("is_default")
            .select(*TRIPLE, "DeltaState", F.current_timestamp().alias("written_at")))
    rows.coalesce(1).write.mode("append").parquet(store_path)


def checkpoint_state(spark: SparkSession, tables_dir: str,
                     extra: Sequence[tuple[str, str, str]] = (("person", "person", "gold"),),
                     default: dt.datetime = DEFAULT_STATE) -> DataFrame:
    """Current checkpoint of every known triple and of ``extra`` triples.

    The history is copied to a checkpoint store in the work folder and the
    defaults of never-written triples are stored there, as a load reading
    them would; the returned states are those seen before that write.
    """
    hist = _history(spark, tables_dir)
    asked = hist.select(*TRIPLE).unionByName(
        spark.createDataFrame(list(extra), ", ".join(f"{c} string" for c in TRIPLE))).distinct()
    store = f"{new_work_dir(spark, 'checkpoints')}/store"
    hist.write.parquet(store)
    states = states_with_default(spark.read.parquet(store), asked, default)
    result = materialize(states, f"{store}-states")
    store_defaults(result, store)
    return result


def pending_windows(spark: SparkSession, tables_dir: str,
                    limit: dt.datetime = DEFAULT_LIMIT, step: str = "day") -> DataFrame:
    """Windows still to load for every checkpoint."""
    return windows_from(current_states(_history(spark, tables_dir)), limit, step)


def regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint writes that moved a state backwards."""
    return regressions_of(_history(spark, tables_dir))


def lag(spark: SparkSession, tables_dir: str, limit: dt.datetime = DEFAULT_LIMIT) -> DataFrame:
    """How far each load is behind ``limit``."""
    cur = current_states(_history(spark, tables_dir))
    lim = F.lit(limit).cast("timestamp")
    return cur.select(*TRIPLE, "DeltaState", "last_written_at",
                      days_between(lim, "DeltaState").alias("lag_days"), "n_writes")


def latest_checkpoint(history: DataFrame, triple: tuple[str, str, str]) -> DataFrame:
    """Rows of one triple reduced to its latest write (helper for stores)."""
    cond = None
    for c, v in zip(TRIPLE, triple):
        e = F.col(c) == v
        cond = e if cond is None else cond & e
    return latest_per_key(history.where(cond), TRIPLE, order=["written_at", "DeltaState"],
                          tiebreak=[])
