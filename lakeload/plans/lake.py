"""Lake maintenance jobs: profiles, column metadata, table creation and
user transform chains."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.lineage import arrival_date
from lakeload.functions.metadata import add_column_metadata, metadata_rows
from lakeload.operators.load_profile import profile_by_load, profile_loads
from lakeload.operators.profile import approx_profile, exact_profile
from lakeload.plans.bank import DATA_COLUMNS, bronze_rows
from lakeload.session import new_work_dir, read_table, use_utc
from lakeload.sinks.tables import create_table_if_absent
from lakeload.sources.landing_files import landed_table

#: The flat lake tables that are profiled.
PROFILED = ("bank_txn_landing", "consumption_pages", "metering_points", "person_records")

Step = tuple[Callable[..., DataFrame], Mapping]


def transform_chain(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply DataFrame-to-DataFrame ``steps`` in order, each as
    ``fn(df, **kwargs)``."""
    return reduce(lambda acc, step: acc.transform(step[0], **dict(step[1])), steps, df)


def _profiles(spark: SparkSession, tables_dir: str, fn) -> DataFrame:
    use_utc(spark)
    parts = [fn(read_table(spark, tables_dir, t), t) for t in PROFILED]
    return reduce(DataFrame.unionByName, parts)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-column profile of the flat lake tables."""
    return _profiles(spark, tables_dir, exact_profile)


def table_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-column profile of the flat lake tables."""
    return _profiles(spark, tables_dir, approx_profile)


def bronze_profile_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth, missing values and distinct values of the bank transactions after
    every arrival day."""
    use_utc(spark)
    landed = landed_table(read_table(spark, tables_dir, "bank_txn_landing"), "file_path", "landing")
    summaries = f"{new_work_dir(spark, 'load-profiles')}/summaries"
    profile_loads(spark, landed.withColumn("load_date", arrival_date()), "load_date", DATA_COLUMNS,
                  summaries)
    return profile_by_load(spark, summaries)


def metadata_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotate metering points, store them as Parquet and export the column
    metadata read back from the stored table."""
    mp = read_table(spark, tables_dir, "metering_points")
    annotated = add_column_metadata(mp, "meter_id", {"description": "Metering point id"})
    annotated = add_column_metadata(annotated, "meter_id", {"pii": False})
    annotated = add_column_metadata(annotated, "city_name", {"description": "City"})
    path = f"{new_work_dir(spark, 'metadata')}/metering_points"
    annotated.write.parquet(path)
    return metadata_rows(spark.read.parquet(path))


def create_landing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an empty table shaped like the bank landing rows, partitioned
    by arrival day, unless it exists; a second call is a no-op."""
    landing = read_table(spark, tables_dir, "bank_txn_landing")
    location = f"{new_work_dir(spark, 'created')}/bank_txn_landing"
    name = f"bank_txn_landing_{uuid.uuid4().hex[:8]}"
    parts = ("year", "month", "day")
    created = create_table_if_absent(spark, name, landing.schema, location, parts)
    again = create_table_if_absent(spark, name, landing.schema, location, parts)
    table = spark.table(name)
    return spark.createDataFrame(
        [(name, created, again, ",".join(table.columns), table.count())],
        "table_name string, created boolean, created_again boolean, columns string, "
        "n_rows bigint")


def _with_trade_date(df: DataFrame, column: str = "Opdateret_den") -> DataFrame:
    from lakeload.functions.parsing import strict_date

    return df.withColumn("trade_date", strict_date(column))


def _only_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    return df.where(F.col("year").isin(list(years)))


def chained_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank landing rows through a chain of steps: bronze columns, a parsed
    trade date, then only the trade years 2023 and 2024."""
    use_utc(spark)
    steps: list[Step] = [
        (bronze_rows, {"run_time": dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)}),
        (_with_trade_date, {"column": "Opdateret_den"}),
        (_only_years, {"years": [2023, 2024]}),
    ]
    return transform_chain(read_table(spark, tables_dir, "bank_txn_landing"), steps)
