"""Typical industry consumption per local hour: anomalies and a forecast.

Both start from group hours: the summed consumption of a DK19 group in one
hour, from the latest record of every key.  Hours with a missing value are
left out.  There are at most as many group hours as groups times hours of the
history, whatever the number of responses, so windows per group stay small.

Functions taking ``(spark, tables_dir)`` read the Parquet table
``consumption_history`` from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lakeload.functions import localtime as lt
from lakeload.plans.consumption import latest_records
from lakeload.session import materialize, new_work_dir, read_table, use_utc
from lakeload.sources.consumption_api import page_records


def group_hours(records: DataFrame) -> DataFrame:
    """``kwh`` per group and hour, with the hour's Danish date and hour of day.

    Values are added as decimals, so that equal hours have equal sums in
    whatever order their records are read.
    """
    kwh = F.col("ConsumptionkWh")
    return (latest_records(records).groupBy("DK19Code", "HourUTC")
            .agg(F.sum(kwh.cast("decimal(28,9)")).cast("double").alias("kwh"),
                 F.count(F.when(kwh.isNull(), 1)).alias("missing"))
            .where("missing = 0")
            .select("DK19Code", "HourUTC", "kwh", lt.local_date("HourUTC").alias("local_date"),
                    lt.local_hour("HourUTC").alias("local_hour")))


def anomalies_of(hours: DataFrame, factor: float = 5.0) -> DataFrame:
    """Group hours further than ``factor`` times the usual spread from what is
    typical for that hour of day, weekdays and weekends apart.

    Typical is the median, and the spread the median distance from it, so the
    anomalies themselves hardly move either.
    """
    alike = Window.partitionBy("DK19Code", "local_hour", F.dayofweek("local_date").isin(1, 7))
    distance = F.abs(F.col("kwh") - F.col("typical_kwh"))
    return (hours.withColumn("typical_kwh", F.median("kwh").over(alike))
            .withColumn("spread_kwh", F.median(distance).over(alike))
            .where(distance > factor * F.col("spread_kwh"))
            .select("DK19Code", "HourUTC", "kwh", "typical_kwh", "spread_kwh"))


def forecast_of(hours: DataFrame, test_days: int = 28, profile_days: int = 42) -> DataFrame:
    """Predict the last ``test_days`` local days from the days before them.

    The prediction is the median of the same weekday and hour over the last
    ``profile_days`` before the test period, times the seasonal change: how the
    group's median moved between the same two periods 52 weeks earlier, or 1 if
    that is not known.  A group without such hours gets the mean of all its
    earlier ones.  ``hours`` should be a stored table.
    """
    last_day = hours.agg(F.max("local_date")).first()[0]
    first = F.date_sub(F.lit(last_day).cast("date"), test_days - 1)
    day, kwh = F.col("local_date"), F.col("kwh")
    before = day < first
    year_ago = F.date_sub(first, 364)
    group = Window.partitionBy("DK19Code")
    same_hour = Window.partitionBy("DK19Code", F.dayofweek("local_date"), "local_hour")

    def median_between(start: Column, end: Column, over: WindowSpec) -> Column:
        return F.median(F.when((day >= start) & (day < end), kwh)).over(over)

    season = F.try_divide(
        median_between(year_ago, F.date_add(year_ago, test_days), group),
        median_between(F.date_sub(year_ago, profile_days), year_ago, group))
    profile = median_between(F.date_sub(first, profile_days), first, same_hour)
    return (hours.withColumn("usual_kwh", F.coalesce(
                profile * F.coalesce(season, F.lit(1.0)), F.avg(F.when(before, kwh)).over(group)))
            .where(~before & F.col("usual_kwh").isNotNull())
            .select("DK19Code", "HourUTC", kwh.alias("actual_kwh"),
                    F.greatest("usual_kwh", F.lit(0.0)).alias("predicted_kwh")))


def _history_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return group_hours(page_records(read_table(spark, tables_dir, "consumption_history")))


def hourly_anomalies(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """Hours in which a group's consumption departs strongly from its profile."""
    return anomalies_of(_history_hours(spark, tables_dir), factor)


def forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and actual hourly consumption of the last four weeks."""
    hours = materialize(_history_hours(spark, tables_dir),
                        f"{new_work_dir(spark, 'consumption-forecast')}/hours")
    return forecast_of(hours)
