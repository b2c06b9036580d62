"""Hourly industry electricity consumption: page checks, latest values and
analytics over the API responses.

Every analytic starts from the *latest record per key*: one row per
(HourUTC, DK19Code, DK36Code) from the status-200 page with the greatest
``fetched_at``, then ``request_id``, then the last position in its records
list.  Revised fetches therefore replace older values whole, and the result
does not depend on the order in which pages were landed or read.

Functions taking ``(spark, tables_dir)`` read the Parquet tables
``consumption_pages`` and ``industry_codes`` from ``tables_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions import localtime as lt
from lakeload.operators.latest import latest_per_key
from lakeload.session import new_work_dir, read_table, use_utc
from lakeload.sinks.tables import write_quarantine
from lakeload.sources.consumption_api import (BRONZE_COLUMNS, RECORD_KEY,
                                              page_records, parse_pages)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "consumption_pages")


# ---------------------------------------------------------------- building blocks

def latest_records(records: DataFrame) -> DataFrame:
    """One record per key from the latest fetch (``fetched_at``, then
    ``request_id``, then last position); values are taken whole."""
    return latest_per_key(records, RECORD_KEY,
                          order=["fetched_at", "request_id", "record_no"],
                          tiebreak=[])


def page_checks(pages: DataFrame) -> DataFrame:
    """Outcome and record statistics of every page (no shuffle: each page is
    checked on its own with array functions)."""
    p = parse_pages(pages)
    recs = F.col("envelope.records")
    outcome = (F.when(F.col("status_code") != 200, "error")
               .when(~F.col("has_records"), "bad_body")
               .when(F.size(recs) == 0, "empty")
               .otherwise("ok"))
    keys = F.transform(recs, lambda r: F.struct(r["HourUTC"], r["DK19Code"], r["DK36Code"]))
    n_records = F.size(recs)
    counted = F.col("outcome").isin("ok", "empty")
    out = p.withColumn("outcome", outcome).select(
        "request_id", "window_start", "status_code", "outcome",
        F.when(counted, n_records).cast("int").alias("n_records"),
        F.when(F.col("has_records"), F.col("envelope.total").try_cast("bigint"))
        .alias("declared_total"),
        F.when(counted, n_records - F.size(F.array_distinct(keys))).cast("int")
        .alias("n_repeated_keys"),
        F.when(counted, F.size(F.filter(recs, lambda r: r["ConsumptionkWh"].isNull())))
        .cast("int").alias("n_null_kwh"),
        F.when(counted, F.size(F.array_distinct(F.transform(recs, lambda r: r["HourUTC"]))))
        .cast("int").alias("hours_covered"),
        lt.whole_hours("window_start", "window_end").alias("expected_hours"),
    )
    return out


def quarantine_pages(checks: DataFrame) -> DataFrame:
    """Pages that failed or carried an unreadable body."""
    return checks.where(F.col("outcome").isin("error", "bad_body"))


def revisions(records: DataFrame) -> DataFrame:
    """Keys whose non-null value changed between fetches."""
    valued = records.where(F.col("ConsumptionkWh").isNotNull())
    order = F.struct("fetched_at", "request_id", "record_no", "ConsumptionkWh")
    agg = valued.groupBy(*RECORD_KEY).agg(
        F.count_distinct("ConsumptionkWh").alias("n_versions"),
        F.min(order).alias("first"), F.max(order).alias("last"))
    return agg.where("n_versions >= 2").select(
        *RECORD_KEY, "n_versions",
        F.col("first.ConsumptionkWh").alias("first_kwh"),
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.ConsumptionkWh").alias("last_kwh"),
        F.col("last.fetched_at").alias("last_fetched_at"))


def group_titles(codes: DataFrame) -> DataFrame:
    """One title per DK19 group from the industry code list."""
    return codes.groupBy("DK19Code").agg(F.min("DK19Title").alias("DK19Title"))


def daily_by_group_of(latest: DataFrame, codes: DataFrame) -> DataFrame:
    daily = (latest.withColumn("local_date", F.to_date("HourDK"))
             .groupBy("local_date", "DK19Code")
             .agg(F.sum("ConsumptionkWh").alias("kwh"),
                  F.count(F.lit(1)).alias("n_records"),
                  F.count_distinct("HourUTC").alias("n_hours")))
    out = daily.join(group_titles(codes), "DK19Code", "left")
    return out.select("local_date", "DK19Code", "DK19Title", "kwh", "n_records", "n_hours")


def monthly_share_of(latest: DataFrame) -> DataFrame:
    monthly = (latest.withColumn("month", F.trunc(F.to_date("HourDK"), "month"))
               .groupBy("month", "DK36Code", "DK19Code")
               .agg(F.sum("ConsumptionkWh").alias("kwh")))
    group = Window.partitionBy("DK19Code", "month")
    out = monthly.withColumn("group_kwh", F.sum("kwh").over(group))
    share = F.when(F.col("group_kwh") != 0, F.col("kwh") / F.col("group_kwh"))
    return out.select("month", "DK36Code", "DK19Code", "kwh", "group_kwh",
                      share.alias("share"))


def hourly_profile_of(latest: DataFrame) -> DataFrame:
    hours = (latest.groupBy("DK19Code", "HourUTC")
             .agg(F.sum("ConsumptionkWh").alias("v"), F.min("HourDK").alias("HourDK"))
             .where(F.col("v").isNotNull()))
    kind = F.when(F.dayofweek("HourDK").isin(1, 7), "weekend").otherwise("weekday")
    return (hours.select("DK19Code", kind.alias("day_kind"),
                         F.hour("HourDK").alias("local_hour"), "v")
            .groupBy("DK19Code", "day_kind", "local_hour")
            .agg(F.avg("v").alias("avg_kwh"), F.count(F.lit(1)).alias("n_hours")))


def year_over_year_of(latest: DataFrame, year: int) -> DataFrame:
    """Monthly group totals of ``year`` beside those of the year before; one
    conditional aggregate, no self-join."""
    local = F.to_date("HourDK")
    kwh = F.col("ConsumptionkWh")
    rows = latest.where(F.year(local).isin(year, year - 1))
    agg = rows.groupBy("DK19Code", F.month(local).alias("month_of_year")).agg(
        F.sum(F.when(F.year(local) == year, kwh)).alias("kwh_year"),
        F.sum(F.when(F.year(local) == year - 1, kwh)).alias("kwh_prior"))
    ratio = F.when(F.col("kwh_prior") != 0, F.col("kwh_year") / F.col("kwh_prior"))
    return (agg.where(F.col("kwh_year").isNotNull() & F.col("kwh_prior").isNotNull())
            .select("DK19Code", "month_of_year", "kwh_year", "kwh_prior",
                    ratio.alias("ratio")))


def window_gaps_of(pages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Local days in [first, last] without any usable page."""
    spark = pages.sparkSession
    p = parse_pages(pages)
    n_rec = F.size(F.col("envelope.records"))
    per_day = (p.where(lt.is_local_midnight("window_start"))
               .withColumn("local_date", lt.local_date("window_start"))
               .groupBy("local_date")
               .agg(F.count(F.lit(1)).alias("n_pages"),
                    F.count(F.when(F.col("status_code") != 200, 1)).alias("n_failed"),
                    F.count(F.when((F.col("status_code") == 200)
                                   & F.col("has_records") & (n_rec == 0), 1)).alias("n_empty"),
                    F.max(F.col("has_records") & (n_rec > 0)).alias("usable")))
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("local_date"))
    out = days.join(per_day, "local_date", "left")
    return (out.where(F.coalesce(F.col("usable"), F.lit(False)) == F.lit(False))
            .select("local_date",
                    F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
                    F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
                    F.coalesce("n_empty", F.lit(0)).cast("bigint").alias("n_empty")))


def unknown_codes_of(records: DataFrame, codes: DataFrame) -> DataFrame:
    pairs = records.groupBy("DK36Code", "DK19Code").agg(F.count(F.lit(1)).alias("n_records"))
    known = codes.select("DK36Code", F.col("DK19Code").alias("expected_DK19Code"))
    j = pairs.join(known, "DK36Code", "left")
    issue = (F.when(F.col("expected_DK19Code").isNull(), "unknown_code")
             .when(~F.col("DK19Code").eqNullSafe(F.col("expected_DK19Code")), "wrong_group"))
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("DK36Code", "DK19Code", "issue", "expected_DK19Code", "n_records"))


# ---------------------------------------------------------------- queries

def consumption_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every successful response as a typed row."""
    return page_records(_pages(spark, tables_dir))


def latest_per_hour_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest fetched record per (HourUTC, DK19Code, DK36Code)."""
    latest = latest_records(page_records(_pages(spark, tables_dir)))
    return latest.select(*BRONZE_COLUMNS, "fetched_at")


def checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome, counts, repeated keys and hour coverage of every page; failed
    and unreadable pages are also written to a quarantine table."""
    result = page_checks(_pages(spark, tables_dir))
    path = f"{new_work_dir(spark, 'page-quarantine')}/quarantine"
    write_quarantine(quarantine_pages(result), path)
    return result


def value_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose consumption value was revised by a later fetch."""
    return revisions(page_records(_pages(spark, tables_dir)))


def daily_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily consumption per DK19 group and Danish local date."""
    latest = latest_records(page_records(_pages(spark, tables_dir)))
    return daily_by_group_of(latest, read_table(spark, tables_dir, "industry_codes"))


def monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly consumption per DK36 code and its share of the DK19 group."""
    return monthly_share_of(latest_records(page_records(_pages(spark, tables_dir))))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average group consumption by local hour, weekdays and weekends apart."""
    return hourly_profile_of(latest_records(page_records(_pages(spark, tables_dir))))


def year_over_year(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Monthly group consumption of ``year`` against the year before."""
    return year_over_year_of(latest_records(page_records(_pages(spark, tables_dir))), year)


def window_gaps(spark: SparkSession, tables_dir: str,
                first: dt.date = dt.date(2023, 6, 1),
                last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Local days in a range never fetched with usable data."""
    return window_gaps_of(_pages(spark, tables_dir), first, last)


def unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record code pairs missing from, or contradicting, the code list."""
    records = page_records(_pages(spark, tables_dir))
    return unknown_codes_of(records, read_table(spark, tables_dir, "industry_codes"))
