"""Meter readings: flattening, current readings, rollups and data-quality checks.

The current readings of a (meter, window) come from its latest fetched
response only; points missing from it are missing, whatever older fetches
held.  Functions taking ``(spark, tables_dir)`` read the Parquet tables
``meter_series`` and ``metering_points`` from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions import localtime as lt
from lakeload.functions.text import key_dictionary
from lakeload.operators.hierarchy import descendant_pairs
from lakeload.operators.joins import join_small
from lakeload.operators.latest import rank_top
from lakeload.operators.quantile import exact_median
from lakeload.operators.rollup import hourly_totals, rollup, rolling_sum
from lakeload.session import read_table, use_utc
from lakeload.sources.meter_api import (WINDOW_KEY, all_points, current_readings,
                                        current_responses, flatten_points)


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "meter_series")


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metering_points")


def daily_sums(readings: DataFrame) -> DataFrame:
    """Per meter and local date, the sum of non-null quantities."""
    return rollup(readings, "day").select("meter_id", "local_date", "kwh")


def completed_hours(readings: DataFrame) -> DataFrame:
    """Hourly series per meter from its first through its last known hour, without gaps.

    An hour is known by its hourly reading or by all four quarters.  Any other is
    estimated from the nearest known hours before and after it at the same local
    hour of day, as their mean, or as the one that exists.
    """
    def part(resolution: str, expected: int) -> Column:
        own = F.when(F.col("resolution") == resolution, F.col("quantity"))
        return F.when(F.count(own) == expected, F.sum(own))

    known = (readings.groupBy("meter_id", lt.utc_hour("reading_start").alias("hour_start"))
             .agg(F.coalesce(part("PT1H", 1), part("PT15M", 4)).alias("known"))
             .where("known is not null"))
    # Every known hour also brings the unknown ones up to the next known hour.
    hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour_start").over(Window.partitionBy("meter_id").orderBy("hour_start"))
    hours = known.withColumn("following", following).select(
        "meter_id", F.col("hour_start").alias("known_hour"), "known", F.explode(F.sequence(
            "hour_start", F.coalesce(F.col("following") - hour, "hour_start"), hour))
        .alias("hour_start")).withColumn(
        "known", F.when(F.col("hour_start") == F.col("known_hour"), F.col("known")))
    same_hour = Window.partitionBy("meter_id", lt.local_hour("hour_start"))
    before = F.last("known", ignorenulls=True).over(same_hour.orderBy("hour_start"))
    after = F.last("known", ignorenulls=True).over(same_hour.orderBy(F.desc("hour_start")))
    rows = hours.select("meter_id", "hour_start", "known", before.alias("before"),
                        after.alias("after"))
    estimate = F.coalesce((F.col("before") + F.col("after")) / 2, "before", "after")
    return rows.select("meter_id", "hour_start", F.coalesce("known", estimate).alias("kwh"),
                       F.col("known").isNull().alias("is_estimated"))


# ---------------------------------------------------------------- readings

def readings_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point of every response, refetches and repeats included."""
    pts = flatten_points(_series(spark, tables_dir))
    return pts.select("meter_id", "window_start", "fetched_at", "resolution",
                      "position", "reading_start", "quantity", "quality")


def readings_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings keyed by (meter_id, reading_start)."""
    cur = current_readings(_series(spark, tables_dir))
    return cur.select("meter_id", "reading_start", "resolution", "quantity",
                      "quality", "fetched_at")


def series_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless hourly series per meter, estimated hours marked."""
    return completed_hours(current_readings(_series(spark, tables_dir)))


def _rollup(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    return rollup(current_readings(_series(spark, tables_dir)), grain)


def rollup_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption per meter and 15-minute interval."""
    return _rollup(spark, tables_dir, "15min")


def rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption per meter and clock hour."""
    return _rollup(spark, tables_dir, "hour")


def rollup_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption per meter and Danish local day."""
    return _rollup(spark, tables_dir, "day")


def rollup_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption per meter and Danish local month."""
    return _rollup(spark, tables_dir, "month")


def rollup_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption per meter and Danish local year."""
    return _rollup(spark, tables_dir, "year")


# ---------------------------------------------------------------- checks

def day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or null readings of each current daily response.

    Evaluated per response row with array functions: no shuffle beyond the
    one that picks the current responses.
    """
    cur = current_responses(_series(spark, tables_dir))
    first_period = F.get(F.get(F.col("TimeSeries"), 0)["Period"], 0)
    res = first_period["resolution"]
    hours = lt.whole_hours("window_start", "window_end")
    readable = F.filter(all_points(), lambda p: p["quantity"].try_cast("double").isNotNull())
    positions = F.filter(F.transform(readable, lambda p: p["position"].try_cast("int")),
                         lambda x: x.isNotNull())
    present = F.size(F.array_distinct(positions))
    expected = (F.when(res == "PT15M", hours * 4).when(res == "PT1H", hours))
    out = cur.select("meter_id", "window_start", hours.alias("hours"),
                     res.alias("resolution"), expected.cast("int").alias("expected_points"),
                     present.cast("int").alias("present_points"))
    missing = F.col("expected_points") - F.col("present_points")
    return out.withColumn("missing_points", missing.cast("int")).withColumn(
        "complete", F.coalesce(F.col("missing_points") == 0, F.lit(False)))


def quality_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of estimated (A03) readings per meter and local month."""
    cur = current_readings(_series(spark, tables_dir)).where(F.col("quantity").isNotNull())
    agg = (cur.groupBy("meter_id", lt.local_month("reading_start").alias("month"))
           .agg(F.count(F.lit(1)).alias("n_points"),
                F.count(F.when(F.col("quality") == "A03", 1)).alias("n_estimated")))
    return agg.withColumn("share_estimated", F.col("n_estimated") / F.col("n_points"))


def top_hours(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each meter's ``n`` peak consumption hours."""
    totals = hourly_totals(current_readings(_series(spark, tables_dir)))
    ranked = rank_top(totals, ["meter_id"],
                      [F.col("kwh").desc(), F.col("bucket_start").asc()], n)
    return ranked.select("meter_id", F.col("rank").cast("int"), "bucket_start", "kwh")


def rolling_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour consumption per meter at every hour with data."""
    totals = hourly_totals(current_readings(_series(spark, tables_dir)))
    out = rolling_sum(totals, "meter_id", "bucket_start", "kwh", 24)
    return out.select("meter_id", "bucket_start", F.col("rolling").alias("rolling_kwh"),
                      F.col("n").alias("n_hours"))


def spike_flags(spark: SparkSession, tables_dir: str, factor: float = 10.0,
                floor: float = 0.1) -> DataFrame:
    """Readings above ``factor`` times the meter's median (and above ``floor``)."""
    cur = current_readings(_series(spark, tables_dir)).where(F.col("quantity").isNotNull())
    medians = exact_median(cur, ["meter_id", "resolution"], "quantity", out="meter_median")
    # Readings unpack to many times their stored size, which must not make them the
    # side that is broadcast: each task looks up the medians of its own meters.
    j = cur.join(medians.hint("shuffle_hash"), ["meter_id", "resolution"])
    flagged = j.where((F.col("quantity") > F.col("meter_median") * factor)
                      & (F.col("quantity") > floor))
    ratio = F.when(F.col("meter_median") != 0, F.col("quantity") / F.col("meter_median"))
    return flagged.select("meter_id", "reading_start", "resolution", "quantity",
                          "meter_median", ratio.alias("ratio"))


def window_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings changed, added and removed between the first and the latest
    fetch of every window fetched more than once."""
    series = _series(spark, tables_dir)
    w = Window.partitionBy(*WINDOW_KEY)
    tagged = (series
              .withColumn("first_fetched_at", F.min("fetched_at").over(w))
              .withColumn("last_fetched_at", F.max("fetched_at").over(w))
              .withColumn("n_fetches", F.size(F.collect_set("fetched_at").over(w)).cast("bigint"))
              .where((F.col("n_fetches") >= 2)
                     & F.col("fetched_at").isin(F.col("first_fetched_at"), F.col("last_fetched_at"))))
    side = F.when(F.col("fetched_at") == F.col("last_fetched_at"), "last").otherwise("first")
    pts = flatten_points(tagged.withColumn("side", side),
                         keep=["meter_id", "window_start", "side", "n_fetches",
                               "first_fetched_at", "last_fetched_at"])
    val = F.struct("ts_no", "period_no", "point_no", F.col("quantity_text").alias("q"),
                   F.col("quality").alias("ql"))
    per_pos = (pts.groupBy("meter_id", "window_start", "n_fetches", "first_fetched_at",
                           "last_fetched_at", "position")
               .agg(F.max(F.when(F.col("side") == "first", val)).alias("a"),
                    F.max(F.when(F.col("side") == "last", val)).alias("b")))
    changed = (F.col("a").isNotNull() & F.col("b").isNotNull()
               & ~(F.col("a.q").eqNullSafe(F.col("b.q")) & F.col("a.ql").eqNullSafe(F.col("b.ql"))))
    agg = (per_pos.groupBy("meter_id", "window_start", "n_fetches", "first_fetched_at",
                           "last_fetched_at")
           .agg(F.count(F.when(changed, 1)).cast("int").alias("n_changed"),
                F.count(F.when(F.col("a").isNull(), 1)).cast("int").alias("n_added"),
                F.count(F.when(F.col("b").isNull(), 1)).cast("int").alias("n_removed")))
    # Windows whose first and last responses hold no points at all.
    empty = (tagged.select("meter_id", "window_start", "n_fetches", "first_fetched_at",
                           "last_fetched_at").distinct()
             .join(agg.select(*WINDOW_KEY), WINDOW_KEY, "left_anti")
             .select("*", F.lit(0).alias("n_changed"), F.lit(0).alias("n_added"),
                     F.lit(0).alias("n_removed")))
    return agg.unionByName(empty)


# ---------------------------------------------------------------- master data

def resolution_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters whose series arrive in another resolution than declared."""
    series = _series(spark, tables_dir)
    res = (series.select("meter_id", F.explode("TimeSeries").alias("t"))
           .select("meter_id", F.explode("t.Period").alias("p"))
           .groupBy("meter_id")
           .agg(F.array_sort(F.collect_set("p.resolution")).alias("series_resolutions")))
    mp = _points(spark, tables_dir).select(
        "meter_id", F.col("meter_reading_occurrence").alias("declared"))
    j = mp.join(res, "meter_id")
    return (j.where((F.size("series_resolutions") > 0)
                    & ~(F.col("series_resolutions") == F.array(F.col("declared"))).eqNullSafe(True))
            .select("meter_id", "declared", "series_resolutions"))


def meter_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every meter id known from master data or series."""
    windows = (_series(spark, tables_dir).groupBy("meter_id")
               .agg(F.count_distinct("window_start").alias("n_windows"))
               .withColumn("has_series", F.lit(True)))
    details = _points(spark, tables_dir).select("meter_id").distinct() \
        .withColumn("has_details", F.lit(True))
    j = details.join(windows, "meter_id", "full")
    return j.select("meter_id",
                    F.coalesce("has_details", F.lit(False)).alias("has_details"),
                    F.coalesce("has_series", F.lit(False)).alias("has_series"),
                    F.coalesce("n_windows", F.lit(0)).cast("bigint").alias("n_windows"))


def details_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master data of every meter delivering series, with its window span and
    the resolution of its most recent response."""
    series = _series(spark, tables_dir)
    has_period = F.size(F.flatten(F.transform("TimeSeries", lambda t: t["Period"]))) > 0
    first_res = F.get(F.flatten(F.transform("TimeSeries", lambda t: t["Period"])), 0)["resolution"]
    per = series.groupBy("meter_id").agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.max(F.when(has_period, F.struct("fetched_at", "window_start",
                                          first_res.alias("r")))).alias("latest"))
    mp = _points(spark, tables_dir).select(
        "meter_id", "type_of_mp", "settlement_method", "meter_reading_occurrence",
        "parent_meter_id", "postcode", "city_name", "balance_supplier_name")
    j = per.join(mp, "meter_id", "left")
    return j.select("meter_id", "type_of_mp", "settlement_method", "meter_reading_occurrence",
                    "parent_meter_id", "postcode", "city_name", "balance_supplier_name",
                    "first_window", "last_window",
                    F.col("latest.r").alias("series_resolution"))


def consumption_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily consumption per normalised city and meter type."""
    daily = daily_sums(current_readings(_series(spark, tables_dir)))
    mp = _points(spark, tables_dir).select("meter_id", "type_of_mp", "city_name")
    cities = key_dictionary(mp, "city_name").select(
        "city_name", F.col("city_name__key").alias("city"))
    mp = mp.join(cities, "city_name", "left")
    # Master data is one row per meter: broadcast it after a size check.
    j = join_small(daily, mp, "meter_id", "inner")
    return (j.groupBy("local_date", "city", "type_of_mp")
            .agg(F.sum("kwh").alias("kwh"), F.count_distinct("meter_id").alias("n_meters")))


def hierarchy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily consumption of each meter including all its sub-meters."""
    daily = daily_sums(current_readings(_series(spark, tables_dir)))
    mp = _points(spark, tables_dir).select("meter_id", "parent_meter_id")
    pairs = descendant_pairs(mp, "meter_id", "parent_meter_id")
    n_desc = pairs.groupBy(F.col("ancestor").alias("meter_id")).agg(
        F.count(F.lit(1)).cast("int").alias("n_descendants"))
    own = daily.join(mp.select("meter_id"), "meter_id", "left_semi")
    own_rows = own.select("meter_id", "local_date", F.col("kwh").alias("own_kwh"),
                          F.col("kwh").alias("part"))
    sub_rows = (pairs.join(daily, pairs.descendant == daily.meter_id)
                .select(F.col("ancestor").alias("meter_id"), "local_date",
                        F.lit(None).cast("double").alias("own_kwh"),
                        F.col("kwh").alias("part")))
    agg = (own_rows.unionByName(sub_rows).groupBy("meter_id", "local_date")
           .agg(F.max("own_kwh").alias("own_kwh"), F.sum("part").alias("total_kwh")))
    return (agg.join(n_desc, "meter_id", "left")
            .select("meter_id", "local_date", "own_kwh", "total_kwh",
                    F.coalesce("n_descendants", F.lit(0)).alias("n_descendants")))


# ---------------------------------------------------------------- approximate

def distinct_meters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of meters reporting readable data per local day."""
    cur = current_responses(_series(spark, tables_dir))
    readable = F.exists(all_points(), lambda p: p["quantity"].try_cast("double").isNotNull())
    return (cur.where(readable)
            .groupBy(lt.local_date("window_start").alias("local_date"))
            .agg(F.approx_count_distinct("meter_id", rsd=0.01).cast("double")
                 .alias("approx_meters")))


def quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of hourly meter totals per day."""
    totals = hourly_totals(current_readings(_series(spark, tables_dir)))
    q = F.percentile_approx("kwh", [0.5, 0.95], 10_000)
    agg = (totals.groupBy(lt.local_date("bucket_start").alias("local_date"))
           .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")))
    return agg.select("local_date", "n_values", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"))
