"""Realized gains on trades made up for the tests, and the forecast's accuracy."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeload.plans import bank, consumption_patterns
from lakeload.session import materialize, new_work_dir

COLUMNS = ("Status string, Instrument_navn string, Opdateret_den string, "
           "Transaktionstype string, Antal string, Total string, dwh_filename string")


def _gains(spark, trades):
    rows = [(*t, "made-up.csv") for t in trades]
    found = bank.realized_gains_of(spark.createDataFrame(rows, COLUMNS)).collect()
    return {(r.stock_key, r.trade_date): r for r in found}


def test_gains_follow_average_cost(spark):
    done = "Udført"
    found = _gains(spark, [
        (done, "Aktie A", "02-01-2024", "Køb", "10", "-100,00"),
        (done, " aktie  a", "03-01-2024", "KØB", "10", "-300,00"),
        # the day's purchase counts before its sale
        (done, "Aktie A", "04-01-2024", "Salg", "5", "150,00"),
        (done, "Aktie A", "04-01-2024", "Køb", "20", "-400,00"),
        # sells more than is held, then from nothing
        (done, "Aktie A", "05-01-2024", "Salg", "70", "1.400,00"),
        (done, "Aktie A", "06-01-2024", "Salg", "1", "20,00"),
        # none of these is used
        ("Annulleret", "Aktie A", "01-01-2024", "Køb", "99", "-1,00"),
        (done, "Aktie A", "01-01-2024", "Køb", "-5", "-1,00"),
        (done, "Aktie A", "31-02-2024", "Køb", "5", "-1,00"),
        (done, "Aktie A", "01-01-2024", "Køb", "5", "n/a"),
        (done, None, "01-01-2024", "Salg", "5", "1,00"),
    ])
    got = [(d.day, r.sold_quantity, r.matched_quantity, r.proceeds, r.cost, r.gain)
           for (_, d), r in sorted(found.items())]
    assert got == [(4, 5, 5, 150.0, 100.0, 50.0), (5, 70, 35, 700.0, 700.0, 0.0),
                   (6, 1, 0, 0.0, 0.0, 0.0)]


def test_gains_without_trades(spark):
    assert _gains(spark, []) == {}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def hours(spark, data_dir, request):
    found = consumption_patterns._history_hours(spark, os.path.join(data_dir, request.param))
    return materialize(found, f"{new_work_dir(spark, 'test-hours')}/hours")


def test_forecast_beats_the_hour_four_weeks_earlier(hours):
    found = consumption_patterns.forecast_of(hours)
    assert found.where("predicted_kwh is null or predicted_kwh < 0").isEmpty()
    earlier = hours.select("DK19Code", (F.col("HourUTC") + F.expr("INTERVAL 672 HOURS"))
                           .alias("HourUTC"), F.col("kwh").alias("earlier"))
    own, naive = (found.join(earlier, ["DK19Code", "HourUTC"])
                  .agg(F.sum(F.abs(F.col("predicted_kwh") - F.col("actual_kwh"))),
                       F.sum(F.abs(F.col("earlier") - F.col("actual_kwh")))).first())
    assert own < naive


def test_forecast_ignores_the_test_period(hours):
    start = hours.agg(F.max("local_date")).first()[0] - dt.timedelta(days=27)
    changed = hours.withColumn("kwh", F.when(F.col("local_date") >= F.lit(start), F.lit(1e6))
                               .otherwise(F.col("kwh")))
    a, b = (consumption_patterns.forecast_of(h).select("DK19Code", "HourUTC", "predicted_kwh")
            for h in (hours, changed))
    assert not a.isEmpty()
    assert a.exceptAll(b).isEmpty()
