"""Demand forecast: complete rows, no look at the forecast months, and the effects it should find."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ductile.plans import demand
from ductile.plans.trips import PICKUP, clean_trips
from ductile.plans.weather import readings


def _tables(spark, folder):
    return (clean_trips(spark.read.parquet(f"{folder}/taxi_trips.parquet")),
            readings(spark.read.parquet(f"{folder}/weather_days.parquet")))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_every_zone_and_hour(spark, request, which):
    trips, weather = _tables(spark, request.getfixturevalue(which))
    rows = demand.forecast(trips, weather).cache()
    past = trips.where(f"{PICKUP} >= '2031-12-01' AND {PICKUP} < '2032-02-01'").select(demand.ZONE).distinct()
    future = trips.where(f"{PICKUP} >= '2032-02-01' AND {PICKUP} < '2032-03-01'").join(past, demand.ZONE)
    assert rows.count() == rows.select(demand.ZONE, "hour_start").distinct().count() == past.count() * 696
    low, high, trips_found = rows.agg(F.min("hour_start"), F.max("hour_start"), F.sum("actual_trips")).first()
    assert (low, high, trips_found) == (datetime(2032, 2, 1), datetime(2032, 2, 29, 23), future.count())
    assert rows.where("predicted_trips IS NULL OR NOT (predicted_trips >= 0 AND predicted_trips < 1e6)").isEmpty()


def test_later_trips_change_no_forecast(spark, sf_dir):
    trips, weather = _tables(spark, sf_dir)
    later = F.col(PICKUP) >= F.lit("2032-02-01").cast("timestamp_ntz")
    new_zone = trips.where(later).withColumn(demand.ZONE, F.lit(9999))
    changed = trips.where(~later).unionByName(new_zone).unionByName(new_zone)
    found = [{(r[0], r[1]): r[2] for r in demand.forecast(t, weather).collect()} for t in (trips, changed)]
    assert found[0].keys() == found[1].keys()
    assert all(value == pytest.approx(found[1][key], rel=1e-9) for key, value in found[0].items())


def test_forecast_learns_weekends_and_cold(spark):
    # Made-up city: three times the trips on weekends, twice on frosty days, and a daily curve that two zones share.
    rng = random.Random(4)
    trips, weather = [], []
    for i in range(91):
        day = date(2031, 12, 1) + timedelta(i)
        cold = rng.random() < 0.4
        weather.append((day, *[-5.0 if cold else 5.0] * 4))
        for hour in range(24):
            for zone, size in ((1, 6), (2, 1)):
                mean = size * (0.3 + (hour > 12)) * (3 if day.weekday() >= 5 else 1) * (2 if cold else 1)
                trips += [(zone, datetime(day.year, day.month, day.day, hour, 30))] * round(rng.gauss(mean, mean**0.5))
    df = spark.createDataFrame(trips, f"{demand.ZONE} int, {PICKUP} timestamp_ntz")
    days = spark.createDataFrame(weather, "obs_date date, night_c double, morning_c double, day_c double, evening_c double")
    error = demand.forecast_error(demand.forecast(df, days)).first()
    assert error.zone_hours == 2 * 696
    assert error.forecast_absolute_error < 0.7 * error.past_mean_absolute_error
    assert error.forecast_square_error < 0.7 * error.past_mean_square_error
    # Without weather the calendar is still learned; without past trips there is nothing to forecast.
    error = demand.forecast_error(demand.forecast(df, days.limit(0))).first()
    assert error.forecast_square_error < 0.95 * error.past_mean_square_error
    assert demand.forecast(df.limit(0), days).count() == 0
