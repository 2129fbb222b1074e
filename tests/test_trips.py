"""Trip cleaning and demand reports against DuckDB, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from ductile.plans import trips
from ductile.sources.readers import month_paths, scan_month_range
from tests.oracle import assert_same_rows

CASES = [
    (trips.taxi_trip_clean, trips.TAXI_TRIP_CLEAN_SQL),
    (trips.taxi_trip_averages, trips.TAXI_TRIP_AVERAGES_SQL),
    (trips.taxi_hourly_trips, trips.TAXI_HOURLY_TRIPS_SQL),
    (trips.taxi_peak_hour, trips.TAXI_PEAK_HOUR_SQL),
    (trips.taxi_daily_period_trips, trips.TAXI_DAILY_PERIOD_TRIPS_SQL),
    (trips.taxi_valid_fares, trips.TAXI_VALID_FARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_subsecond_trip_has_zero_duration(spark):
    t0 = dt.datetime(2031, 12, 1, 8, 0, 0)
    rows = [(t0, t0 + dt.timedelta(milliseconds=600), 1.0), (t0, t0, 1.0), (t0, t0 + dt.timedelta(seconds=90), 0.0),
            (t0, t0 + dt.timedelta(seconds=90), 2.0)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                                     "trip_distance double")
    got = sorted(r.trip_duration for r in trips.clean_trips(df).collect())
    assert got == [0.0, 1.5]


def test_peak_hour_tie_goes_to_earliest(spark):
    hourly = spark.createDataFrame([(5, 10), (18, 10), (6, 3)], "hour int, trip_count bigint")
    from ductile.operators.aggregates import peak_hour
    assert peak_hour(hourly).collect()[0].hour == 5


def test_month_range_crosses_year_and_fails_on_gaps(spark, tmp_path):
    assert [m for m, _ in month_paths("/x", "2031-11", "2032-02")] == ["2031-11", "2031-12", "2032-01", "2032-02"]
    with pytest.raises(ValueError):
        month_paths("/x", "2032-02", "2031-12")
    for m in ["2031-12", "2032-01"]:
        spark.createDataFrame([(1,)], "a int").write.parquet(str(tmp_path / f"t_{m}.parquet"))
    df = scan_month_range(spark, str(tmp_path), "2031-12", "2032-01", "t_{month}.parquet")
    assert sorted(r.file_month for r in df.collect()) == ["2031-12", "2032-01"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        scan_month_range(spark, str(tmp_path), "2031-12", "2032-02", "t_{month}.parquet")
