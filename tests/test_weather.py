"""Weather readings and demand joins against DuckDB, plus parsing cases."""

from __future__ import annotations

import pytest

from ductile.functions.scalar import parse_temperature
from ductile.plans import weather as wx
from tests.oracle import assert_same_rows

CASES = [
    (wx.weather_period_readings, wx.WEATHER_PERIOD_READINGS_SQL, 9),
    (wx.weather_hourly_expand, wx.WEATHER_HOURLY_EXPAND_SQL, 9),
    (wx.weather_trip_join, wx.WEATHER_TRIP_JOIN_SQL, 9),
    (wx.weather_trip_correlation, wx.WEATHER_TRIP_CORRELATION_SQL, 7),
    (wx.hourly_demand_temperature, wx.HOURLY_DEMAND_TEMPERATURE_SQL, 9),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql, digits):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder, digits=digits)


def test_temperature_texts(spark):
    df = spark.createDataFrame([("+41°",), ("0°",), ("−3°",), ("N/A",), (None,), ("12.5°",)], "t string")
    got = [r.v for r in df.select(parse_temperature("t").alias("v")).collect()]
    assert got == [41, 0, -3, None, None, None]
