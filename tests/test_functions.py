"""Column functions on hand-built values, including the boundary cases."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ductile.functions import scalar as fx


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_day_period_boundaries(spark):
    got = _one(spark, fx.day_period("h"), "h int", [(h,) for h in (0, 5, 6, 11, 12, 17, 18, 23)])
    assert got == ["night", "night", "morning", "morning", "day", "day", "evening", "evening"]


def test_rescale_and_rounding_modes(spark):
    got = _one(spark, fx.rescale("f", 1000.0, 2), "f string", [("12345",), ("2225",), ("100000",)])
    # rint in double arithmetic, like Python's round() on the same double.
    assert got == [round(v / 1000 * 100) / 100 for v in (12345, 2225, 100000)]
    # Movie means round half to even on the decimal value: 2.25 -> 2.2, 3.45 -> 3.4.
    means = _one(spark, F.bround("m", 1), "m double", [(2.25,), (3.45,), (3.35,)])
    assert means == [2.2, 3.4, 3.4]


def test_labels_and_categories(spark):
    got = _one(spark, fx.label_by_code("c", {0: "negative", 2: "neutral"}, "positive"), "c int",
               [(0,), (2,), (4,), (1,), (None,)])
    assert got == ["negative", "neutral", "positive", "positive", "positive"]
    colours = _one(spark, fx.decode_category("p", {1: "blue", 2: "green", 3: "purple"}, "blue"), "p int",
                   [(2,), (9,), (None,)])
    assert colours == ["green", "blue", "blue"]


def test_stamps_and_dates(spark):
    got = _one(spark, fx.snapshot_stamp("t"), "t timestamp_ntz", [(dt.datetime(2031, 12, 1, 5, 0, 39),)])
    assert got == ["2031-Dec-01 05:00"]
    d, t = fx.extract_date_time("s")
    rows = spark.createDataFrame([("2031.12.03 (수) 14:22",), ("2031.12.03 14:22",), ("",)], "s string")
    assert [tuple(r) for r in rows.select(d, t).collect()] == [(dt.date(2031, 12, 3), "14:22"), (None, None),
                                                               (None, None)]


def test_duration_uses_whole_seconds(spark):
    t0 = dt.datetime(2031, 12, 1, 8, 0, 0)
    got = _one(spark, fx.duration_minutes("a", "b"), "a timestamp_ntz, b timestamp_ntz",
               [(t0, t0 + dt.timedelta(seconds=90, microseconds=900000))])
    assert got == [1.5]


def test_haversine_matches_python_and_clamps(spark):
    rows = [(35.0, -97.0, 35.0, -97.0), (35.0, -97.0, 35.1, -96.9), (0.0, 0.0, 0.0, 180.0)]
    got = _one(spark, fx.haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double", rows)
    for g, r in zip(got, rows):
        assert math.isclose(g, fx.haversine_km_py(*r), rel_tol=1e-12, abs_tol=1e-12)
    assert math.isclose(got[2], math.pi * fx.EARTH_RADIUS_KM, rel_tol=1e-12)


def test_digits_and_ascii_folding(spark):
    got = _one(spark, fx.is_digits("s"), "s string", [("123",), ("12.5",), ("—",), ("-1",), ("１２",), (None,)])
    assert got == [True, False, False, False, False, None]
    folded = _one(spark, fx.ascii_lower("s"), "s string", [("EV Ärger Éclair",)])
    assert folded == ["ev Ärger Éclair"]
