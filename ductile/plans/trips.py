"""Taxi trips: clean raw trip records, then report mean duration and
distance, demand per hour of day, the peak hour and demand per day period.

Input: ``taxi_trips``, one metered trip per row as in a monthly trip file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.functions.scalar import DAY_PERIODS, date_parts, day_period, duration_minutes
from ductile.operators.aggregates import hourly_counts, peak_hour, period_totals, trip_averages
from ductile.operators.clean import drop_incomplete, valid_fares, valid_trips
from ductile.session import new_output_dir
from ductile.sources.readers import read_table, scan_month_range
from ductile.sources.sinks import sink_csv

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PERIOD_NAMES = [p[0] for p in DAY_PERIODS]


def clean_trips(raw: DataFrame) -> DataFrame:
    """Complete, possible trips with ``trip_duration`` (minutes) and ``pickup_hour``.

    Drops rows with a null or NaN in any column, then keeps positive
    distances and drop-offs strictly after pick-ups. Repeated rows stay.
    """
    kept = valid_trips(drop_incomplete(raw), PICKUP, DROPOFF, "trip_distance")
    return kept.withColumns({
        "trip_duration": duration_minutes(PICKUP, DROPOFF),
        "pickup_hour": date_parts(PICKUP)[0],
    })


def daily_period_counts(trips: DataFrame, date_col: str = "trip_date") -> DataFrame:
    """Clean trips per pickup date, one count column per day period."""
    hour, date = date_parts(PICKUP)
    tagged = trips.select(date.alias(date_col), day_period(hour).alias("_period"))
    return period_totals(tagged, date_col, "_period", PERIOD_NAMES)


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_trips")


def taxi_trip_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the trips and write them as a Parquet table; returns the stored table."""
    out = new_output_dir(spark, "clean-trips")
    clean_trips(_trips(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def taxi_trip_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean duration (minutes) and distance (miles) of the clean trips."""
    return trip_averages(clean_trips(_trips(spark, folder)), "trip_duration", "trip_distance")


def hourly_trips(trips: DataFrame) -> DataFrame:
    """Clean trips per pickup hour, as ``(hour, trip_count)`` in hour order."""
    return hourly_counts(trips.select(F.col("pickup_hour").alias("hour")), "hour")


def taxi_hourly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly demand, saved as a CSV report with a header; returns the saved report."""
    out = new_output_dir(spark, "hourly-trips")
    # At most 24 rows: one file keeps the report in hour order.
    sink_csv(hourly_trips(clean_trips(_trips(spark, folder))).coalesce(1), out)
    return spark.read.option("header", True).schema("hour int, trip_count bigint").csv(out)


def taxi_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest pickup hour of the clean trips; the earliest hour wins a tie."""
    return peak_hour(hourly_trips(clean_trips(_trips(spark, folder))))


def taxi_daily_period_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per calendar day and day period."""
    return daily_period_counts(clean_trips(_trips(spark, folder)))


def taxi_valid_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with a pickup time, positive mileage and a positive fare (NaN passes)."""
    return valid_fares(_trips(spark, folder), PICKUP, "trip_distance", "fare_amount")


def month_range_counts(
    spark: SparkSession, folder: str, start: str, end: str, template: str = "{month}.parquet"
) -> DataFrame:
    """Rows per file month of monthly trip files in an inclusive month range."""
    df = scan_month_range(spark, folder, start, end, template)
    return df.groupBy(F.col("file_month").alias("month")).agg(F.count(F.lit(1)).alias("trip_count"))


_CLEAN_SQL = """
WITH clean AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0
            AS trip_duration,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
  FROM taxi_trips
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(trip_distance) AND NOT isnan(fare_amount) AND NOT isnan(extra)
    AND NOT isnan(mta_tax) AND NOT isnan(tip_amount) AND NOT isnan(tolls_amount)
    AND NOT isnan(improvement_surcharge) AND NOT isnan(total_amount) AND NOT isnan(congestion_surcharge)
    AND NOT isnan(airport_fee)
    AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
)
"""

TAXI_TRIP_CLEAN_SQL = _CLEAN_SQL + "SELECT * FROM clean"
TAXI_TRIP_AVERAGES_SQL = _CLEAN_SQL + (
    "SELECT avg(trip_duration) AS avg_trip_duration, avg(trip_distance) AS avg_trip_distance FROM clean")
TAXI_HOURLY_TRIPS_SQL = _CLEAN_SQL + (
    "SELECT pickup_hour AS hour, count(*) AS trip_count FROM clean GROUP BY 1")
TAXI_PEAK_HOUR_SQL = _CLEAN_SQL + (
    "SELECT pickup_hour AS hour, count(*) AS trip_count FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1")
TAXI_DAILY_PERIOD_TRIPS_SQL = _CLEAN_SQL + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
       count(*) FILTER (WHERE pickup_hour <= 5) AS night,
       count(*) FILTER (WHERE pickup_hour BETWEEN 6 AND 11) AS morning,
       count(*) FILTER (WHERE pickup_hour BETWEEN 12 AND 17) AS day,
       count(*) FILTER (WHERE pickup_hour >= 18) AS evening
FROM clean GROUP BY 1
"""
TAXI_VALID_FARES_SQL = """
SELECT * FROM taxi_trips
WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL
  AND (trip_distance > 0 OR isnan(trip_distance)) AND (fare_amount > 0 OR isnan(fare_amount))
"""
