"""Weather against taxi demand: parse scraped daily temperature readings,
spread them over the hours of the day, and set them beside trip counts per
day period and per hour.

Input: ``weather_days`` (one scraped page per day, four period readings as
page text in °F) and ``taxi_trips``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.functions.scalar import celsius_from_fahrenheit, day_period, hour_sequence, parse_temperature
from ductile.operators import stats
from ductile.operators.joins import join_daily_readings
from ductile.plans.trips import PERIOD_NAMES, PICKUP, clean_trips, daily_period_counts
from ductile.sources.readers import read_table

F_COLS = [f"{p}_f" for p in PERIOD_NAMES]
C_COLS = [f"{p}_c" for p in PERIOD_NAMES]
TRIP_COLS = [f"{p}_trips" for p in PERIOD_NAMES]


def readings(weather: DataFrame) -> DataFrame:
    """One row per day: the four readings in °F (integers) and °C.

    Days scraped twice are identical rows, so one row per date is kept.
    """
    days = weather.dropDuplicates(["obs_date"])
    f = {f"{p}_f": parse_temperature(f"{p}_temp") for p in PERIOD_NAMES}
    parsed = days.select("obs_date", *[v.alias(k) for k, v in f.items()])
    return parsed.withColumns({f"{p}_c": celsius_from_fahrenheit(f"{p}_f") for p in PERIOD_NAMES})


def hourly_readings(days: DataFrame) -> DataFrame:
    """Each day's Celsius readings repeated for hours 0-23."""
    return days.select("obs_date", F.explode(hour_sequence()).alias("hour"), *C_COLS)


def weather_trips(days: DataFrame, trips: DataFrame) -> DataFrame:
    """Each weather day with its four readings and its clean trips per period.

    Trips are reduced to one row per date before the join, so the join
    meets one row per day on each side.
    """
    counts = daily_period_counts(trips, "obs_date").select(
        "obs_date", *[F.col(p).alias(f"{p}_trips") for p in PERIOD_NAMES])
    return join_daily_readings(days.select("obs_date", *C_COLS), counts, "obs_date", TRIP_COLS)


def temperature_by_hour(days: DataFrame) -> DataFrame:
    """Temperature of every hour of each weather day: the Celsius reading of the hour's day period."""
    hours = hourly_readings(days).withColumn("_period", day_period("hour"))
    temp = F.coalesce(*[F.when(F.col("_period") == p, F.col(f"{p}_c")) for p in PERIOD_NAMES])
    return hours.select("obs_date", F.col("hour").cast("int").alias("hour"), temp.alias("temp_c"))


def demand_by_hour(days: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips per weather day and hour beside the temperature of the hour's period."""
    per_hour = trips.groupBy(F.to_date(PICKUP).alias("obs_date"), F.hour(PICKUP).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    joined = temperature_by_hour(days).join(per_hour, ["obs_date", "hour"], "left")
    return joined.select("obs_date", "hour", "temp_c", F.coalesce(F.col("trips"), F.lit(0)).alias("trips"))


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return readings(read_table(spark, folder, "weather_days"))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(read_table(spark, folder, "taxi_trips"))


def weather_period_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed daily readings in °F and °C."""
    return _weather(spark, folder).select("obs_date", *F_COLS, *C_COLS)


def weather_hourly_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily readings repeated for each hour of the day."""
    return hourly_readings(_weather(spark, folder)).withColumn("hour", F.col("hour").cast("int"))


def weather_trip_join(spark: SparkSession, folder: str) -> DataFrame:
    """Weather days with trip counts per period."""
    return weather_trips(_weather(spark, folder), _clean(spark, folder))


def weather_trip_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r between every pair of temperature and trip-count columns."""
    return stats.correlation_of_few_rows(weather_trip_join(spark, folder), C_COLS + TRIP_COLS)


def hourly_demand_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per weather day and hour with that hour's temperature."""
    return demand_by_hour(_weather(spark, folder), _clean(spark, folder))


# ---- Expected results as SQL (DuckDB) -------------------------------------

def _f_sql(c: str) -> str:
    return f"TRY_CAST(replace(replace(replace({c}, '°', ''), '+', ''), '−', '-') AS INTEGER)"


READINGS_SQL = """
WITH w AS (SELECT DISTINCT ON (obs_date) * FROM weather_days),
f AS (SELECT obs_date, """ + ", ".join(f"{_f_sql(p + '_temp')} AS {p}_f" for p in PERIOD_NAMES) + """ FROM w),
r AS (SELECT *, """ + ", ".join(f"({p}_f - 32) * 5.0 / 9.0 AS {p}_c" for p in PERIOD_NAMES) + """ FROM f)
"""

WEATHER_PERIOD_READINGS_SQL = READINGS_SQL + "SELECT obs_date, " + ", ".join(F_COLS + C_COLS) + " FROM r"
WEATHER_HOURLY_EXPAND_SQL = READINGS_SQL + (
    "SELECT obs_date, CAST(unnest(range(24)) AS INTEGER) AS hour, " + ", ".join(C_COLS) + " FROM r")

_CLEAN_TRIPS_SQL = """
, t AS (SELECT tpep_pickup_datetime AS ts FROM taxi_trips
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(trip_distance) AND NOT isnan(fare_amount) AND NOT isnan(extra)
    AND NOT isnan(mta_tax) AND NOT isnan(tip_amount) AND NOT isnan(tolls_amount)
    AND NOT isnan(improvement_surcharge) AND NOT isnan(total_amount) AND NOT isnan(congestion_surcharge)
    AND NOT isnan(airport_fee) AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime)
"""

_JOIN_SQL = READINGS_SQL + _CLEAN_TRIPS_SQL + """
, j AS (
SELECT r.obs_date, r.night_c, r.morning_c, r.day_c, r.evening_c,
  count(t.ts) FILTER (WHERE hour(t.ts) <= 5) AS night_trips,
  count(t.ts) FILTER (WHERE hour(t.ts) BETWEEN 6 AND 11) AS morning_trips,
  count(t.ts) FILTER (WHERE hour(t.ts) BETWEEN 12 AND 17) AS day_trips,
  count(t.ts) FILTER (WHERE hour(t.ts) >= 18) AS evening_trips
FROM r LEFT JOIN t ON CAST(t.ts AS DATE) = r.obs_date
GROUP BY 1, 2, 3, 4, 5)
"""
WEATHER_TRIP_JOIN_SQL = _JOIN_SQL + "SELECT * FROM j"

_CORR_COLS = C_COLS + TRIP_COLS


def _pearson_sql(y: str, x: str) -> str:
    den = f"regr_sxx({y}, {x}) * regr_syy({y}, {x})"
    return f"CASE WHEN {den} > 0 THEN regr_sxy({y}, {x}) / sqrt({den}) END"


WEATHER_TRIP_CORRELATION_SQL = _JOIN_SQL + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pearson_sql(f'CAST({b} AS DOUBLE)', f'CAST({a} AS DOUBLE)')} AS r FROM j"
    for a in _CORR_COLS for b in _CORR_COLS
)

HOURLY_DEMAND_TEMPERATURE_SQL = READINGS_SQL + _CLEAN_TRIPS_SQL + """
, h AS (SELECT obs_date, CAST(unnest(range(24)) AS INTEGER) AS hour, night_c, morning_c, day_c, evening_c FROM r),
c AS (SELECT CAST(ts AS DATE) AS d, CAST(hour(ts) AS INTEGER) AS hr, count(*) AS n FROM t GROUP BY 1, 2)
SELECT h.obs_date, h.hour,
  CASE WHEN h.hour <= 5 THEN night_c WHEN h.hour <= 11 THEN morning_c WHEN h.hour <= 17 THEN day_c ELSE evening_c END
    AS temp_c,
  coalesce(c.n, 0) AS trips
FROM h LEFT JOIN c ON c.d = h.obs_date AND c.hr = h.hour
"""
