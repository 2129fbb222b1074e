"""Taxi demand per pickup zone and hour, forecast from past trips and the weather.

Two things are learned. Each zone's habit is its usual number of trips per
hour of day; a zone with few trips is drawn towards the city's daily curve.
What makes one hour busier than the same hour of another day (weekday,
weekend, temperature) is learned from the hourly trips of the whole city, a
table with one row per hour however many trips there are.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ductile.functions.scalar import date_parts, day_period
from ductile.plans.trips import PERIOD_NAMES, PICKUP, clean_trips
from ductile.plans.weather import readings, temperature_by_hour
from ductile.session import ensure_checkpoint_dir, new_output_dir
from ductile.sources.readers import read_table

LEARN_FROM, FORECAST_FROM, FORECAST_TO = date(2031, 12, 1), date(2032, 2, 1), date(2032, 3, 1)
ZONE = "pu_location_id"
REGULARISATION = 0.01


def zone_hour_counts(trips: DataFrame) -> DataFrame:
    """Trips per zone, date and hour of day: ``pu_location_id, day, hour, trips``; hours without trips have no row."""
    hour, day = date_parts(PICKUP)
    return trips.groupBy(ZONE, day.alias("day"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def zone_habits(past: DataFrame, days: int) -> DataFrame:
    """Usual trips of every zone in each hour of day.

    Returns ``pu_location_id, hour, past_mean, usual``. ``past_mean`` is the plain mean over ``days`` days.
    ``usual`` weighs it against the zone's share of the city's curve: the more zones differ from that
    curve beyond chance, the more a zone's own count says.
    """
    seen = past.groupBy(ZONE, "hour").agg(F.sum("trips").alias("trips"))
    grid = seen.select(ZONE).distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    cells = grid.join(seen, [ZONE, "hour"], "left").fillna(0, "trips")
    by_zone = seen.groupBy(ZONE).agg(F.sum("trips").alias("zone_trips"))
    by_hour = seen.groupBy("hour").agg(F.sum("trips").alias("hour_trips"))
    total = seen.agg(F.sum("trips")).first()[0] or 1
    cells = cells.join(by_zone, ZONE).join(by_hour, "hour", "left").withColumn(
        "expected", F.col("zone_trips") * F.coalesce("hour_trips", F.lit(0)) / F.lit(float(total)))
    spread = cells.agg(
        F.sum((F.col("trips") - F.col("expected")) ** 2 - F.col("expected")).alias("excess"),
        F.sum(F.col("expected") ** 2).alias("scale")).first()
    # Trips that the city's curve counts for; without any excess it decides nearly alone.
    weight = 1 / max((spread["excess"] or 0.0) / (spread["scale"] or 1.0), 1e-6)
    usual = F.col("expected") * (F.col("trips") + weight) / (F.col("expected") + weight)
    return cells.select(ZONE, "hour", (F.col("trips") / days).alias("past_mean"), (usual / days).alias("usual"))


def _calendar(spark: SparkSession, weather: DataFrame) -> DataFrame:
    """Every hour of the learning and forecast months with what may change demand, as a vector.

    Temperatures count as departures from the mean of that hour in the learning months, within the range
    seen there; a missing one counts as the mean.
    """
    n = (FORECAST_TO - LEARN_FROM).days
    hours = spark.range(n * 24).select(
        F.date_add(F.lit(LEARN_FROM), (F.col("id") / 24).cast("int")).alias("day"), (F.col("id") % 24).cast("int").alias("hour"))
    temps = temperature_by_hour(weather).withColumnRenamed("obs_date", "day")
    same_hour = Window.partitionBy("hour")
    learned = F.when(F.col("day") < FORECAST_FROM, F.col("temp_c"))
    low, mean, high = (f(learned).over(same_hour) for f in (F.min, F.avg, F.max))
    departure = F.when(F.col("temp_c").isNotNull(), F.greatest(F.least("temp_c", high), low) - mean) / 10
    weekday = F.weekday("day")
    features: dict[str, Column] = {"temperature": F.coalesce(departure, F.lit(0.0))}
    features |= {f"weekday_{i}": (weekday == i).cast("double") for i in range(1, 7)}
    features |= {f"weekend_{p}": ((weekday >= 5) & (day_period("hour") == p)).cast("double") for p in PERIOD_NAMES[1:]}
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        hours.join(temps, ["day", "hour"], "left").withColumns(features)).select("day", "hour", "features")


def hour_effects(past: DataFrame, weather: DataFrame) -> DataFrame:
    """How many times its usual trips the city is expected to have: ``day, hour, effect`` for every forecast hour."""
    calendar = _calendar(past.sparkSession, weather).checkpoint()
    future = calendar.where(F.col("day") >= FORECAST_FROM)
    if past.isEmpty():
        return future.select("day", "hour", F.lit(1.0).alias("effect"))
    city = past.groupBy("day", "hour").agg(F.sum("trips").alias("trips"))
    learned = calendar.where(F.col("day") < FORECAST_FROM).join(city, ["day", "hour"], "left").fillna(0, "trips")
    usual = F.log(F.avg("trips").over(Window.partitionBy("hour")) + 0.01)
    # One row per hour of the learning months, in a fixed order, so that equal trips give equal forecasts.
    rows = learned.withColumn("offset", usual).repartition(1).sortWithinPartitions("day", "hour").checkpoint()
    model = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="trips", offsetCol="offset", regParam=REGULARISATION).fit(rows)
    return model.transform(future.withColumn("offset", F.lit(0.0))).select("day", "hour", F.col("prediction").alias("effect"))


def forecast(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Expected and actual trips for every zone with past trips and every forecast hour.

    ``trips`` are clean trips, ``weather`` daily readings. Returns ``pu_location_id, hour_start,
    predicted_trips, actual_trips, past_mean``. Trips are counted once; everything after works on
    counts per zone and hour. Trips of the forecast months only fill ``actual_trips``.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (LEARN_FROM, FORECAST_TO))
    counts = zone_hour_counts(trips.where((F.col(PICKUP) >= start) & (F.col(PICKUP) < end))).checkpoint()
    past = counts.where(F.col("day") < FORECAST_FROM)
    habits = zone_habits(past, (FORECAST_FROM - LEARN_FROM).days)
    days = F.sequence(F.lit(FORECAST_FROM), F.date_sub(F.lit(FORECAST_TO), 1))
    return (
        habits.withColumn("day", F.explode(days))
        .join(hour_effects(past, weather), ["day", "hour"])
        .join(counts, [ZONE, "day", "hour"], "left")
        .select(
            ZONE, (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
            (F.col("usual") * F.col("effect")).alias("predicted_trips"), F.coalesce("trips", F.lit(0)).alias("actual_trips"),
            "past_mean")
    )


def forecast_error(rows: DataFrame) -> DataFrame:
    """One row: mean absolute and root mean square error of the forecast, and of each zone's past mean for the hour of day.

    Most hours of a quiet zone have no trip, so a forecast of zero trips has a small absolute error;
    the square error is smallest for the true mean.
    """
    def errors(column: str, name: str) -> list[Column]:
        off = F.col(column) - F.col("actual_trips")
        return [F.avg(F.abs(off)).alias(f"{name}_absolute_error"), F.sqrt(F.avg(off * off)).alias(f"{name}_square_error")]

    return rows.agg(F.count(F.lit(1)).alias("zone_hours"), *errors("predicted_trips", "forecast"), *errors("past_mean", "past_mean"))


def taxi_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """February's trips per pickup zone and hour; the errors beside those of the past mean are written as a JSON report."""
    rows = forecast(clean_trips(read_table(spark, folder, "taxi_trips")), readings(read_table(spark, folder, "weather_days"))).checkpoint()
    forecast_error(rows).coalesce(1).write.json(new_output_dir(spark, "demand-error"))
    return rows.drop("past_mean")
