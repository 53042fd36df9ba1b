"""Trips under way at every full hour.

A trip is counted once where it begins and once where it ends, not at each
hour between: trips become changes per hour and taxi type, and running totals
of these give the number under way. The totals run over hours, not trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.calendar import ntz
from faregrid.plans.staging import FULL_YEAR, STAGING_KEY, clean_trips
from faregrid.sources.tables import read_table


def next_full_hour(time: Column) -> Column:
    """The first full hour at or after a wall-clock time."""
    hour = F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(time))
    return F.when(hour == time, hour).otherwise(hour + F.expr("INTERVAL 1 HOUR"))


def trips_under_way(raw_trips: DataFrame, start, end) -> DataFrame:
    """``(hour, taxi_type, trips)`` for every full hour in ``[start, end)`` and every taxi type; each trip counts once."""
    trips = clean_trips(raw_trips, None, None, all_taxi_types=True)
    types = trips.select("taxi_type").distinct()
    first, stop = next_full_hour(ntz(start)), next_full_hour(ntz(end))
    moving = (trips.filter((F.col("dropoff_datetime") > ntz(start)) & (F.col("pickup_datetime") < ntz(end))
                           & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
              .select(*STAGING_KEY).distinct())
    changes = moving.select("taxi_type", F.inline(F.array(
        F.struct(F.greatest(next_full_hour(F.col("pickup_datetime")), first).alias("hour"), F.lit(1).alias("change")),
        F.struct(next_full_hour(F.col("dropoff_datetime")).alias("hour"), F.lit(-1).alias("change")))))
    per_hour = changes.groupBy("hour", "taxi_type").agg(F.sum("change").alias("change"))
    hour = F.expr("INTERVAL 1 HOUR")
    hours = trips.sparkSession.range(1).select(stop.alias("stop"), F.explode(
        F.sequence(first, F.greatest(first, stop - hour), hour)).alias("hour")).filter("hour < stop").drop("stop")
    grid = types.select("taxi_type", F.lit(1).alias("all")).join(hours.withColumn("all", F.lit(1)), "all").drop("all")
    total = F.expr("sum(coalesce(change, 0)) OVER (PARTITION BY taxi_type ORDER BY hour)")
    return grid.join(per_hour, ["hour", "taxi_type"], "left").select("hour", "taxi_type", total.alias("trips"))


TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (
  SELECT DISTINCT taxi_type, coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup,
         coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff, PULocationID, DOLocationID, fare_amount
  FROM raw_trips
  WHERE pickup IS NOT NULL AND dropoff IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND fare_amount >= 0
), hours AS (
  SELECT unnest(generate_series(TIMESTAMP '{FULL_YEAR[0]}', TIMESTAMP '{FULL_YEAR[1]}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour
), busy AS (
  SELECT hour, taxi_type, count(*) AS trips FROM hours JOIN trips ON pickup <= hour AND hour < dropoff GROUP BY ALL
)
SELECT hour, taxi_type, coalesce(trips, 0) AS trips
FROM hours CROSS JOIN (SELECT DISTINCT taxi_type FROM trips) LEFT JOIN busy USING (hour, taxi_type)
"""


def run_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_under_way(read_table(spark, tables_dir, "raw_trips"), *FULL_YEAR)
