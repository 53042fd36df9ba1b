"""Analytic questions over the raw trip table.

Every function takes the raw trip table (and the zone lookup where names are
needed) and returns a small DataFrame. Filters are written so that they reach
the Parquet scan: the taxi type as an equality, calendar days and months as
half-open ranges on the pickup column. Zone lookups are broadcast after a
size check; grouping runs as partial then final hash aggregation, so only one
row per group and partition crosses the network. "Top one" results use
``orderBy(...).limit(1)``, which Spark plans as a per-partition top-k.

Each ``*_SQL`` constant is the same question in plain SQL over tables with the
same names, used to test the DataFrame version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.calendar import duration_hours, in_month, on_day
from faregrid.functions.measures import exact_sum
from faregrid.operators.joins import is_small, join_dimension
from faregrid.sources.tables import (GREEN_PICKUP, YELLOW_DROPOFF, YELLOW_PICKUP,
                                     read_table, trips_of_type)

# Zone ids the tips question uses by default: pickup zone 132 and the drop-off
# zones 1, 56, 132 and 138 (the airports and one neighbourhood).
DEFAULT_TIP_PICKUP_ID = 132
DEFAULT_TIP_DROPOFF_IDS = (1, 56, 132, 138)


def short_trips_in_month(raw_trips: DataFrame, month: str = "2024-11") -> DataFrame:
    """Green trips of at most one mile picked up in ``month``."""
    green = trips_of_type(raw_trips, "green")
    return (green.filter(in_month(GREEN_PICKUP, month) & (F.col("trip_distance") <= 1))
                 .agg(F.count(F.lit(1)).alias("short_trips_count")))


SHORT_TRIPS_IN_MONTH_SQL = """
SELECT count(*) AS short_trips_count FROM raw_trips
WHERE taxi_type = 'green'
  AND lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND trip_distance <= 1
"""


def longest_distance_day(raw_trips: DataFrame, max_distance: float = 100.0) -> DataFrame:
    """Pickup day whose longest green trip under ``max_distance`` miles is the longest."""
    green = trips_of_type(raw_trips, "green").filter(F.col("trip_distance") < max_distance)
    per_day = (green.groupBy(F.to_date(GREEN_PICKUP).alias("pickup_day"))
                    .agg(F.max("trip_distance").alias("max_trip_distance")))
    return (per_day.orderBy(F.col("max_trip_distance").desc_nulls_last(),
                            F.col("pickup_day").asc_nulls_last())
                   .limit(1))


LONGEST_DISTANCE_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, max(trip_distance) AS max_trip_distance
FROM raw_trips WHERE taxi_type = 'green' AND trip_distance < 100
GROUP BY 1 ORDER BY max_trip_distance DESC NULLS LAST, pickup_day ASC NULLS LAST LIMIT 1
"""


def top_revenue_zone(raw_trips: DataFrame, zones: DataFrame, day: str = "2024-11-18") -> DataFrame:
    """Pickup zone name with the largest summed total amount on ``day`` (green trips)."""
    trips = (trips_of_type(raw_trips, "green").filter(on_day(GREEN_PICKUP, day))
             .select("PULocationID", "total_amount"))
    joined = join_dimension(trips, zones.select("LocationID", "Zone"), "PULocationID", "LocationID")
    per_zone = joined.groupBy(F.col("Zone").alias("pickup_zone")).agg(
        exact_sum("total_amount").alias("total_revenue"))
    return (per_zone.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("pickup_zone").asc())
                    .limit(1))


TOP_REVENUE_ZONE_SQL = """
SELECT z.Zone AS pickup_zone, CAST(sum(CAST(t.total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM raw_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.taxi_type = 'green'
  AND t.lpep_pickup_datetime >= TIMESTAMP '2024-11-18' AND t.lpep_pickup_datetime < TIMESTAMP '2024-11-19'
GROUP BY z.Zone ORDER BY total_revenue DESC NULLS LAST, pickup_zone ASC LIMIT 1
"""


def tips_by_dropoff_zone(raw_trips: DataFrame, zones: DataFrame, month: str = "2024-11",
                         pickup_zone: str | None = None,
                         dropoff_zones: list[str] | None = None) -> DataFrame:
    """Summed tips per drop-off zone for green trips from one pickup zone to listed zones.

    Zone names default to those of the lookup ids above; they are resolved by
    joins against the lookup, not by collecting it.
    """
    spark = raw_trips.sparkSession
    names = zones.select("LocationID", "Zone")
    # Subsets of a lookup proven small are broadcast without another check.
    hint = F.broadcast if is_small(names) else (lambda df: df)
    if pickup_zone is None:
        pickup_names = names.filter(F.col("LocationID") == DEFAULT_TIP_PICKUP_ID).select(F.col("Zone").alias("pu_name"))
    else:
        pickup_names = spark.createDataFrame([(pickup_zone,)], "pu_name string")
    if dropoff_zones is None:
        dropoff_names = names.filter(F.col("LocationID").isin(*DEFAULT_TIP_DROPOFF_IDS)).select(F.col("Zone").alias("do_name"))
    else:
        dropoff_names = spark.createDataFrame([(z,) for z in dropoff_zones], "do_name string")
    # Lookup ids whose name is wanted, in each role; both are subsets of the lookup.
    pickup_ids = names.join(hint(pickup_names.distinct()), F.col("Zone") == F.col("pu_name"), "left_semi") \
                      .select(F.col("LocationID").alias("pu_id"))
    dropoff_ids = names.join(hint(dropoff_names.distinct()), F.col("Zone") == F.col("do_name"), "left_semi") \
                       .select(F.col("LocationID").alias("do_id"), F.col("Zone").alias("dropoff_zone"))
    trips = (trips_of_type(raw_trips, "green").filter(in_month(GREEN_PICKUP, month))
             .select("PULocationID", "DOLocationID", "tip_amount"))
    trips = trips.join(hint(pickup_ids), F.col("PULocationID") == F.col("pu_id"), "left_semi")
    trips = trips.join(hint(dropoff_ids), F.col("DOLocationID") == F.col("do_id"), "inner")
    return (trips.groupBy("dropoff_zone").agg(exact_sum("tip_amount").alias("total_tip"))
                 .orderBy(F.col("total_tip").desc_nulls_last(), F.col("dropoff_zone").asc()))


TIPS_BY_DROPOFF_ZONE_SQL = """
SELECT dz.Zone AS dropoff_zone, CAST(sum(CAST(t.tip_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_tip
FROM raw_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE t.taxi_type = 'green'
  AND t.lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND t.lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 132)
  AND dz.Zone IN (SELECT Zone FROM taxi_zones WHERE LocationID IN (1, 56, 132, 138))
GROUP BY dz.Zone ORDER BY total_tip DESC NULLS LAST, dropoff_zone
"""


def zero_fare_trips(raw_trips: DataFrame) -> DataFrame:
    """Yellow trips whose fare is exactly zero."""
    return (trips_of_type(raw_trips, "yellow").filter(F.col("fare_amount") == 0)
            .agg(F.count(F.lit(1)).alias("zero_fare_count")))


ZERO_FARE_TRIPS_SQL = """
SELECT count(*) AS zero_fare_count FROM raw_trips WHERE taxi_type = 'yellow' AND fare_amount = 0
"""


def trips_on_day(raw_trips: DataFrame, day: str = "2024-11-15") -> DataFrame:
    """Yellow trips picked up on one calendar date, wherever they were filed."""
    return (trips_of_type(raw_trips, "yellow").filter(on_day(YELLOW_PICKUP, day))
            .agg(F.count(F.lit(1)).alias("trip_count")))


TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trip_count FROM raw_trips WHERE taxi_type = 'yellow'
  AND tpep_pickup_datetime >= TIMESTAMP '2024-11-15' AND tpep_pickup_datetime < TIMESTAMP '2024-11-16'
"""


def longest_trip_hours(raw_trips: DataFrame) -> DataFrame:
    """The yellow trip with the longest duration, all columns plus ``trip_hours``."""
    yellow = trips_of_type(raw_trips, "yellow").filter(
        F.col(YELLOW_PICKUP).isNotNull() & F.col(YELLOW_DROPOFF).isNotNull())
    with_hours = yellow.withColumn("trip_hours", duration_hours(YELLOW_PICKUP, YELLOW_DROPOFF))
    tiebreak = [F.col(c).asc_nulls_last() for c in raw_trips.columns]
    return with_hours.orderBy(F.col("trip_hours").desc(), *tiebreak).limit(1)


LONGEST_TRIP_HOURS_SQL = """
SELECT *, ((epoch_us(tpep_dropoff_datetime) // 1000000) - (epoch_us(tpep_pickup_datetime) // 1000000)) / 3600.0
       AS trip_hours
FROM raw_trips
WHERE taxi_type = 'yellow' AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
ORDER BY trip_hours DESC, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, lpep_pickup_datetime,
         lpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
         DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee, trip_type, taxi_type, extracted_at
LIMIT 1
"""


def least_frequent_zone(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone name with the fewest yellow pickups among zones that have any."""
    trips = trips_of_type(raw_trips, "yellow").select("PULocationID")
    joined = join_dimension(trips, zones.select("LocationID", "Zone"), "PULocationID", "LocationID")
    counts = joined.groupBy("Zone").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").asc(), F.col("Zone").asc()).limit(1)


LEAST_FREQUENT_ZONE_SQL = """
SELECT z.Zone AS Zone, count(*) AS count
FROM raw_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.taxi_type = 'yellow'
GROUP BY z.Zone ORDER BY count ASC, Zone ASC LIMIT 1
"""


def distinct_pickup_zones(raw_trips: DataFrame) -> DataFrame:
    """Exact number of distinct non-null pickup zone ids of yellow trips."""
    return (trips_of_type(raw_trips, "yellow")
            .agg(F.count_distinct("PULocationID").alias("zone_count")))


DISTINCT_PICKUP_ZONES_SQL = """
SELECT count(DISTINCT PULocationID) AS zone_count FROM raw_trips WHERE taxi_type = 'yellow'
"""


def trips_row_count(raw_trips: DataFrame) -> DataFrame:
    """All yellow rows as loaded, repeats included."""
    return trips_of_type(raw_trips, "yellow").agg(F.count(F.lit(1)).alias("row_count"))


TRIPS_ROW_COUNT_SQL = """
SELECT count(*) AS row_count FROM raw_trips WHERE taxi_type = 'yellow'
"""


# Jobs over a folder of tables -------------------------------------------------

def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_trips")


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def run_short_trips_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return short_trips_in_month(_trips(spark, tables_dir))


def run_longest_distance_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_distance_day(_trips(spark, tables_dir))


def run_top_revenue_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_revenue_zone(_trips(spark, tables_dir), _zones(spark, tables_dir))


def run_tips_by_dropoff_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tips_by_dropoff_zone(_trips(spark, tables_dir), _zones(spark, tables_dir))


def run_zero_fare_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_fare_trips(_trips(spark, tables_dir))


def run_trips_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_on_day(_trips(spark, tables_dir))


def run_longest_trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_trip_hours(_trips(spark, tables_dir))


def run_least_frequent_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_frequent_zone(_trips(spark, tables_dir), _zones(spark, tables_dir))


def run_distinct_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_pickup_zones(_trips(spark, tables_dir))


def run_trips_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_row_count(_trips(spark, tables_dir))
