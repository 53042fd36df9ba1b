"""Reports by distance band and by pickup borough.

``trip_distance_segments`` counts a month's trips per distance band, every
band present even when empty (the bands are a five-row constant joined to
the counts, not collected). ``borough_daily_report`` sums staged trips per
pickup day and borough: the zone lookup is broadcast after a size check,
and ids missing from it are reported as 'Unknown'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.calendar import in_month
from faregrid.functions.measures import exact_avg, exact_sum_or_zero
from faregrid.operators.joins import broadcast_if_small
from faregrid.plans.staging import FULL_YEAR, staging_sql, staging_trips
from faregrid.sources.tables import GREEN_PICKUP, read_table, trips_of_type

# Distance bands in miles: (order, label, lower bound exclusive, upper bound inclusive).
DISTANCE_BANDS = [
    (1, "up to 1 mile", None, 1.0),
    (2, "1 to 3 miles", 1.0, 3.0),
    (3, "3 to 7 miles", 3.0, 7.0),
    (4, "7 to 10 miles", 7.0, 10.0),
    (5, "over 10 miles", 10.0, None),
]
UNKNOWN_BOROUGH = "Unknown"


def _band_order(distance):
    expr = None
    for order, _, low, high in DISTANCE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (distance > low)
        if high is not None:
            cond = cond & (distance <= high)
        expr = F.when(cond, order) if expr is None else expr.when(cond, order)
    return expr


def trip_distance_segments(raw_trips: DataFrame, month: str = "2024-11", taxi_type: str = "green") -> DataFrame:
    """Trips picked up in ``month`` per distance band (null distances are not counted)."""
    spark = raw_trips.sparkSession
    pickup = GREEN_PICKUP if taxi_type == "green" else "tpep_pickup_datetime"
    trips = trips_of_type(raw_trips, taxi_type).filter(in_month(pickup, month) & F.col("trip_distance").isNotNull())
    counts = trips.groupBy(_band_order(F.col("trip_distance")).alias("band_order")).agg(
        F.count(F.lit(1)).alias("trips"))
    bands = spark.createDataFrame([(o, label) for o, label, _, _ in DISTANCE_BANDS], "band_order int, segment string")
    return (F.broadcast(bands).join(counts, "band_order", "left")
            .select("band_order", "segment", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
            .orderBy("band_order"))


TRIP_DISTANCE_SEGMENTS_SQL = """
WITH bands(band_order, segment) AS (VALUES (1, 'up to 1 mile'), (2, '1 to 3 miles'), (3, '3 to 7 miles'),
                                           (4, '7 to 10 miles'), (5, 'over 10 miles')),
counts AS (
  SELECT CASE WHEN trip_distance <= 1 THEN 1 WHEN trip_distance <= 3 THEN 2 WHEN trip_distance <= 7 THEN 3
              WHEN trip_distance <= 10 THEN 4 ELSE 5 END AS band_order, count(*) AS trips
  FROM raw_trips
  WHERE taxi_type = 'green' AND trip_distance IS NOT NULL
    AND lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  GROUP BY 1)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.segment, CAST(coalesce(c.trips, 0) AS BIGINT) AS trips
FROM bands b LEFT JOIN counts c USING (band_order) ORDER BY b.band_order
"""


def borough_daily_report(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup day and pickup borough: trips, summed fare and total, mean distance."""
    lookup = broadcast_if_small(zones.select(F.col("LocationID").cast("int").alias("__zone"),
                                             F.col("Borough").alias("__borough")))
    joined = staged.join(lookup, staged["pickup_location_id"] == lookup["__zone"], "left")
    return (joined.groupBy(F.to_date("pickup_datetime").alias("pickup_date"),
                           F.coalesce("__borough", F.lit(UNKNOWN_BOROUGH)).alias("borough"))
                  .agg(F.count(F.lit(1)).alias("trips"),
                       exact_sum_or_zero("fare_amount").alias("total_fare_amount"),
                       exact_sum_or_zero("total_amount").alias("total_amount"),
                       exact_avg("trip_distance").alias("avg_trip_distance")))


BOROUGH_DAILY_REPORT_SQL = f"""
WITH staged AS ({staging_sql(*FULL_YEAR)})
SELECT CAST(s.pickup_datetime AS DATE) AS pickup_date, coalesce(z.Borough, 'Unknown') AS borough,
       count(*) AS trips,
       coalesce(CAST(sum(CAST(s.fare_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_fare_amount,
       coalesce(CAST(sum(CAST(s.total_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_amount,
       CAST(avg(CAST(s.trip_distance AS DECIMAL(38,10))) AS DOUBLE) AS avg_trip_distance
FROM staged s LEFT JOIN taxi_zones z ON s.pickup_location_id = z.LocationID
GROUP BY 1, 2
"""


def run_trip_distance_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_distance_segments(read_table(spark, tables_dir, "raw_trips"))


def run_borough_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging_trips(read_table(spark, tables_dir, "raw_trips"),
                           read_table(spark, tables_dir, "payment_types"), *FULL_YEAR)
    return borough_daily_report(staged, read_table(spark, tables_dir, "taxi_zones"))
