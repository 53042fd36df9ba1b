"""Reading the project's Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names the trip files use.
YELLOW_PICKUP = "tpep_pickup_datetime"
YELLOW_DROPOFF = "tpep_dropoff_datetime"
GREEN_PICKUP = "lpep_pickup_datetime"
GREEN_DROPOFF = "lpep_dropoff_datetime"

# The 19 typed columns of a yellow trip file, in file order.
YELLOW_COLUMNS_DDL = (
    "VendorID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count BIGINT, trip_distance DOUBLE, RatecodeID BIGINT, store_and_fwd_flag STRING, "
    "PULocationID BIGINT, DOLocationID BIGINT, payment_type BIGINT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, congestion_surcharge DOUBLE, airport_fee DOUBLE"
)
YELLOW_COLUMNS = [part.strip().split(" ")[0] for part in YELLOW_COLUMNS_DDL.split(",")]

# The raw ingestion table: yellow and green files united by name, plus the
# taxi type and the extraction time the loader stamps.
RAW_TRIPS_DDL = (
    "VendorID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, passenger_count BIGINT, "
    "trip_distance DOUBLE, RatecodeID BIGINT, store_and_fwd_flag STRING, PULocationID BIGINT, "
    "DOLocationID BIGINT, payment_type BIGINT, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
    "tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, total_amount DOUBLE, "
    "congestion_surcharge DOUBLE, airport_fee DOUBLE, trip_type BIGINT, taxi_type STRING, "
    "extracted_at TIMESTAMP_NTZ"
)
RAW_TRIPS_COLUMNS = [part.strip().split(" ")[0] for part in RAW_TRIPS_DDL.split(",")]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables, with its own schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def trips_of_type(raw_trips: DataFrame, taxi_type: str) -> DataFrame:
    """Raw trip rows of one taxi type; the equality reaches the Parquet scan."""
    return raw_trips.filter(raw_trips["taxi_type"] == taxi_type)
