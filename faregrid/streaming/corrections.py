"""Staging and the daily report kept current while trip files arrive.

Trip files repeat earlier trips, some of them corrected. Every batch of new
files is merged into the staging table, where each trip stands once in its
newest version, and the report is made anew for the days of the batch. Staging
is partitioned by day, the much smaller report by month. Which
version is newest depends on its values alone, so neither the order of files
nor a batch that is repeated after a failure changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faregrid.operators.partitions import create_partitioned_table, materialize, partition_values, rewrite_partitions
from faregrid.plans.staging import STAGING_COLUMNS, STAGING_KEY, clean_trips, name_payments, trips_report

DAY, MONTH = "pickup_date", "pickup_month"
# A later value of the first column that differs makes the newer version; null is least.
VERSION = ["extracted_at", "total_amount", "payment_type_id", "trip_distance", "passenger_count", "payment_type_name"]


def newest_versions(staged: DataFrame) -> DataFrame:
    """One row per trip, with its pickup date."""
    return (staged.groupBy(*STAGING_KEY).agg(F.max(F.struct(*VERSION)).alias("version"))
            .select(*STAGING_KEY, "version.*").select(*STAGING_COLUMNS, F.to_date("pickup_datetime").alias(DAY)))


def merge_arrivals(raw_trips: DataFrame, payment_types: DataFrame, staging_table: str, report_table: str, folder: str) -> None:
    """Merge raw trips into staging and report; both tables are made if they do not exist."""
    spark = raw_trips.sparkSession
    cleaned = name_payments(clean_trips(raw_trips, None, None, all_taxi_types=True), payment_types)
    # Stored as they came: repeated trips are settled once, together with the stored versions.
    arrived = materialize(cleaned.withColumn(DAY, F.to_date("pickup_datetime")), folder)
    days = partition_values(arrived, DAY)
    if not spark.catalog.tableExists(staging_table):
        create_partitioned_table(newest_versions(arrived), staging_table, DAY)
    else:
        rewrite_partitions(spark, staging_table, DAY, days, lambda rows: newest_versions(rows.unionByName(arrived)))
    staged = spark.table(staging_table).filter(F.col(DAY).isin(days))
    report = trips_report(staged).withColumn(MONTH, F.trunc(DAY, "MM"))
    if not spark.catalog.tableExists(report_table):
        create_partitioned_table(report, report_table, MONTH)
    else:
        rewrite_partitions(spark, report_table, MONTH, {day.replace(day=1) for day in days},
                           lambda rows: rows.filter(~F.col(DAY).isin(days)).unionByName(report))


def follow_trip_files(spark: SparkSession, landing: str, schema: StructType | str, payment_types: DataFrame,
                      staging_table: str, report_table: str, folder: str, max_files_per_batch: int = 1000) -> DataFrame:
    """Merge all trip files that arrived in ``landing`` since the last run; returns the report.

    ``folder`` keeps the position reached and each batch's rows.
    """
    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_batch)).parquet(landing)
             .writeStream.foreachBatch(lambda batch, number: merge_arrivals(
                 batch, payment_types, staging_table, report_table, f"{folder}/batch-{number}"))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    for table in (staging_table, report_table):
        spark.catalog.refreshTable(table)
    return spark.table(report_table).drop(MONTH)


CURRENT_REPORT_SQL = """
WITH staged AS (
  SELECT coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup,
         coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff, *
  FROM raw_trips
  WHERE pickup IS NOT NULL AND dropoff IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND fare_amount >= 0
  QUALIFY row_number() OVER (
    PARTITION BY taxi_type, pickup, dropoff, PULocationID, DOLocationID, fare_amount
    ORDER BY extracted_at DESC NULLS LAST, total_amount DESC NULLS LAST, payment_type DESC NULLS LAST,
             trip_distance DESC NULLS LAST) = 1
)
SELECT CAST(pickup AS DATE) AS pickup_date, taxi_type, coalesce(payment_type_name, 'unknown') AS payment_type_name,
       count(*) AS trip_count,
       coalesce(CAST(sum(CAST(fare_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_fare_amount,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_amount,
       coalesce(CAST(sum(CAST(trip_distance AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_trip_distance
FROM staged LEFT JOIN payment_types ON payment_type = payment_type_id GROUP BY 1, 2, 3
"""
