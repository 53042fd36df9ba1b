"""Declared checks of the raw, lookup, staging and report tables.

The accepted-value lists and money columns below are the declarations of the
trip tables; each job returns check rows and raises nothing, so a caller can
inspect or store them. ``faregrid.operators.quality.require_passed`` turns
them into a failing run where a pipeline needs that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators import quality as q
from faregrid.operators.materialize import write_table
from faregrid.plans.staging import (REPORT_DDL, REPORT_KEY, STAGING_KEY, report_sql, staging_sql,
                                    staging_trips, trips_report)
from faregrid.session import new_run_dir
from faregrid.sources.tables import RAW_TRIPS_COLUMNS, read_table

# Accepted codes of the raw trip table: taxi types, payment codes 0-6,
# store-and-forward flags, vendor ids and rate codes.
RAW_ACCEPTED_VALUES = {
    "taxi_type": ["yellow", "green"],
    "payment_type": [0, 1, 2, 3, 4, 5, 6],
    "store_and_fwd_flag": ["Y", "N"],
    "VendorID": [1, 2, 6, 7],
    "RatecodeID": [1, 2, 3, 4, 5, 6, 99],
}
# Money and distance columns that must not be negative.
RAW_NON_NEGATIVE = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"]
RAW_POSITIVE = ["passenger_count", "trip_distance"]
RAW_TRIP_KEY = ["taxi_type", "tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime",
                "lpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount"]
# Window over which the staging and report checks run by default.
CHECK_WINDOW = ("2024-01-01", "2024-04-01")


def check_not_null(raw_trips: DataFrame) -> DataFrame:
    return q.not_null(raw_trips)


def check_accepted_values(raw_trips: DataFrame) -> DataFrame:
    return q.accepted_values(raw_trips, RAW_ACCEPTED_VALUES)


def check_non_negative(raw_trips: DataFrame) -> DataFrame:
    return q.non_negative(raw_trips, RAW_NON_NEGATIVE)


def check_positive(raw_trips: DataFrame) -> DataFrame:
    return q.positive(raw_trips, RAW_POSITIVE)


def check_duplicate_keys(raw_trips: DataFrame) -> DataFrame:
    return q.duplicate_keys(raw_trips, RAW_TRIP_KEY)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """'unique' rows for every column of each lookup, tagged with the table name."""
    parts = [q.unique(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return q.combine(*parts)


def staging_duplicate_keys(staged: DataFrame) -> DataFrame:
    """The staging table's custom check: key groups with more than one row, expected 0."""
    groups = staged.groupBy(*STAGING_KEY).agg(F.count(F.lit(1)).alias("n"))
    value = groups.agg(F.count_if(F.col("n") > 1).alias("value"))
    return q.custom_scalar(staged.sparkSession, "duplicate_keys", value, 0)


def report_contract(spark: SparkSession, report: DataFrame) -> DataFrame:
    """All declared checks of a stored report table."""
    return q.combine(
        q.declared_types(spark, report, REPORT_DDL),
        q.not_null(report, REPORT_KEY),
        q.primary_key(report, REPORT_KEY),
        q.non_negative(report, ["trip_count", "total_fare_amount", "total_amount", "total_trip_distance"]),
    )


CHECK_NOT_NULL_SQL = """
SELECT 'not_null' AS check_name, column_name, violations, violations = 0 AS passed FROM (
  UNPIVOT (SELECT {counts} FROM raw_trips) ON COLUMNS(*) INTO NAME column_name VALUE violations)
""".replace("{counts}", ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RAW_TRIPS_COLUMNS))

CHECK_NON_NEGATIVE_SQL = """
SELECT 'non_negative' AS check_name, column_name, violations, violations = 0 AS passed FROM (
  UNPIVOT (SELECT {counts} FROM raw_trips) ON COLUMNS(*) INTO NAME column_name VALUE violations)
""".replace("{counts}", ", ".join(f"count(*) FILTER (WHERE {c} < 0) AS {c}" for c in RAW_NON_NEGATIVE))

CHECK_POSITIVE_SQL = """
SELECT 'positive' AS check_name, column_name, violations, violations = 0 AS passed FROM (
  UNPIVOT (SELECT {counts} FROM raw_trips) ON COLUMNS(*) INTO NAME column_name VALUE violations)
""".replace("{counts}", ", ".join(f"count(*) FILTER (WHERE {c} <= 0) AS {c}" for c in RAW_POSITIVE))

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'accepted_values' AS check_name, column_name, violations, violations = 0 AS passed FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE taxi_type NOT IN ('yellow', 'green')) AS taxi_type,
    count(*) FILTER (WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) AS payment_type,
    count(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y', 'N')) AS store_and_fwd_flag,
    count(*) FILTER (WHERE VendorID NOT IN (1, 2, 6, 7)) AS VendorID,
    count(*) FILTER (WHERE RatecodeID NOT IN (1, 2, 3, 4, 5, 6, 99)) AS RatecodeID
  FROM raw_trips) ON COLUMNS(*) INTO NAME column_name VALUE violations)
"""

CHECK_DUPLICATE_KEYS_SQL = """
SELECT 'duplicate_keys' AS check_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS violations,
       count(*) = 0 AS passed
FROM (SELECT 1 FROM raw_trips
      GROUP BY taxi_type, tpep_pickup_datetime, tpep_dropoff_datetime, lpep_pickup_datetime,
               lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount
      HAVING count(*) > 1)
"""


def _unique_sql(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'unique' AS check_name, '{c}' AS column_name, "
             f"count({c}) - count(DISTINCT {c}) AS violations, count({c}) - count(DISTINCT {c}) = 0 AS passed "
             f"FROM {table}" for c in columns]
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = (_unique_sql("taxi_zones", ["LocationID", "Borough", "Zone", "service_zone"])
                    + "\nUNION ALL\n" + _unique_sql("payment_types", ["payment_type_id", "payment_type_name"]))


CHECK_CUSTOM_SQL_SQL = f"""
WITH staged AS ({staging_sql(*CHECK_WINDOW)})
SELECT 'duplicate_keys' AS check_name, count(*) AS value, CAST(0 AS BIGINT) AS expected, count(*) = 0 AS passed
FROM (SELECT 1 FROM staged
      GROUP BY taxi_type, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
      HAVING count(*) > 1)
"""

REPORT_TABLE_CONTRACT_SQL = f"""
WITH report AS ({report_sql(*CHECK_WINDOW)})
SELECT 'type' AS check_name, c AS column_name, CAST(0 AS BIGINT) AS violations, true AS passed
FROM (VALUES ('pickup_date'), ('taxi_type'), ('payment_type_name'), ('trip_count'), ('total_fare_amount'),
             ('total_amount'), ('total_trip_distance')) v(c)
UNION ALL
SELECT 'not_null', column_name, violations, violations = 0 FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE pickup_date IS NULL) AS pickup_date,
                  count(*) FILTER (WHERE taxi_type IS NULL) AS taxi_type,
                  count(*) FILTER (WHERE payment_type_name IS NULL) AS payment_type_name FROM report)
  ON COLUMNS(*) INTO NAME column_name VALUE violations)
UNION ALL
SELECT 'primary_key', 'pickup_date,taxi_type,payment_type_name', v, v = 0 FROM (
  SELECT (SELECT count(*) FROM (SELECT 1 FROM report GROUP BY pickup_date, taxi_type, payment_type_name
                                HAVING count(*) > 1))
       + (SELECT count(*) FROM report
          WHERE pickup_date IS NULL OR taxi_type IS NULL OR payment_type_name IS NULL) AS v)
UNION ALL
SELECT 'non_negative', column_name, violations, violations = 0 FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE trip_count < 0) AS trip_count,
                  count(*) FILTER (WHERE total_fare_amount < 0) AS total_fare_amount,
                  count(*) FILTER (WHERE total_amount < 0) AS total_amount,
                  count(*) FILTER (WHERE total_trip_distance < 0) AS total_trip_distance FROM report)
  ON COLUMNS(*) INTO NAME column_name VALUE violations)
"""


# Jobs over a folder of tables -------------------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_trips")


def run_check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_not_null(_raw(spark, tables_dir))


def run_check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_accepted_values(_raw(spark, tables_dir))


def run_check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_non_negative(_raw(spark, tables_dir))


def run_check_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_positive(_raw(spark, tables_dir))


def run_check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_duplicate_keys(_raw(spark, tables_dir))


def run_check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_unique({"taxi_zones": read_table(spark, tables_dir, "taxi_zones"),
                         "payment_types": read_table(spark, tables_dir, "payment_types")})


def run_check_custom_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging_trips(_raw(spark, tables_dir), read_table(spark, tables_dir, "payment_types"), *CHECK_WINDOW)
    return staging_duplicate_keys(staged)


def run_report_table_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks a stored report: the report is written once, then read back and checked."""
    staged = staging_trips(_raw(spark, tables_dir), read_table(spark, tables_dir, "payment_types"), *CHECK_WINDOW)
    stored = write_table(trips_report(staged), f"{new_run_dir(spark, 'report-contract')}/trips_report")
    return report_contract(spark, stored)
