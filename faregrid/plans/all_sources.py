"""One report over the trips already ingested and the monthly CSV files.

CSV rows are stored as one more load of the ingestion layer, stamped later
than every earlier one, so a trip found in both sources counts once with the
CSV file's values. Loading the files again changes nothing: staging keeps one
copy of each trip. The trips already ingested are read in place, not copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.calendar import ntz
from faregrid.operators.partitions import materialize
from faregrid.plans.csv_ingest import CSV_TRIPS_INGEST_SQL, ingest_csv_trips
from faregrid.plans.elt import extraction_time
from faregrid.plans.staging import FULL_YEAR, report_sql, staging_trips, trips_report
from faregrid.session import new_run_dir
from faregrid.sources.tables import read_table


def add_csv_load(ingested: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Store the valid CSV rows (and, apart, the bad lines) under ``folder``; returns all ingested trips by name."""
    typed, _ = ingest_csv_trips(lines, f"{folder}/csv")
    latest = ingested.agg(F.max("extracted_at")).first()[0] or extraction_time()
    load = typed.drop("file_path", "line_number").withColumn("taxi_type", F.lit("green")) \
        .withColumn("extracted_at", ntz(latest + dt.timedelta(seconds=1)))
    return ingested.unionByName(materialize(load, f"{folder}/load"), allowMissingColumns=True)


def all_sources_report(ingested: DataFrame, payment_types: DataFrame, folder: str, start, end) -> DataFrame:
    """Write staging (every taxi type) and the daily report of ``[start, end)`` under ``folder``; returns the report."""
    staged = staging_trips(ingested, payment_types, start, end, all_taxi_types=True)
    return materialize(trips_report(materialize(staged, f"{folder}/staging")), f"{folder}/report")


ALL_SOURCES_REPORT_SQL = report_sql(*FULL_YEAR, all_taxi_types=True, raw=f"""(
  SELECT * FROM raw_trips
  UNION ALL BY NAME
  SELECT * EXCLUDE (file_path, line_number), 'green' AS taxi_type, TIMESTAMP '2200-01-01' AS extracted_at
  FROM ({CSV_TRIPS_INGEST_SQL}))""")


def run_all_sources_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "all-sources")
    ingested = add_csv_load(read_table(spark, tables_dir, "raw_trips"), read_table(spark, tables_dir, "trip_csv_lines"), folder)
    return all_sources_report(ingested, read_table(spark, tables_dir, "payment_types"), folder, *FULL_YEAR)
