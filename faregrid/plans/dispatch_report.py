"""A daily report of dispatched trips that every load corrects.

Trips and report are tables partitioned by ``update_day``, the date on which a
trip was last changed. A load rewrites only the days that its trips come to or
leave, in both tables; all other days keep their files. Fleets share no trips,
so their first loads are merged together, then their second ones, and so on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.measures import exact_sum_or_zero
from faregrid.operators.joins import settle_if_small
from faregrid.operators.materialize import ensure_database
from faregrid.operators.partitions import (create_partitioned_table, in_partitions, materialize, partition_values,
                                           partitions_holding, rewrite_partitions)
from faregrid.plans.dispatch import CURRENT_TRIPS_SQL, LOAD, TRIP, missing_pages, trip_rows, trip_versions
from faregrid.session import new_run_dir
from faregrid.sources.tables import read_table

DAY = "update_day"
REPORT_COLUMNS = ["fleet", DAY, "status", "trip_count", "total_fare"]


def load_steps(changes: DataFrame) -> DataFrame:
    """(fleet, load_id, step): the place of each load among those of its fleet, from 1."""
    return changes.select(*LOAD).distinct().select(*LOAD, F.expr("row_number() OVER (PARTITION BY fleet ORDER BY load_id)").alias("step"))


def newest_trips(trips: DataFrame, keys: Sequence[str] = TRIP) -> DataFrame:
    """One row per ``keys``, the one with the greatest ``version``."""
    newest = trips.groupBy(*[F.col(key).alias(f"key_{place}") for place, key in enumerate(keys)]) \
        .agg(F.max_by(F.struct(*trips.columns), "version").alias("row"))
    return newest.select("row.*")


def daily_report(trips: DataFrame) -> DataFrame:
    """Trips and fares per fleet, day and status; missing days and statuses are groups of their own."""
    return trips.groupBy("fleet", DAY, "status").agg(
        F.count(F.lit(1)).alias("trip_count"), exact_sum_or_zero("fare").alias("total_fare")).select(*REPORT_COLUMNS)


def create_tables(changes: DataFrame, trips_table: str, report_table: str) -> None:
    """Both tables without rows; ``changes`` gives the trips' columns."""
    nothing = changes.limit(0)
    create_partitioned_table(nothing, trips_table, DAY)
    create_partitioned_table(daily_report(nothing), report_table, DAY)


def apply_changes(spark: SparkSession, changes: DataFrame, trips_table: str, report_table: str, staging_path: str) -> None:
    """Merge ``changes`` (trips with their ``version`` and ``update_day``, written beforehand) and correct the report.

    A changed trip leaves the day on which it stood. A version older than the
    stored one changes nothing, so loads may be merged again. The report is
    corrected first: a run that stops in between still finds the days that
    trips are to leave when it is repeated.
    """
    stored = spark.table(trips_table)
    days = set(partition_values(changes, DAY)) | set(partitions_holding(stored, changes, TRIP, DAY))
    merged = materialize(newest_trips(stored.filter(in_partitions(DAY, days)).unionByName(changes)), staging_path)
    rewrite_partitions(spark, report_table, DAY, days, lambda _stored: daily_report(merged))
    rewrite_partitions(spark, trips_table, DAY, days, lambda _stored: merged)


def report_loads(dispatch_pages: DataFrame, database: str, folder: str) -> DataFrame:
    """Merge every complete load in turn into ``trips`` and ``daily_report`` of ``database``; returns the report.

    The responses are parsed once: each load's own versions are written as
    typed rows before the first is merged.
    """
    spark = dispatch_pages.sparkSession
    missing = materialize(missing_pages(dispatch_pages), f"{folder}/missing_pages")
    versions = trip_versions(dispatch_pages, missing)
    typed = trip_rows(versions, keep=["version"]).withColumn(DAY, F.to_date("version.updated_at"))
    by_load = newest_trips(typed, [*TRIP, "version.load_id"])
    by_load.withColumn("load_id", F.col("version.load_id")).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    steps = materialize(load_steps(changes), f"{folder}/steps")
    trips_table, report_table = f"{database}.trips", f"{database}.daily_report"
    create_tables(changes.drop("load_id"), trips_table, report_table)
    for step in range(1, (steps.agg(F.max("step")).first()[0] or 0) + 1):
        own = changes.join(settle_if_small(steps.filter(F.col("step") == step).drop("step")), LOAD, "left_semi")
        apply_changes(spark, own.drop("load_id"), trips_table, report_table, f"{folder}/merged-{step}")
    return spark.table(report_table).select(*REPORT_COLUMNS)


DAILY_REPORT_SQL = CURRENT_TRIPS_SQL + """
SELECT fleet, CAST(updated_at AS DATE) AS update_day, json_extract_string(rec, '$.status') AS status,
       count(*) AS trip_count, coalesce(sum(CAST(json_extract(rec, '$.fare') AS DOUBLE)), 0) AS total_fare
FROM current GROUP BY ALL
"""


def run_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "dispatch-report")
    database = f"dispatch_report_{folder.rsplit('-', 1)[-1]}"
    ensure_database(spark, database, f"{folder}/db")
    return report_loads(read_table(spark, tables_dir, "dispatch_pages"), database, folder)
