"""Incremental runs of the layered load: each replaces only its own window.

Runs are applied together. All of them stage the same raw table, so what a
run writes for a moment does not depend on the run; the result is the union
of their windows, in any order and however often they repeat. Each touched
day is cut at the window edges inside it (see ``plans.staging``), and trips
are staged once, not once per run.

Staging and report are tables partitioned by pickup day. Only touched days
are rewritten; in a day covered in part, trips outside the windows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.calendar import as_datetime
from faregrid.operators.joins import settle_if_small
from faregrid.operators.materialize import ensure_database
from faregrid.operators.partitions import (create_partitioned_table, materialize, partition_values,
                                           rewrite_partitions, table_partitions)
from faregrid.operators.quality import require_passed
from faregrid.plans.checks import report_contract, staging_duplicate_keys
from faregrid.plans.elt import INGEST_WINDOW_FILES_SQL, load_ingestion, plan_window_files
from faregrid.plans.staging import (REPORT_KEY, STAGING_COLUMNS, day_edges, slices_of_pieces, staging_sql,
                                    staging_trips, trips_report, window_days, with_slices)
from faregrid.session import new_run_dir
from faregrid.sources.tables import read_table

DAY = "pickup_date"
REPORT_COLUMNS = [*REPORT_KEY, "trip_count", "total_fare_amount", "total_amount", "total_trip_distance"]


def _replace_days(spark: SparkSession, table: str, fresh: DataFrame, days: list, kept) -> DataFrame:
    """Replace ``days`` of ``table`` (created if absent) with ``fresh`` and what ``kept`` leaves of their rows."""
    if not spark.catalog.tableExists(table):
        return create_partitioned_table(fresh, table, DAY)
    stored = set(table_partitions(spark, table, DAY))
    touched = {day for day in days if str(day) in stored} | set(partition_values(fresh, DAY))
    return rewrite_partitions(spark, table, DAY, touched, lambda rows: kept(rows).unionByName(fresh))


def apply_runs(spark: SparkSession, raw_trips: DataFrame, payment_types: DataFrame, runs: DataFrame,
               staging_table: str, report_table: str, folder: str) -> DataFrame:
    """Bring staging and report up to date for the windows of ``runs``; returns the whole report table.

    ``runs`` has run_id, start_datetime and end_datetime; a run that ends
    before it starts changes nothing. ``folder`` takes intermediate results.
    """
    valid = runs.filter(F.col("end_datetime") > F.col("start_datetime"))
    span = valid.agg(F.min("start_datetime"), F.max("end_datetime")).first()
    pieces = window_days(valid)
    edges = materialize(day_edges(pieces), f"{folder}/edges")
    slices = settle_if_small(slices_of_pieces(pieces, edges).select(DAY, "slice_start").distinct())
    days = [row[0] for row in edges.select(DAY).collect()]

    def split(rows: DataFrame, how: str) -> DataFrame:
        return with_slices(rows.select(*STAGING_COLUMNS), edges).join(slices, [DAY, "slice_start"], how) \
            .select(*STAGING_COLUMNS, DAY)

    start, end = span if days else ("1970-01-01", "1970-01-01")
    fresh = materialize(split(staging_trips(raw_trips, payment_types, start, end), "left_semi"), f"{folder}/batch")
    staging = _replace_days(spark, staging_table, fresh, days, lambda rows: split(rows, "left_anti"))
    report = trips_report(staging.filter(F.col(DAY).isin(days)).select(*STAGING_COLUMNS))
    report = materialize(report.select(*REPORT_COLUMNS[1:], DAY), f"{folder}/report_batch")
    return _replace_days(spark, report_table, report, days, lambda rows: rows.limit(0)).select(*REPORT_COLUMNS)


def incremental_layered_run(spark: SparkSession, workspace: str, prefix: str, payment_source: DataFrame,
                            files_dir: str, catalog: DataFrame, start, end, **load) -> DataFrame:
    """Run every layer for ``[start, end)`` and keep what earlier runs left outside it; returns the whole report.

    Arguments are those of ``elt.load_ingestion``. Staging and report tables
    must come from incremental runs or not exist yet.
    """
    tables = load_ingestion(spark, workspace, prefix, payment_source, files_dir, catalog, start, end, **load)
    run = spark.createDataFrame([(1, as_datetime(start), as_datetime(end))],
                                "run_id long, start_datetime timestamp_ntz, end_datetime timestamp_ntz")
    report = apply_runs(spark, spark.table(tables["raw"]), spark.table(tables["seed"]), run, tables["staging"],
                        tables["report"], new_run_dir(spark, "incremental-run"))
    require_passed(staging_duplicate_keys(spark.table(tables["staging"]).select(*STAGING_COLUMNS)), "staging checks")
    require_passed(report_contract(spark, report), "report checks")
    return report


def failed_runs(windows: DataFrame, catalog: DataFrame) -> DataFrame:
    """(run_id) of the runs that plan a file which cannot be fetched; such a run changes nothing."""
    return plan_window_files(windows, catalog).filter(F.col("action") == "fail").select("run_id").distinct()


REPLAYED_REPORT_SQL = f"""
WITH staged AS ({staging_sql('1900-01-01', '2200-01-01')}), failed AS (
  SELECT run_id FROM ({INGEST_WINDOW_FILES_SQL}) WHERE action = 'fail'
)
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type_name, count(*) AS trip_count,
       coalesce(CAST(sum(CAST(fare_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_fare_amount,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_amount,
       coalesce(CAST(sum(CAST(trip_distance AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_trip_distance
FROM staged s
WHERE EXISTS (SELECT 1 FROM run_windows w WHERE s.pickup_datetime >= w.start_datetime
              AND s.pickup_datetime < w.end_datetime AND w.run_id NOT IN (SELECT run_id FROM failed))
GROUP BY 1, 2, 3
"""


def run_replayed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every requested run to empty layers; failed runs are listed in a table beside them."""
    folder = new_run_dir(spark, "window-runs")
    database = "window_runs_" + folder.rsplit("-", 1)[-1]
    ensure_database(spark, database, f"{folder}/db")
    windows = read_table(spark, tables_dir, "run_windows")
    failed = failed_runs(windows, read_table(spark, tables_dir, "file_catalog"))
    failed.write.saveAsTable(f"{database}.failed_runs")
    runs = windows.join(spark.table(f"{database}.failed_runs"), "run_id", "left_anti")
    return apply_runs(spark, read_table(spark, tables_dir, "raw_trips"), read_table(spark, tables_dir, "payment_types"),
                      runs, f"{database}.trips", f"{database}.trips_report", f"{folder}/work")
