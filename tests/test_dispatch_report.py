"""The daily dispatch report that loads correct one after another."""

from __future__ import annotations

import datetime as dt

import pytest

from faregrid.operators.materialize import ensure_database
from faregrid.plans import dispatch_report as report
from faregrid.session import new_run_dir
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

TRIPS = ("fleet string, trip_id long, version struct<updated_at: timestamp_ntz, load_id: long>, status string, fare double, "
         "update_day date")


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_report_after_all_loads(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(report.run_daily_report(spark, tables), duck_for(tables), report.DAILY_REPORT_SQL)


def test_trips_move_between_days_and_loads_repeat(spark, tmp_path):
    def changes(name, load, *trips):
        """Made-up changes: (trip, day of January or None, status, fare)."""
        rows = [("a", trip, (day and dt.datetime(2024, 1, day), load), status, fare, day and dt.date(2024, 1, day))
                for trip, day, status, fare in trips]
        spark.createDataFrame(rows, TRIPS).write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    folder = new_run_dir(spark, "report-test")
    database = "report_test_" + folder[-12:]
    ensure_database(spark, database, f"{folder}/db")
    tables = f"{database}.trips", f"{database}.daily_report"
    first = changes("first", 1, (1, 1, "open", 5.0), (2, 1, None, None), (3, 2, "open", 1.0), (4, None, "open", 2.0))
    second = changes("second", 2, (1, 3, "done", 6.0), (4, 3, "done", None))
    report.create_tables(first, *tables)

    def apply(rows, name):
        untouched = spark.table(tables[1]).filter("update_day = '2024-01-02'").inputFiles()
        report.apply_changes(spark, rows, *tables, f"{folder}/{name}")
        return untouched, sorted((str(row.update_day), str(row.status), row.trip_count, row.total_fare)
                                 for row in spark.table(tables[1]).collect())

    assert apply(first, "one")[1] == [("2024-01-01", "None", 1, 0.0), ("2024-01-01", "open", 1, 5.0),
                                      ("2024-01-02", "open", 1, 1.0), ("None", "open", 1, 2.0)]
    files, after = apply(second, "two")
    assert after == [("2024-01-01", "None", 1, 0.0), ("2024-01-02", "open", 1, 1.0), ("2024-01-03", "done", 2, 6.0)]
    assert spark.table(tables[1]).filter("update_day = '2024-01-02'").inputFiles() == files
    assert apply(first, "again")[1] == after and apply(second, "once-more")[1] == after
    assert spark.table(tables[0]).count() == 4
