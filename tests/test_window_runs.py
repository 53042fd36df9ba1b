"""Incremental runs and the report over all sources."""

from __future__ import annotations

import datetime as dt

import pytest

from faregrid.operators.materialize import ensure_database
from faregrid.plans import all_sources, window_runs
from faregrid.plans.staging import staging_trips, trips_report
from faregrid.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(window_runs.run_replayed_report, window_runs.REPLAYED_REPORT_SQL),
                                     (all_sources.run_all_sources_report, all_sources.ALL_SOURCES_REPORT_SQL)],
                         ids=["replayed runs", "all sources"])
def test_reports_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), duck_for(tables), sql)


def test_a_later_run_keeps_what_lies_outside_its_window(spark, sf_small, tmp_path):
    raw, payments = read_table(spark, sf_small, "raw_trips"), read_table(spark, sf_small, "payment_types")
    ensure_database(spark, "later_run", str(tmp_path / "db"))

    def apply(source, start, end, label):
        runs = spark.createDataFrame([(1, start, end)],
                                     "run_id int, start_datetime timestamp_ntz, end_datetime timestamp_ntz")
        return window_runs.apply_runs(spark, source, payments, runs, "later_run.trips", "later_run.report",
                                      str(tmp_path / label))

    first, noon, last = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 15, 12), dt.datetime(2024, 4, 1)
    apply(raw, first, noon, "a")
    expected = spark_rows(trips_report(staging_trips(raw, payments, first, last)))
    assert_same_rows(spark_rows(apply(raw, noon, last, "b")), expected)
    assert_same_rows(spark_rows(apply(raw, noon, last, "c")), expected)
    # Without raw rows the window empties; the half day before it stays.
    left = spark_rows(apply(raw.limit(0), noon, last, "d"))
    assert_same_rows(left, spark_rows(trips_report(staging_trips(raw, payments, first, noon))))
