"""Staging, report, backfill and whole-table dedup."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faregrid.plans import staging as st
from faregrid.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import duck_for

RAW_DDL = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
           "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, passenger_count bigint, "
           "trip_distance double, PULocationID bigint, DOLocationID bigint, payment_type bigint, "
           "fare_amount double, total_amount double, taxi_type string, extracted_at timestamp_ntz")


def _t(text):
    return dt.datetime.fromisoformat(text)


def edge_rows():
    """Hand-made trips: (pickup, location, payment, fare, total, distance, batch)."""
    batches = {1: _t("2024-02-01 00:00:00"), 2: _t("2024-02-02 00:00:00"), None: None}
    spec = [
        ("2024-01-01 00:00", 1, 1, 10.0, 12.0, 1.0, 1),   # dropped: a newer copy exists
        ("2024-01-01 00:00", 1, 2, 10.0, 13.0, 1.0, 2),   # kept: start is inclusive
        ("2024-01-01 00:00", 1, 1, 10.0, 14.0, 1.0, None),  # dropped: null extraction sorts last
        ("2024-01-01 00:00", 1, 2, 11.0, 15.0, 2.0, 1),   # kept: the fare is part of the key
        ("2024-01-02 00:00", 1, 1, 10.0, 12.0, 1.0, 1),   # dropped: end is exclusive
        ("2024-01-01 01:00", None, 1, 10.0, 12.0, 1.0, 1),  # dropped: null location
        ("2024-01-01 02:00", 1, 1, -5.0, -5.0, 1.0, 1),   # dropped: negative fare
        ("2024-01-01 03:00", 1, 1, None, 5.0, 1.0, 1),    # dropped: null fare
        ("2024-01-01 04:00", 1, 5, 4.0, 5.0, 1.0, 1),     # kept: the real 'unknown' code
        ("2024-01-01 05:00", 1, 99, 6.0, 7.0, 2.0, 1),    # kept: unmatched code
        ("2024-01-01 06:00", 1, None, 2.0, None, 3.0, 1),  # kept: null code
        ("2024-01-01 07:00", 1, 3, 0.0, -1.0, None, 1),   # kept: zero fare
    ]
    rows = []
    for pickup, loc, pay, fare, total, dist, batch in spec:
        p = _t(pickup)
        rows.append((1, p, p + dt.timedelta(minutes=10), None, None, 1, dist, loc, 2, pay, fare, total,
                     "yellow", batches[batch]))
    return rows


@pytest.fixture()
def payments(spark, sf_mid):
    return read_table(spark, sf_mid, "payment_types")


def test_edge_rows_report(spark, payments):
    raw = spark.createDataFrame(edge_rows(), RAW_DDL)
    staged = st.staging_trips(raw, payments, "2024-01-01", "2024-01-02")
    assert staged.columns == st.STAGING_COLUMNS
    declared = StructType.fromDDL(st.STAGING_DDL)
    assert [f.dataType for f in staged.schema.fields] == [f.dataType for f in declared.fields]
    assert staged.count() == 6
    report = st.trips_report(staged, "2024-01-01", "2024-01-02")
    d = dt.date(2024, 1, 1)
    assert_same_rows(spark_rows(report), [
        (d, "yellow", "cash", 2, 21.0, 28.0, 3.0),
        (d, "yellow", "no_charge", 1, 0.0, -1.0, 0.0),
        (d, "yellow", "unknown", 3, 12.0, 12.0, 6.0),
    ])


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_staging_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    raw, pay = read_table(spark, tables, "raw_trips"), read_table(spark, tables, "payment_types")
    con = duck_for(tables)
    assert_matches_sql(st.staging_trips(raw, pay, *st.FULL_YEAR), con, st.STAGING_TRIPS_SQL)
    assert_matches_sql(st.staging_trips(raw, pay, *st.FULL_YEAR, all_taxi_types=True), con,
                       st.STAGING_ALL_TAXI_TYPES_SQL)
    assert_matches_sql(st.trips_report(st.staging_trips(raw, pay, *st.FULL_YEAR)), con, st.TRIPS_REPORT_SQL)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_run_window_reports_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    df = st.run_run_window_reports(spark, tables)
    assert_matches_sql(df, duck_for(tables), st.RUN_WINDOW_REPORTS_SQL)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_dedup_matches_sql_and_is_idempotent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    raw = read_table(spark, tables, "raw_trips")
    once = st.dedup_latest_extraction(raw)
    assert_matches_sql(once, duck_for(tables), st.DEDUP_LATEST_EXTRACTION_SQL)
    assert_same_rows(spark_rows(st.dedup_latest_extraction(once)), spark_rows(once))


def test_adjacent_windows_union(spark, sf_mid):
    raw, pay = read_table(spark, sf_mid, "raw_trips"), read_table(spark, sf_mid, "payment_types")
    whole = st.trips_report(st.staging_trips(raw, pay, "2024-03-01", "2024-03-03"))
    first = st.trips_report(st.staging_trips(raw, pay, "2024-03-01", "2024-03-02"))
    second = st.trips_report(st.staging_trips(raw, pay, "2024-03-02", "2024-03-03"))
    assert_same_rows(spark_rows(whole), spark_rows(first.unionByName(second)))
    staged_count = st.staging_trips(raw, pay, "2024-03-01", "2024-03-03").count()
    assert whole.agg(F.sum("trip_count")).first()[0] == staged_count


def test_window_days_pieces(spark):
    windows = spark.createDataFrame([
        (1, _t("2024-01-01 00:00:00"), _t("2024-01-03 00:00:00")),
        (2, _t("2024-01-01 10:00:00"), _t("2024-01-02 05:00:00")),
        (3, _t("2024-01-05 00:00:00"), _t("2024-01-05 00:00:00")),
        (4, _t("2024-01-07 03:00:00"), _t("2024-01-07 04:00:00")),
    ], "run_id long, start_datetime timestamp_ntz, end_datetime timestamp_ntz")
    rows = sorted((r.run_id, r.pickup_date.day, r.whole_day) for r in st.window_days(windows).collect())
    assert rows == [(1, 1, True), (1, 2, True), (2, 1, False), (2, 2, False), (4, 7, False)]


def test_overlapping_part_day_windows(spark):
    # Made-up trips every half hour of one day, and many windows that start and end inside it.
    day = dt.datetime(2024, 5, 1)
    staged = spark.createDataFrame(
        [(day + dt.timedelta(minutes=30 * i), "yellow", "card", 1.0, 2.0, 3.0) for i in range(48)],
        "pickup_datetime timestamp_ntz, taxi_type string, payment_type_name string, fare_amount double, "
        "total_amount double, trip_distance double")
    spans = [(a, b) for a in range(0, 24, 3) for b in range(a, 30, 5)]
    windows = spark.createDataFrame(
        [(i, day + dt.timedelta(hours=a), day + dt.timedelta(hours=b)) for i, (a, b) in enumerate(spans)],
        "run_id long, start_datetime timestamp_ntz, end_datetime timestamp_ntz")
    report = st.run_window_reports(staged, windows)
    expected = {i: 2 * (min(b, 24) - a) for i, (a, b) in enumerate(spans) if b > a}
    assert {r.run_id: r.trip_count for r in report.collect()} == expected
    assert "NestedLoop" not in report._jdf.queryExecution().executedPlan().toString()
