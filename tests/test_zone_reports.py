"""Distance bands and borough report against plain SQL, plus band edges."""

from __future__ import annotations

import datetime as dt

import pytest

from faregrid.plans import zone_reports as zr
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_reports_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    con = duck_for(tables)
    assert_matches_sql(zr.run_trip_distance_segments(spark, tables), con, zr.TRIP_DISTANCE_SEGMENTS_SQL, ordered=True)
    assert_matches_sql(zr.run_borough_daily_report(spark, tables), con, zr.BOROUGH_DAILY_REPORT_SQL)


def test_band_edges(spark):
    t = dt.datetime(2024, 11, 5, 8)
    rows = [("green", t, d) for d in (0.0, 1.0, 1.01, 3.0, 7.0, 7.5, 10.0, 10.01, None, -2.0)]
    trips = spark.createDataFrame(rows, "taxi_type string, lpep_pickup_datetime timestamp_ntz, trip_distance double")
    got = [(r.band_order, r.trips) for r in zr.trip_distance_segments(trips).collect()]
    assert got == [(1, 3), (2, 2), (3, 1), (4, 2), (5, 1)]
