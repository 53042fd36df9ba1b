"""Merging incremental dispatch loads."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from faregrid.plans import dispatch as dp
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(dp.run_dispatch_trips, dp.DISPATCH_TRIPS_SQL),
                                     (dp.run_dispatch_riders, dp.DISPATCH_RIDERS_SQL)], ids=["trips", "riders"])
def test_merge_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), duck_for(tables), sql)


def _page(load, page, total, records):
    body = {"data": {"records": records}, "pagination": {"page": page, "total_pages": total}}
    return "a", load, page, 200, dt.datetime(2025, 1, 1), json.dumps(body)


def test_loads_merge_in_any_order_and_incomplete_ones_stay_out(spark):
    # Made-up loads: the second changes trip 1 and drops its legs, the third lacks its page 1.
    first = _page(1, 0, 1, [{"trip_id": 1, "updated_at": "2024-01-01 00:00:00", "fare": 5,
                             "legs": [{"zone_id": 3, "riders": [{"name": " Ann"}]}]}])
    second = _page(2, 0, 1, [{"trip_id": 1, "updated_at": "2024-01-02 00:00:00", "fare": None}, {"trip_id": None}])
    third = _page(3, 0, 2, [{"trip_id": 1, "updated_at": "2024-01-03 00:00:00", "fare": 9}])
    ddl = "fleet string, load_id long, page int, status_code int, fetched_at timestamp_ntz, body string"
    pages = spark.createDataFrame([first, second, third], ddl)
    missing = dp.missing_pages(pages)
    assert missing.collect() == [("a", 3, 1)]
    whole = dp.merge_versions(dp.trip_versions(pages, missing))
    assert [(r.trip_id, r.fare, r.updated_at.day) for r in dp.trip_rows(whole).collect()] == [(1, None, 2)]
    assert dp.rider_rows(whole).count() == 0
    merged = None
    for load in (2, 1, 2):
        versions = dp.trip_versions(pages.filter(f"load_id = {load}"), missing)
        merged = dp.merge_versions(versions if merged is None else merged.unionByName(versions))
    assert dp.trip_rows(merged).collect() == dp.trip_rows(whole).collect()
