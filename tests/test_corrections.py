"""Audit of superseded and corrected extractions."""

from __future__ import annotations

import datetime as dt

import pytest

from faregrid.plans import corrections as co
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(co.run_extraction_corrections(spark, tables), duck_for(tables),
                       co.EXTRACTION_CORRECTIONS_SQL, ordered=True)


def test_hand_made_batches(spark):
    t = dt.datetime
    b1, b2 = t(2024, 2, 1), t(2024, 3, 1)
    p = t(2024, 1, 1, 8)
    ddl = ("taxi_type string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
           "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID long, "
           "DOLocationID long, fare_amount double, payment_type long, tip_amount double, total_amount double, "
           "extracted_at timestamp_ntz")
    rows = [
        ("yellow", p, p, None, None, 1, 2, 5.0, 1, 1.0, 7.0, b1),   # reloaded unchanged
        ("yellow", p, p, None, None, 1, 2, 5.0, 1, 1.0, 7.0, b2),
        ("yellow", p, p, None, None, 3, 4, 6.0, 1, 1.0, 8.0, b1),   # reloaded with a new tip
        ("yellow", p, p, None, None, 3, 4, 6.0, 1, 2.0, 9.0, b2),
        ("yellow", p, p, None, None, 5, 6, 7.0, 2, 0.0, 7.0, b1),   # loaded once
        ("yellow", p, p, None, None, 5, 6, 7.0, 2, 0.0, 7.0, None),  # no extraction time
    ]
    got = [tuple(r) for r in co.extraction_corrections(spark.createDataFrame(rows, ddl)).collect()]
    assert got == [(b1, 3, 2, 1), (b2, 2, 0, 0), (None, 1, 1, 0)]
