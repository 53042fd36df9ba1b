"""Staging and report while made-up trip files arrive, some with corrections."""

from __future__ import annotations

import datetime as dt
import uuid

from faregrid.sources.tables import RAW_TRIPS_DDL
from faregrid.streaming import corrections
from faregrid.streaming.corrections import follow_trip_files

FIELDS = [column.split()[0] for column in RAW_TRIPS_DDL.split(",")]


def _trip(zone, payment, total, extracted, day=1):
    time = dt.datetime(2024, 1, day, 8)
    return {"tpep_pickup_datetime": time, "tpep_dropoff_datetime": time, "PULocationID": zone, "DOLocationID": 1,
            "fare_amount": 1.0, "taxi_type": "yellow", "payment_type": payment, "total_amount": total,
            "trip_distance": 1.0, "extracted_at": extracted and dt.datetime(2024, 2, extracted)}


def test_corrections_replace_older_copies_in_any_order(spark, tmp_path):
    payments = spark.createDataFrame([(1, "card"), (2, "cash")], "payment_type_id int, payment_type_name string")
    files = [[_trip(1, 1, 5.0, 1), _trip(2, 1, 5.0, 1), _trip(3, 1, 3.0, 1, day=2)],
             [_trip(1, 2, 7.0, 3), _trip(3, 2, 3.0, 2, day=2)], [_trip(1, 1, 6.0, 2), _trip(2, 2, 9.0, None)]]
    reports = []
    for order in ([0, 1, 2, 1], [2, 1, 0]):
        run = uuid.uuid4().hex
        spark.sql(f"CREATE DATABASE stream_{run} LOCATION '{tmp_path}/{run}/db'")
        for number in order:
            rows = [tuple(trip.get(name) for name in FIELDS) for trip in files[number]]
            spark.createDataFrame(rows, RAW_TRIPS_DDL).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{run}/landing")
            report = follow_trip_files(spark, f"{tmp_path}/{run}/landing", RAW_TRIPS_DDL, payments, f"stream_{run}.trips",
                                       f"stream_{run}.report", f"{tmp_path}/{run}/progress")
        reports.append(sorted((row["pickup_date"].day, row["payment_type_name"], row["trip_count"], row["total_amount"])
                              for row in report.collect()))
    assert reports[0] == reports[1] == [(1, "card", 1, 5.0), (1, "cash", 1, 7.0), (2, "cash", 1, 3.0)]


def test_repeated_trips_of_a_batch_are_settled_once(spark, tmp_path, monkeypatch):
    payments = spark.createDataFrame([(1, "card"), (2, "cash")], "payment_type_id int, payment_type_name string")
    spark.sql(f"CREATE DATABASE stream_{(run := uuid.uuid4().hex)} LOCATION '{tmp_path}/db'")
    settled, newest_versions = [], corrections.newest_versions
    monkeypatch.setattr(corrections, "newest_versions", lambda rows: settled.append(rows) or newest_versions(rows))
    # Made-up trips: repeated in a batch, without a known payment type, and without a place.
    batches = [[_trip(1, 1, 5.0, 1), _trip(1, 1, 5.0, 1), _trip(1, 2, 6.0, 2), _trip(2, None, None, None)],
               [_trip(1, 1, 7.0, 3), _trip(1, 1, 8.0, 3), _trip(2, 9, 1.0, None), _trip(None, 1, 1.0, 1)], []]
    for number, batch in enumerate(batches):
        rows = spark.createDataFrame([tuple(trip.get(name) for name in FIELDS) for trip in batch], RAW_TRIPS_DDL)
        corrections.merge_arrivals(rows, payments, f"stream_{run}.trips", f"stream_{run}.report", f"{tmp_path}/{number}")
    assert len(settled) == 2
    assert sorted(tuple(row)[1:5] for row in spark.table(f"stream_{run}.report").collect()) == [
        ("yellow", "card", 1, 1.0), ("yellow", "unknown", 1, 1.0)]
    assert sorted(row["total_amount"] for row in spark.table(f"stream_{run}.trips").collect()) == [1.0, 8.0]
