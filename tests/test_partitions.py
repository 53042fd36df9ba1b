"""Partition rewrites: rows without a day, rows that move to another day, and writes that fail."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from faregrid.operators.partitions import partition_folders
from faregrid.plans.staging import STAGING_COLUMNS, STAGING_DDL, trips_report

LOCATION = ["taxi_type", "pickup_location_id"]


def _trip(zone, day, fare=1.0, hour=8):
    time = None if day is None else dt.datetime(2024, 1, day, hour)
    return (time, dt.datetime(2024, 1, 31), zone, 1, "yellow", 1, "card", 1, 1.0, fare, fare, dt.datetime(2024, 2, 1))


def _state(spark, table):
    return sorted((row["pickup_location_id"], row["pickup_date"] and row["pickup_date"].day, row["fare_amount"])
                  for row in spark.table(table).collect())


START = [(1, 1, 1.0), (2, 1, 1.0), (3, 2, 1.0), (4, None, 1.0), (5, None, 1.0), (6, 3, 1.0)]


def test_partitions_of_new_files_are_known_without_reading_them(spark, tmp_path):
    names = {"2024-01-01": "2024-01-01", "a:b c=d%": "a%3Ab c%3Dd%25", None: "__HIVE_DEFAULT_PARTITION__"}
    for name in names.values():
        (tmp_path / f"part={name}").mkdir()
        for number in (0, 1):  # made-up contents, which fail when they are read
            (tmp_path / f"part={name}" / f"part-{number}.parquet").write_text("no Parquet")
    folders = partition_folders(spark.read.schema("fare double, part string").parquet(str(tmp_path)))
    assert {value: folder.split(str(tmp_path))[1] for value, folder in folders.items()} == {
        value: f"/part={name}" for value, name in names.items()}
