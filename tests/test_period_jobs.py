"""Zone coverage of windows, trips under way, trip histories and compaction."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from faregrid.operators.compaction import compact_by_time
from faregrid.plans import occupancy
from faregrid.sources.tables import RAW_TRIPS_DDL, read_table


def test_a_shorter_period_is_part_of_a_longer_one(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_trips")
    longer = occupancy.trips_under_way(raw, "2024-03-01", "2024-03-08").filter(
        F.col("hour").between(F.lit("2024-03-03 01:00:00").cast("timestamp_ntz"), F.lit("2024-03-04 05:00:00").cast("timestamp_ntz")))
    shorter = occupancy.trips_under_way(raw, "2024-03-03 00:30:00", "2024-03-04 05:10:00")
    assert sorted(shorter.collect()) == sorted(longer.collect()) and shorter.count() == 29 * 2
    assert occupancy.trips_under_way(raw, "2024-03-03", "2024-03-03").count() == 0


def test_compaction_spreads_rows_without_a_time(spark, tmp_path):
    database = f"compact_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/db'")
    times = [None] * 500 + [dt.datetime(2024, 1, 1)] * 400 + [dt.datetime(2024, 1, 2, n % 24) for n in range(100)]
    spark.createDataFrame([(n, time) for n, time in enumerate(times)], "n long, time timestamp_ntz").repartition(9) \
        .write.saveAsTable(f"{database}.t")
    files = compact_by_time(spark, f"{database}.t", F.col("time"), f"{tmp_path}/new", 4).collect()
    assert len(files) == 4 and max(row["row_count"] for row in files) <= 500
    assert sorted(row["n"] for row in spark.table(f"{database}.t").collect()) == list(range(1000))
    spark.createDataFrame([], RAW_TRIPS_DDL).write.saveAsTable(f"{database}.empty")
    assert compact_by_time(spark, f"{database}.empty", F.col("extracted_at"), f"{tmp_path}/empty").count() == 0
