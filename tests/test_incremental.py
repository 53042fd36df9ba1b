"""Recurring file load and cursor-based incremental load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from faregrid.sources.tables import read_table
from faregrid.streaming.new_files import ingest_new_files
from tests.compare import assert_same_rows, spark_rows


def test_new_files_once_each_across_restarts(spark, sf_small, tmp_path):
    raw = read_table(spark, sf_small, "raw_trips")
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first, second = raw.filter(F.col("taxi_type") == "yellow"), raw.filter(F.col("taxi_type") != "yellow")
    first.write.parquet(landing)
    after_first = ingest_new_files(spark, landing, raw.schema, sink, ckpt)
    assert_same_rows(spark_rows(after_first), spark_rows(first))
    second.write.mode("append").parquet(landing)
    ingest_new_files(spark, landing, raw.schema, sink, ckpt)
    final = ingest_new_files(spark, landing, raw.schema, sink, ckpt)
    assert_same_rows(spark_rows(final), spark_rows(raw))


def _rides(spark, rows):
    return spark.createDataFrame(rows, "load_id long, page int, position int, trip_pickup_date_time timestamp_ntz, v int")
