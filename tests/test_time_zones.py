"""Wall-clock times give the same answers whatever the session time zone."""

from __future__ import annotations

from faregrid.plans import staging as st
from faregrid.plans import trip_analytics as ta
from faregrid.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


def test_answers_do_not_depend_on_the_session_zone(spark, sf_mid):
    raw, pay = read_table(spark, sf_mid, "raw_trips"), read_table(spark, sf_mid, "payment_types")

    def answers():
        return (spark_rows(ta.trips_on_day(raw)), spark_rows(ta.longest_trip_hours(raw)),
                spark_rows(st.trips_report(st.staging_trips(raw, pay, "2024-11-02", "2024-11-05"))))

    before = answers()
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = answers()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for a, b in zip(before, after):
        assert_same_rows(a, b)


def test_wall_clock_text_survives_a_clock_change(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from faregrid.operators import json_records as jr
    from faregrid.sources import csv_lines as cl

    # 02:30 on 2024-03-10 does not exist in New York, but it is a valid wall-clock time.
    line = "2,2024-03-10 02:30:00,2024-03-10 02:45:00,N,1,32,194,3,1.39,7.34,0.0,0.5,0.00,0.0,,1.0,8.84,2,1,0.0"
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        lines = spark.createDataFrame([("f", 1, cl.GREEN_CSV_HEADER), ("f", 2, line)],
                                      "file_path string, line_number long, line string")
        row = cl.valid_rows(cl.classify_line_table(lines)).first()
        records = spark.createDataFrame([('{"t": "2024-03-10 02:30:00"}',)], "body string") \
            .select(F.parse_json("body").alias("record"))
        parsed = records.select(jr.field(F.col("record"), "t", "timestamp_ntz")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.lpep_pickup_datetime == dt.datetime(2024, 3, 10, 2, 30)
    assert parsed == dt.datetime(2024, 3, 10, 2, 30)
