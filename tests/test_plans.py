"""Physical plans: pushdown, pruning, broadcast lookups, top-k, no Python; partitioning-independent results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faregrid.plans import  staging, trip_analytics
from faregrid.plans.staging import clean_trips
from faregrid.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module", autouse=True)
def full_plan_text(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return {n: read_table(spark, sf_mid, n) for n in
            ("raw_trips", "taxi_zones", "payment_types", "ride_pages", "book_responses", "trip_csv_lines")}


def test_scan_reads_only_needed_columns(tables):
    plan = plan_of(trip_analytics.zero_fare_trips(tables["raw_trips"]))
    assert "ReadSchema: struct<fare_amount:double,taxi_type:string>" in plan
    assert "PushedFilters: [IsNotNull(taxi_type), IsNotNull(fare_amount), EqualTo(taxi_type,yellow)" in plan


def test_staging_plan(tables):
    plan = plan_of(staging.staging_trips(tables["raw_trips"], tables["payment_types"], "2024-03-01", "2024-04-01"))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-03-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2024-04-01T00:00)" in plan
    assert "BroadcastHashJoin" in plan
    assert plan.count("WindowGroupLimit") >= 2  # limited before and after the shuffle


def test_top_one_is_top_k_with_broadcast_lookup(tables):
    plan = plan_of(trip_analytics.top_revenue_zone(tables["raw_trips"], tables["taxi_zones"]))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, tables):
    raw, pay = tables["raw_trips"], tables["payment_types"]
    base = spark_rows(staging.trips_report(staging.staging_trips(raw, pay, *staging.FULL_YEAR)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        shuffled = raw.repartition(7, F.rand(seed=3))
        again = spark_rows(staging.trips_report(staging.staging_trips(shuffled, pay, *staging.FULL_YEAR)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(again, base, rel=0.0)


def test_window_over_both_pickup_columns_reaches_the_scan(spark, sf_small):
    kept = clean_trips(read_table(spark, sf_small, "raw_trips"), "2024-03-01", "2024-03-02", all_taxi_types=True)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in pushed and "GreaterThanOrEqual(lpep_pickup_datetime" in pushed
