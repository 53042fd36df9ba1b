"""Staging layer and the daily trip report.

``staging_trips`` cleans one half-open pickup window of the raw ingestion
table: it keeps rows with both times, both locations and a non-negative fare,
casts codes to INT, keeps the latest extraction of each trip and names the
payment type. ``trips_report`` sums staged trips per day, taxi type and
payment name.

Scale notes. The window and null filters are pushed to the Parquet scan.
Deduplication hash-partitions on the six-column trip key, which includes both
timestamps, so a hot pickup zone does not make a hot key. The payment lookup
is joined after deduplication, broadcast behind a size check. The report is a
partial-then-final hash aggregate whose output is one row per day, type and
payment name.

``run_window_reports`` answers many requested windows at once without pairing
trips with windows: each day is cut at the window edges inside it, trips are
summed once per slice, and only these sums are joined to the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.calendar import in_window
from faregrid.functions.measures import EXACT_SUM_TYPE, exact_sum_or_zero
from faregrid.operators.dedup import latest_per_key
from faregrid.operators.joins import broadcast_if_small, settle_if_small
from faregrid.sources.tables import (GREEN_DROPOFF, GREEN_PICKUP, YELLOW_DROPOFF,
                                     YELLOW_PICKUP, read_table)

STAGING_KEY = ["taxi_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
               "dropoff_location_id", "fare_amount"]
STAGING_COLUMNS = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
                   "taxi_type", "payment_type_id", "payment_type_name", "passenger_count", "trip_distance",
                   "fare_amount", "total_amount", "extracted_at"]
STAGING_DDL = ("pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, pickup_location_id INT, "
               "dropoff_location_id INT, taxi_type STRING, payment_type_id INT, payment_type_name STRING, "
               "passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, total_amount DOUBLE, "
               "extracted_at TIMESTAMP_NTZ")
REPORT_KEY = ["pickup_date", "taxi_type", "payment_type_name"]
REPORT_DDL = ("pickup_date DATE, taxi_type STRING, payment_type_name STRING, trip_count BIGINT, "
              "total_fare_amount DOUBLE, total_amount DOUBLE, total_trip_distance DOUBLE")
UNKNOWN_PAYMENT = "unknown"

# Default window of the registered jobs: the whole calendar year of the data.
FULL_YEAR = ("2024-01-01", "2025-01-01")

# Tie-break among copies extracted at the same time: the remaining columns.
_TIEBREAK = ["payment_type_id", "passenger_count", "trip_distance", "total_amount"]


def clean_trips(raw_trips: DataFrame, start, end, all_taxi_types: bool = False) -> DataFrame:
    """Window, null and fare filters plus casts, before deduplication and naming.

    Pickup and drop-off come from the yellow time columns; with
    ``all_taxi_types`` a null yellow time falls back to the green column.
    Without ``start``, every pickup time is taken.
    """
    if all_taxi_types:
        pickup = F.coalesce(F.col(YELLOW_PICKUP), F.col(GREEN_PICKUP))
        dropoff = F.coalesce(F.col(YELLOW_DROPOFF), F.col(GREEN_DROPOFF))
        # Written on the raw columns, so that the range reaches the Parquet scan.
        wanted = start is not None and (in_window(YELLOW_PICKUP, start, end) | (
            F.col(YELLOW_PICKUP).isNull() & in_window(GREEN_PICKUP, start, end)))
    else:
        pickup, dropoff = F.col(YELLOW_PICKUP), F.col(YELLOW_DROPOFF)
        wanted = start is not None and in_window(pickup, start, end)
    if start is None:
        wanted = pickup.isNotNull()
    kept = raw_trips.filter(
        wanted & dropoff.isNotNull()
        & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
        & (F.col("fare_amount") >= 0))
    return kept.select(
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("taxi_type"),
        F.col("payment_type").cast("int").alias("payment_type_id"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance"),
        F.col("fare_amount"),
        F.col("total_amount"),
        F.col("extracted_at"),
    )


def name_payments(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add ``payment_type_name``: the lookup's name, or 'unknown' for null or unmatched codes."""
    lookup = broadcast_if_small(payment_types.select(
        F.col("payment_type_id").cast("int").alias("__pid"), F.col("payment_type_name").alias("__pname")))
    named = trips.join(lookup, trips["payment_type_id"] == lookup["__pid"], "left")
    return (named.withColumn("payment_type_name", F.coalesce(F.col("__pname"), F.lit(UNKNOWN_PAYMENT)))
                 .select(*STAGING_COLUMNS))


def staging_trips(raw_trips: DataFrame, payment_types: DataFrame, start, end,
                  all_taxi_types: bool = False) -> DataFrame:
    """Cleaned, windowed, deduplicated trips with payment names (12 columns)."""
    cleaned = clean_trips(raw_trips, start, end, all_taxi_types)
    latest = latest_per_key(cleaned, STAGING_KEY, "extracted_at", _TIEBREAK)
    return name_payments(latest, payment_types)


def staging_batch(raw_trips: DataFrame, payment_types: DataFrame, start, end) -> DataFrame:
    """The staging rows of a window before deduplication (a batch for merges)."""
    return name_payments(clean_trips(raw_trips, start, end), payment_types)


def trips_report(staged: DataFrame, start=None, end=None) -> DataFrame:
    """Daily count and sums per (pickup_date, taxi_type, payment_type_name) of staged trips."""
    if start is not None:
        staged = staged.filter(in_window("pickup_datetime", start, end))
    return (staged.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "taxi_type", "payment_type_name")
                  .agg(F.count(F.lit(1)).alias("trip_count"),
                       exact_sum_or_zero("fare_amount").alias("total_fare_amount"),
                       exact_sum_or_zero("total_amount").alias("total_amount"),
                       exact_sum_or_zero("trip_distance").alias("total_trip_distance")))


# Report column of each summed staging column.
MEASURES = {"fare_amount": "total_fare_amount", "total_amount": "total_amount", "trip_distance": "total_trip_distance"}


def _partial_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count and sums per key for a later combine: exact decimals, and doubles where a value has no such decimal."""
    sums = []
    for column in MEASURES:
        exact = F.col(column).try_cast(EXACT_SUM_TYPE)
        sums += [F.sum(exact).alias(f"exact_{column}"), F.sum(column).alias(f"double_{column}"),
                 (F.count(exact) == F.count(column)).alias(f"is_exact_{column}")]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("trip_count"), *sums)


def _combined_sums() -> list:
    """Report measures from rows of ``_partial_sums``."""
    return [F.sum("trip_count").alias("trip_count")] + [
        F.coalesce(F.when(F.min(f"is_exact_{column}"), F.sum(f"exact_{column}").cast("double"))
                    .otherwise(F.sum(f"double_{column}")), F.lit(0.0)).alias(total)
        for column, total in MEASURES.items()]


def window_days(windows: DataFrame) -> DataFrame:
    """One row per (run, calendar day touched) with the covered piece [piece_start, piece_end).

    Runs with ``end <= start`` give no rows. ``whole_day`` marks pieces that
    cover their entire day.
    """
    start, end = F.col("start_datetime"), F.col("end_datetime")
    valid = windows.filter(end > start)
    last_day = F.to_date(end - F.expr("INTERVAL 1 MICROSECOND"))
    days = valid.select("run_id", "start_datetime", "end_datetime",
                        F.explode(F.sequence(F.to_date(start), last_day)).alias("pickup_date"))
    day_start = F.col("pickup_date").cast("timestamp_ntz")
    day_end = F.date_add(F.col("pickup_date"), 1).cast("timestamp_ntz")
    piece_start = F.greatest(start, day_start)
    piece_end = F.least(end, day_end)
    return days.select("run_id", "pickup_date", piece_start.alias("piece_start"), piece_end.alias("piece_end"),
                       ((piece_start == day_start) & (piece_end == day_end)).alias("whole_day"))


def day_edges(pieces: DataFrame) -> DataFrame:
    """(pickup_date, edges): the distinct times at which windows start or end inside each touched day."""
    return pieces.groupBy("pickup_date").agg(
        F.collect_set("piece_start").alias("__starts"), F.collect_set("piece_end").alias("__ends")).select(
        "pickup_date", F.array_union("__starts", "__ends").alias("edges"))


def with_slices(staged: DataFrame, edges: DataFrame) -> DataFrame:
    """Staged trips with ``pickup_date`` and ``slice_start``, the last edge of their day at or before the pickup.

    Every trip lies in one slice; ``slice_start`` is null for trips before the
    first edge of their day, which are in no window. One row per calendar day
    is joined, so the lookup is short whatever the number of windows.
    """
    dated = staged.withColumn("pickup_date", F.to_date("pickup_datetime")) \
        .join(settle_if_small(edges), "pickup_date", "left")
    before = F.filter("edges", lambda edge: edge <= F.col("pickup_datetime"))
    return dated.withColumn("slice_start", F.array_max(before)).drop("edges")


def slices_of_pieces(pieces: DataFrame, edges: DataFrame) -> DataFrame:
    """The slices each window piece consists of: its columns and ``slice_start``."""
    cut = pieces.join(edges, "pickup_date").withColumn("slice_start", F.explode("edges"))
    return cut.filter((F.col("slice_start") >= F.col("piece_start")) & (F.col("slice_start") < F.col("piece_end"))) \
        .drop("edges")


def run_window_reports(staged: DataFrame, windows: DataFrame) -> DataFrame:
    """The daily report of every run window, tagged with ``run_id``.

    ``staged`` must cover every window (stage the union of windows, or all of
    it): a trip's staging row does not depend on the window it is staged in,
    because all copies of a trip share its pickup time.
    """
    pieces = window_days(windows)
    edges = day_edges(pieces)
    sums = _partial_sums(with_slices(staged, edges), ["pickup_date", "slice_start", "taxi_type", "payment_type_name"])
    # Exploding windows into days multiplies rows in a way Spark's size
    # estimate does not see, so they meet the sums in a sort-merge join.
    slices = slices_of_pieces(pieces, edges).select("run_id", "pickup_date", "slice_start")
    return (slices.hint("merge").join(sums, ["pickup_date", "slice_start"])
                  .groupBy("run_id", "pickup_date", "taxi_type", "payment_type_name")
                  .agg(*_combined_sums()))


def dedup_latest_extraction(raw_trips: DataFrame) -> DataFrame:
    """The latest extracted copy of each raw trip over the whole table."""
    key = ["taxi_type", YELLOW_PICKUP, YELLOW_DROPOFF, GREEN_PICKUP, GREEN_DROPOFF,
           "PULocationID", "DOLocationID", "fare_amount"]
    return latest_per_key(raw_trips, key, "extracted_at")


# The same questions in plain SQL -------------------------------------------------

def staging_sql(start: str, end: str, all_taxi_types: bool = False, raw: str = "raw_trips") -> str:
    """Staging as plain SQL over a raw table and ``payment_types``."""
    if all_taxi_types:
        pickup = "coalesce(tpep_pickup_datetime, lpep_pickup_datetime)"
        dropoff = "coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime)"
    else:
        pickup, dropoff = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    return f"""
WITH cleaned AS (
  SELECT {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime,
         CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         taxi_type, CAST(payment_type AS INTEGER) AS payment_type_id, CAST(passenger_count AS INTEGER) AS passenger_count,
         trip_distance, fare_amount, total_amount, extracted_at
  FROM {raw}
  WHERE {pickup} >= TIMESTAMP '{start}' AND {pickup} < TIMESTAMP '{end}'
    AND {dropoff} IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND fare_amount >= 0
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY taxi_type, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
    ORDER BY extracted_at DESC NULLS LAST, payment_type_id ASC NULLS LAST, passenger_count ASC NULLS LAST,
             trip_distance ASC NULLS LAST, total_amount ASC NULLS LAST) AS rn
  FROM cleaned
)
SELECT r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id, r.dropoff_location_id, r.taxi_type,
       r.payment_type_id, coalesce(p.payment_type_name, 'unknown') AS payment_type_name, r.passenger_count,
       r.trip_distance, r.fare_amount, r.total_amount, r.extracted_at
FROM ranked r LEFT JOIN payment_types p ON r.payment_type_id = p.payment_type_id
WHERE rn = 1
"""


def staging_batch_sql(start: str, end: str) -> str:
    """Staging rows of a window before deduplication, as plain SQL."""
    return f"""
SELECT c.pickup_datetime, c.dropoff_datetime, c.pickup_location_id, c.dropoff_location_id, c.taxi_type,
       c.payment_type_id, coalesce(p.payment_type_name, 'unknown') AS payment_type_name, c.passenger_count,
       c.trip_distance, c.fare_amount, c.total_amount, c.extracted_at
FROM (SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
             CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
             taxi_type, CAST(payment_type AS INTEGER) AS payment_type_id,
             CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount, extracted_at
      FROM raw_trips
      WHERE tpep_pickup_datetime >= TIMESTAMP '{start}' AND tpep_pickup_datetime < TIMESTAMP '{end}'
        AND tpep_dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
        AND fare_amount >= 0) c
LEFT JOIN payment_types p ON c.payment_type_id = p.payment_type_id
"""


def delete_insert_sql(target: tuple[str, str], batch: tuple[str, str]) -> str:
    """Target staging rows whose key is not in the batch, plus every batch row."""
    return f"""
WITH target AS ({staging_sql(*target)}), batch AS ({staging_batch_sql(*batch)})
SELECT * FROM target t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.taxi_type = t.taxi_type AND b.pickup_datetime = t.pickup_datetime
                  AND b.dropoff_datetime = t.dropoff_datetime AND b.pickup_location_id = t.pickup_location_id
                  AND b.dropoff_location_id = t.dropoff_location_id AND b.fare_amount = t.fare_amount)
UNION ALL
SELECT * FROM batch
"""


def report_sql(start: str, end: str, all_taxi_types: bool = False, raw: str = "raw_trips") -> str:
    """The daily report as plain SQL over the staging query."""
    return f"""
WITH staged AS ({staging_sql(start, end, all_taxi_types, raw)})
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type_name, count(*) AS trip_count,
       coalesce(CAST(sum(CAST(fare_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_fare_amount,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_amount,
       coalesce(CAST(sum(CAST(trip_distance AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_trip_distance
FROM staged GROUP BY 1, 2, 3
"""


STAGING_TRIPS_SQL = staging_sql(*FULL_YEAR)
STAGING_ALL_TAXI_TYPES_SQL = staging_sql(*FULL_YEAR, all_taxi_types=True)
TRIPS_REPORT_SQL = report_sql(*FULL_YEAR)

RUN_WINDOW_REPORTS_SQL = f"""
WITH staged AS ({staging_sql('1900-01-01', '2200-01-01')})
SELECT w.run_id, CAST(s.pickup_datetime AS DATE) AS pickup_date, s.taxi_type, s.payment_type_name,
       count(*) AS trip_count,
       coalesce(CAST(sum(CAST(s.fare_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_fare_amount,
       coalesce(CAST(sum(CAST(s.total_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_amount,
       coalesce(CAST(sum(CAST(s.trip_distance AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_trip_distance
FROM run_windows w JOIN staged s
  ON s.pickup_datetime >= w.start_datetime AND s.pickup_datetime < w.end_datetime
GROUP BY 1, 2, 3, 4
"""

DEDUP_LATEST_EXTRACTION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY taxi_type, tpep_pickup_datetime, tpep_dropoff_datetime, lpep_pickup_datetime,
                 lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount
    ORDER BY extracted_at DESC NULLS LAST, VendorID ASC NULLS LAST, passenger_count ASC NULLS LAST,
             trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
             payment_type ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST,
             tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST,
             congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST, trip_type ASC NULLS LAST) AS rn
  FROM raw_trips)
WHERE rn = 1
"""


# Jobs over a folder of tables -------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "raw_trips"), read_table(spark, tables_dir, "payment_types")


def run_staging_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_trips(*_inputs(spark, tables_dir), *FULL_YEAR)


def run_staging_all_taxi_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_trips(*_inputs(spark, tables_dir), *FULL_YEAR, all_taxi_types=True)


def run_trips_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_report(staging_trips(*_inputs(spark, tables_dir), *FULL_YEAR))


def run_run_window_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, payments = _inputs(spark, tables_dir)
    windows = read_table(spark, tables_dir, "run_windows")
    bounds = windows.filter(F.col("end_datetime") > F.col("start_datetime")).agg(
        F.min("start_datetime").alias("lo"), F.max("end_datetime").alias("hi")).first()
    if bounds["lo"] is None:
        staged = staging_trips(raw, payments, "1970-01-01", "1970-01-01")
    else:
        staged = staging_trips(raw, payments, bounds["lo"], bounds["hi"])
    return run_window_reports(staged, windows)


def run_dedup_latest_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_latest_extraction(read_table(spark, tables_dir, "raw_trips"))
