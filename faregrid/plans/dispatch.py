"""Merging the incremental loads of the dispatch API.

Each load of a fleet returns the trips changed since the one before, so a
trip comes again whenever it changes. The merged table keeps one version per
trip: the latest ``updated_at``, then the latest load. Versions are compared
by these values alone, so loads can be merged in any order and again.

A load counts only as a whole: one that lacks a page is left out and listed
with its missing pages. Page bodies are filtered, never shuffled; the merge
is a ``max_by`` per trip, combined before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators.joins import settle_if_small
from faregrid.operators.json_records import array_records, field
from faregrid.operators.landed import first_landings
from faregrid.operators.partitions import materialize
from faregrid.session import new_run_dir
from faregrid.sources.rest import fetch_loads
from faregrid.sources.rest import landed_pages as rest_pages
from faregrid.sources.tables import read_table

LOAD = ["fleet", "load_id"]
TRIP = ["fleet", "trip_id"]
RECORDS_PATH = ("data", "records")
TRIP_FIELDS = {
    "updated_at": ("updated_at", "timestamp_ntz"),
    "status": ("status", "string"),
    "vendor__code": (("vendor", "code"), "string"),
    "vendor__depot__zone_id": (("vendor", "depot", "zone_id"), "bigint"),
    "vendor__depot__label": (("vendor", "depot", "label"), "string"),
    "fare": ("fare", "double"),
}


def landed_pages(dispatch_pages: DataFrame) -> DataFrame:
    """The first successful landing of every page."""
    return first_landings(dispatch_pages.filter(F.col("status_code") == 200), [*LOAD, "page"])


def missing_pages(dispatch_pages: DataFrame) -> DataFrame:
    """(fleet, load_id, page) for every page an incomplete load lacks; page is null if it never gave a total."""
    total = F.try_variant_get(F.parse_json("body"), "$.pagination.total_pages", "int")
    present = landed_pages(dispatch_pages).select(*LOAD, "page", total.alias("total"))
    totals = present.groupBy(*LOAD).agg(F.max("total").alias("total"))
    loads = dispatch_pages.select(*LOAD).distinct().join(totals, LOAD, "left")
    numbers = F.when(F.col("total") > 0, F.sequence(F.lit(0), F.col("total") - 1))
    expected = loads.filter(F.col("total").isNull() | (F.col("total") > 0)) \
        .select(*LOAD, F.explode_outer(numbers).alias("page"))
    return expected.join(present.select(*LOAD, "page"), [*LOAD, "page"], "left_anti")


def trip_versions(dispatch_pages: DataFrame, missing: DataFrame) -> DataFrame:
    """(fleet, trip_id, version, record) for every record of the complete loads; greater versions are newer."""
    pages = landed_pages(dispatch_pages).join(settle_if_small(missing.select(*LOAD).distinct()), LOAD, "left_anti")
    # Pages past the end hold no part of the load.
    total = F.try_variant_get(F.parse_json("body"), "$.pagination.total_pages", "int")
    totals = settle_if_small(pages.groupBy(*LOAD).agg(F.max(total).alias("total")))
    pages = pages.join(totals, LOAD).filter(F.col("page").between(0, F.col("total") - 1))
    records = array_records(pages, keep=[*LOAD, "page"], path=RECORDS_PATH)
    version = F.struct(field(F.col("record"), "updated_at", "timestamp_ntz").alias("updated_at"),
                       "load_id", "page", "position")
    return records.select("fleet", field(F.col("record"), "trip_id", "bigint").alias("trip_id"),
                          version.alias("version"), "record").filter(F.col("trip_id").isNotNull())


def merge_versions(versions: DataFrame) -> DataFrame:
    """The newest version of each trip. Merge more loads by uniting their versions with an earlier result."""
    return versions.groupBy(*TRIP).agg(F.max_by(F.to_json("record"), "version").alias("record"),
                                       F.max("version").alias("version")) \
        .select(*TRIP, "version", F.parse_json("record").alias("record"))


def version_history(versions: DataFrame) -> DataFrame:
    """Every version of each trip with the time during which it was valid; the last one has no end.

    Unite the versions of more loads with earlier ones to go on with a history.
    """
    updated = F.col("version.updated_at")
    known = (versions.filter(updated.isNotNull()).groupBy(*TRIP, updated.alias("valid_from"))
             .agg(F.max_by(F.to_json("record"), "version").alias("record")).withColumn("record", F.parse_json("record")))
    by_trip = "OVER (PARTITION BY fleet, trip_id ORDER BY valid_from)"
    return known.select(*TRIP, F.expr(f"row_number() {by_trip}").alias("version_number"), "valid_from",
                        F.expr(f"lead(valid_from) {by_trip}").alias("valid_to"),
                        *[field(F.col("record"), *TRIP_FIELDS[name]).alias(name) for name in ("status", "vendor__code", "fare")])


def trip_rows(current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The merged trips as typed columns; nested fields are named with two underscores."""
    return current.select(*TRIP, *keep, *[field(F.col("record"), key, kind).alias(name)
                                          for name, (key, kind) in TRIP_FIELDS.items()])


def _elements(rows: DataFrame, source: str, key: str, keep: list[str], position: str, element: str) -> DataFrame:
    items = F.try_variant_get(F.col(source), f"$.{key}", "array<variant>")
    return rows.select(*keep, F.posexplode(items).alias(position, element))


def leg_rows(current: DataFrame) -> DataFrame:
    """One row per leg, with the leg's own object in ``leg``."""
    legs = _elements(current, "record", "legs", TRIP, "leg_position", "leg")
    return legs.select(*TRIP, "leg_position", field(F.col("leg"), "zone_id", "bigint").alias("zone_id"),
                       field(F.col("leg"), "miles", "double").alias("miles"), "leg")


def rider_rows(current: DataFrame) -> DataFrame:
    """One row per rider of every leg."""
    leg = [*TRIP, "leg_position", "zone_id", "miles"]
    riders = _elements(leg_rows(current), "leg", "riders", leg, "rider_position", "rider")
    return riders.select(*TRIP, "leg_position", "rider_position", "zone_id", "miles",
                         field(F.col("rider"), "name", "string").alias("name"),
                         field(F.col("rider"), "share", "double").alias("share"))


def tag_rows(current: DataFrame) -> DataFrame:
    tags = _elements(current, "record", "tags", TRIP, "tag_position", "tag")
    return tags.select(*TRIP, "tag_position", F.try_variant_get("tag", "$", "string").alias("tag"))


def merge_loads(dispatch_pages: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Merge every complete load and write the tables under ``folder``.

    ``trips`` and its child tables ``legs``, ``riders`` and ``tags`` (linked by
    fleet, trip and list positions) hold the current versions only;
    ``missing_pages`` lists what incomplete loads lack.
    """
    missing = materialize(missing_pages(dispatch_pages), f"{folder}/missing_pages")
    current = materialize(merge_versions(trip_versions(dispatch_pages, missing)), f"{folder}/versions")
    tables = {"trips": trip_rows(current), "legs": leg_rows(current).drop("leg"), "riders": rider_rows(current),
              "tags": tag_rows(current)}
    return {"missing_pages": missing} | {name: materialize(rows, f"{folder}/{name}") for name, rows in tables.items()}


# Fetching ------------------------------------------------------------------------

def load_changes(dispatch_pages: DataFrame, missing: DataFrame) -> DataFrame:
    """(fleet, load_id, records, new_trips, updated_trips) of every complete load, merged in order of load_id."""
    complete = landed_pages(dispatch_pages).join(settle_if_small(missing.select(*LOAD).distinct()), LOAD, "left_anti")
    body = F.parse_json("body")
    pages = complete.select(*LOAD, "page", F.try_variant_get(body, "$.pagination.total_pages", "int").alias("total"),
                            F.coalesce(F.size(F.try_variant_get(body, "$.data.records", "array<variant>")), F.lit(0)).alias("size"))
    totals = settle_if_small(pages.groupBy(*LOAD).agg(F.max("total").alias("last")))
    records = pages.join(totals, LOAD).groupBy(*LOAD).agg(
        F.coalesce(F.sum(F.when(F.col("page").between(0, F.col("last") - 1), F.col("size"))), F.lit(0)).alias("records"))

    time = F.max("version.updated_at").alias("time")
    before = "OVER (PARTITION BY fleet, trip_id ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    steps = trip_versions(dispatch_pages, missing).groupBy(*TRIP, F.col("version.load_id").alias("load_id")).agg(time) \
        .select(*LOAD, "time", F.expr(f"count(*) {before}").alias("earlier"), F.expr(f"max(time) {before}").alias("known"))
    later = F.col("time").isNotNull() & (F.col("known").isNull() | (F.col("time") > F.col("known")))
    changes = steps.groupBy(*LOAD).agg(F.count_if(F.col("earlier") == 0).alias("new_trips"),
                                       F.count_if((F.col("earlier") > 0) & later).alias("updated_trips"))
    return records.join(changes, LOAD, "left").na.fill(0, ["new_trips", "updated_trips"])


def sync_loads(spark: SparkSession, transport, url: str, loads: DataFrame, folder: str, **attempts) -> DataFrame:
    """Fetch the loads ``(fleet, load_id)``, merge the complete ones and report what each changed.

    ``url`` is asked with the parameters ``fleet``, ``load_id`` and ``page``.
    Responses are landed under ``folder``, where ``merge_loads`` also writes the
    trips. ``attempts`` says how failed requests are repeated (see
    ``rest.fetch_loads``). An incomplete load changes nothing.
    """
    wanted = [tuple(row) for row in loads.select(*LOAD).distinct().orderBy(*LOAD).collect()]
    failed = fetch_loads(spark, transport, url, {number: dict(zip(LOAD, load)) for number, load in enumerate(wanted)},
                         f"{folder}/landing", first_page=0, record_path=RECORDS_PATH, total_path=("pagination", "total_pages"),
                         **attempts)
    requests = spark.createDataFrame([(number, *load, failed[number]) for number, load in enumerate(wanted)],
                                     "number long, fleet string, load_id long, failed_page int")
    if not wanted:
        return requests.select(*LOAD, F.lit(True).alias("complete"), "failed_page",
                               *[F.lit(0).cast("long").alias(name) for name in ("records", "new_trips", "updated_trips")])
    responses = rest_pages(spark, f"{folder}/landing").withColumnRenamed("load_id", "number")
    pages = responses.join(F.broadcast(requests.drop("failed_page")), "number").drop("number")
    missing = merge_loads(pages, folder)["missing_pages"]
    changes = load_changes(pages, missing).withColumn("complete", F.lit(True))
    return requests.join(changes, LOAD, "left").select(
        *LOAD, F.coalesce("complete", F.lit(False)).alias("complete"), "failed_page",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("records", "new_trips", "updated_trips")])


# The same questions in plain SQL -------------------------------------------------

CURRENT_TRIPS_SQL = """
WITH ok AS (
  SELECT * FROM dispatch_pages WHERE status_code = 200
  QUALIFY row_number() OVER (PARTITION BY fleet, load_id, page ORDER BY fetched_at) = 1
), totals AS (
  SELECT fleet, load_id, max(CAST(json_extract(body, '$.pagination.total_pages') AS INTEGER)) AS total
  FROM ok GROUP BY ALL
), complete AS (
  SELECT fleet, load_id, any_value(total) AS total FROM ok JOIN totals USING (fleet, load_id)
  WHERE page BETWEEN 0 AND total - 1 GROUP BY ALL HAVING count(*) = any_value(total)
), records AS (
  SELECT fleet, load_id, page, i, json_extract(body, '$.data.records[' || i || ']') AS rec
  FROM ok JOIN complete USING (fleet, load_id),
       range(CAST(coalesce(json_array_length(body, '$.data.records'), 0) AS BIGINT)) r(i)
  WHERE page < total
), current AS (
  SELECT fleet, CAST(json_extract(rec, '$.trip_id') AS BIGINT) AS trip_id,
         CAST(json_extract_string(rec, '$.updated_at') AS TIMESTAMP) AS updated_at, rec
  FROM records WHERE json_extract_string(rec, '$.trip_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fleet, trip_id
                             ORDER BY updated_at DESC NULLS LAST, load_id DESC, page DESC, i DESC) = 1
)
"""

DISPATCH_TRIPS_SQL = CURRENT_TRIPS_SQL + """
SELECT fleet, trip_id, updated_at, json_extract_string(rec, '$.status') AS status,
       json_extract_string(rec, '$.vendor.code') AS vendor__code,
       CAST(json_extract(rec, '$.vendor.depot.zone_id') AS BIGINT) AS vendor__depot__zone_id,
       json_extract_string(rec, '$.vendor.depot.label') AS vendor__depot__label,
       CAST(json_extract(rec, '$.fare') AS DOUBLE) AS fare
FROM current
"""

SYNC_RUNS_SQL = CURRENT_TRIPS_SQL.rstrip() + """
, asked AS (
  SELECT DISTINCT fleet, load_id, total FROM dispatch_pages LEFT JOIN totals USING (fleet, load_id)
), gaps AS (
  SELECT fleet, load_id, min(n) AS page FROM asked, range(CAST(coalesce(total, 1) AS BIGINT)) r(n)
  WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.fleet = asked.fleet AND ok.load_id = asked.load_id AND ok.page = n)
  GROUP BY ALL
), steps AS (
  SELECT fleet, load_id, max(CAST(json_extract_string(rec, '$.updated_at') AS TIMESTAMP)) AS time,
         max(max(CAST(json_extract_string(rec, '$.updated_at') AS TIMESTAMP))) OVER earlier AS known,
         count(*) OVER earlier AS earlier
  FROM records WHERE json_extract_string(rec, '$.trip_id') IS NOT NULL
  GROUP BY fleet, load_id, json_extract_string(rec, '$.trip_id')
  WINDOW earlier AS (PARTITION BY fleet, json_extract_string(rec, '$.trip_id') ORDER BY load_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT fleet, load_id, total IS NOT NULL AND page IS NULL AS complete, CAST(page AS INTEGER) AS failed_page,
       (SELECT count(*) FROM records r WHERE r.fleet = a.fleet AND r.load_id = a.load_id) AS records,
       (SELECT count(*) FROM steps s WHERE s.fleet = a.fleet AND s.load_id = a.load_id AND earlier = 0) AS new_trips,
       (SELECT count(*) FROM steps s WHERE s.fleet = a.fleet AND s.load_id = a.load_id AND earlier > 0
        AND time IS NOT NULL AND (known IS NULL OR time > known)) AS updated_trips
FROM asked a LEFT JOIN gaps USING (fleet, load_id)
"""

TRIP_HISTORY_SQL = CURRENT_TRIPS_SQL.rstrip() + """
, versions AS (
  SELECT fleet, CAST(json_extract(rec, '$.trip_id') AS BIGINT) AS trip_id,
         CAST(json_extract_string(rec, '$.updated_at') AS TIMESTAMP) AS valid_from, rec
  FROM records WHERE json_extract_string(rec, '$.trip_id') IS NOT NULL AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fleet, trip_id, valid_from ORDER BY load_id DESC, page DESC, i DESC) = 1
)
SELECT fleet, trip_id, CAST(row_number() OVER trip AS INTEGER) AS version_number, valid_from, lead(valid_from) OVER trip AS valid_to,
       json_extract_string(rec, '$.status') AS status, json_extract_string(rec, '$.vendor.code') AS vendor__code,
       CAST(json_extract(rec, '$.fare') AS DOUBLE) AS fare
FROM versions WINDOW trip AS (PARTITION BY fleet, trip_id ORDER BY valid_from)
"""

DISPATCH_RIDERS_SQL = CURRENT_TRIPS_SQL + """
, legs AS (
  SELECT fleet, trip_id, i AS leg, json_extract(rec, '$.legs[' || i || ']') AS l
  FROM current, range(CAST(coalesce(json_array_length(rec, '$.legs'), 0) AS BIGINT)) r(i)
)
SELECT fleet, trip_id, CAST(leg AS INTEGER) AS leg_position, CAST(j AS INTEGER) AS rider_position,
       CAST(json_extract(l, '$.zone_id') AS BIGINT) AS zone_id, CAST(json_extract(l, '$.miles') AS DOUBLE) AS miles,
       json_extract_string(l, '$.riders[' || j || '].name') AS name,
       CAST(json_extract(l, '$.riders[' || j || '].share') AS DOUBLE) AS share
FROM legs, range(CAST(coalesce(json_array_length(l, '$.riders'), 0) AS BIGINT)) q(j)
"""


# Jobs over a folder of tables -------------------------------------------------

def _merged(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return merge_loads(read_table(spark, tables_dir, "dispatch_pages"), new_run_dir(spark, "dispatch"))


def run_dispatch_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the merged trips and their child tables, returns the trips."""
    return _merged(spark, tables_dir)["trips"]


def run_dispatch_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the merged trips and their child tables, returns the riders."""
    return _merged(spark, tables_dir)["riders"]


def run_trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the history of all dispatched trips and returns it."""
    pages, folder = read_table(spark, tables_dir, "dispatch_pages"), new_run_dir(spark, "dispatch-history")
    missing = materialize(missing_pages(pages), f"{folder}/missing_pages")
    return materialize(version_history(trip_versions(pages, missing)), f"{folder}/trip_history")
