"""Audit of re-extracted trips: how much each extraction batch was superseded or corrected.

A trip loaded again by a later batch supersedes its earlier copies; when the
later copy carries a different payment type, tip or total, the earlier copy
was corrected. Per ``extracted_at`` batch the job counts rows, superseded
rows and corrected rows.

The latest copy of each trip comes from the same deduplication the staging
layer uses (limited per key before its shuffle). It is joined back to every
raw row on the trip key with null-safe equality; adaptive execution splits a
key that holds a large share of the rows across several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.plans.checks import RAW_TRIP_KEY
from faregrid.plans.staging import DEDUP_LATEST_EXTRACTION_SQL, dedup_latest_extraction
from faregrid.sources.tables import read_table

CORRECTED_COLUMNS = ["payment_type", "tip_amount", "total_amount"]


def extraction_corrections(raw_trips: DataFrame) -> DataFrame:
    latest = dedup_latest_extraction(raw_trips).select(
        *[F.col(k).alias(f"l_{k}") for k in RAW_TRIP_KEY],
        F.col("extracted_at").alias("latest_at"),
        *[F.col(c).alias(f"l_{c}") for c in CORRECTED_COLUMNS])
    same_key = reduce(lambda a, b: a & b, [raw_trips[k].eqNullSafe(latest[f"l_{k}"]) for k in RAW_TRIP_KEY])
    joined = raw_trips.select(*RAW_TRIP_KEY, "extracted_at", *CORRECTED_COLUMNS).join(latest, same_key)
    superseded = ~F.col("extracted_at").eqNullSafe(F.col("latest_at"))
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"l_{c}")) for c in CORRECTED_COLUMNS])
    return (joined.groupBy("extracted_at")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(superseded).alias("superseded_rows"),
                       F.count_if(superseded & changed).alias("corrected_rows"))
                  .orderBy(F.col("extracted_at").asc_nulls_last()))


def _key_match(left: str, right: str) -> str:
    return " AND ".join(f"{left}.{k} IS NOT DISTINCT FROM {right}.{k}" for k in RAW_TRIP_KEY)


def _corrections_sql() -> str:
    changed = " OR ".join(f"r.{c} IS DISTINCT FROM l.{c}" for c in CORRECTED_COLUMNS)
    return f"""
WITH latest AS ({DEDUP_LATEST_EXTRACTION_SQL})
SELECT r.extracted_at, count(*) AS rows,
       count(*) FILTER (WHERE r.extracted_at IS DISTINCT FROM l.extracted_at) AS superseded_rows,
       count(*) FILTER (WHERE r.extracted_at IS DISTINCT FROM l.extracted_at AND ({changed})) AS corrected_rows
FROM raw_trips r JOIN latest l ON {_key_match('r', 'l')}
GROUP BY r.extracted_at ORDER BY r.extracted_at ASC NULLS LAST
"""


EXTRACTION_CORRECTIONS_SQL = _corrections_sql()


def run_extraction_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction_corrections(read_table(spark, tables_dir, "raw_trips"))
