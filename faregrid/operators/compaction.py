"""Rewriting a table that grew by many appends into few files, each with its own range of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators.materialize import PARTS_PER_FILE, write_files


def compact_by_time(spark: SparkSession, table: str, time: Column, path: str, files: int = 8) -> DataFrame:
    """Rewrite ``table`` as ``files`` files under ``path``, cut by ``time``, and list them.

    Readers of a short period then skip most files by their statistics. The
    table turns to the new files once all are written; the old ones stay for
    queries that still read them. Rows with equal times may be spread over
    neighbouring files, rows without a time over all of them, so no value
    makes a file large. One row per file: ``file_name``, ``row_count``,
    ``first_time``, ``last_time``.
    """
    rows = spark.table(table)
    # Times that cut the rows into many equal parts; a row without a time goes to one of them.
    cuts = rows.agg(F.percentile_approx(time, [n / 100 for n in range(101)], 1000)).first()[0] or [None]
    spread = F.xxhash64(*rows.columns)
    place = F.coalesce(time, F.element_at(F.array(*[F.lit(cut).cast("timestamp_ntz") for cut in cuts]),
                                          F.pmod(spread, F.lit(len(cuts))).cast("int") + 1))
    parts = rows.repartitionByRange(files * PARTS_PER_FILE, place, spread).sortWithinPartitions(place)
    write_files(parts, path, files)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))
