"""Writing tables: replace, append with new columns, copies, layouts.

Tables are Parquet at an explicit location, optionally registered in the
catalog. A location is always given by the caller, normally a folder under
the shared ``spark.checkpoint.dir`` (see ``faregrid.session``), so every
executor can read what another wrote, and a lost executor loses nothing that
has been written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faregrid.session import new_run_dir

# Parts that make up a file of a fixed number of files; each is dealt out and sorted by a task of its own.
PARTS_PER_FILE = 8


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    # Partition columns are read back from folder names, so restore the column order.
    return df.sparkSession.read.parquet(path).select(*df.columns)


def save_table(df: DataFrame, name: str, path: str, mode: str = "overwrite",
               partition_by: Sequence[str] | None = None, bucket_by: tuple[int, Sequence[str]] | None = None,
               compression: str | None = None) -> DataFrame:
    """Write ``df`` as a catalog table ``name`` whose files live at ``path``."""
    writer = df.write.mode(mode).format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[0], *bucket_by[1])
    if compression:
        writer = writer.option("compression", compression)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def even_runs(sizes: Sequence[int], runs: int) -> list[tuple[int, int]]:
    """Cut a list into ``runs`` runs of neighbours, none empty, with sums as equal as may be: (start, end) of each."""
    runs, sums, cuts = min(runs, len(sizes)), [0, *accumulate(sizes)], [0]
    for run in range(1, runs):
        possible = range(cuts[-1] + 1, len(sizes) - runs + run + 1)
        cuts.append(min(possible, key=lambda cut: abs(sums[cut] * runs - sums[-1] * run)))
    return list(pairwise([*cuts, len(sizes)])) if sizes else []


def write_files(parts: DataFrame, path: str, files: int, mode: str = "errorifexists") -> None:
    """Write the partitions of ``parts`` as ``files`` Parquet files of similar row counts, keeping their order.

    One task writes a file, so with few files each task has much to read.
    ``parts`` should therefore have ``PARTS_PER_FILE`` partitions for each
    file: these are stored first, and the task of a file then only copies
    its stored parts one after another. It reads them as compressed columns,
    a fraction of what the same rows take in a shuffle, and holds no rows.
    The stored parts are dropped at the end.
    """
    spark = parts.sparkSession
    folder = new_run_dir(spark, "file-parts")
    database = "file_parts_" + folder.rsplit("-", 1)[-1]
    ensure_database(spark, database, folder)
    try:
        parts.write.format("parquet").option("compression", "zstd").saveAsTable(f"{database}.parts")
        stored = spark.table(f"{database}.parts")
        counts = stored.groupBy(F.col("_metadata.file_name").alias("name")).count().collect()
        # Names hold the partition's number, with more digits from 100,000 on.
        counts.sort(key=lambda row: (len(row["name"]), row["name"]))
        # A union of nothing but single partitions may become one partition; with this empty frame it stays apart.
        rows = spark.range(0).select(*[F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
                                       for field in stored.schema])
        for start, end in even_runs([count for _, count in counts], files):
            of_file = [spark.read.schema(stored.schema).parquet(f"{folder}/parts/{name}")
                       for name, _ in counts[start:end]]
            rows = rows.union(reduce(DataFrame.union, of_file).coalesce(1))
        rows.write.mode(mode).parquet(path)
    finally:
        spark.sql(f"DROP DATABASE `{database}` CASCADE")


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name (case-insensitive), casting and null-filling."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        value = F.col(f"`{source}`") if source else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_by_name(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to catalog table ``table`` by column name.

    Columns the target lacks are first added to it (``ALTER TABLE ADD
    COLUMNS``, existing rows read them as null); columns the batch lacks are
    filled with null. Duplicates are kept.
    """
    target_cols = {f.name.lower(): f for f in spark.table(table).schema.fields}
    new_fields = [f for f in batch.schema.fields if f.name.lower() not in target_cols]
    if new_fields:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({ddl})")
    schema = spark.table(table).schema
    conform(batch, schema).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)
