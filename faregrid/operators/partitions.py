"""Changing rows of a partitioned table by rewriting only the partitions involved.

Plain Parquet tables cannot be updated in place, and files cannot be
overwritten while they are being read. Each change therefore:

1. lists the partitions it touches (partition values only reach the Spark
   driver, never rows), among them those that hold older versions of rows
   which now belong elsewhere;
2. writes their new contents beside the old files, in a folder of its own;
3. points each partition in the catalog to its new files.

A failed write changes nothing, and a reader sees each partition as it was or
as it is now. Old files stay until the table is dropped, so queries that began
before can finish. Changes to several partitions are not one transaction: a
run that stops in step 3 is repeated, which gives the same rows. One writer
per table is assumed.

Null is a partition value like any other, and keys with nulls are equal if
their nulls are in the same places.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How the folder of rows without a partition value is named.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partitions that are pointed to new files at a time.
CATALOG_CALLS = 16


def create_partitioned_table(df: DataFrame, table: str, partition_column: str) -> DataFrame:
    """Create (or replace) a managed Parquet table partitioned by ``partition_column``.

    Rows are rebalanced by the partition column first, so each partition is
    written by few tasks (few files) while a very large partition is still
    split across several.
    """
    (df.hint("rebalance", partition_column).write.mode("overwrite").format("parquet")
       .partitionBy(partition_column).saveAsTable(table))
    return df.sparkSession.table(table)


def _spec(partition_column: str, value) -> str:
    text = "NULL" if value is None else "'" + str(value).replace("'", "''") + "'"
    return f"PARTITION (`{partition_column}` = {text})"


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return described.filter(F.col("col_name") == "Location").first()["data_type"].rstrip("/")


def in_partitions(partition_column: str, values: Iterable) -> Column:
    """Whether a row belongs to one of the partitions ``values``, null among them; files of others are not read."""
    values = set(values)
    among = F.col(partition_column).isin([value for value in values if value is not None])
    return among | F.col(partition_column).isNull() if None in values else among


def rewrite_partitions(spark: SparkSession, table: str, partition_column: str, touched: Iterable,
                       new_contents: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the ``touched`` partitions of ``table`` with ``new_contents(current rows of them)``.

    ``new_contents`` receives the table's rows restricted to the touched
    partitions and returns their complete new rows (same columns). Partitions
    it leaves empty are gone. Rows for other partitions are an error, as they
    would replace what those hold.
    """
    current = spark.table(table)
    touched = set(touched)
    if not touched:
        return current
    version = f"{_location(spark, table)}/_versions/{uuid.uuid4().hex}"
    rows = new_contents(current.filter(in_partitions(partition_column, touched))).select(*current.columns)
    rows.hint("rebalance", partition_column).write.partitionBy(partition_column).parquet(version)
    folders = partition_folders(spark.read.schema(current.schema).parquet(version))
    # From here on partitions go by their names, which are what folders and the catalog hold.
    names = {None if value is None else str(value) for value in touched}
    if not folders.keys() <= names:
        raise ValueError(f"{table}: new rows for partitions that are not rewritten: {folders.keys() - names}")

    known = names & set(table_partitions(spark, table, partition_column))
    emptied = known - folders.keys()
    # Dropping a partition deletes its files, so it first lets go of those that readers may still need.
    moved = {value: folders.get(value, f"{version}/emptied") for value in known}
    with ThreadPoolExecutor(CATALOG_CALLS) as calls:
        list(calls.map(lambda value: spark.sql(
            f"ALTER TABLE {table} {_spec(partition_column, value)} SET LOCATION '{moved[value]}'"), moved))
    added = " ".join(f"{_spec(partition_column, value)} LOCATION '{folders[value]}'" for value in folders.keys() - known)
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {added}")
    if emptied:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(_spec(partition_column, value) for value in emptied)}")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def with_keys_of(rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``keys`` occur in ``other``, or with ``left_anti`` those whose keys do not."""
    wanted = other.select(*[F.col(key).alias(f"__{key}") for key in keys])
    return rows.join(wanted, reduce(and_, [F.col(key).eqNullSafe(F.col(f"__{key}")) for key in keys]), how)


def partitions_holding(table: DataFrame, keys_of: DataFrame, keys: Sequence[str], partition_column: str) -> list:
    """Partitions of ``table`` with rows whose ``keys`` occur in ``keys_of``; only key columns are read."""
    return partition_values(with_keys_of(table.select(*keys, partition_column), keys_of, keys), partition_column)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` in the shared folder and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def partition_folders(files: DataFrame) -> dict[str | None, str]:
    """Folder of each partition, by its value as text, of ``files`` in one level of partitions.

    The list of files has it all, so no file is read.
    """
    folders = {unquote(file.rsplit("/", 1)[0]) for file in files.inputFiles()}
    values = {folder: unquote(folder.rsplit("/", 1)[1].split("=", 1)[1]) for folder in folders}
    return {None if value == NULL_PARTITION else value: folder for folder, value in values.items()}


def table_partitions(spark: SparkSession, table: str, partition_column: str) -> list[str | None]:
    """Partition values of a catalog table as text, from the catalog alone (no file is read)."""
    prefix = f"{partition_column}="
    values = [unquote(part[len(prefix):]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
              for part in row[0].split("/") if part.startswith(prefix)]
    return [None if value in (NULL_PARTITION, "null") else value for value in values]


def partition_values(df: DataFrame, partition_column: str) -> list:
    """Distinct partition values present in ``df``, null among them (a short list)."""
    return [row[0] for row in df.select(partition_column).distinct().collect()]
