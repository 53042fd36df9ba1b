"""Loading JSON files into tables without declaring their structure.

The records lie in a list under a given path of each document. They are
stored once with a row id; then every nested list becomes a linked child
table and every table is written with inferred column types (see
``operators.unnest``). New keys or deeper lists need no change here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators.json_records import field
from faregrid.operators.partitions import materialize
from faregrid.operators.unnest import ROW_ID, split_tables
from faregrid.sources.json_files import json_lines


def load_json_tables(spark: SparkSession, files: str, records_path: Sequence[str], root: str, folder: str,
                     pattern: str = "*.json*") -> DataFrame:
    """Write the tables of all JSON documents (one per line) of ``files`` as ``folder/<table>``.

    Files count if their name matches ``pattern``.
    Returns a list of their columns: table_name, column_name, data_type,
    filled (values that are not null) and table_rows. Columns without any
    value are left out.
    """
    documents = json_lines(spark, files, pattern)
    records = documents.select(F.explode(field(F.col("record"), records_path, "array<variant>")).alias("record"))
    stored = materialize(records.select(F.expr("uuid()").alias(ROW_ID), "record"), f"{folder}/_records")
    listing = []
    for table in split_tables(stored, root):
        table.data.write.mode("overwrite").parquet(f"{folder}/{table.name}")
        listing += [(table.name, *column, table.rows) for column in table.columns]
    return spark.createDataFrame(
        listing, "table_name string, column_name string, data_type string, filled long, table_rows long")
