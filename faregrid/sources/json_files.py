"""JSON files in a folder as rows of VARIANT records.

Two layouts: JSON lines (one record per line, split like any text file, so
large files are read by many tasks) and whole documents (one JSON value per
file, such as a saved API response, read one file per row). Records are then
typed with ``operators.json_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def json_lines(spark: SparkSession, folder: str, pattern: str = "*.json*") -> DataFrame:
    """(file_path, record) for every non-blank line of the matching files."""
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder))
    lines = text.filter(F.trim("value") != "")
    return lines.select(F.col("_metadata.file_path").alias("file_path"),
                        F.try_parse_json("value").alias("record"))


def json_documents(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """(file_path, document) with one parsed JSON value per matching file."""
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
            .option("wholetext", "true").text(folder))
    return text.select(F.col("_metadata.file_path").alias("file_path"),
                       F.try_parse_json("value").alias("document"))
