"""Typed reading of trip CSV text with a quarantine for bad lines.

Input is text: one row per line with its file, either from a table of landed
lines ``(file_path, line_number, line)`` or from CSV files (plain or gzip)
read as text. A trailing carriage return belongs to the line break. Blank
lines and lines equal to the header are skipped. A data line is valid when
it has exactly as many comma-separated fields as the header and every
non-empty field parses as its column's declared type; surrounding double
quotes are removed and empty fields are null.

Everything is column expressions (split, regex, ``try_*`` casts), so parsing
runs inside whole-stage code generation with no Python. Valid rows and
rejects come from one classification; ``ingest_lines`` writes both in a
single pass, partitioned by outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Headers of at most so many files are broadcast to the lines.
MAX_HEADERS = 10_000

# Declared columns of a green-trip CSV file, in header order, with their types.
GREEN_CSV_COLUMNS = [
    ("VendorID", "bigint"), ("lpep_pickup_datetime", "timestamp_ntz"), ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"), ("RatecodeID", "bigint"), ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"), ("passenger_count", "bigint"), ("trip_distance", "double"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("ehail_fee", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("payment_type", "bigint"), ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
]
GREEN_CSV_HEADER = ",".join(name for name, _ in GREEN_CSV_COLUMNS)
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
REJECT_FIELD_COUNT = "field_count"
REJECT_BAD_VALUE = "bad_value"


def parse_text(text: Column, data_type: str) -> Column:
    """Typed value of non-empty text, or null when it does not parse."""
    if data_type == "bigint":
        return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
    if data_type == "double":
        return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    if data_type == "timestamp_ntz":
        # Cast straight to a wall-clock time, so no session time zone can shift it.
        return F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))
    return text


def _parses(text: Column, kind: Column) -> Column:
    """Whether non-empty ``text`` parses as the type named by ``kind``."""
    return (F.when(kind == "bigint", text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull())
             .when(kind == "double", text.rlike(_DECIMAL_TEXT) & text.try_cast("double").isNotNull())
             .when(kind == "timestamp_ntz", text.rlike(_TIME_TEXT) & text.try_cast("timestamp_ntz").isNotNull())
             .otherwise(F.lit(True)))


def _unquoted(field: Column) -> Column:
    """``field`` without surrounding double quotes; most fields have none and skip the pattern."""
    return F.when(field.startswith('"'), F.regexp_replace(field, r'^"(.*)"$', "$1")).otherwise(field)


def _positions(header: Column, columns: list[tuple[str, str]]) -> Column:
    """Index in the header of each declared column, -1 for a column it lacks."""
    names = F.split(header, ",", -1)
    return F.array(*[(F.array_position(names, name) - 1).cast("int") for name, _ in columns])


def _kinds(header: Column, columns: list[tuple[str, str]]) -> Column:
    """Declared type of each field in the header's order, null for fields that no declared column takes."""
    names = F.split(header, ",", -1)
    declared = F.create_map(*[F.lit(text) for column in columns for text in column])
    return F.transform(names, lambda name, i: F.when(F.array_position(names, name) == i + 1, declared[name]))


def classify(lines: DataFrame, headers: DataFrame, columns: list[tuple[str, str]] = GREEN_CSV_COLUMNS,
             default_header: str = GREEN_CSV_HEADER, keep: Sequence[str] = ("file_path",)) -> DataFrame:
    """Data lines of ``lines`` (column ``line``) with ``outcome``, ``reason`` and typed columns.

    ``headers`` has the header text ``__header`` of each ``file_path``, other
    files have ``default_header``. Lines equal to the header are skipped; each
    declared column's field is taken at that column's position in the header.
    """
    # What follows from a header is worked out once per file, not per line.
    # Adaptive execution broadcasts these few rows at run time.
    header, default = F.coalesce("__header", F.lit("")), F.lit(default_header)
    layouts = headers.select("file_path", "__header", _positions(header, columns).alias("__positions"),
                             _kinds(header, columns).alias("__kinds"))
    text = F.regexp_replace(F.col("line"), "\r$", "")
    data = (lines.join(layouts, "file_path", "left").withColumn("clean_line", text)
                 .filter((F.trim(F.col("clean_line")) != "") & (F.col("clean_line") != F.coalesce("__header", default))))
    staged = data.select(*keep, "clean_line", F.split("clean_line", ",", -1).alias("__fields"),
                         F.coalesce("__positions", _positions(default, columns)).alias("__positions"),
                         F.coalesce("__kinds", _kinds(default, columns)).alias("__kinds"))
    # Filters on the outcome are pushed below these projections, where nothing
    # is shared between expressions: validity therefore splits the line once
    # and goes through its fields in the order of the file.
    any_bad = F.exists(F.zip_with(F.transform("__fields", _unquoted), "__kinds",
                                  lambda raw, kind: (raw != "") & ~_parses(raw, kind)),
                       lambda bad: F.coalesce(bad, F.lit(False)))
    reason = (F.when(F.size("__fields") != len(columns), F.lit(REJECT_FIELD_COUNT))
               .when(any_bad, F.lit(REJECT_BAD_VALUE)))
    staged = staged.select(
        *keep, "clean_line", reason.alias("reason"), (F.size("__fields") == len(columns)).alias("__count_ok"),
        *[_unquoted(F.get("__fields", F.get("__positions", F.lit(i)))).alias(f"__raw{i}") for i in range(len(columns))])
    classified = staged.select(
        *keep, "clean_line", "reason",
        *[F.when(F.col("__count_ok") & (F.col(f"__raw{i}") != ""), parse_text(F.col(f"__raw{i}"), kind)).alias(name)
          for i, (name, kind) in enumerate(columns)])
    return classified.withColumn("outcome", F.when(F.col("reason").isNull(), "valid").otherwise("reject"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of each file, carriage return removed."""
    return lines.filter(F.col("line_number") == 1).select(
        "file_path", F.regexp_replace(F.col("line"), "\r$", "").alias("__header"))


def classify_line_table(lines: DataFrame, columns: list[tuple[str, str]] = GREEN_CSV_COLUMNS) -> DataFrame:
    """Classify a table of landed lines; each file's line 1 is its header."""
    return classify(lines.filter(F.col("line_number") != 1), file_headers(lines), columns, default_header="",
                    keep=("file_path", "line_number"))


def valid_rows(classified: DataFrame, columns: list[tuple[str, str]] = GREEN_CSV_COLUMNS,
               keep: tuple[str, ...] = ("file_path", "line_number")) -> DataFrame:
    return classified.filter(F.col("outcome") == "valid").select(*keep, *[n for n, _ in columns])


def rejected_rows(classified: DataFrame, keep: tuple[str, ...] = ("file_path", "line_number")) -> DataFrame:
    return classified.filter(F.col("outcome") == "reject").select(
        *keep, F.col("clean_line").alias("line"), "reason")


def ingest_lines(classified: DataFrame, path: str,
                 columns: list[tuple[str, str]] = GREEN_CSV_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and rejects in one pass (partitioned by outcome); return both read back."""
    # Static overwrite replaces the whole folder, so an outcome absent from this run leaves nothing behind.
    classified.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(path)
    spark = classified.sparkSession
    stored = spark.read.parquet(path)
    return valid_rows(stored, columns), rejected_rows(stored)


def text_lines(spark: SparkSession, folder: str, pattern: str = "*.csv*") -> DataFrame:
    """(file_path, line) for every line of the files under ``folder`` whose names match ``pattern``."""
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).text(folder))
    return text.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def read_csv_text(spark: SparkSession, folder: str, columns: list[tuple[str, str]] = GREEN_CSV_COLUMNS,
                  pattern: str = "*.csv*") -> DataFrame:
    """Typed valid rows of CSV files (plain or gzip) under ``folder``, with their ``file_path``.

    Gzip files cannot be split, so each file is one task and many files give
    the parallelism. Lines are split on line feed only, so a carriage return
    stays in the line and is removed by the classifier. A file's header is the
    line that holds the declared names, in whatever order.
    """
    lines = text_lines(spark, folder, pattern)
    text = F.regexp_replace("line", "\r$", "")
    names = F.array(*[F.lit(name) for name in sorted(name for name, _ in columns)])
    # Few lines hold a column's name, so only these are taken apart.
    named = lines.filter(F.col("line").contains(columns[0][0]))
    headers = named.filter(F.array_sort(F.split(text, ",")) == names).groupBy("file_path").agg(F.min(text).alias("__header"))
    # There is one header a file; without the broadcast, every line would be shuffled to meet its own.
    if len(lines.inputFiles()) <= MAX_HEADERS:
        headers = F.broadcast(headers)
    return valid_rows(classify(lines, headers, columns, ",".join(name for name, _ in columns)), columns, keep=("file_path",))


def sizes_from_lines(lines: DataFrame) -> DataFrame:
    """Per file: bytes of its lines each followed by a line feed, and that size in MiB (2 places, half up)."""
    sizes = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"))
    mib = F.round(F.col("size_bytes").cast("decimal(20,0)") / F.lit(1048576), 2).cast("double")
    return sizes.select("file_path", "size_bytes", mib.alias("size_mib"))


def sizes_from_files(spark: SparkSession, folder: str, pattern: str = "*.csv*") -> DataFrame:
    """Uncompressed size of each text file (plain or gzip) under ``path``.

    Counts every line plus one line feed, so a file whose last line has no
    line feed is counted one byte long.
    """
    return sizes_from_lines(text_lines(spark, folder, pattern))


def exact_sizes_from_files(spark: SparkSession, folder: str, pattern: str = "*.csv*",
                           chunk_bytes: int = 8 << 20) -> DataFrame:
    """Exact uncompressed size of each file under ``folder``, counted by streaming it.

    Files are listed without reading them; each task then streams its files
    (decompressing gzip) in fixed-size chunks and counts bytes, so a file of
    any size is never held in memory.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", pattern).load(folder).select("path"))

    def count(batches):
        import gzip

        import pandas as pd
        from pyarrow import fs

        from faregrid.session import local_path
        for pdf in batches:
            sizes = []
            for path in pdf["path"]:
                local = local_path(path)
                filesystem, inner = fs.FileSystem.from_uri("file://" + local if local is not None else path)
                total = 0
                with filesystem.open_input_stream(inner, compression=None) as raw:
                    stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                    while chunk := stream.read(chunk_bytes):
                        total += len(chunk)
                sizes.append(total)
            yield pd.DataFrame({"file_path": pdf["path"], "size_bytes": sizes})

    sizes = listing.mapInPandas(count, "file_path string, size_bytes long")
    mib = F.round(F.col("size_bytes").cast("decimal(20,0)") / F.lit(1048576), 2).cast("double")
    return sizes.select("file_path", "size_bytes", mib.alias("size_mib"))
