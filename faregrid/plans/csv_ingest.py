"""Ingesting monthly green-trip CSV files: typed rows, quarantine and sizes.

The files arrive as landed text lines ``(file_path, line_number, line)``;
the same rules read gzip files directly (``sources.csv_lines.read_csv_text``).
``ingest_csv_trips`` writes the typed table and the quarantine of bad lines
in one pass. File sizes after decompression come from the line lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.session import new_run_dir
from faregrid.sources import csv_lines as cl
from faregrid.sources.tables import read_table


def csv_trips(lines: DataFrame) -> DataFrame:
    """Typed rows of every valid data line, with file_path and line_number."""
    return cl.valid_rows(cl.classify_line_table(lines))


def csv_trip_rejects(lines: DataFrame) -> DataFrame:
    """Every data line that fails the declared schema, with its reason."""
    return cl.rejected_rows(cl.classify_line_table(lines))


def ingest_csv_trips(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed table and the quarantine under ``path``; return both read back."""
    return cl.ingest_lines(cl.classify_line_table(lines), path)


def csv_uncompressed_size(lines: DataFrame) -> DataFrame:
    return cl.sizes_from_lines(lines)


# The same questions in plain SQL -------------------------------------------------

def _typed_sql(i: int, data_type: str) -> str:
    x = f"fs[{i + 1}]"
    if data_type == "bigint":
        return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
    if data_type == "double":
        return (f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({x} AS DOUBLE) END")
    if data_type == "timestamp_ntz":
        return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")
    return x


_N = len(cl.GREEN_CSV_COLUMNS)
_TYPED = ",\n       ".join(
    f"CASE WHEN n = {_N} AND fs[{i + 1}] <> '' THEN {_typed_sql(i, t)} END AS {name}"
    for i, (name, t) in enumerate(cl.GREEN_CSV_COLUMNS))
_BAD = " OR ".join(f"(fs[{i + 1}] <> '' AND ({_typed_sql(i, t)}) IS NULL)"
                   for i, (name, t) in enumerate(cl.GREEN_CSV_COLUMNS))

CSV_LINES_SQL = f"""
WITH l AS (SELECT file_path, line_number, regexp_replace(line, '\\r$', '') AS clean FROM trip_csv_lines),
h AS (SELECT file_path, clean AS header FROM l WHERE line_number = 1),
d AS (SELECT l.file_path, l.line_number, l.clean FROM l LEFT JOIN h ON l.file_path = h.file_path
      WHERE l.line_number <> 1 AND trim(l.clean) <> '' AND l.clean <> coalesce(h.header, '')),
f AS (SELECT file_path, line_number, clean, len(string_split(clean, ',')) AS n,
             list_transform(string_split(clean, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS fs FROM d),
c AS (SELECT *, CASE WHEN n <> {_N} THEN 'field_count' WHEN {_BAD} THEN 'bad_value' END AS reason FROM f)
"""

CSV_TRIPS_INGEST_SQL = CSV_LINES_SQL + f"""
SELECT file_path, line_number,
       {_TYPED}
FROM c WHERE reason IS NULL
"""

CSV_TRIP_REJECTS_SQL = CSV_LINES_SQL + """
SELECT file_path, line_number, clean AS line, reason FROM c WHERE reason IS NOT NULL
"""

CSV_UNCOMPRESSED_SIZE_SQL = """
SELECT file_path, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS size_bytes,
       CAST(round(CAST(sum(octet_length(encode(line)) + 1) AS DECIMAL(38,0)) / 1048576, 2) AS DOUBLE) AS size_mib
FROM trip_csv_lines GROUP BY file_path
"""


# Jobs over a folder of tables -------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_csv_lines")


def run_csv_trips_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the typed table and the quarantine, returns the typed table."""
    typed, _ = ingest_csv_trips(_lines(spark, tables_dir), new_run_dir(spark, "csv-ingest"))
    return typed


def run_csv_trip_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the typed table and the quarantine, returns the quarantine."""
    _, rejects = ingest_csv_trips(_lines(spark, tables_dir), new_run_dir(spark, "csv-ingest"))
    return rejects


def run_csv_uncompressed_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_uncompressed_size(_lines(spark, tables_dir))
