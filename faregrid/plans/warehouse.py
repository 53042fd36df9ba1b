"""Warehouse layouts and file-level operations on trip tables.

* external tables declared over existing Parquet files (no copy);
* Snappy Parquet copies registered as tables;
* yellow trips partitioned by drop-off date and bucketed on vendor, so a
  date filter reads only its partitions and a vendor filter one bucket;
* rewriting a table as a fixed number of similar files, and measuring a
  folder's files;
* loading a dataset chosen by suffix, counting rows in the same pass;
* uniting monthly files whose column types and sets drift;
* database and table lifecycle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructField, StructType)

from faregrid.functions.calendar import as_datetime, between_days
from faregrid.functions.names import name_mapping
from faregrid.operators.materialize import PARTS_PER_FILE, ensure_database, save_table, write_files
from faregrid.session import new_run_dir
from faregrid.sources.csv_lines import parse_text
from faregrid.sources.tables import YELLOW_COLUMNS, YELLOW_COLUMNS_DDL, YELLOW_DROPOFF, read_table, trips_of_type

BUCKETS = 4
VENDOR_RANGE = ("2024-03-01", "2024-03-15")


# Declared tables ----------------------------------------------------------------

def declare_external_table(spark: SparkSession, name: str, columns_ddl: str, location: str) -> DataFrame:
    """A table of the declared columns over the Parquet files at ``location``; nothing is copied."""
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING PARQUET LOCATION '{location}'")
    return spark.table(name)


def parquet_copy(df: DataFrame, name: str, location: str) -> DataFrame:
    """Copy a query result into a Snappy-compressed Parquet table at ``location``."""
    return save_table(df, name, location, mode="overwrite", compression="snappy")


def yellow_with_dropoff_date(raw_trips: DataFrame) -> DataFrame:
    """Yellow trips projected to the 19 file columns plus the calendar date of drop-off."""
    yellow = trips_of_type(raw_trips, "yellow").select(*YELLOW_COLUMNS)
    return yellow.withColumn("dropoff_date", F.to_date(YELLOW_DROPOFF))


def partitioned_bucketed(df: DataFrame, name: str, location: str, partition_column: str = "dropoff_date",
                         bucket_column: str = "VendorID", buckets: int = BUCKETS) -> DataFrame:
    """Write ``df`` partitioned by ``partition_column`` with ``buckets`` buckets on ``bucket_column``.

    Rows are first clustered by partition value with a rebalance hint:
    each task writes few partitions, and adaptive execution splits a date
    that holds a large share of the rows over several tasks instead of one.
    """
    clustered = df.hint("rebalance", partition_column)
    return save_table(clustered, name, location, partition_by=[partition_column],
                      bucket_by=(buckets, [bucket_column]))


def vendors_in_range_flat(yellow: DataFrame, first_day, last_day) -> DataFrame:
    """Distinct vendors whose drop-off date lies in [first_day, last_day], from the timestamps."""
    return yellow.filter(between_days(YELLOW_DROPOFF, first_day, last_day)).select("VendorID").distinct()


def vendors_in_range_partitioned(table: DataFrame, first_day, last_day) -> DataFrame:
    """The same answer from the partitioned table: the date filter prunes partitions."""
    first, last = as_datetime(first_day).date(), as_datetime(last_day).date()
    return table.filter(F.col("dropoff_date").between(F.lit(first), F.lit(last))).select("VendorID").distinct()


# Files --------------------------------------------------------------------------

def repartition_write(df: DataFrame, path: str, files: int = 4) -> DataFrame:
    """Write ``df`` as exactly ``files`` Parquet files of similar size (round-robin rows, dealt out in parts)."""
    write_files(df.repartition(files * PARTS_PER_FILE), path, files, mode="overwrite")
    return df.sparkSession.read.parquet(path)


def file_layout_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Data-file count, total and mean size, and row count of a Parquet folder.

    Files are listed, so those without rows count too; marker and hidden
    files are not data files and never appear.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").load(folder).select("length"))
    return listed.agg(F.count(F.lit(1)).cast("bigint").alias("file_count"),
                      F.sum("length").cast("bigint").alias("total_bytes"),
                      F.avg("length").alias("avg_file_bytes"),
                      F.lit(spark.read.parquet(folder).count()).cast("bigint").alias("row_count"))


SUPPORTED_SUFFIXES = (".parquet", ".csv")


def read_typed_csv(spark: SparkSession, path: str, min_fit: float = 0.9) -> DataFrame:
    """A CSV with a header, each column typed by its values; values that do not fit become null.

    A column is a number or time column if at least ``min_fit`` of its
    non-empty values are, so a stray ``N/A`` does not turn it into text.
    """
    text = spark.read.option("header", "true").csv(path)
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in text.columns]
    kinds = ["bigint", "double", "timestamp_ntz"]
    counts = iter(text.agg(*[F.count(value) for column in columns
                             for value in (column, *[parse_text(column, kind) for kind in kinds])]).first())
    typed = []
    for name, column, filled, whole, numbers, times in zip(text.columns, columns, counts, counts, counts, counts):
        fits = {"bigint": whole if whole == numbers else 0, "double": numbers, "timestamp_ntz": times}
        kind = next((kind for kind in kinds if filled and fits[kind] >= min_fit * filled), "string")
        typed.append(parse_text(column, kind).alias(name))
    return text.select(*typed)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its own schema, or CSV with its header and inferred types; other suffixes fail."""
    lowered = path.lower().rstrip("/")
    if lowered.endswith(".parquet"):
        return spark.read.parquet(path)
    if lowered.endswith(".csv"):
        return read_typed_csv(spark, path)
    raise ValueError(f"unsupported file type: {path} (expected one of {', '.join(SUPPORTED_SUFFIXES)})")


def ingest_dataset(spark: SparkSession, path: str, table_name: str, location: str) -> DataFrame:
    """Replace ``table_name`` with the dataset at ``path`` and report its row count.

    The suffix is checked before anything is written, so a rejected path
    leaves the table as it was. Rows are counted by an observation on the
    write itself, not by a second scan.
    """
    df = read_dataset(spark, path)
    observation = Observation("ingest")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    save_table(observed, table_name, location, mode="overwrite")
    rows = observation.get["rows"]
    return spark.createDataFrame([(table_name, rows)], "table_name string, row_count bigint")


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """A quoted lookup CSV with a header and inferred types. Only empty fields are null, so text such
    as 'N/A' stays text."""
    return (spark.read.option("header", "true").option("inferSchema", "true").option("quote", '"')
            .option("escape", '"').option("encoding", "UTF-8").csv(path))


# Schema drift -------------------------------------------------------------------

_NUMERIC_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4, DecimalType: 5, FloatType: 6,
                 DoubleType: 7}


def widen(left: DataType, right: DataType) -> DataType:
    """The narrowest type holding both: integers widen to longer ones, any numbers to double, else string."""
    if left == right:
        return left
    lrank, rrank = _NUMERIC_RANK.get(type(left)), _NUMERIC_RANK.get(type(right))
    if lrank and rrank:
        if lrank <= 4 and rrank <= 4:
            return left if lrank >= rrank else right
        return DoubleType()
    return StringType()


def united_schema(schemas: Sequence[StructType]) -> StructType:
    """Columns of all schemas by name (first-seen order, case-insensitive), types widened."""
    fields: dict[str, StructField] = {}
    for schema in schemas:
        for f in schema.fields:
            key = f.name.lower()
            if key in fields:
                fields[key] = StructField(fields[key].name, widen(fields[key].dataType, f.dataType), True)
            else:
                fields[key] = StructField(f.name, f.dataType, True)
    return StructType(list(fields.values()))


def union_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All rows of Parquet files whose schemas drift, united by column name.

    Files are grouped by schema (read from footers); each group is one scan,
    cast to the united schema, and the groups are appended. A missing column
    is null; no file is dropped for its schema.
    """
    groups: dict[str, list[str]] = {}
    schemas: dict[str, StructType] = {}
    for path in paths:
        schema = spark.read.parquet(path).schema
        groups.setdefault(schema.json(), []).append(path)
        schemas[schema.json()] = schema
    target = united_schema(list(schemas.values()))
    result = None
    for key, group in groups.items():
        present = {f.name.lower(): f.name for f in schemas[key].fields}
        scan = spark.read.parquet(*group)
        cols = [(F.col(f"`{present[f.name.lower()]}`") if f.name.lower() in present else F.lit(None))
                .cast(f.dataType).alias(f.name) for f in target.fields]
        part = scan.select(*cols)
        result = part if result is None else result.unionByName(part)
    return result


# Names --------------------------------------------------------------------------

def renamed_view(spark: SparkSession, source_table: str, view: str) -> DataFrame:
    """A view of ``source_table`` with snake-case column names; fails on collisions, copies nothing."""
    pairs = name_mapping(spark.table(source_table).columns)
    columns = ", ".join(f"`{source}` AS `{target}`" for source, target in pairs)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {source_table}")
    return spark.table(view)


def column_name_mapping(df: DataFrame) -> DataFrame:
    """(source_name, target_name) for every column; fails if two targets collide."""
    return df.sparkSession.createDataFrame(name_mapping(df.columns), "source_name string, target_name string")


# Lifecycle ----------------------------------------------------------------------

def table_lifecycle(spark: SparkSession, df: DataFrame, folder: str, database: str) -> DataFrame:
    """Create a layer database, select it, create and drop a table with a location, drop the database.

    Returns one row per step with what the catalog and the file system show
    afterwards; the dropped table's files stay.
    """
    steps = []
    ensure_database(spark, database, f"{folder}/{database}.db")
    steps.append(("create_database", database, spark.catalog.databaseExists(database)))
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    steps.append(("use_database", database, spark.catalog.currentDatabase() == database))
    location = f"{folder}/trips_files"
    save_table(df, "trips", location)
    steps.append(("create_table", f"{database}.trips", spark.catalog.tableExists("trips", database)))
    rows_before = spark.table(f"{database}.trips").count()
    spark.sql("DROP TABLE trips")
    steps.append(("drop_table", f"{database}.trips", not spark.catalog.tableExists("trips", database)))
    files_left = spark.read.parquet(location).count()
    steps.append(("files_remain", location, files_left == rows_before))
    spark.catalog.setCurrentDatabase(previous)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    steps.append(("drop_database", database, not spark.catalog.databaseExists(database)))
    return spark.createDataFrame(steps, "step string, object string, holds boolean")


# Jobs over a folder of tables -------------------------------------------------

def run_partitioned_bucketed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "partitioned")
    name = "trips_by_dropoff_" + folder.rsplit("-", 1)[-1]
    return partitioned_bucketed(yellow_with_dropoff_date(read_table(spark, tables_dir, "raw_trips")),
                                name, folder + "/table")


def run_vendors_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers from the partitioned table; the flat answer must agree (checked in tests)."""
    table = run_partitioned_bucketed_trips(spark, tables_dir)
    return vendors_in_range_partitioned(table, *VENDOR_RANGE)


def run_repartition_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_write(read_table(spark, tables_dir, "raw_trips"),
                             new_run_dir(spark, "repartitioned") + "/trips", 4)


def run_normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the raw table, renames its columns through a view, returns the mapping."""
    folder = new_run_dir(spark, "names")
    suffix = folder.rsplit("-", 1)[-1]
    ensure_database(spark, f"names_{suffix}", folder)
    spark.catalog.createTable(f"names_{suffix}.raw_trips", path=f"{tables_dir.rstrip('/')}/raw_trips.parquet",
                              source="parquet")
    renamed_view(spark, f"names_{suffix}.raw_trips", f"names_{suffix}.raw_trips_snake")
    return column_name_mapping(read_table(spark, tables_dir, "raw_trips"))


def run_table_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "lifecycle")
    database = "lifecycle_" + folder.rsplit("-", 1)[-1]
    yellow = trips_of_type(read_table(spark, tables_dir, "raw_trips"), "yellow").select(*YELLOW_COLUMNS)
    return table_lifecycle(spark, yellow, folder, database)


VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM raw_trips
WHERE taxi_type = 'yellow'
  AND tpep_dropoff_datetime >= TIMESTAMP '2024-03-01' AND tpep_dropoff_datetime < TIMESTAMP '2024-03-16'
"""

PARTITIONED_BUCKETED_TRIPS_SQL = f"""
SELECT {', '.join(YELLOW_COLUMNS)}, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM raw_trips WHERE taxi_type = 'yellow'
"""

REPARTITION_WRITE_SQL = "SELECT * FROM raw_trips"

NORMALIZE_COLUMN_NAMES_SQL = r"""
SELECT column_name AS source_name,
       lower(regexp_replace(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\1_\2', 'g'),
                            '([A-Z])([A-Z][a-z])', '\1_\2', 'g')) AS target_name
FROM (DESCRIBE raw_trips)
"""

YELLOW_TABLE_DDL = YELLOW_COLUMNS_DDL
