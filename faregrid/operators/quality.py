"""Declared data-quality checks.

Every check returns rows ``(check_name, column_name, violations, passed)``
with ``passed = violations == 0``. Nulls violate only ``not_null`` and key
checks, and an empty table passes. Column checks of one kind are computed in
a single aggregation pass (one job, partial aggregation on every partition)
and turned into rows with ``unpivot``; only the small result rows reach the
Spark driver, and only when a caller asks whether the checks passed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

CHECK_DDL = "check_name STRING, column_name STRING, violations BIGINT, passed BOOLEAN"


class CheckFailed(RuntimeError):
    """Raised when a declared check finds violations."""


def _rows_from_counts(counts: DataFrame, check_name: str, columns: Sequence[str]) -> DataFrame:
    """One aggregated row with a BIGINT per column -> one check row per column."""
    long_form = counts.unpivot([], list(columns), "column_name", "violations")
    return long_form.select(F.lit(check_name).alias("check_name"), "column_name",
                            F.col("violations").cast("bigint").alias("violations"),
                            (F.col("violations") == 0).alias("passed"))


def _count_check(df: DataFrame, check_name: str, columns: Sequence[str], violation) -> DataFrame:
    aggs = [F.count_if(violation(F.col(f"`{c}`"))).cast("bigint").alias(c) for c in columns]
    return _rows_from_counts(df.agg(*aggs), check_name, columns)


def not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows where the column is null (NaN is a value, not a null)."""
    return _count_check(df, "not_null", columns or df.columns, lambda c: c.isNull())


def non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _count_check(df, "non_negative", columns, lambda c: c < 0)


def positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _count_check(df, "positive", columns, lambda c: c <= 0)


def accepted_values(df: DataFrame, allowed: dict[str, Iterable]) -> DataFrame:
    """Non-null values outside each column's list, compared exactly."""
    columns = list(allowed)
    aggs = [F.count_if(F.col(f"`{c}`").isNotNull() & ~F.col(f"`{c}`").isin(*list(allowed[c])))
            .cast("bigint").alias(c) for c in columns]
    return _rows_from_counts(df.agg(*aggs), "accepted_values", columns)


def unique(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-null values minus distinct non-null values, per column.

    Each column is its own aggregation so that no column multiplies the rows
    of another (as several distinct counts in one aggregate would).
    """
    columns = list(columns or df.columns)
    parts = [df.agg((F.count(F.col(f"`{c}`")) - F.count_distinct(F.col(f"`{c}`"))).cast("bigint").alias("v"))
               .select(F.lit(c).alias("column_name"), F.col("v").alias("violations"))
             for c in columns]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined.select(F.lit("unique").alias("check_name"), "column_name", "violations",
                           (F.col("violations") == 0).alias("passed"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], column_name: str | None = None) -> DataFrame:
    """Number of key values held by two or more rows (nulls group together)."""
    groups = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count(F.lit(1)).alias("n"))
    counted = groups.agg(F.count_if(F.col("n") > 1).cast("bigint").alias("violations"))
    return counted.select(F.lit("duplicate_keys").alias("check_name"),
                          F.lit(column_name).cast("string").alias("column_name"),
                          F.col("violations"), (F.col("violations") == 0).alias("passed"))


def primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key groups with more than one row plus rows with a null key part."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(f"`{k}`").isNull()
    groups = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.count(F.lit(1)).alias("n"), F.first(any_null).alias("null_key"))
    counted = groups.agg(
        (F.count_if(F.col("n") > 1) + F.sum(F.when(F.col("null_key"), F.col("n")).otherwise(0)))
        .cast("bigint").alias("violations"))
    counted = counted.select(F.coalesce(F.col("violations"), F.lit(0).cast("bigint")).alias("violations"))
    return counted.select(F.lit("primary_key").alias("check_name"), F.lit(",".join(keys)).alias("column_name"),
                          "violations", (F.col("violations") == 0).alias("passed"))


def declared_types(spark: SparkSession, df: DataFrame, declared: StructType | str) -> DataFrame:
    """One 'type' row per declared column: 1 if the stored type differs, else 0."""
    if isinstance(declared, str):
        declared = StructType.fromDDL(declared)
    stored: dict[str, DataType] = {f.name: f.dataType for f in df.schema.fields}
    rows = [("type", f.name, 0 if stored.get(f.name) == f.dataType else 1) for f in declared.fields]
    return spark.createDataFrame(rows, "check_name string, column_name string, violations bigint") \
        .withColumn("passed", F.col("violations") == 0)


def custom_scalar(spark: SparkSession, check_name: str, value: Column | DataFrame, expected) -> DataFrame:
    """Compare a one-row, one-column query with an expected value (null-safe)."""
    single = value if isinstance(value, DataFrame) else spark.range(1).select(value)
    first = single.columns[0]
    return single.select(F.lit(check_name).alias("check_name"),
                         F.col(first).cast("bigint").alias("value"),
                         F.lit(expected).cast("bigint").alias("expected"),
                         F.col(first).cast("bigint").eqNullSafe(F.lit(expected).cast("bigint")).alias("passed"))


def combine(*checks: DataFrame) -> DataFrame:
    result = checks[0]
    for check in checks[1:]:
        result = result.unionByName(check)
    return result


def require_passed(checks: DataFrame, what: str) -> list:
    """Evaluate check rows and raise ``CheckFailed`` if any failed; returns the rows."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        described = ", ".join(f"{r['check_name']}({r['column_name']})={r['violations']}" for r in failed)
        raise CheckFailed(f"{what}: {described}")
    return rows
