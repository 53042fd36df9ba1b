"""Tables whose columns follow the JSON records of each load.

A load may bring keys that the table lacks, or values of another type. Columns
are then added or widened; they never narrow. Earlier rows are not rewritten:
whenever the columns change, a new part is started (``<table>_part_1``, ``_2``
and so on), and the table itself is a view that reads all parts in today's
types. The catalog keeps these types between loads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.names import name_mapping
from faregrid.operators.json_records import field, infer_types, ordered_schema

PARTS = "growing_table.parts"


def widen(stored: str | None, found: str) -> str:
    """The type that holds values of both: whole and other numbers give double, any other mix gives string."""
    if stored in (None, found):
        return found
    return "double" if {stored, found} == {"bigint", "double"} else "string"


def _read_parts(spark: SparkSession, table: str, parts: int, types: dict[str, str]) -> str:
    """SQL that reads the first ``parts`` parts with the columns ``types``."""
    selects = []
    for part in range(1, parts + 1):
        held = spark.table(f"{table}_part_{part}").columns
        columns = [f"CAST({f'`{name}`' if name in held else 'NULL'} AS {kind}) AS `{name}`" for name, kind in types.items()]
        selects.append(f"SELECT {', '.join(columns)} FROM {table}_part_{part}")
    return " UNION ALL ".join(selects)


def add_load(spark: SparkSession, table: str, records: DataFrame, load_column: str, load, order: Sequence[str] = (),
             rename: Callable[[str], str] = lambda key: key) -> list[tuple]:
    """Append the JSON objects in ``records.record`` (VARIANT) as the load ``load``; returns what it changed.

    One ``(load, column, old type or None, new type, earlier values)`` per
    column added or widened. New columns come in the ``order`` of their keys.
    A load that the table already holds changes nothing, so a load that failed
    is simply repeated. Whole numbers beyond 2**53 are rounded if their column
    becomes double. ``records`` are read twice, for their types and their values.
    """
    stored, parts = {}, 0
    if spark.catalog.tableExists(table):
        now = spark.table(table)
        if not now.filter(F.col(load_column) == F.lit(load)).isEmpty():
            return []
        stored = {column.name: column.dataType.simpleString() for column in now.schema if column.name != load_column}
        parts = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{PARTS}')").first()["value"])
    found = ordered_schema(infer_types(records), order)
    if not found:
        return []
    keys = {column: key for key, column in name_mapping([key for key, _ in found], rename)}
    types = stored | {column: widen(stored.get(column), kind) for column, (_, kind) in zip(keys, found)}
    changed = [column for column in types if types[column] != stored.get(column)]
    widened = [column for column in changed if column in stored]
    before = now.agg(*[F.count(f"`{column}`").alias(column) for column in widened]).first().asDict() if widened else {}

    values = [field(F.col("record"), keys[column], kind) if column in keys else F.lit(None).cast(kind)
              for column, kind in types.items()]
    rows = records.select(F.lit(load).alias(load_column), *[value.alias(column) for value, column in zip(values, types)])
    if changed:
        parts += 1
        rows.write.mode("overwrite").format("parquet").saveAsTable(f"{table}_part_{parts}")
        columns = {load_column: rows.schema[load_column].dataType.simpleString()} | types
        spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{PARTS}' = '{parts}') AS "
                  + _read_parts(spark, table, parts, columns))
    else:
        rows.write.insertInto(f"{table}_part_{parts}")
    return [(load, column, stored.get(column), types[column], before.get(column, 0)) for column in changed]
