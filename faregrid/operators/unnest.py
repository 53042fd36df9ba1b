"""Splitting nested records into linked tables, whatever their structure.

One aggregation (``schema_of_variant_agg``) finds the structure of all
records: objects, lists and values at any depth. Fields of nested objects
become columns of the row they lie in; every list becomes a child table with
one row per element. Names are joined with two underscores. Only the
structure reaches the Spark driver, never rows.

Each row has ``_row_id``; a child row also has ``_parent_row_id`` and its
list ``_position``. Root ids must be stored with the records before they are
split, so that every table sees the same ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.operators.json_records import TIMESTAMP_TEXT, field

ROW_ID, PARENT_ID, POSITION = "_row_id", "_parent_row_id", "_position"
LINK_COLUMNS = (ROW_ID, PARENT_ID, POSITION)
VALUE_COLUMN = "value"


@dataclass(frozen=True)
class SplitTable:
    """A table name, its typed rows, and per column ``(name, type, filled)``; ``rows`` counts its rows."""

    name: str
    data: DataFrame
    columns: list[tuple[str, str, int]]
    rows: int


def structure(records: DataFrame, record: str = "record") -> T.DataType:
    """The merged structure of all records; values of mixed kinds are variants."""
    text = records.agg(F.schema_of_variant_agg(F.col(record))).first()[0]
    return T.DataType.fromDDL(re.sub(r"\bOBJECT<", "STRUCT<", text)) if text else T.NullType()


def _fields(data_type: T.DataType, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], T.DataType]]:
    """Every value and list of a row with the keys that lead to it; objects are entered."""
    if isinstance(data_type, T.StructType):
        for child in data_type.fields:
            yield from _fields(child.dataType, (*path, child.name))
    elif not isinstance(data_type, T.NullType):
        yield path, data_type


def _column_type(found: T.DataType, all_times: bool) -> str:
    if isinstance(found, T.LongType):
        return "bigint"
    if isinstance(found, (T.DecimalType, T.DoubleType, T.FloatType)):
        return "double"
    if isinstance(found, T.BooleanType):
        return "boolean"
    return "timestamp_ntz" if all_times else "string"


def split_tables(records: DataFrame, name: str, record: str = "record") -> Iterator[SplitTable]:
    """The table ``name`` of ``records`` (``_row_id`` and a variant), then its child tables at any depth."""
    yield from _split(records.select(ROW_ID, F.col(record).alias("record")), name, structure(records, record))


def _split(rows: DataFrame, name: str, found: T.DataType) -> Iterator[SplitTable]:
    links = [c for c in LINK_COLUMNS if c in rows.columns]
    fields = [(path, "__".join(path) or VALUE_COLUMN, kind) for path, kind in _fields(found)]
    values = [f for f in fields if not isinstance(f[2], T.ArrayType)]
    texts = [field(F.col("record"), path, "string") for path, _, _ in values]
    counts = rows.agg(F.count(F.lit(1)), *[F.count(text) for text in texts],
                      *[F.count_if(text.rlike(TIMESTAMP_TEXT)) for text in texts]).first()
    filled, times = counts[1:len(values) + 1], counts[len(values) + 1:]
    columns = [(column, _column_type(kind, isinstance(kind, T.StringType) and n == n_times), n)
               for (_, column, kind), n, n_times in zip(values, filled, times) if n]
    types = {column: kind for column, kind, _ in columns}
    data = rows.select(*links, *[field(F.col("record"), path, types[column]).alias(column)
                                 for path, column, _ in values if column in types])
    yield SplitTable(name, data, columns, counts[0])
    for path, column, kind in fields:
        if isinstance(kind, T.ArrayType):
            yield from _split(_elements(rows, path, column), f"{name}__{column}", kind.elementType)


def _elements(rows: DataFrame, path: Sequence[str], list_name: str) -> DataFrame:
    """One row per element of a list, linked to the row the list lies in."""
    items = rows.select(F.col(ROW_ID).alias(PARENT_ID),
                        F.posexplode(field(F.col("record"), path, "array<variant>")).alias(POSITION, "record"))
    return items.select(F.concat_ws("/", PARENT_ID, F.lit(list_name), POSITION).alias(ROW_ID), PARENT_ID, POSITION, "record")
