"""Nested records into related tables with stable row ids.

A root record gets a text ``row_id`` hashed from its declared key, and each
element of a nested list becomes a child row carrying its parent's id and its
list position. Ids are computed from the data, never from
``monotonically_increasing_id``, so every evaluation of a plan (including a
task retried after an executor is lost) produces the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.operators.json_records import field


def stable_id(*parts: Column | str) -> Column:
    """A 32-hex-digit id from the given key parts (null parts are distinct from empty text)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    encoded = [F.coalesce(F.to_json(F.array(c.cast("string"))), F.lit("null")) for c in cols]
    return F.substring(F.sha2(F.concat_ws("\u0001", *encoded), 256), 1, 32)


def root_table(records: DataFrame, keep: Sequence[str], key: Sequence[str],
               scalars: Sequence[tuple[str, str]], record: str = "record") -> DataFrame:
    """``keep`` columns, ``row_id`` from ``key``, and one typed column per (field, type)."""
    cols = [field(F.col(record), name, data_type).alias(name) for name, data_type in scalars]
    return records.select(*keep, stable_id(*key).alias("row_id"), *cols)


def child_table(records: DataFrame, keep: Sequence[str], key: Sequence[str], list_field: str,
                element_fields: Sequence[tuple[str, str]], record: str = "record") -> DataFrame:
    """One row per element of ``list_field``: ``keep``, position, parent_row_id and element fields.

    A missing, null or empty list gives no rows; the parent stays in the root.
    """
    items = F.try_variant_get(F.col(record), f"$['{list_field}']", "array<variant>")
    exploded = records.select(*keep, stable_id(*key).alias("parent_row_id"),
                              F.posexplode(items).alias("position", "__element"))
    cols = [field(F.col("__element"), name, data_type).alias(name) for name, data_type in element_fields]
    return exploded.select(*keep, F.col("position").cast("int").alias("position"), "parent_row_id", *cols)
