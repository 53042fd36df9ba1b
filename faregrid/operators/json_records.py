"""Records inside landed JSON responses, and their inferred column types.

Bodies are parsed once into Spark's ``VARIANT`` type (``parse_json``), which
keeps JSON numbers, strings, booleans and nulls apart, so type inference and
extraction run inside the JVM without Python. A response is turned into one
row per record: each element of a JSON array, or each value of a JSON object
(with its key).

Type inference is an aggregation over (key, value) pairs: every value is
classified, counts are combined per key (partial aggregation, a handful of
keys), and only the resulting schema, one row per key, is brought to the
Spark driver to build the typed projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that is read as a wall-clock time.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def array_records(df: DataFrame, body: str = "body", keep: Sequence[str] = (), path: Sequence[str] = ()) -> DataFrame:
    """One row per element of a JSON array: ``keep`` columns, ``position`` (0-based), ``record``.

    ``path`` names the keys that lead to the array; without it, the body is the array.
    """
    parsed = df.select(*keep, F.parse_json(F.col(body)).alias("__doc"))
    items = F.try_variant_get(F.col("__doc"), _path(path), "array<variant>")
    return parsed.select(*keep, F.posexplode(items).alias("position", "record"))


def object_records(df: DataFrame, body: str = "body", keep: Sequence[str] = (),
                   key_name: str = "key") -> DataFrame:
    """One row per entry of a JSON-object body: ``keep`` columns, ``key_name``, ``record``."""
    parsed = df.select(*keep, F.parse_json(F.col(body)).alias("__doc"))
    entries = F.try_variant_get(F.col("__doc"), "$", "map<string,variant>")
    return parsed.select(*keep, F.explode(entries).alias(key_name, "record"))


def _path(key: str | Sequence[str]) -> str:
    keys = [key] if isinstance(key, str) else key
    escaped = [part.replace("\\", "\\\\").replace("'", "\\'") for part in keys]
    return "$" + "".join(f"['{part}']" for part in escaped)


def field(record: Column, key: str | Sequence[str], data_type: str) -> Column:
    """Value of ``key`` (or of nested keys) in a variant object as ``data_type``; absent or null keys give null."""
    if data_type == "timestamp_ntz":
        # Text is cast straight to a wall-clock time: no session time zone can
        # shift it, and an impossible date gives null.
        text = F.try_variant_get(record, _path(key), "string")
        return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
    if data_type == "bigint":
        # A number with a fraction does not fit.
        whole = F.try_variant_get(record, _path(key), "bigint")
        return F.when(whole == F.try_variant_get(record, _path(key), "double"), whole)
    return F.try_variant_get(record, _path(key), data_type)


def infer_types(records: DataFrame, record: str = "record") -> DataFrame:
    """(key, data_type) for every key that is non-null in at least one record.

    'timestamp_ntz' if every non-null value is text of the form yyyy-MM-dd
    HH:mm:ss, 'bigint' if every value is a number written without fraction or
    exponent, 'double' if all are numbers and some are not, 'boolean' if all
    are true or false, otherwise 'string'.
    """
    entries = F.try_variant_get(F.col(record), "$", "map<string,variant>")
    pairs = records.select(F.explode(entries).alias("key", "value"))
    kind = F.schema_of_variant(F.col("value"))
    is_integer = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    is_number = is_integer | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    is_text = kind == "STRING"
    is_time_text = is_text & F.try_variant_get(F.col("value"), "$", "string").rlike(TIMESTAMP_TEXT)
    non_null = kind != "VOID"
    stats = pairs.groupBy("key").agg(
        F.count_if(non_null).alias("n"),
        F.count_if(is_integer).alias("n_int"),
        F.count_if(is_number).alias("n_num"),
        F.count_if(kind == "BOOLEAN").alias("n_bool"),
        F.count_if(is_time_text).alias("n_time"))
    n = F.col("n")
    data_type = (F.when(F.col("n_time") == n, "timestamp_ntz")
                  .when(F.col("n_int") == n, "bigint")
                  .when(F.col("n_num") == n, "double")
                  .when(F.col("n_bool") == n, "boolean")
                  .otherwise("string"))
    return stats.filter(n > 0).select("key", data_type.alias("data_type"))


def typed_columns(records: DataFrame, schema: Sequence[tuple[str, str]], record: str = "record",
                  rename: Callable[[str], str] = lambda k: k, keep: Sequence[str] = ()) -> DataFrame:
    """Project variant records to typed columns, one per (key, type) of ``schema``."""
    cols = [field(F.col(record), key, data_type).alias(rename(key)) for key, data_type in schema]
    return records.select(*keep, *cols)


def ordered_schema(inferred: DataFrame, preferred_order: Sequence[str] = ()) -> list[tuple[str, str]]:
    """Collect the (small) inferred schema, ordered by ``preferred_order`` then by key."""
    rank = {key: i for i, key in enumerate(preferred_order)}
    rows = [(r["key"], r["data_type"]) for r in inferred.collect()]
    return sorted(rows, key=lambda kv: (rank.get(kv[0], len(rank)), kv[0]))
