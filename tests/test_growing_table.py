"""Tables that grow with the records of each load. All records are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from faregrid.operators.growing_table import add_load, widen
from faregrid.operators.materialize import ensure_database
from faregrid.session import new_run_dir


def test_widening():
    assert [widen(None, "bigint"), widen("bigint", "double"), widen("double", "bigint"), widen("bigint", "boolean"),
            widen("string", "bigint"), widen("timestamp_ntz", "timestamp_ntz")] == [
        "bigint", "double", "double", "string", "string", "timestamp_ntz"]


def test_loads_add_and_widen_columns_and_keep_all_values(spark):
    folder = new_run_dir(spark, "growing-test")
    table = f"growing_test_{folder[-12:]}.things"
    ensure_database(spark, table.split(".")[0], f"{folder}/db")

    def load(number, *records):
        texts = spark.createDataFrame([(json.dumps(record),) for record in records], "text string")
        return add_load(spark, table, texts.select(F.parse_json("text").alias("record")), "load", number)

    assert load(1) == []
    assert load(1, {"a": 1, "b": "2024-01-01 00:00:00", "odd key": None}, {"a": 2}) == [
        (1, "a", None, "bigint", 0), (1, "b", None, "timestamp_ntz", 0)]
    assert load(2, {"a": 3}) == []
    assert load(3, {"a": 1.5, "odd key": True}, {}) == [(3, "a", "bigint", "double", 3), (3, "odd key", None, "boolean", 0)]
    assert load(3, {"a": "again"}) == []
    assert load(4, {"a": 7, "b": 8}) == [(4, "b", "timestamp_ntz", "string", 1)]
    assert load(5, {"a": "x"}) == [(5, "a", "double", "string", 5)]
    rows = spark.table(table).orderBy("load", F.col("a").desc_nulls_last()).collect()
    assert list(map(tuple, rows)) == [
        (1, "2", None, None), (1, "1", "2024-01-01 00:00:00", None), (2, "3", None, None), (3, "1.5", None, True),
        (3, None, None, None), (4, "7.0", "8", None), (5, "x", None, None)]
