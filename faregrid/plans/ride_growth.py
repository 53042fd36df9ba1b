"""Loading rides month by month into a table that grows with the records of the ride API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.names import snake_case_simple
from faregrid.operators.growing_table import add_load
from faregrid.plans.rides import RIDE_FIELDS

CHANGES = "load_month date, column_name string, old_type string, new_type string, values_before long"


def load_months(loads: DataFrame, table: str) -> DataFrame:
    """Add the loads ``(load_month, record)`` to ``table`` in order of month and list every change of its columns.

    ``record`` is the JSON text of one ride. Months come one after another, as
    each may change the columns that the next one finds.
    """
    spark, order = loads.sparkSession, [key for key, _ in RIDE_FIELDS]
    order += [snake_case_simple(key) for key in order]
    changes = []
    for (month,) in loads.select("load_month").distinct().orderBy("load_month").collect():
        records = loads.filter(F.col("load_month") == F.lit(month)).select(F.parse_json("record").alias("record"))
        changes += add_load(spark, table, records, "load_month", month, order, snake_case_simple)
    return spark.createDataFrame(changes, CHANGES)
