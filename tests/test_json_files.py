"""JSON files read as records and typed."""

from __future__ import annotations

from pyspark.sql import functions as F

from faregrid.operators import json_records as jr
from faregrid.sources.json_files import json_documents, json_lines


def test_lines_and_documents(spark, tmp_path):
    # Made-up ride records in two layouts.
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.json").write_text('{"Fare_Amt": 2.5, "Passenger_Count": 1}\n\n{"Fare_Amt": 3}\n')
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "page-1.json").write_text('[{"Fare_Amt": 1.5}, {"Fare_Amt": 2}]')
    records = json_lines(spark, str(tmp_path / "lines"))
    schema = dict(jr.ordered_schema(jr.infer_types(records)))
    assert schema == {"Fare_Amt": "double", "Passenger_Count": "bigint"}
    docs = json_documents(spark, str(tmp_path / "docs"))
    items = docs.select(F.explode(F.try_variant_get("document", "$", "array<variant>")).alias("record"))
    assert sorted(r[0] for r in items.select(jr.field(F.col("record"), "Fare_Amt", "double")).collect()) == [1.5, 2.0]
