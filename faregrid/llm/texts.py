"""Helpers the text operators share: whole texts in Arrow batches, written intermediates, span columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def whole_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the whole text of every row; a null text counts as empty."""
    return documents.select("doc_id", F.coalesce(documents["text"], F.lit("")).alias("text"))


def map_texts(documents: DataFrame, columns: str, read: Callable[[list[str]], list[pa.Array]],
              rows: int = 500) -> DataFrame:
    """``doc_id`` plus the columns that ``read`` makes of up to ``rows`` texts at a time.

    Runs without a shuffle; a task holds one Arrow batch and the columns of one slice of it.
    """
    source = whole_texts(documents)
    added = StructType.fromDDL(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                yield pa.RecordBatch.from_arrays([part.column(0), *read(part.column(1).to_pylist())],
                                                 ["doc_id", *added.names])

    return source.mapInArrow(run, StructType([StructField("doc_id", source.schema["doc_id"].dataType), *added]))


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` under the run's shared folder and read it back, which cuts its lineage."""
    spark: SparkSession = df.sparkSession
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")


def span_list(spans: Column | str, kinds: list[str] | None = None) -> Column:
    """Spans, or those of some kinds, as ``kind:start:end`` joined by commas in their order."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(F.col(spans), lambda s: s["kind"] == kind)).cast("long")


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
