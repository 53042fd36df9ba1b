"""The recurring load: append files that arrived since the last run.

A Structured Streaming query reads the landing folder as a file stream with
a declared schema and appends to a Parquet sink. The ``availableNow``
trigger processes everything that has arrived and then stops, so the query
can be scheduled like a batch job. Its checkpoint records which files were
read and the sink's commit log records which output files belong to a
committed batch, so each input file is processed exactly once across stops,
restarts and lost executors, and a run after the last file adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def ingest_new_files(spark: SparkSession, landing: str, schema: StructType | str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = 1000, file_format: str = "parquet") -> DataFrame:
    """Append every not-yet-seen file under ``landing`` to ``sink``; return the sink's rows.

    A large backlog is taken ``max_files_per_trigger`` files per micro-batch,
    each committed before the next starts, so a failure repeats one batch.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.load(landing).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()
    exception = query.exception()
    if exception is not None:
        raise RuntimeError(f"incremental load failed: {exception}")
    return read_sink(spark, sink, schema)


def read_sink(spark: SparkSession, sink: str, schema: StructType | str) -> DataFrame:
    """The committed rows of a streaming Parquet sink (uncommitted files are ignored)."""
    return spark.read.schema(schema).parquet(sink)
