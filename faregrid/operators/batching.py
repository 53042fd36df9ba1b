"""Group keys into bounded request batches without a global ordering.

Numbering all keys in one sequence would send every key through a single
task. Instead keys are spread over hash buckets sized to hold a few dozen
batches each, numbered inside their bucket, and cut into batches of at most
``max_keys``. Every key lands in exactly one batch; at most one batch per
bucket is partly filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Batches per hash bucket: larger buckets fill batches better, smaller ones
# keep each bucket's sort small.
BATCHES_PER_BUCKET = 32


def key_batches(keys: DataFrame, key: str = "key", max_keys: int = 50) -> DataFrame:
    """Batches of distinct ``key`` values: (batch_keys, key_count), keys sorted and comma-joined."""
    if max_keys < 1:
        raise ValueError("max_keys must be at least 1")
    present = keys.select(F.col(key).alias("key")).filter(F.col("key").isNotNull())
    # Only the bucket count depends on the number of keys, so an estimate will do:
    # a HyperLogLog sketch is combined per partition and never shuffles the keys.
    estimate = present.agg(F.approx_count_distinct("key", 0.05)).first()[0] or 0
    buckets = max(1, estimate // (max_keys * BATCHES_PER_BUCKET))
    distinct = present.distinct()
    bucketed = distinct.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    numbered = bucketed.withColumn("batch", F.floor(rank / F.lit(max_keys)))
    return (numbered.groupBy("bucket", "batch")
                    .agg(F.array_join(F.array_sort(F.collect_list("key")), ",").alias("batch_keys"),
                         F.count(F.lit(1)).cast("int").alias("key_count"))
                    .select("batch_keys", "key_count"))
