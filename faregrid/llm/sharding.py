"""Shards of nearly equal size whose groups of equal texts stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.texts import stored
from faregrid.session import new_run_dir
from faregrid.sources.tables import read_table

# Bytes a row takes besides its text.
ROW_BYTES = 16
# Groups larger than 1/PIECES of a shard are scheduled one by one; smaller ones in as many bundles per shard.
# So the Spark driver schedules at most 2 * PIECES items per shard, whatever the input.
PIECES = 250
# Rows that one task numbers, about.
ROWS_PER_RUN = 100_000


def schedule(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """``(item, shard)``: items ``(item, size)``, largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(sizes, key=lambda pair: (-pair[1], pair[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((item, shard))
    return placed


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard) of every row.

    Rows of equal text form a group and share a shard, null texts counting as
    empty ones. Groups are scheduled by longest processing time: shard loads
    differ by at most the largest scheduled item. Repeated rows each get a
    slot; an empty table gives no rows; other columns are not read.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "shards")
    text = F.coalesce(documents["text"], F.lit(""))
    rows = stored(documents.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")), folder, "rows")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), folder, "groups")
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()

    # Items are large groups by their own key and bundles by number.
    large = F.col("size") * shards * PIECES > total
    bundles = shards * PIECES
    single = groups.filter(large).select("group", "size").collect()
    bundled = (groups.filter(~large).groupBy(F.pmod("group", F.lit(bundles)).alias("bundle"))
               .agg(F.sum("size").alias("size")).collect())
    items = [(number, row["size"]) for number, row in enumerate(single)]
    placed = dict(schedule(items + [(len(single) + row["bundle"], row["size"]) for row in bundled], shards))
    own = spark.createDataFrame([(row["group"], placed[number]) for number, row in enumerate(single)],
                                "group long, own_shard int")
    shared = spark.createDataFrame([(row["bundle"], placed[len(single) + row["bundle"]]) for row in bundled],
                                   "bundle long, bundle_shard int")
    dealt = (rows.withColumn("bundle", F.pmod("group", F.lit(bundles)))
             .join(F.broadcast(own), "group", "left").join(F.broadcast(shared), "bundle", "left")
             .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
             # Runs of a shard are numbered side by side; each begins where the earlier ones end.
             .withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(count // (shards * ROWS_PER_RUN) + 1))))
    lengths = dealt.groupBy("shard", "run").agg(F.count("*").alias("length"))
    before = lengths.select("shard", "run", F.expr(
        "coalesce(sum(length) OVER (PARTITION BY shard ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
        .alias("before"))
    place = F.expr("row_number() OVER (PARTITION BY shard, run ORDER BY doc_id, text_crc32)") - 1
    return (dealt.withColumn("place", place).join(before, ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    dealt = shard_documents(read_table(spark, tables_dir, "documents"), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
