"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.components import connected
from faregrid.llm.texts import map_texts, stored
from faregrid.session import new_run_dir
from faregrid.sources.tables import read_table

# Fingerprints that one task compares with each other at most; larger blocks are split and compared part by part.
PART = 2048
# Reference fingerprints whose distances are tabled.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: str, shingle: int) -> int:
    """Majority bits of the hashes of all shingles of a text, as a signed 64-bit number; 0 without words."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:] - 1
    ones = np.zeros(64, np.int64)
    for first in range(0, len(starts), 65536):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42)
                  for a, b in zip(starts[first:first + 65536].tolist(), ends[first:first + 65536].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def spanning_links(values: np.ndarray, ends: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Places of linked fingerprints, just enough of them to connect all that are linked within each group.

    ``ends[n]`` is where the group of place ``n`` ends. Pairs already
    connected are passed over. Of the others, a table of distances to the
    pivots discards those that differ by more than ``max_bits`` in any
    column, which no linked pair can; the rest are compared in full.
    """
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    leader, left, gap, found = np.arange(len(values)), np.arange(len(values)), 0, []
    while len(left):
        gap += 1
        left = left[left + gap < ends[left]]
        first = left[leader[left] != leader[left + gap]]
        first = first[np.abs(table[first] - table[first + gap]).max(axis=1, initial=0) <= max_bits]
        first = first[np.bitwise_count(values[first] ^ values[first + gap]) <= max_bits]
        for one in first.tolist():
            a, b = one, one + gap
            while leader[a] != a:
                a = leader[a]
            while leader[b] != b:
                b = leader[b]
            if a != b:
                leader[max(a, b)] = min(a, b)
                found.append((one, one + gap))
        while len(first) and (leader != leader[leader]).any():
            leader = leader[leader]
    return found


def _blocks(groups: DataFrame, max_bits: int) -> DataFrame:
    """Distinct fingerprints per block: two of ``max_bits + 2`` equal bands, which every linked pair shares somewhere.

    Blocks of one fingerprint are left out. Those above ``PART`` are dealt
    into parts, and each pair of parts is one row, so that no row and no task
    holds a whole large block.
    """
    bands = np.array_split(np.arange(64), max_bits + 2)
    masks = [sum(1 << int(bit) for bit in np.concatenate(pair)) for pair in combinations(bands, 2)]
    signed = [mask - 2**64 if mask >= 2**63 else mask for mask in masks]
    keys = groups.select("node", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(number).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
        for number, mask in enumerate(signed)])).alias("block"))
    sizes = keys.groupBy("block").count().filter("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    return (keys.join(sizes, "block")
            .select("block", "node", "fingerprint", own.alias("own"),
                    F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
            .groupBy("block", F.least("own", "other"), F.greatest("own", "other"))
            .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("fingerprints"))
            .select("nodes", "fingerprints"))


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64 bits) and ``component_id``, the smallest id reachable over links.

    Two documents are linked if their fingerprints differ in ``max_bits`` bits
    or fewer. Texts without words (null and empty ones too) have fingerprint
    0 and link like any other. Repeated rows come out repeated. Rows with a
    null id take the smallest id of their component, null if it has none.
    Other columns are not read. Copies meet in one row before the search, so
    its work depends on the distinct fingerprints.
    """
    folder = new_run_dir(documents.sparkSession, "near-duplicates")

    def read(texts: list[str]) -> list[pa.Array]:
        return [pa.array([fingerprint(text, shingle) for text in texts], pa.int64())]

    marked = stored(map_texts(documents, "fingerprint bigint", read), folder, "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    nodes = stored(groups.withColumn("node", F.col("fingerprint")), folder, "nodes")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, prints = batch.column(0).flatten(), batch.column(1).flatten()
            sizes = batch.column(0).value_lengths().to_numpy()
            found = spanning_links(prints.to_numpy().view(np.uint64), np.repeat(np.cumsum(sizes), sizes), max_bits)
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array([pair[side] for pair in found], pa.int64()))
                                              for side in (0, 1)], ["node", "other"])

    roots = connected(_blocks(nodes, max_bits).mapInArrow(link, "node bigint, other bigint"), folder)
    rooted = nodes.join(roots, "node", "left").select("fingerprint", "least_id", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    reached = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(reached, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
