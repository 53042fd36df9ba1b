"""Benchmark passages in documents, found by SimHash windows of each item's size."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from faregrid.llm.texts import whole_texts
from faregrid.sources.tables import read_table

SHINGLE = 5
MIN_SIMILARITY = 0.8
# Windows as similar as MIN_SIMILARITY differ from their item in about 10 of 64 bits, closer ones in fewer. If at most
# RADIUS bits differ, one of BLOCKS equal blocks differs in RADIUS // BLOCKS bits or fewer.
RADIUS = 15
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
NEAR = np.array([sum(1 << bit for bit in flipped) for count in range(RADIUS // BLOCKS + 1)
                 for flipped in combinations(range(BLOCK_BITS), count)], np.uint64)
# Benchmark text that is searched for at a time, in bytes; it and its index are held by every task.
BENCHMARK_BYTES = 500_000

# Case and ASCII punctuation make no difference.
PLAIN = bytes(byte if byte >= 128 else ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(256))
QUICK_BITS = 22


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(PLAIN).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(b" ".join(words[n:n + size])) for n in range(len(words) - size + 1)], "<u8")


def quick_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A cheap number below ``2 ** QUICK_BITS`` per run of ``size`` words, from the words' own hashes."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[place:place + len(total)]
    return total >> np.uint64(64 - QUICK_BITS)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity: a shingle weighs as often as it occurs."""
    a, b = Counter(one.tolist()), Counter(other.tolist())
    return (a & b).total() / (a | b).total()


def window_prints(hashes: np.ndarray, width: int) -> np.ndarray:
    """SimHash fingerprints of all windows of ``width`` shingles."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate((np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)))
    return np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1, bitorder="little").view("<u8")[:, 0]


class Group:
    """Items of one length: ``width`` shingles of ``size`` words, with their fingerprints indexed by block."""

    def __init__(self, size: int, width: int, items: list[tuple[object, np.ndarray]]) -> None:
        self.size, self.width, self.items = size, width, items
        self.prints = np.array([window_prints(hashes, width)[0] for _, hashes in items], np.uint64)
        self.blocks = []
        for block in range(BLOCKS):
            # Every value that a near fingerprint may have in this block, with the item it is near to.
            values = (self._block(self.prints, block)[:, None] ^ NEAR).ravel()
            order = np.argsort(values, kind="stable")
            self.blocks.append((values[order], order // len(NEAR)))

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return (prints >> np.uint64(block * BLOCK_BITS)) & np.uint64(2**BLOCK_BITS - 1)

    def near(self, prints: np.ndarray) -> set[tuple[int, int]]:
        """``(window, item)`` of all fingerprints within the radius of an item's."""
        found = set()
        for block, (values, items) in enumerate(self.blocks):
            own = self._block(prints, block)
            first, last = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            windows = np.repeat(np.arange(len(prints)), last - first)
            places = np.arange(len(windows)) - np.repeat(np.cumsum(last - first) - last, last - first)
            close = np.bitwise_count(prints[windows] ^ self.prints[items[places]]) <= RADIUS
            found.update(zip(windows[close].tolist(), items[places][close].tolist()))
        return found


class Benchmark:
    """Items to search for. Texts without words are left out."""

    def __init__(self, rows: list[tuple[object, str]]) -> None:
        groups, words = defaultdict(list), [(item, split_words(text or "")) for item, text in rows]
        for item, own in words:
            if own:
                size = min(SHINGLE, len(own))
                groups[size, len(own) - size + 1].append((item, shingle_hashes(own, size)))
        self.groups = [Group(size, width, items) for (size, width), items in sorted(groups.items())]
        self.least = {group.size: group.width for group in reversed(self.groups)}
        self.known = {size: np.zeros(2**QUICK_BITS, bool) for size, _ in groups}
        for _, own in words:
            if own:
                size = min(SHINGLE, len(own))
                self.known[size][quick_hashes(word_hashes(own), size)] = True

    def search(self, text: str) -> list[tuple[object, float, int, int]]:
        """``(item, similarity, first word, words)`` of the most similar window for each item found.

        A window can only be similar enough if that share of its shingles
        occurs in some item, so fingerprints are made for such windows alone.
        """
        words, best = split_words(text), {}
        if not words:
            return []
        quick, shared = word_hashes(words), {}
        for size, known in self.known.items():
            hits = known[quick_hashes(quick, size)]
            if np.count_nonzero(hits) >= MIN_SIMILARITY * self.least[size]:
                shared[size] = np.concatenate(([0], np.cumsum(hits)))
        for group in self.groups if shared else []:
            counts = shared.get(group.size, [0])
            width = min(group.width, len(counts) - 1)
            if width < MIN_SIMILARITY * group.width or counts[-1] < MIN_SIMILARITY * group.width:
                continue
            starts = np.flatnonzero(counts[width:] - counts[:-width] >= MIN_SIMILARITY * group.width)
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1) if len(starts) else []:
                first = int(run[0])
                hashes = shingle_hashes(words[first:int(run[-1]) + width + group.size - 1], group.size)
                for place, item in group.near(window_prints(hashes, width)[run - first]):
                    start = int(run[place])
                    name, own = group.items[item]
                    alike = similarity(hashes[start - first:start - first + width], own)
                    if alike >= MIN_SIMILARITY:
                        found = (alike, -start, width + group.size - 1)
                        best[name] = max(best.get(name, found), found)
        return [(name, alike, -start, length) for name, (alike, start, length) in best.items()]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of benchmark passages in whole texts.

    One row per document row and item of which it holds a near copy: a window
    of the item's own length whose weighted 5-word shingles are at least 0.8
    similar. The benchmark is a set of queries: it is searched for in parts of
    bounded size, each against all documents, without a shuffle of these.
    Null or empty texts on either side match nothing, repeated items count
    once, repeated documents are each reported, other columns are not read.
    """
    spark, source = documents.sparkSession, whole_texts(documents)
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // BENCHMARK_BYTES + 1
    schema = StructType([StructField("doc_id", source.schema["doc_id"].dataType),
                         StructField("item_id", items.schema["item_id"].dataType)])
    schema = schema.add("similarity", "double").add("first_word", "long").add("n_words", "long")

    def searched(part: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast([tuple(row) for row in rows])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = Benchmark(sent.value)
            for batch in batches:
                places, found = [], []
                for place, text in enumerate(batch.column(1)):
                    for passage in wanted.search(text.as_py()):
                        places.append(place)
                        found.append(passage)
                columns = [[passage[n] for passage in found] for n in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(places, pa.int64())), pa.array(columns[0], item_type),
                     pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.int64()),
                     pa.array(columns[3], pa.int64())], schema.names)

        return source.mapInArrow(run, schema)

    item_type = to_arrow_type(schema["item_id"].dataType)
    return reduce(DataFrame.unionByName, [searched(part) for part in range(parts)])


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
