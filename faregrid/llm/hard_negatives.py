"""Hard negatives: rows of another label that score close below an anchor's best matches.

Each positive of an anchor allows negatives up to a share of its own score.
These upper limits cut the scores into disjoint slots. A slot's first few rows
are all that any limit above it can need, so:

* every task keeps the first few rows per slot of the rows it has seen;
* a window function merges them over tasks;
* going through the slots from the lowest up, merging each into what came
  before, gives the answer for every limit, however much their ranges overlap.

Scores are exact: components are whole numbers, and sums of their products are
made in a number type that holds them. Anchors are compared with all rows, in
tiles of bounded size that are shuffled to tasks of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.texts import stored
from faregrid.session import new_run_dir

# Rows, and anchors, of a tile at most, about.
TILE = 1 << 16
# Scores that a task holds at a time.
SCORES = 1 << 21
# Components are cut off here, so that sums of 2048 products fit 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, label, vector)`` with components ``floor(scale * x)``; one row per id, without unusable rows."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.lit(-1.0 * LARGEST), F.least(F.lit(1.0 * LARGEST), x.cast("double") * scale))).cast("int"))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.*"))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; missing components at their ends are zero."""
    flat = vectors.combine_chunks()
    lengths = flat.value_lengths().to_numpy()
    filled = np.zeros((len(flat), width), np.int64)
    filled[np.arange(width) < lengths[:, None]] = flat.flatten().to_numpy()
    return filled


def scores_of(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices."""
    largest = int(np.abs(one).max(initial=0)) * int(np.abs(other).max(initial=0)) * max(one.shape[1], 1)
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return (one.astype(kind) @ other.astype(kind).T).astype(np.int64)


def first_per_key(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of every key, equal scores by smaller id."""
    order = np.lexsort((ids, -scores, keys))
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order))) < count]


def _tiles(rows: DataFrame, anchors: DataFrame, search, columns: str) -> DataFrame:
    """``search(anchor table, row table)`` for every tile, as columns ``columns``."""
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    n_rows = max(rows.count() // TILE + 1, tasks)
    n_anchors = anchors.count() // TILE + 1

    def dealt(side: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        return side.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)).groupBy("row_tile", "anchor_tile")

    return dealt(anchors, "anchor_tile", n_anchors, "row_tile", n_rows).cogroup(
        dealt(rows, "row_tile", n_rows, "anchor_tile", n_anchors)).applyInArrow(search, columns)


def _compare(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of a few anchors at a time with all rows."""
    widths = [int(np.max(side["vector"].combine_chunks().value_lengths().to_numpy(), initial=0)) for side in (anchors, rows)]
    own, other = (matrix(side["vector"], max(widths)) for side in (anchors, rows))
    step = max(SCORES // max(len(other), 1), 1)
    for first in range(0, len(own) if len(other) else 0, step):
        part = slice(first, first + step)
        yield part, scores_of(own[part], other)


LEAST = np.iinfo(np.int64).min


def kth_highest(scores: np.ndarray, count: int) -> np.ndarray:
    """The ``count``-th highest score of each row, as a column; the least number if there are fewer."""
    if scores.shape[1] < count:
        return np.full((len(scores), 1), LEAST)
    return np.partition(scores, scores.shape[1] - count, axis=1)[:, -count, None]


def nearest_positives(rows: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """``(anchor_id, positive_id, score)``: the ``count`` best other rows of each anchor's label."""
    def search(near: pa.Table, far: pa.Table) -> pa.Table:
        anchor_ids, ids = near["vec_id"].to_numpy(), far["vec_id"].to_numpy()
        own, labels = near["label"].to_numpy(), far["label"].to_numpy()
        found = [np.zeros((3, 0), np.int64)]
        for part, scores in _compare(near, far):
            scores[(own[part, None] != labels) | (anchor_ids[part, None] == ids)] = LEAST
            anchor, row = np.nonzero((scores >= kth_highest(scores, count)) & (scores > LEAST))
            kept = first_per_key(anchor, scores[anchor, row], ids[row], count)
            found.append(np.array([anchor_ids[part][anchor[kept]], ids[row[kept]], scores[anchor, row][kept]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "score"])

    merged = _tiles(rows, anchors, search, "anchor_id long, positive_id long, score long")
    place = F.expr("row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, positive_id)")
    return merged.withColumn("place", place).filter(F.col("place") <= count).drop("place")


def slot_winners(rows: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """``(anchor_id, slot, score, negative_id)``: the first ``count`` rows of another label in each slot of an anchor.

    ``anchors`` also has ``limits``, the distinct upper limits from the
    highest down, and ``floor``, a score below which no row is needed. Slot
    ``n`` reaches from limit ``n`` down to the next one, the last to the floor.
    """
    def search(near: pa.Table, far: pa.Table) -> pa.Table:
        anchor_ids, ids = near["vec_id"].to_numpy(), far["vec_id"].to_numpy()
        own, labels, floors = near["label"].to_numpy(), far["label"].to_numpy(), near["floor"].to_numpy()
        limits = near["limits"].to_pylist()
        longest = max(map(len, limits), default=1)
        last = np.array([own_limits[-1] for own_limits in limits], np.int64)[:, None]
        # No score lies below the limits that fill up a shorter list.
        limits = np.array([own_limits + [LEAST] * (longest - len(own_limits)) for own_limits in limits],
                          np.int64).reshape(-1, longest)
        found = [np.zeros((4, 0), np.int64)]
        for part, scores in _compare(near, far):
            scores[(own[part, None] == labels) | (scores < floors[part, None]) | (scores > limits[part, :1])] = LEAST
            lowest = np.where(scores <= last[part], scores, LEAST)
            anchor, row = np.nonzero((scores >= kth_highest(lowest, count)) & (scores > LEAST))
            score = scores[anchor, row]
            slot = (score[:, None] <= limits[part][anchor]).sum(axis=1) - 1
            kept = first_per_key(anchor * longest + slot, score, ids[row], count)
            found.append(np.array([anchor_ids[part][anchor[kept]], slot[kept], score[kept], ids[row[kept]]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "slot", "score", "negative_id"])

    merged = _tiles(rows, anchors, search, "anchor_id long, slot long, score long, negative_id long")
    place = F.expr("row_number() OVER (PARTITION BY anchor_id, slot ORDER BY score DESC, negative_id)")
    return merged.withColumn("place", place).filter(F.col("place") <= count).drop("place")


def merge_slots(winners: list[tuple[int, int, int]], positives: list[tuple[int, int, int, int]],
                count: int) -> list[tuple[int, int, int, int, int]]:
    """``(positive, rank, negative, positive's score, negative's score)`` from the winners of all slots of one anchor.

    ``winners`` are ``(slot, score, id)``, ``positives`` ``(score, id, slot, lower limit)``.
    """
    best, answers = [], []
    for slot in sorted({positive[2] for positive in positives}, reverse=True):
        best = heapq.nsmallest(count, best + [(-score, row) for own, score, row in winners if own == slot])
        for positive_score, positive, own, lower in positives:
            if own == slot:
                kept = [pair for pair in best if -pair[0] >= lower]
                answers += [(positive, rank, row, positive_score, -score) for rank, (score, row) in enumerate(kept, 1)]
    return answers


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` rows of another label for each positive of each anchor, best first.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    not read. A score is the inner product of vectors whose components are
    ``floor(scale * x)``. An anchor's positives are its ``positives`` best
    other rows of the same label. A negative scores from ``low_percent`` to
    ``high_percent`` of the positive's score. Equal scores come by smaller id.

    Rows without an id, label or vector, or with a null or non-finite
    component, take no part. Rows that share an id count once, as that with
    the smallest label and vector. Shorter vectors end in zeros. An anchor
    without positives, or a positive without negatives, gives no rows.
    """
    folder = new_run_dir(vectors.sparkSession, "hard-negatives")
    rows = stored(whole_vectors(vectors, scale), folder, "vectors")
    anchors = rows.filter(is_anchor)
    near = stored(nearest_positives(rows, anchors, positives), folder, "positives")

    # The whole scores that lie between the two shares; products with a percentage may need more than 64 bits.
    score = F.col("score").cast("decimal(22,0)")
    limited = (near.withColumn("lower", F.ceil(score * F.lit(low_percent) * F.lit(Decimal("0.01"))).cast("long"))
               .withColumn("upper", F.floor(score * F.lit(high_percent) * F.lit(Decimal("0.01"))).cast("long")))
    per_anchor = limited.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.min("lower").alias("floor"), F.reverse(F.array_sort(F.collect_set("upper"))).alias("limits"),
        F.collect_list(F.struct("score", "positive_id", "upper", "lower")).alias("positives"))
    searched = stored(anchors.join(per_anchor, "vec_id"), folder, "anchors")
    winners = (slot_winners(rows, searched.select("vec_id", "label", "vector", "floor", "limits"), negatives)
               .groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_list(F.struct("slot", "score", "negative_id")).alias("winners")))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = []
            for anchor, limits, near, won in zip(*(column.to_pylist() for column in batch.columns)):
                slots = {limit: slot for slot, limit in enumerate(limits)}
                answers += [(anchor, *found) for found in merge_slots(
                    [(w["slot"], w["score"], w["negative_id"]) for w in won],
                    [(p["score"], p["positive_id"], slots[p["upper"]], p["lower"]) for p in near], negatives)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([found[n] for found in answers], pa.int32() if n == 2 else pa.int64()) for n in range(6)],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return (searched.select("vec_id", "limits", "positives").join(winners, "vec_id")
            .mapInArrow(answer, "anchor_id long, positive_id long, rank int, negative_id long, "
                                "positive_score long, negative_score long"))
