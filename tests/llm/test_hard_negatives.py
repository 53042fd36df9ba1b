"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from faregrid.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score long, slot int"


def _pairs(rows, positives, negatives):
    """Answers by comparing every anchor (an even id) with every row."""
    best = {}
    for key, label, vector, *_ in rows:
        if None not in (key, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole = [max(-2**26, min(2**26, math.floor(256 * x))) for x in vector]
            best[key] = min(best.get(key, (label, whole)), (label, whole))
    found = []
    for anchor, (own, vector) in best.items():
        if anchor % 2:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), key, label)
                        for key, (label, other) in best.items() if key != anchor)
        for score, positive, _ in [row for row in scored if row[2] == own][:positives]:
            near = [row for row in scored if row[2] != own and 50 * -score <= 100 * -row[0] <= 95 * -score]
            found += [(anchor, positive, rank, row[1], -score, -row[0]) for rank, row in enumerate(near[:negatives], 1)]
    return sorted(found)


def _vectors(seed, count=160):
    """Vectors in few places, so that scores tie, some of them huge, with unusable and repeated rows between."""
    draw = random.Random(seed)
    spots = [[draw.choice((-0.5, 0.0, 0.25, 0.75)) for _ in range(4)] for _ in range(25)] + [[3e5, 1.0, -2.0, 0.5]]
    rows = [(key, draw.randrange(3), draw.choice(spots), 1, 1) for key in range(count)]
    rows += [(4, 0, spots[1], 1, 1), (None, 1, spots[0], 1, 1), (900, None, spots[0], 1, 1), (902, 1, None, 1, 1),
             (904, 1, [0.5, None, 0.5, 0.5], 1, 1), (906, 1, [0.5, float("nan"), 0.5, 0.5], 1, 1),
             (908, 1, [0.5, float("inf"), 0.5, 0.5], 1, 1), (910, 1, [], 1, 1), (912, 1, [0.75, 0.75], 1, 1),
             (914, 7, spots[2], 1, 1)]
    return rows + rows[:10]


@pytest.mark.parametrize("tile", [1 << 16, 20])
def test_every_range_gets_its_best_rows(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rows = _vectors(tile)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0, 4, 3)
    expected = _pairs(rows, 4, 3)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 300


def test_one_hot_vector_and_no_rows(spark):
    rows = [(key, key % 2, [1.0, 0.5], 1, 1) for key in range(300)] + [(1000, 0, [0.5, 0.5], 1, 1), (1001, 1, [0.8, 0.4], 1, 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id").isin(0, 1000))
    assert sorted(map(tuple, found.collect())) == [row for row in _pairs(rows, 5, 3) if row[0] in (0, 1000)]
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(frame, F.lit(False)).count() == 0


def test_slots_merge_from_the_lowest_up():
    winners = [(0, 90, 1), (0, 88, 2), (1, 70, 3), (2, 50, 4), (2, 50, 5), (2, 49, 6)]
    positives = [(100, 11, 0, 50), (80, 12, 1, 40), (60, 13, 2, 50)]
    assert sorted(hard_negatives.merge_slots(winners, positives, 3)) == [
        (11, 1, 1, 100, 90), (11, 2, 2, 100, 88), (11, 3, 3, 100, 70),
        (12, 1, 3, 80, 70), (12, 2, 4, 80, 50), (12, 3, 5, 80, 50),
        (13, 1, 4, 60, 50), (13, 2, 5, 60, 50)]
