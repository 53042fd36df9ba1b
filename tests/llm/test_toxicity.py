"""Toxic passages: the segment scan against brute force, and held-out accuracy on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from faregrid.llm import toxicity

CALM = [a + b + c for a in ("ba", "do", "ki", "lu") for b in ("n", "r", "st", "p") for c in ("a", "e", "in", "ot", "us")]


def _split(scores, first, last):
    """All maximal segments by definition: the best one, then those to its left and right."""
    sums = [(sum(scores[a:b]), a - b, -a, b) for a in range(first, last) for b in range(a + 1, last + 1)]
    best = max(sums, default=(0,))
    if best[0] <= 0:
        return []
    start, end = -best[2], best[3]
    return _split(scores, first, start) + [(best[0], start, end)] + _split(scores, end, last)


def test_segments_match_the_definition():
    draw = random.Random(5)
    for _ in range(300):
        # Powers of two in eighths: sums are exact and hardly ever tie.
        scores = [draw.choice((-1, -1, 1)) * draw.randrange(1, 2**20) / 8 for _ in range(draw.randrange(0, 25))]
        assert toxicity.maximal_segments(np.array(scores, float)) == _split(scores, 0, len(scores))


def _texts(count, seed):
    """Every fifth text holds a few words with a common beginning, mostly ones that no other text holds; made up for the test."""
    draw = random.Random(seed)
    for number in range(count):
        words = draw.choices(CALM, k=draw.randint(40, 600))
        if number % 5 == 0:
            place = draw.randrange(len(words))
            words[place:place] = [w for _ in range(6) for w in (f"grump{draw.randrange(10**6)}", draw.choice(CALM))]
        yield " ".join(words).capitalize() + ".", int(number % 5 == 0)


def test_unseen_texts_are_told_apart(spark):
    known, new = list(_texts(400, 1)), list(_texts(200, 2))
    odd = [None, "", "Grump1 grump2", "grump3 " * 3 + "kina " * 50_000]
    rows = [(key, text, 1, "x") for key, text in enumerate([text for text, _ in known + new] + odd)]
    documents = spark.createDataFrame(rows + [(None, "kina", 1, "x"), rows[400]], "doc_id long, text string, score int, toxic string")
    labels = [(key, label) for key, (_, label) in enumerate(known)] + [(0, 1), (None, 1), (401, None), (99_999, 1), (402, 7)]
    model = toxicity.fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = toxicity.score_toxicity(documents, model).collect()
    scores = {row["doc_id"]: row["score"] for row in found}
    assert len(found) == len(rows) + 2 and all(0 <= row["score"] <= 1 for row in found)
    right = [(scores[400 + key] >= 0.5) == bool(label) for key, (_, label) in enumerate(new)]
    assert sum(right) >= 0.97 * len(right)
    assert max(scores[600], scores[601], scores[None]) < 0.5
    passages = {row["doc_id"]: row["passages"] for row in found}
    words = toxicity.split_words(new[0][0])
    assert any("grump" in word for passage in passages[400] for word in words[passage["start"]:passage["end"]])
    assert all("grump" in words[passage["start"]] for passage in passages[400])


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "grump"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, 0)]):
        model = toxicity.fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [row["score"] < 0.5 for row in toxicity.score_toxicity(documents, model).collect()] == [True, True]
    assert toxicity.score_toxicity(documents.limit(0), model).count() == 0


def test_the_sample_of_labels_is_bounded(spark):
    documents = spark.createDataFrame([(key, "kina") for key in range(4000)], "doc_id long, text string")
    labels = spark.createDataFrame([(key, key % 2) for key in range(4000)], "doc_id long, toxic int")
    assert 300 < toxicity.fit_toxicity(documents, labels, max_labelled=400).total < 500
