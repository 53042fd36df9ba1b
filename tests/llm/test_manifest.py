"""The manifest of a dataset against trees that are built and folded node by node."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from faregrid.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int, digest string, received string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    fields = (row[0], row[1], row[2], row[3], text)
    return _hash(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in fields])


def _levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][n:n + 16]) for n in range(0, len(levels[-1]), 16)])
    return levels


def _way_up(levels, place):
    for nodes in levels[:-1]:
        first = place - place % 16
        yield nodes[first:place], nodes[place + 1:first + 16]
        place //= 16


def _expected(rows, received):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, _leaf(row, row[4]), _leaf(row, received(row[4]))))
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_levels([leaf for _, _, leaf, _ in sorted(sources[name])]) for name in names]
    top, found = _levels([tree[-1][0] for tree in trees]), []
    for number, (name, tree) in enumerate(zip(names, trees)):
        for place, (known, key, leaf, digest) in enumerate(sorted(sources[name])):
            way = [*_way_up(tree, place), *_way_up(top, number)]
            for before, after in way:
                digest = _hash(*before, digest, *after)
            found.append((key if known else None, leaf, tree[-1][0], top[-1][0],
                          _hash(*[node for before, after in way for node in before + after]), digest, digest == top[-1][0]))
    return sorted(found, key=str)


@pytest.mark.parametrize("height", [1, 3])
def test_every_row_folds_to_the_root(spark, height):
    sizes = {"hot": 700, "b": 17, "é": 256, "B": 1, None: 20} | {f"s{n}": 2 for n in range(30)}
    rows = [(key * 7 % 701, source, "en" if key % 3 else None, key, f"Text {key}" if key % 5 else None, "x", 1, "x", "x")
            for source, size in sizes.items() for key in range(size)]
    rows += [(None, "hot", None, None, "", "x", 1, "x", "x")] * 2 + [rows[3], (1, "b", "en", 1, "Long " * 40_000, "x", 1, "x", "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    received = F.when(F.col("text").endswith("1"), F.lower("text")).otherwise(F.col("text"))
    found = manifest.prove_rows(frame, received, height).collect()
    expected = _expected(rows, lambda text: text.lower() if text and text.endswith("1") else text)
    assert sorted(map(tuple, found), key=str) == expected
    assert {row["verified"] for row in found} == {True, False}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, "x", 1, "x", "x")]])
def test_few_rows(spark, rows):
    found = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == (_expected(rows, lambda text: text) if rows else [])
    assert all(row["verified"] and row["root"] == row["leaf"] for row in found)
