"""Near duplicates, shared lines, benchmark passages and shards against brute force on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faregrid.llm import decontamination, line_dedup, sharding, simhash

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "so") for b in ("n", "r", "st", "p", "lk", "v")]


def _text(count, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def _near_copies():
    texts = [_text(120, seed) for seed in range(40)]
    for place in range(150):
        words = texts[place % 7].split()
        words[place % 120] = "changed"
        texts.append(" ".join(words))
    return texts + texts[:5] + ["", None, "one", "ONE "]


def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 16)  # so that large blocks are split
    texts = _near_copies()
    frame = spark.createDataFrame([(100 + key, text, "x") for key, text in enumerate(texts)],
                                  "doc_id long, text string, fingerprint string")
    found = {row["doc_id"]: row for row in simhash.near_duplicates(frame).collect()}
    prints = np.array([found[100 + key]["fingerprint"] for key in range(len(texts))]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    least = np.arange(len(texts))
    for _ in texts:
        least = np.array([least[row].min() for row in near])
    assert [found[100 + key]["component_id"] - 100 for key in range(len(texts))] == least.tolist()
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_shared_lines_stay_once(spark):
    rows = [(key, f"own {key}\nshared by all \n\nshared by few" if key < 4 else f"own {key}\nshared by all", f"s{key % 12}")
            for key in range(30)] + [(40, None, None), (41, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("removed", F.lit(1))
    found = {row["document"]["doc_id"]: row["cleaned"] for row in line_dedup.dedup_lines(frame, min_sites=10).collect()}
    assert found[0] == rows[0][1] and found[1] == "own 1\n\nshared by few" and found[20] == "own 20"
    assert found[40] is None and found[41] == "" and len(found) == 32


def test_shared_lines_go_when_one_site_holds_half_of_their_documents(spark):
    sites = ["large"] * 6 + [f"s{key}" for key in range(6)]
    rows = [(key, f"own {key}\nshared by all", site) for key, site in enumerate(sites)]
    rows += [(100 + key, f"own {100 + key}\nslogan of one site", "large") for key in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row["document"]["doc_id"]: row["cleaned"] for row in line_dedup.dedup_lines(frame).collect()}
    assert found == {key: text if key in (0, *range(100, 112)) else f"own {key}" for key, text, _ in rows}


def test_shared_lines_match_whatever_white_space_ends_them(spark):
    ends = ["", "\r", "\t", " \r", "\v\f", " "]
    rows = [(key, f"own {key}\r\n\r\n{end}shared by all{end}", f"s{key}") for key, end in enumerate(ends)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row["document"]["doc_id"]: row["cleaned"] for row in line_dedup.dedup_lines(frame, min_sites=6).collect()}
    assert found == {key: text if key == 0 else f"own {key}\r\n\r" for key, text, _ in rows}


def test_shared_lines_match_an_exact_count(spark, monkeypatch):
    draw = random.Random(3)
    sites = [f"s{number}" for number in range(400)]
    rows = []
    for line in range(60):  # 150 sites are wanted: most lines are near that, some stand often on few sites
        spread = draw.sample(sites, draw.choice((2, 80, 140, 145, 149, 150, 151, 155, 160, 300)))
        rows += [(draw.randrange(10**6), line, site) for site in spread + draw.choices(spread, k=100)]
    places = spark.createDataFrame(rows, "doc_id long, line long, site string")
    exact = {line: min(row[0] for row in rows if row[1] == line) for line in range(60)
             if len({row[2] for row in rows if row[1] == line}) >= 150}
    assert {row["line"]: row["home"] for row in line_dedup.shared_lines(places, 150).collect()} == exact
    # Estimates alone are not enough.
    monkeypatch.setattr(line_dedup, "DOUBTFUL", 0)
    assert {row["line"] for row in line_dedup.shared_lines(places, 150).collect()} != exact.keys()


def test_rows_without_an_id_connect_others(spark, monkeypatch):
    rows = [(5, "0"), (None, "7"), (3, "63"), (None, "511"), (None, "1099511627775")]  # each text is its own fingerprint
    monkeypatch.setattr(simhash, "map_texts", lambda documents, *_: documents.select(
        "doc_id", F.col("text").cast("long").alias("fingerprint")))
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["fingerprint"]: row["component_id"] for row in found} == {0: 3, 7: 3, 63: 3, 511: 3, 2**40 - 1: None}


def test_leaks_go_whatever_their_ids(spark, tmp_path):
    item, clean = _text(40, 77), _text(90, 78)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"{clean} {item}"), (None, clean), (7, item), (7, clean), (8, clean), (9, None)]
    kept = corpus_pipeline.remove_benchmark_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], *rows[3:]], key=str)


def test_benchmark_passages(spark):
    items = [(number, _text(14 + number, 900 + number)) for number in range(20)] + [(50, None), (51, ""), (52, "rare pair")]
    documents = [(key, f"{_text(60, key)} {items[key % 20][1].upper()}, {_text(40, key + 500)}") for key in range(60)]
    documents += [(100 + key, _text(150, 2000 + key)) for key in range(60)] + [(200, None), (201, "a rare pair of it")]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(documents, "doc_id long, text string"),
                                                    spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(key, key % 20) for key in range(60)} | {(201, 52)}


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [_text(random.Random(seed).randint(1, 80), seed) for seed in range(600)]
    rows = list(enumerate(texts + texts[:100] + [None, ""]))
    frame = spark.createDataFrame([(key, text, 7) for key, text in rows], "doc_id long, text string, shard int")
    found = {row["doc_id"]: row for row in sharding.shard_documents(frame, 5).collect()}
    assert all(found[600 + key]["shard"] == found[key]["shard"] for key in range(100))
    loads = [[row for row in found.values() if row["shard"] == shard] for shard in range(5)]
    sizes = [sum(row["size"] for row in load) for load in loads]
    assert max(sizes) - min(sizes) <= max(2 * len(text) + 32 for text in texts)
    assert all(sorted(row["slot"] for row in load) == list(range(len(load))) for load in loads)
    assert sharding.shard_documents(frame.limit(0), 5).count() == 0


def test_one_near_copy_stays_whatever_its_id(spark, tmp_path):
    first, second, third = (_text(120, seed) for seed in (1, 2, 3))
    rows = [(7, first), (7, first), (None, first), (9, first), (None, second), (None, second), (9, third)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, frame, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, first), (None, second), (9, third)], key=str)


def test_pipeline_stages_keep_their_columns(spark, tmp_path):
    texts = [text for text in _near_copies() if text]
    documents = spark.createDataFrame([(key, text + ".", "en", f"s{key % 3}", 1) for key, text in enumerate(texts)],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[9][:300])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
    kept = {row["doc_id"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Document 9 holds the benchmark item, 190 to 194 are exact copies and the last two are too short.
    assert not {9, *range(190, 197)} & kept and {0, 10, 39} <= kept


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 3, [(1, "one two", None, None, 7), (1, "one two", None, None, 7),
                                                         (2, "", "en", "s", 0), (None, "word " * 50_000, "en", "s", None)]])
def test_pipeline_stages_take_odd_rows_and_clashing_columns(spark, tmp_path, rows):
    spark.createDataFrame([(1, "words of a benchmark item that no text holds"), (None, None)],
                          "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clashing = ["id", "document", "cleaned", "component_id", "fingerprint", "kept", "removed", "line", "site", "words",
                "lines", "n_removed", "node", "block", "ids", "item_id"]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents = documents.withColumns({name: F.lit(1) for name in clashing})
    good, lines, copies, leaks, encoding = [stage(spark, documents, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    # All texts are empty, too short or one word repeated; of the other stages, only one removes rows: those that repeat.
    assert good.count() == 0 and good.columns == documents.columns
    for kept, count in [(lines, len(rows)), (copies, len(set(rows))), (leaks, len(rows))]:
        assert kept.columns == documents.columns and kept.count() == count
    assert encoding.columns == ["doc_id", "ids"] and encoding.count() == len(rows)
