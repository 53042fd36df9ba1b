"""Toxic passages: maximum-scoring segments of word log-odds, judged by extreme-value statistics.

Three steps:

1. A bounded sample of labelled documents gives each word its log-odds. The
   share of toxic documents among those with a word has a Dirichlet prior
   centred on the share for the word's beginning, which in turn has one
   centred on a shorter beginning, up to the share among all documents. A
   word never seen before so takes its value from words that begin alike.
2. One linear scan per text finds every maximal segment: no longer or shorter
   stretch of words around it scores higher.
3. Chance alone gives long texts high-scoring segments too. Their scores
   follow an extreme-value law whose two parameters are measured on clean
   documents; it turns the segments of a text into the log-odds that chance
   made them, and a logistic curve turns these into a probability.

In steps 2 and 3 a labelled document is scored without its own counts, so the
curve is fitted to scores as unseen documents get them.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.texts import map_texts, whole_texts
from faregrid.sources.tables import read_table

# Labelled documents that the model is fitted on, about; the rest only takes part in scoring.
MAX_LABELLED = 50_000
# Lengths of the word beginnings that lend words their prior, and its weight in documents.
BEGINNINGS = (3, 4, 5, 6, 7)
PRIOR_WEIGHT = 10.0
# Counts are kept in so many slots, chosen by hash, so the model's size is fixed.
SLOTS = 1 << 20
# What a word must score to lengthen a passage. It makes the mean score of clean text negative, which the
# extreme-value law needs.
MARGIN = 2.0
# A text is judged by its best segments, so many at most.
BEST = 8
# Words whose values a task remembers.
REMEMBERED = 500_000

WORD = re.compile(r"\w+")


def split_words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def features(words: set[str]) -> set[str]:
    """The words, each marked with ``$`` at its end, and their shorter beginnings."""
    return {word + "$" for word in words}.union(*({word[:n] for word in words if len(word) > n} for n in BEGINNINGS))


def slot(feature: str) -> int:
    return xxhash.xxh32_intdigest(feature) % SLOTS


class WordOdds(dict):
    """Log-odds of words over those of all documents, less the margin; worked out when first asked for.

    ``without`` is a label: values are then as if one document with that
    label and all the words asked for had not been counted.
    """

    def __init__(self, counts: np.ndarray, toxic: int, total: int, without: int | None = None) -> None:
        super().__init__()
        self.toxic, self.total = memoryview(counts[0]), memoryview(counts[1])
        self.own, self.own_toxic = int(without is not None), without or 0
        self.share = (toxic - self.own_toxic + 1) / (total - self.own + 2)
        self.threshold = math.log(self.share / (1 - self.share)) + MARGIN
        self.shares: dict[str, float] = {}

    def _share(self, feature: str, prior: float) -> float:
        """Share of toxic documents among those with a feature, given what to expect of it."""
        place = slot(feature)
        toxic, total = max(self.toxic[place] - self.own_toxic, 0), max(self.total[place] - self.own, 0)
        return (toxic + PRIOR_WEIGHT * prior) / (total + PRIOR_WEIGHT)

    def _of_beginning(self, beginning: str, level: int) -> float:
        """The same for a word's beginning, which starts from that of the next shorter one."""
        if level < 0:
            return self.share
        share = self.shares.get(beginning)
        if share is None:
            share = self._share(beginning, self._of_beginning(beginning[:BEGINNINGS[level - 1]], level - 1))
            self.shares[beginning] = share
        return share

    def __missing__(self, word: str) -> float:
        level = bisect_left(BEGINNINGS, len(word)) - 1
        share = self._share(word + "$", self._of_beginning(word[:BEGINNINGS[level]], level))
        value = math.log(share / (1 - share)) - self.threshold
        if len(self) >= REMEMBERED:
            self.clear()
            self.shares.clear()
        self[word] = value
        return value


def maximal_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """``(score, start, end)`` of every maximal segment with a positive score, in order of place.

    Linear in the number of scores: only runs of positive ones are visited,
    and each is merged into an earlier segment at most once.
    """
    positive = np.flatnonzero(scores > 0)
    if not len(positive):
        return []
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    breaks = np.flatnonzero(np.diff(positive) > 1)
    starts, ends = positive[np.concatenate(([0], breaks + 1))], positive[np.concatenate((breaks, [len(positive) - 1]))] + 1
    # Each open segment: sum before it, sum at its end, start, end, and the last earlier segment with a smaller sum before.
    open_: list[tuple[float, float, int, int, int]] = []
    for start, end, left, right in zip(starts.tolist(), ends.tolist(), sums[starts].tolist(), sums[ends].tolist()):
        while True:
            lower = len(open_) - 1
            while lower >= 0 and open_[lower][0] >= left:
                lower = open_[lower][4]
            if lower < 0 or open_[lower][1] >= right:
                open_.append((left, right, start, end, lower))
                break
            left, start = open_[lower][0], open_[lower][2]
            del open_[lower:]
    return [(right - left, start, end) for left, right, start, end, _ in open_]


@dataclass(frozen=True)
class ChanceLaw:
    """Clean text has ``density * exp(-decay * x)`` segments per word that score ``x`` or more."""

    decay: float
    density: float

    def surprise(self, scores: Iterable[float], words: int) -> float:
        """Minus the log of the chance that clean text of that length has segments as good, for the best number of them."""
        expected, total, best = math.log(self.density * max(words, 1)), 0.0, 0.0
        for rank, score in enumerate(sorted(scores, reverse=True)[:BEST], 1):
            total += self.decay * score - expected
            if total <= 0:
                break
            # Sum statistic of several segments: exp(-t) * t ** (rank - 1) / (rank! * (rank - 1)!).
            best = max(best, total - (rank - 1) * math.log(total) + math.lgamma(rank + 1) + math.lgamma(rank))
        return best


def fit_chance_law(scores: np.ndarray, words: int) -> ChanceLaw:
    """The law of segments found in ``words`` words of clean text, from the upper tenth of their scores."""
    if len(scores) < 10:
        return ChanceLaw(1.0, (len(scores) + 1) / (words + 1))
    least = float(np.quantile(scores, 0.9))
    beyond = scores[scores >= least]
    decay = 1 / max(float(beyond.mean()) - least, 0.05)
    return ChanceLaw(decay, len(beyond) / words * math.exp(min(decay * least, 50.0)))


def fit_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """``(intercept, slope)`` of a logistic curve, by Newton steps with a weak prior that holds for separable values too."""
    inputs, weights = np.column_stack((np.ones(len(values)), values)), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - 0.1 * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -5, 5)
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Counts ``(toxic, all)`` per slot and the two fitted laws. Without a labelled document of each kind, it finds nothing."""

    counts: np.ndarray
    toxic: int
    total: int
    law: ChanceLaw
    curve: tuple[float, float]

    def judge(self, text: str, odds: WordOdds) -> tuple[float, list[tuple[float, int, int]]]:
        """Chance that a text is toxic, and its significant passages: ``(score, first word, end)``."""
        words = split_words(text)
        segments = maximal_segments(np.fromiter(map(odds.__getitem__, words), float, len(words)))
        surprise = self.law.surprise((score for score, _, _ in segments), len(words))
        # Expected in less than one of twenty clean texts of this length.
        passages = [segment for segment in segments
                    if self.law.density * len(words) * math.exp(-self.law.decay * segment[0]) < 0.05]
        return 1 / (1 + math.exp(-min(max(self.curve[0] + self.curve[1] * surprise, -30), 30))), passages


def _labelled_sample(documents: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """``text`` and ``toxic`` of about ``max_labelled`` labelled documents at most, the same ones each time."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    total = known.count()
    share = min(1.0, max_labelled / max(total, 1))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20)))
    return whole_texts(documents).join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the model on ``labels(doc_id, toxic)``; rows with another label than 0 or 1 are passed over.

    If an id has several labels, it is toxic if one of them says so.
    """
    spark = documents.sparkSession
    sample = _labelled_sample(documents, labels, max_labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros((2, SLOTS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                slots = np.array(list(set(map(slot, features(set(split_words(text)))))), int)
                counts[0, slots] += toxic
                counts[1, slots] += 1
                seen += (toxic, 1)
        used = np.flatnonzero(counts[1])
        found = np.column_stack((seen, counts[:, used]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(([-1], used))), *map(pa.array, found)],
                                         ["slot", "toxic", "total"])

    summed = (sample.mapInArrow(count, "slot long, toxic long, total long").groupBy("slot")
              .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total")).toArrow().to_pydict())
    slots, found = np.array(summed["slot"], int), np.array([summed["toxic"], summed["total"]], np.int32)
    counts = np.zeros((2, SLOTS), np.int32)
    counts[:, slots[slots >= 0]] = found[:, slots >= 0]
    toxic, total = found[:, slots < 0].sum(axis=1).tolist()
    if not 0 < toxic < total:
        return ToxicityModel(np.zeros((2, SLOTS), np.int32), 0, total, ChanceLaw(1.0, 1.0), (-3.0, 0.0))
    sent = spark.sparkContext.broadcast(counts)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = [WordOdds(sent.value, toxic, total, label) for label in (0, 1)]
        for batch in batches:
            rows = []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = split_words(text)
                values = np.fromiter(map(odds[label].__getitem__, words), float, len(words))
                best = sorted((score for score, _, _ in maximal_segments(values)), reverse=True)[:4 * BEST]
                rows.append((label, len(words), best))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[n] for row in rows], kind) for n, kind in
                 enumerate((pa.int32(), pa.int64(), pa.list_(pa.float64())))], ["toxic", "words", "scores"])

    rows = sample.mapInArrow(segments, "toxic int, words long, scores array<double>").toArrow().to_pylist()
    clean = [row for row in rows if not row["toxic"]]
    law = fit_chance_law(np.array([score for row in clean for score in row["scores"]]),
                         sum(row["words"] for row in clean))
    surprise = np.array([law.surprise(row["scores"], row["words"]) for row in rows])
    return ToxicityModel(counts, toxic, total, law, fit_curve(surprise, np.array([row["toxic"] for row in rows])))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages`` (first word, end, score) of every row.

    Null and empty texts hold no passage and score as text without toxic
    words does. Repeated rows are scored alike, an empty table gives no rows,
    other columns are not read. Labels are not needed.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kept: dict[str, WordOdds] = {}

    def read(texts: list[str]) -> list[pa.Array]:
        found = sent.value
        odds = kept.setdefault("odds", WordOdds(found.counts, found.toxic, found.total))
        judged = [found.judge(text, odds) for text in texts]
        passages = [[{"start": start, "end": end, "score": score} for score, start, end in own] for _, own in judged]
        return [pa.array([score for score, _ in judged], pa.float64()),
                pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))]

    return map_texts(documents, "score double, passages array<struct<start: bigint, end: bigint, score: double>>", read)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents that are never learned from: a fifth, told by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(documents, labels.filter(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
