"""Line-first cleaning: drop lines that fail simple rules, then documents that lost too much text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.texts import once
from faregrid.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Words per window when looking for repeated passages inside a text.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Lines fail if they hold more than this share of symbols, or so many words without any sentence mark,
# or so many separators of a navigation bar, or mostly phrases that pages repeat around their content.
MAX_SYMBOL_SHARE = 0.1
MAX_UNPUNCTUATED_WORDS = 40
MAX_SEPARATORS = 2
SEPARATOR = "[|]"
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "enable javascript", "click here")
# Characters of a line that one such phrase speaks for: a short notice, but not a paragraph that mentions it.
PHRASE_REACH = 200
# Documents go if failing lines held more than this share of their characters.
MAX_LOST_SHARE = 0.5


def line_passes(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules; lines without words pass."""
    def fails(symbols: Column) -> Column:
        crowded = symbols > F.length(line) * MAX_SYMBOL_SHARE
        navigation = (symbols > MAX_SEPARATORS) & (F.regexp_count(line, F.lit(SEPARATOR)) > MAX_SEPARATORS)
        unpunctuated = ~line.rlike("[.!?:;,]") & (F.size(F.split(line, SPACES)) > MAX_UNPUNCTUATED_WORDS)
        return crowded | navigation | unpunctuated

    boilerplate = once(F.lower(line), lambda low: reduce(or_, [low.contains(phrase) for phrase in BOILERPLATE])
                       & (F.regexp_count(low, F.lit("|".join(BOILERPLATE))) * PHRASE_REACH >= F.length(low)))
    return ~(once(F.regexp_count(line, F.lit(SYMBOLS)), fails) | boilerplate)


def repeated_words(words: Column) -> Column:
    """How many words stand inside a window of ``WINDOW`` words that the array holds twice or more."""
    def covered(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        ordered = F.array_sort(F.transform(windows, lambda window, place: F.struct(window.alias("window"),
                                                                                   place.alias("place"))))
        places = once(ordered, lambda at: F.filter(at, lambda one, n: F.coalesce(
            one["window"] == F.get(at, n - 1)["window"], F.lit(False)) | F.coalesce(
            one["window"] == F.get(at, n + 1)["window"], F.lit(False))))
        return F.aggregate(
            F.array_sort(F.transform(places, lambda one: one["place"])),
            F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
            lambda done, place: F.struct((done["words"] + F.least(F.lit(WINDOW), place - done["last"])).alias("words"),
                                         place.alias("last")),
            lambda done: done["words"])

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda n: F.xxhash64(*[F.get(words, n + place) for place in range(WINDOW)]))
    found = once(hashes, lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0)
                 .otherwise(covered(windows)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(found).cast("long")


def measure_documents(documents: DataFrame) -> DataFrame:
    """Each row as ``document`` (all of its columns) with its measures, cleaned text and verdict.

    Measures: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one) and ``n_repeat_words``
    (words inside a window of 8 words found twice or more). ``cleaned`` is the
    text without failing lines. ``base_failed`` marks short or repetitive
    texts; ``kept`` is false for those and for texts that lost too much.
    Null texts count as empty and are not kept. Repeated rows are judged
    alike. All of a text is judged in its own row: no shuffle.
    """
    measured = (documents.select(F.struct("*").alias("document"), F.coalesce(documents["text"], F.lit("")).alias("text"))
                .select("document", "text", once(F.array_remove(F.split("text", SPACES), ""), lambda words: F.struct(
                    F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"),
                    F.length(F.array_join(words, "")).cast("long").alias("word_chars")))
                    .alias("words"),
                    once(F.split("text", "\n"), lambda lines: F.struct(
                        once(F.filter(lines, lambda line: line.rlike(WORD)),
                             lambda written: F.size(written) - F.size(F.array_distinct(written))).alias("repeated"),
                        F.array_join(F.filter(lines, line_passes), "\n").alias("cleaned"))).alias("lines"))
                .select("document", "words.n_words", "words.word_chars",
                        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                        F.col("lines.repeated").cast("long").alias("n_dup_lines"), "words.n_repeat_words",
                        "lines.cleaned", F.length("text").alias("length")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    lost = F.col("length") - F.length("cleaned")
    return (measured.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (lost <= F.col("length") * MAX_LOST_SHARE)).drop("length"))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return measure_documents(read_table(spark, tables_dir, "documents")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
