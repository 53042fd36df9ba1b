"""Removal of lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.texts import stored
from faregrid.session import new_run_dir
from faregrid.sources.tables import read_table

# A line on this many sites is boilerplate. Where one site holds much of the corpus, even widespread lines reach few sites.
MIN_SITES = 5
# Registers of a sketch as a power of two; the relative error of a count is about 1.04 / sqrt(2 ** LOG_REGISTERS).
LOG_REGISTERS = 10
# Estimates closer to the threshold than this share of it, over four standard errors, are counted exactly.
DOUBTFUL = 0.15
# Tasks that share the rows of one line.
PARTS = 16
SPACES = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """Hash of a line without ASCII white space at its ends."""
    return F.xxhash64(F.trim(line, F.lit(SPACES)))


def places_of(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose ``line`` is in ``wanted``, with its columns. A line's rows go to ``PARTS`` tasks, however many it has."""
    part = F.pmod(F.xxhash64("doc_id", "site"), F.lit(PARTS)).cast("int")
    copies = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return lines.withColumn("part", part).join(copies, ["line", "part"]).drop("part")


def shared_lines(places: DataFrame, min_sites: int) -> DataFrame:
    """``(line, home)`` of every line hash in ``places(doc_id, line, site)`` on ``min_sites`` distinct sites or more.

    ``home`` is the smallest id that has the line. Each task sketches the
    sites of its lines (HyperLogLog), and aggregation merges the sketches, so
    what is shuffled does not grow with a line's places or sites. Lines whose
    estimate is near the threshold get an exact distinct count.
    """
    spread = places.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites"), F.min("doc_id").alias("home"))
    margin = F.greatest(F.lit(1.0), F.lit(DOUBTFUL * min_sites))
    doubtful = spread.filter(F.abs(F.col("sites") - min_sites) <= margin).select("line", "home")
    exact = places_of(places, doubtful).groupBy("line", "home").agg(F.count_distinct("site").alias("sites"))
    sure = spread.filter(F.col("sites") - min_sites > margin)
    return sure.select("line", "home").unionByName(exact.filter(F.col("sites") >= min_sites).select("line", "home"))


def dedup_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Each row as ``document`` (all of its columns), its ``cleaned`` text and ``n_removed`` lines.

    A line shared by ``min_sites`` sources or more stays in one document, the
    one with the smallest id, and is removed from all others, so no wording
    leaves the corpus. Lines are compared without ASCII white space at their ends;
    lines without words stay. A null source is a site of its own, null texts
    stay null with nothing removed. Rows that share an id are cleaned alike,
    and rows without an id keep all their lines.
    """
    folder = new_run_dir(documents.sparkSession, "line-dedup")
    text_lines = F.split(documents["text"], "\n")
    lines = stored(
        documents.select("doc_id", F.coalesce("source", F.lit("")).alias("site"),
                         F.explode(F.array_distinct(F.transform(text_lines, line_key))).alias("line"))
        .filter(F.col("line") != F.xxhash64(F.lit(""))),
        folder, "lines")
    # A line on so many sites has as many places at least; most lines have one.
    common = stored(lines.groupBy("line").count().filter(F.col("count") >= min_sites).select("line"), folder, "common")
    places = stored(places_of(lines, common), folder, "places")
    shared = stored(shared_lines(places, min_sites), folder, "shared")
    removed = (places_of(places, shared).filter("doc_id != home").groupBy("doc_id").agg(F.collect_set("line").alias("removed")))
    cleaned = F.filter(F.split("document.text", "\n"), lambda line: ~F.array_contains("removed", line_key(line)))
    return (documents.select(F.col("doc_id").alias("id"), F.struct("*").alias("document"))
            .join(removed.withColumnRenamed("doc_id", "id"), "id", "left")
            .select("document", F.when(F.col("removed").isNull(), F.col("document.text"))
                    .otherwise(F.array_join(cleaned, "\n")).alias("cleaned"),
                    F.when(F.col("removed").isNull(), 0).otherwise(F.size(F.split("document.text", "\n")) - F.size(cleaned))
                    .cast("long").alias("n_removed")))


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after removal of cross-site boilerplate lines."""
    return dedup_lines(read_table(spark, tables_dir, "documents")).select(
        "document.doc_id", "document.source", "n_removed", F.col("cleaned").alias("text"))
