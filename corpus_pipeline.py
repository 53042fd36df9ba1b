"""Corpus pipeline: from raw documents to token ids, each stage written before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.bpe import encode_texts
from faregrid.llm.decontamination import find_benchmark_passages
from faregrid.llm.line_dedup import dedup_lines
from faregrid.llm.line_quality import measure_documents
from faregrid.llm.simhash import near_duplicates
from faregrid.llm.texts import stored
from faregrid.session import new_run_dir
from faregrid.sources.tables import read_table


def _with_text(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of ``document``, its text and length replaced by those of ``cleaned``."""
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return cleaned.select(*[new.get(name, F.col(f"document.`{name}`")).alias(name) for name in columns])


def _row_key() -> Column:
    """Tells rows apart by id and text; rows without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    judged = F.array(F.struct("document", "cleaned", "kept"))
    # A plain filter would be moved to where the verdict is made, and clean every line twice.
    kept = measure_documents(docs).select(F.inline(F.filter(judged, lambda row: row["kept"])))
    return _with_text(kept, docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that many sources share."""
    return _with_text(dedup_lines(docs), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every near-duplicate group: that with the smallest id, or any if none has an id.

    Rows are told apart by id and text, so copies that share an id or have
    none also go, and other texts under the id of a copy stay.
    """
    key = _row_key()
    copies = (near_duplicates(docs.select(key.alias("doc_id"), "text")).filter("doc_id != component_id")
              .select(F.col("doc_id").alias("key")))
    rows = docs.select(key.alias("key"), F.struct("*").alias("document")).groupBy("key").agg(F.first("document").alias("document"))
    return rows.join(copies, "key", "left_anti").select("document.*")


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows that hold no benchmark passage, whatever their ids."""
    found = find_benchmark_passages(docs.select(_row_key().alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaks = found.select(F.col("doc_id").alias("key")).distinct()
    return (docs.select(_row_key().alias("key"), F.struct("*").alias("document")).join(leaks, "key", "left_anti")
            .select("document.*"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_documents),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; a lost executor costs at most the stage at work."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), folder, f"stage-{number}")
    return docs
